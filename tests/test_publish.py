"""Published period tables read back equal to the jobs they store; reruns change
nothing, other periods stay untouched, and a stopped enrichment resumes to the
same rows as a clean run."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from conftest import data_root
from helpers import rows_of

from fleetledger.config import DEFAULT
from fleetledger.operators.numbering import numbered_rows
from fleetledger.plans import extracts, ledger, publish, reports
from fleetledger.sinks import COMMIT_FILE, StageStore

SCALE = "sf0.01"


def _detail_expected(spark, root, cfg):
    e = ledger.enriched_ledger(spark, root, cfg)
    c = reports.classify_costs(spark, root, cfg).select("line_id", "cost_class")
    return e.join(c, "line_id").select(*publish.DETAIL_COLUMNS)


def test_detail_export_round_trip_and_rerun(spark, tmp_path):
    root = data_root(SCALE)
    table = str(tmp_path / "detail")
    june, may = DEFAULT, DEFAULT.with_period(2022, 5)
    stages = str(tmp_path / "stages")

    def run(cfg):
        enriched = publish.staged_enrichment(spark, root, cfg, stage_root=stages)
        publish.export_ledger_detail(enriched, table, cfg)

    run(june)
    run(may)
    back = publish.read_partitioned(spark, table)
    first_may = rows_of(back.where("fiscal_period = 5"), publish.DETAIL_COLUMNS)
    want_june = rows_of(_detail_expected(spark, root, june))
    assert rows_of(back.where("fiscal_period = 6"), publish.DETAIL_COLUMNS) == want_june
    assert first_may == rows_of(_detail_expected(spark, root, may))
    assert back.where("cost_class IS NULL").count() > 0
    run(june)
    back = publish.read_partitioned(spark, table)
    assert rows_of(back.where("fiscal_period = 6"), publish.DETAIL_COLUMNS) == want_june
    assert rows_of(back.where("fiscal_period = 5"), publish.DETAIL_COLUMNS) == first_may
    assert {p.name for p in (tmp_path / "detail" / "fiscal_year=2022" / "fiscal_period=6").iterdir()
            if p.is_dir()} <= {f"cost_class={c}" for c in reports.CLASSES} | {
        "cost_class=__HIVE_DEFAULT_PARTITION__"}


def test_ledger_detail_export_job(spark):
    root = data_root(SCALE)
    got = publish.ledger_detail_export(spark, root)
    assert rows_of(got) == rows_of(_detail_expected(spark, root, DEFAULT))


def test_ownership_snapshot_matches_owner_as_of(spark, tmp_path):
    root = data_root(SCALE)
    table = str(tmp_path / "owners")
    want = ledger.owner_as_of_job(spark, root).selectExpr("2022 AS fiscal_year", "6 AS fiscal_period", "*")
    for _ in range(2):
        got = publish.ownership_snapshot(spark, root, table=table)
        assert rows_of(got, publish.SNAPSHOT_COLUMNS) == rows_of(want, publish.SNAPSHOT_COLUMNS)


@pytest.mark.parametrize("stop_after", [None, *publish.STAGES])
def test_restart_after_any_stage_gives_a_clean_run(spark, tmp_path, stop_after):
    root = data_root(SCALE)
    stages = str(tmp_path / "stages")
    want = rows_of(ledger.enriched_ledger(spark, root).select(*publish.RESTART_COLUMNS))
    if stop_after:
        assert publish.staged_enrichment(spark, root, stage_root=stages, stop_after=stop_after) is None
    got = publish.staged_enrichment(spark, root, stage_root=stages).select(*publish.RESTART_COLUMNS)
    assert rows_of(got) == want
    store = publish.stage_store(spark, root, DEFAULT, stages)
    pointers = {s: store.committed(s) for s in publish.STAGES}
    again = publish.staged_enrichment(spark, root, stage_root=stages).select(*publish.RESTART_COLUMNS)
    assert rows_of(again) == want
    assert {s: store.committed(s) for s in publish.STAGES} == pointers


def test_partial_attempt_is_ignored_and_periods_do_not_share_stages(spark, tmp_path):
    root = data_root(SCALE)
    stages = str(tmp_path / "stages")
    store = publish.stage_store(spark, root, DEFAULT, stages)
    # An attempt folder left by a run that stopped before committing: never read.
    partial = spark.range(3).selectExpr("id AS line_id")
    partial.write.parquet(f"{store.path('enriched')}/attempt=stopped")
    assert store.committed("enriched") is None
    got = publish.staged_enrichment(spark, root, stage_root=stages).select(*publish.RESTART_COLUMNS)
    assert rows_of(got) == rows_of(ledger.enriched_ledger(spark, root).select(*publish.RESTART_COLUMNS))
    other = publish.stage_store(spark, root, DEFAULT.with_period(2022, 5), stages)
    assert other.path("enriched") != store.path("enriched")
    assert other.committed("enriched") is None
    work_centres = publish.stage_store(spark, root, DEFAULT.__class__(with_work_centres=True), stages)
    assert work_centres.path("enriched") != store.path("enriched")


def test_first_commit_wins(spark, tmp_path):
    store = StageStore(spark, str(tmp_path), "k")
    store.write("s", spark.range(2))
    first = store.committed("s")
    store.write("s", spark.range(5))
    assert store.committed("s") == first
    assert store.read("s").count() == 2
    assert os.path.exists(f"{tmp_path}/k/s/{COMMIT_FILE}")


def test_monthly_run_publishes_every_report(spark, tmp_path):
    root = data_root(SCALE)
    out = str(tmp_path / "reports")
    manifest = publish.monthly_report_run(spark, root, out=out, stage_root=str(tmp_path / "st"))
    rows = {r.table_name: r for r in manifest.collect()}
    assert set(rows) == {"ledger_detail", "ownership", *publish.REPORT_TABLES}
    assert {r.period_name for r in rows.values()} == {"2022 июнь привлеченные"}
    summary = publish.read_partitioned(spark, f"{out}/cost_summary")
    want = reports.cost_summary(spark, root)
    assert rows_of(summary, want.columns) == rows_of(want)
    assert rows["cost_summary"].rows == want.count()
    statement = publish.read_partitioned(spark, f"{out}/lessor_year_statement")
    want = reports.lessor_year_statement(spark, root)
    assert rows_of(statement, want.columns) == rows_of(want)


def test_leased_costs_keep_every_leased_line_and_other_periods(spark, tmp_path):
    root, table = data_root(SCALE), str(tmp_path / "mart")
    publish.leased_cost_mart(spark, root, DEFAULT.with_period(2022, 5), table)
    may = rows_of(publish.read_partitioned(spark, table), publish.MART_COLUMNS)
    for _ in range(2):
        got = publish.leased_cost_mart(spark, root, table=table)
        shared = [c for c in publish.MART_COLUMNS[:11]]
        assert rows_of(got, shared) == rows_of(ledger.leased_ledger(spark, root), shared)
    assert rows_of(publish.read_partitioned(spark, table).where("fiscal_period = 5"), publish.MART_COLUMNS) == may
    centres = extracts.ledger_work_centres(spark, root).join(got.select("line_id"), "line_id")
    columns = ["line_id", "work_centre", "work_centre_name"]
    assert rows_of(got, columns) == rows_of(centres, columns)
    assert got.where("cost_class is null").count() > 0


def test_sheets_are_stored_in_report_order(spark, tmp_path):
    root, table = data_root(SCALE), str(tmp_path / "sheets")
    rows = publish.report_sheets(spark, root, table=table).collect()
    sheets: dict = {}
    for r in sorted(rows, key=lambda r: (r.sheet, r.row_no)):
        sheets.setdefault(r.sheet, []).append(r)
    want = {"2022 июнь привлеченные": (reports.cost_summary(spark, root), ["report_type", "report_owner"]),
            "Оприход": (reports.receipt_crosstab_job(spark, root), ["wagon_type", "owner", "contract_no"])}
    classes = reports.class_totals_job(spark, root)
    want |= {name: (classes.where(f"cost_class = '{kind}'"), ["wagon_type", "owner", "contract_no"])
             for name, kind in (("ТР-2", "current"), ("ПЛР", "planned"), ("ППВ", "prep"))}
    assert set(sheets) == {*want, "Вагоны ВТБЛ"}
    for name, (df, keys) in want.items():
        amount = "total" if "total" in df.columns else "amount"
        expected = sorted(([r[k] for k in keys], r[amount]) for r in df.collect() if not r.is_total)
        assert [([r[k] for k in keys], r.amount) for r in sheets[name][:-1]] == expected
        assert sheets[name][-1].is_total and [r.row_no for r in sheets[name]] == list(range(1, len(expected) + 2))
    first_row = {r.wagon_no: r.src_row for r in spark.read.parquet(f"{root}/watchlist.parquet").where("wagon_no is not null")
                 .groupBy("wagon_no").agg({"src_row": "min"}).toDF("wagon_no", "src_row").collect()}
    costs = {r.wagon_no: r.total for r in reports.watchlist_costs_reconciled(spark, root).collect()}
    assert [(r.wagon_no, r.amount) for r in sheets["Вагоны ВТБЛ"]] == [(w, costs[w]) for w in sorted(first_row, key=first_row.get)]
    stored = publish.read_partitioned(spark, table).where("sheet = 'ПЛР'").collect()  # one small file, read in its order
    assert [r.row_no for r in stored] == sorted(r.row_no for r in stored)


def test_switches_of_the_monthly_run(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path / "reports")
    cfg = replace(DEFAULT, with_work_centres=True, reconciled=True)
    publish.monthly_report_run(spark, root, cfg, out=out, stage_root=str(tmp_path / "st"))
    want = reports.lessor_year_statement_reconciled(spark, root)
    assert rows_of(publish.read_partitioned(spark, f"{out}/lessor_year_statement"), want.columns) == rows_of(want)
    assert publish.read_partitioned(spark, f"{out}/leased_costs").where("work_centre is not null").count() > 0


def test_numbers_run_through_a_group_that_spans_many_tasks(spark):
    rows = [("hot", i) for i in range(5_000)] + [("small", 1), (None, 2), (None, None)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(7)
    got = {(r.g, r.v): r.row_no for r in numbered_rows(df, ["g"], ["v"]).collect()}
    assert got == {("hot", i): i + 1 for i in range(5_000)} | {("small", 1): 1, (None, None): 1, (None, 2): 2}
