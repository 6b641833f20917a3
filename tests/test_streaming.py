"""Streams over a landing folder that fills in two steps, with a restart from the
checkpoint in between, end with the same tables as the batch definitions."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from helpers import assert_same_rows, rows_of

from fleetledger.plans import ledger, listings
from fleetledger.plans.ledger import current_lines
from fleetledger.sources import TableSource
from fleetledger.streaming import jobs as S

FILES = 6


def _land(spark, root, landing, name, order_col, part_col):
    """Copy one table into ``landing`` as FILES files, split by ``order_col``, in
    two steps; returns a function that lands the second half."""
    df = spark.read.parquet(f"{root}/{name}.parquet")
    staged = f"{landing}_all/{name}"
    (df.withColumn(part_col, F.ntile(FILES).over(Window.orderBy(order_col)))
     .write.partitionBy(part_col).parquet(staged))
    target = f"{landing}/{name}.parquet"

    def land(parts):
        for k in parts:
            spark.read.parquet(f"{staged}/{part_col}={k}").write.mode("append").parquet(target)

    land(range(1, FILES // 2 + 1))
    return lambda: land(range(FILES // 2 + 1, FILES + 1))


def _copy_static(spark, root, landing, names):
    for n in names:
        spark.read.parquet(f"{root}/{n}.parquet").write.parquet(f"{landing}/{n}.parquet")


@pytest.fixture(params=["sf0.01", "odd"])
def landed_ledger(request, spark, tmp_path):
    root = data_root(request.param)
    landing = str(tmp_path / "landing")
    rest = _land(spark, root, landing, "ledger_lines", "posted_at", "_part")
    return root, landing, rest


def _twice(run, rest):
    run()
    rest()
    return run()


def test_upsert_stream(spark, duck, tmp_path, landed_ledger):
    root, landing, rest = landed_ledger
    out = str(tmp_path / "out")
    got = _twice(lambda: S.streaming_ledger_upsert(spark, landing, out, max_files_per_trigger=1), rest)
    assert_same_rows(got, duck(root), S.STREAMING_LEDGER_UPSERT_SQL)


def test_period_totals_stream_retracts_corrections(spark, duck, tmp_path, landed_ledger):
    root, landing, rest = landed_ledger
    out = str(tmp_path / "out")
    got = _twice(lambda: S.streaming_period_totals(spark, landing, out, max_files_per_trigger=1), rest)
    assert_same_rows(got, duck(root), S.STREAMING_PERIOD_TOTALS_SQL)


def test_period_totals_keep_the_current_posting_of_every_line(spark, tmp_path):
    """Made-up postings: line 1 moves to another period, line 2 is repeated, line 3 comes late and changes nothing."""
    names = S.LINE_STATE_SCHEMA.names
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    post = lambda line, day, amount, period: {"line_id": line, "posted_at": dt.datetime(2022, 7, day), "amount": decimal.Decimal(amount),
                                              "fiscal_year": 2022, "fiscal_period": period, "account": 5}
    steps = [[post(1, 1, 10, 5), post(2, 1, 20, 5), post(3, 9, 30, 5)], [post(1, 2, 7, 6), post(2, 1, 20, 5), post(3, 1, 99, 4)]]
    for rows in steps:
        typed = spark.createDataFrame([[r[c] for c in names] for r in rows], S.LINE_STATE_SCHEMA)
        typed.coalesce(1).write.mode("append").parquet(f"{landing}/ledger_lines.parquet")
        got = S.streaming_period_totals(spark, landing, out)
    assert sorted((r.fiscal_period, r.lines, int(r.amount)) for r in got.collect()) == [(5, 2, 50), (6, 1, 7)]
    held = spark.read.parquet(f"{out}/lines")
    assert sorted((r.line_id, int(r.amount)) for r in held.collect()) == [(1, 7), (2, 20), (3, 30)]


def test_late_postings_stream(spark, duck, tmp_path, landed_ledger):
    root, landing, rest = landed_ledger
    out = str(tmp_path / "out")
    got = _twice(lambda: S.streaming_late_postings(spark, landing, out, max_files_per_trigger=1), rest)
    assert got.count() > 0
    assert_same_rows(got, duck(root), S.STREAMING_LATE_POSTINGS_SQL)


def test_owner_enrichment_stream_matches_period_enrichment(spark, tmp_path, landed_ledger):
    root, landing, rest = landed_ledger
    _copy_static(spark, root, landing, ["work_orders", "wagon_master", "type_lookup", "lease_act_wagons",
                                        "lease_contracts", "partners"])
    out = str(tmp_path / "out")
    got = _twice(lambda: S.streaming_owner_enrichment(spark, landing, out, max_files_per_trigger=1), rest)
    cols = ["line_id", "wagon_no", "doc_date", "amount", "owner"]
    june = ledger.enriched_ledger(spark, root).select(*cols)
    assert rows_of(got.where("fiscal_year = 2022 AND fiscal_period = 6"), cols) == rows_of(june)
    t = TableSource(spark, root)
    cur = current_lines(t.ledger_lines)
    qualifying = cur.where(F.col("account").isin(*S.DEFAULT.repair_accounts)
                           & F.col("work_type").isin(*S.DEFAULT.repair_work_types))
    assert got.count() == qualifying.count()


def test_listing_ingest_stream(spark, tmp_path):
    root = data_root("sf0.01")
    landing = str(tmp_path / "landing")
    rest = _land(spark, root, landing, "listing_pages", "page_id", "_part")
    out = str(tmp_path / "out")
    got = _twice(lambda: S.streaming_listing_ingest(spark, landing, out, max_files_per_trigger=1), rest)
    pages = TableSource(spark, root).listing_pages.select("page_id", "url", "fetched_at")
    want = listings.car_listings(spark, root).join(pages, "page_id").select(*S.LISTING_STREAM_COLUMNS)
    assert got.count() > 0
    assert rows_of(got) == rows_of(want)
