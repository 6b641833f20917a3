"""Publishing a period: the detail and ownership tables, restartable staged
enrichment and the monthly run that writes every report table.

The enrichment is staged once per period and settings, and every report of
the run is built from the staged table read back, so the ledger scan, order
and master joins and the owner resolution run once per period however many
tables are published. A stopped run picks up at the first stage that was not
committed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import (DEFAULT, MONTH_NAMES, PERIOD_LABEL_SUFFIX, SHEET_CLASSES, SHEET_RECEIPTS, SHEET_WATCHLIST,
                                ReportConfig)
from fleetledger.functions import period_label
from fleetledger.operators.numbering import numbered_rows
from fleetledger.plans.extracts import attach_work_centres
from fleetledger.plans.ledger import enrich, is_leased, leased_only, with_dates
from fleetledger.plans.ownership import attach_owner, owner_as_of, probes_of
from fleetledger.plans.quality import uncovered_lines, validate_lines
from fleetledger.plans.reports import PeriodReport, class_totals, classify, receipt_crosstab, report_labels
from fleetledger.session import work_dir
from fleetledger.sinks import StageStore, input_fingerprint, overwrite_period, read_partitioned, stored
from fleetledger.sources import TableSource
from fleetledger.sources.tables import table_path

ENRICHMENT_INPUTS = ("ledger_lines", "work_orders", "wagon_master", "type_lookup", "lease_act_wagons",
                     "lease_contracts", "partners")
DETAIL_COLUMNS = ["line_id", "fiscal_year", "fiscal_period", "doc_date", "wagon_no", "wagon_type",
                  "contract_no", "account", "work_type", "amount", "owner", "wagon_month_key", "cost_class"]
SNAPSHOT_COLUMNS = ["fiscal_year", "fiscal_period", "wagon_no", "doc_date", "owner", "ownership",
                    "begin_date", "end_date"]
RESTART_COLUMNS = ["line_id", "fiscal_year", "fiscal_period", "wagon_no", "wagon_type", "contract_no",
                   "amount", "owner"]
STAGES = ("backfilled", "owners", "enriched")


def _folder_tag(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def published_table(spark: SparkSession, root: str, name: str) -> str:
    """Where the tables published from the landing folder ``root`` live: under the
    session's shared work folder, one set of tables per landing folder."""
    return f"{work_dir(spark)}/published/{_folder_tag(root)}/{name}"


def _cast(df: DataFrame, like: DataFrame) -> DataFrame:
    types = dict(like.dtypes)
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- staged enrichment

def stage_store(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT,
                stage_root: str | None = None) -> StageStore:
    """The stages of one period and settings over the landing folder ``root``.

    The key holds the posting period, the settings (the work-centre switch
    included) and a fingerprint of the input files, so no stage is shared
    between periods, settings or landings.
    """
    fp = input_fingerprint(spark, [table_path(root, t) for t in ENRICHMENT_INPUTS])
    return StageStore(spark, stage_root or f"{work_dir(spark)}/stages", f"{cfg.settings_key()}/input={fp}")


def staged_enrichment(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT,
                      stage_root: str | None = None, stop_after: str | None = None) -> DataFrame | None:
    """The enriched ledger of the run's period, built stage by stage.

    Stages: ``backfilled`` (current period lines with wagon, type and contract
    filled), ``owners`` (owner of every probe) and ``enriched`` (lines with
    owner, date parts and wagon-month key). Each committed stage is read back
    instead of recomputed. ``stop_after`` ends the run after that stage, as a
    stopped run would; the result is then None.
    """
    store = stage_store(spark, root, cfg, stage_root)
    plan = enrich(TableSource(spark, root), cfg)
    backfilled = store.get_or_build("backfilled", lambda: plan.backfilled)
    if stop_after == "backfilled":
        return None
    owners = store.get_or_build("owners", lambda: owner_as_of(probes_of(backfilled), plan.history, cfg))
    if stop_after == "owners":
        return None

    enriched = store.get_or_build("enriched", lambda: with_dates(attach_owner(backfilled, owners, cfg)))
    return None if stop_after == "enriched" else _cast(enriched, plan.enriched)


def period_restart(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The period's enriched lines from the stage store, reusing committed stages."""
    return staged_enrichment(spark, root, cfg).select(*RESTART_COLUMNS)


# ---------------------------------------------------------------- period tables

def export_ledger_detail(enriched: DataFrame, table: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Write the classified enriched lines of the run's period to ``table``, partitioned
    by posting year, period and cost class; unclassified lines go to the NULL class.
    Returns the period read back."""
    y, m = cfg.period
    detail = classify(enriched, cfg).select(*DETAIL_COLUMNS)
    overwrite_period(detail, table, y, m, ["cost_class"])
    return _published_period(detail, table, cfg)


def _published_period(written: DataFrame, table: str, cfg: ReportConfig) -> DataFrame:
    """The run's period of a table, with the columns of ``written``; a period may be empty."""
    y, m = cfg.period
    schema = written.withColumns({"fiscal_year": F.lit(y), "fiscal_period": F.lit(m)}).schema
    back = read_partitioned(written.sparkSession, table, schema)
    return back.where((F.col("fiscal_year") == y) & (F.col("fiscal_period") == m)).select(*schema.names)


def ledger_detail_export(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT,
                         table: str | None = None) -> DataFrame:
    """Publish the period's detail table and read the period back."""
    table = table or published_table(spark, root, "ledger_detail")
    return export_ledger_detail(staged_enrichment(spark, root, cfg), table, cfg).select(*DETAIL_COLUMNS)


def export_ownership(owners: DataFrame, table: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Write the owners resolved for the run's period to ``table``, partitioned by period;
    returns the period read back."""
    y, m = cfg.period
    owners = owners.select(*SNAPSHOT_COLUMNS[2:])
    overwrite_period(owners, table, y, m)
    return _published_period(owners, table, cfg)


def ownership_snapshot(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT,
                       table: str | None = None) -> DataFrame:
    """Publish the period's resolved owners with their bounds and read the period back."""
    table = table or published_table(spark, root, "ownership")
    store = stage_store(spark, root, cfg)
    staged_enrichment(spark, root, cfg, stop_after="owners")
    return export_ownership(store.read("owners"), table, cfg).select(*SNAPSHOT_COLUMNS)


def published_rows(df: DataFrame, table: str, cfg: ReportConfig = DEFAULT, order: Sequence[str] = (), partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as the run's period of ``table``, its rows in ``order``, and read them back."""
    overwrite_period(df.orderBy(*order) if order else df, table, *cfg.period, partition_by)
    return _published_period(df, table, cfg).select(*df.columns)


# ---------------------------------------------------------------- leased lines

MART_COLUMNS = ["line_id", "fiscal_year", "fiscal_period", "doc_date", "wagon_no", "wagon_type", "contract_no", "owner", "account_name",
                "work_type", "amount", "cost_class", "report_type", "report_owner", "work_centre", "work_centre_name"]


def leased_costs(leased: DataFrame, tables: TableSource, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Leased lines with cost class, reporting labels and, if the run asks for them, work centres; unclassified lines stay."""
    lines = report_labels(classify(leased, cfg), tables.type_lookup, tables.counterparties, cfg)
    if cfg.with_work_centres:
        lines = attach_work_centres(lines, tables.work_orders, leased, tables.work_centres, cfg)
    else:
        lines = lines.withColumns({c: F.lit(None).cast("string") for c in MART_COLUMNS[-2:]})
    return lines.select(*MART_COLUMNS)


def leased_cost_mart(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, table: str | None = None) -> DataFrame:
    """Publish the period's leased lines with work centres, the base for further cost questions, and read them back."""
    cfg = replace(cfg, with_work_centres=True)
    leased = leased_only(staged_enrichment(spark, root, cfg), cfg)
    return published_rows(leased_costs(leased, TableSource(spark, root), cfg), table or published_table(spark, root, "leased_costs"), cfg)


# ---------------------------------------------------------------- printed sheets

SHEET_COLUMNS = {"report_type": "string", "report_owner": "string", "wagon_type": "string", "owner": "string", "contract_no": "bigint",
                 "wagon_no": "bigint", "amount": "decimal(38,6)", "is_total": "boolean"}


def sheet_rows(report: PeriodReport, reconciled: bool = True) -> DataFrame:
    """The report of a period as the rows of its printed sheets, numbered in report order with the totals last."""
    y, m = report.cfg.period
    types, contracts = ["report_type", "report_owner"], ["wagon_type", "owner", "contract_no"]
    by_class = class_totals(report.classified_leased, report.labelled, report.cfg)
    listed = report.tables.watchlist.where(F.col("wagon_no").isNotNull()).groupBy("wagon_no").agg(F.min("src_row").alias("src_row"))
    watchlist = report.watchlist(reconciled=reconciled).withColumn("is_total", F.lit(False)).join(listed, "wagon_no")
    sheets = [(f"{y} {MONTH_NAMES[m - 1]} {PERIOD_LABEL_SUFFIX}", report.cost_summary().withColumn("amount", F.col("total")), types),
              (SHEET_RECEIPTS, receipt_crosstab(report.labelled, report.cfg), contracts),
              *((name, by_class.where(F.col("cost_class") == kind), contracts) for kind, name in SHEET_CLASSES.items()),
              (SHEET_WATCHLIST, watchlist.withColumn("amount", F.col("total")), ["src_row"])]
    rows = None
    for sheet, df, order in sheets:
        texts, number = [c for c in order if c not in ("contract_no", "src_row")], [c for c in order if c in ("contract_no", "src_row")]
        at = F.struct(*(F.col(c).alias(f"t{i}") for i, c in enumerate(texts)), *(F.lit(None).cast("string").alias(f"t{i}") for i in range(len(texts), 2)),
                      (F.col(number[0]) if number else F.lit(None).cast("bigint")).alias("n"))
        df = df.select(F.lit(sheet).alias("sheet"), at.alias("at"), *(
            (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in SHEET_COLUMNS.items()))
        rows = df if rows is None else rows.unionByName(df)
    return numbered_rows(rows, ["sheet"], ["is_total", "at"]).select("sheet", "row_no", *SHEET_COLUMNS)


def report_sheets(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, reconciled: bool = True, table: str | None = None) -> DataFrame:
    """Publish the period's report as its printed sheets, each stored in report order, and read them back."""
    rows = sheet_rows(PeriodReport(spark, root, cfg), reconciled)
    return published_rows(rows, table or published_table(spark, root, "report_sheets"), cfg, ["sheet", "row_no"], ["sheet"])


# ---------------------------------------------------------------- enrichment and quarantine as stored tables

STEPS = ("scanned", "repair", "wagon_filled", "type_filled", "backfilled", "owner_attached", "leased")
STEP_LABELS = ("period_scan", "work_type_filter", "wagon_backfill", "type_backfill", "contract_backfill", "owner_attach", "leased_filter")


def counted_enrichment(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The enriched lines of the period, stored, and the rows that entered and left each step on the way.

    Rows are counted while they pass, so the enrichment runs once.
    """
    tables, seen = TableSource(spark, root), {}

    def watch(step: str, df: DataFrame) -> DataFrame:
        seen[step] = Observation(step)
        return df.observe(seen[step], F.count(F.lit(1)).alias("n"))

    plan = enrich(tables, cfg, watch=watch)
    backfilled = stored(plan.backfilled, "backfilled")
    attached = with_dates(attach_owner(backfilled, owner_as_of(probes_of(backfilled), plan.history, cfg), cfg))
    seen["owner_attached"] = Observation("owner_attached")
    enriched = stored(attached.observe(seen["owner_attached"], F.count(F.lit(1)).alias("n"), F.count_if(is_leased(cfg)).alias("leased")), "enriched")
    counts = {step: o.get["n"] for step, o in seen.items()} | {"leased": seen["owner_attached"].get["leased"]}
    passed = [plan.raw.count(), *(counts[step] for step in STEPS)]
    rows = [(i + 1, label, passed[i], passed[i + 1]) for i, label in enumerate(STEP_LABELS)]
    return enriched, spark.createDataFrame(rows, "step_no int, step string, rows_in bigint, rows_out bigint")


def enrichment_row_audit(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Rows before and after each join and filter of the period enrichment."""
    return counted_enrichment(spark, root, cfg)[1]


def enriched_ledger(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Publish the period's enriched lines, their leased subset and the row counts of each step; return the lines read back."""
    table = (lambda name: f"{out.rstrip('/')}/{name}") if out else (lambda name: published_table(spark, root, name))
    enriched, audit = counted_enrichment(spark, root, cfg)
    published_rows(leased_only(enriched, cfg), table("leased_ledger"), cfg)
    published_rows(audit, table("enrichment_row_audit"), cfg)
    return published_rows(enriched, table("enriched_ledger"), cfg)


def cost_summary(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, table: str | None = None) -> DataFrame:
    """Publish the period's cost summary in report order and read it back."""
    return published_rows(PeriodReport(spark, root, cfg).cost_summary(), table or published_table(spark, root, "cost_summary"), cfg,
                          ["is_total", "report_type", "report_owner"])


def uncovered_cost_lines(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, table: str | None = None) -> DataFrame:
    """Quarantine the period's lines whose owner could not be resolved, in a table of their own, and read it back."""
    return published_rows(uncovered_lines(enrich(TableSource(spark, root), cfg).enriched), table or published_table(spark, root, "uncovered_lines"), cfg)


def ledger_validation(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Store the period's lines that break a rule with that rule, and the valid lines unchanged beside them; return the former."""
    table = (lambda name: f"{out.rstrip('/')}/{name}") if out else (lambda name: published_table(spark, root, name))
    broken, valid = validate_lines(stored(enrich(TableSource(spark, root), cfg).backfilled, "backfilled"))
    published_rows(valid, table("valid_lines"), cfg)
    return published_rows(broken, table("quarantined_lines"), cfg)


# ---------------------------------------------------------------- monthly run

REPORT_TABLES = (
    "cost_summary", "class_totals", "receipt_crosstab", "lessor_statement", "lessor_year_statement",
    "lessor_wagon_totals", "lessor_wagon_totals_focus_year", "lessor_wagon_receipts",
    "lessor_wagon_receipts_focus_year", "watchlist_costs", "watchlist_costs_focus_year",
    "watchlist_totals", "lessor_control_totals", "leased_costs",
)
#: Report order: by the first of these that a table has, totals last.
REPORT_ORDER = ("cost_class", "is_total", "row_no", "scope", "report_type", "report_owner", "wagon_type", "owner", "contract_no", "wagon_no")


def report_tables(report: PeriodReport, leased: DataFrame) -> dict[str, DataFrame]:
    """Every report table of a period run, by name.

    With the run's ``reconciled`` switch, the watchlist and the year statement use the corrected
    arithmetic and populations. With ``with_work_centres``, the leased lines name their work centre.
    """
    cfg = report.cfg
    y, fixed = cfg.focus_year, cfg.reconciled
    return {
        "cost_summary": report.cost_summary(),
        "class_totals": class_totals(report.classified_leased, report.labelled, cfg),
        "receipt_crosstab": receipt_crosstab(report.labelled, cfg),
        "lessor_wagon_totals": report.wagon_totals(),
        "lessor_wagon_totals_focus_year": report.wagon_totals(y),
        "lessor_wagon_receipts": report.wagon_receipts(),
        "lessor_wagon_receipts_focus_year": report.wagon_receipts(y),
        "watchlist_costs": report.watchlist(reconciled=fixed),
        "watchlist_costs_focus_year": report.watchlist(y, fixed),
        "watchlist_totals": report.watchlist_totals(),
        "lessor_control_totals": report.control_totals(),
        "lessor_statement": report.lessor_statement(),
        "lessor_year_statement": report.reconciled_year_statement() if fixed else report.lessor_year_statement(),
        "leased_costs": leased_costs(leased, report.tables, cfg),
    }


def monthly_report_run(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT,
                       out: str | None = None, with_detail: bool = True,
                       stage_root: str | None = None) -> DataFrame:
    """Run one month: stage the enrichment, publish the detail and ownership tables
    and every report table of the period, each labelled with the period name.

    Each report table is written under ``out``/``name`` partitioned by posting
    period and in report order, replacing only that period. Returns the run's manifest: one row per
    published table with its path and row count.
    """
    out = (out or published_table(spark, root, "reports")).rstrip("/")
    y, m = cfg.period
    enriched = staged_enrichment(spark, root, cfg, stage_root)
    report = PeriodReport(spark, root, cfg, leased=leased_only(enriched, cfg))
    label = period_label(F.lit(y), F.lit(m), MONTH_NAMES, PERIOD_LABEL_SUFFIX)
    written = []
    if with_detail:
        path = f"{out}/ledger_detail"
        written.append(("ledger_detail", path, export_ledger_detail(enriched, path, cfg)))
        path, owners = f"{out}/ownership", stage_store(spark, root, cfg, stage_root).read("owners")
        written.append(("ownership", path, export_ownership(owners, path, cfg)))
    for name, df in report_tables(report, leased_only(enriched, cfg)).items():
        path, df = f"{out}/{name}", df.withColumn("period_name", label)
        overwrite_period(df.orderBy(*[c for c in REPORT_ORDER if c in df.columns]), path, y, m)
        written.append((name, path, _published_period(df, path, cfg)))
    rows = []
    for name, path, back in written:
        rows.append(back.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows"))
    manifest = rows[0]
    for r in rows[1:]:
        manifest = manifest.unionByName(r)
    return manifest.select(F.lit(y).alias("fiscal_year"), F.lit(m).alias("fiscal_period"),
                           label.alias("period_name"), "table_name", "path", "rows")
