"""Enrichment of the repair-cost ledger.

One lazy plan: scan the current lines of the selected posting periods, keep
repair work types, recover missing wagons from work orders, fill type and
contract from master data, resolve the owner on the document date and split
off the leased lines. Every step is a join or filter that Catalyst can
reorder and prune; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import DEFAULT, ReportConfig
from fleetledger.functions import wagon_month_key
from fleetledger.operators.lookup import checked, unique_lookup
from fleetledger.operators.versions import latest_in_selection, latest_per_key
from fleetledger.plans.ownership import attach_owner, lease_history, owner_as_of, probes_of
from fleetledger.sources import TableSource

ENRICHED_COLUMNS = [
    "line_id", "fiscal_year", "fiscal_period", "doc_date", "order_id", "wagon_no", "wagon_type_code",
    "wagon_type", "contract_no", "account", "account_name", "offset_account", "cost_centre", "work_type",
    "report_item", "amount", "doc_year", "doc_month", "wagon_month_key", "owner",
]
# The latest posting wins, then the larger amount. Period and account settle ties, so that
# versions inside and outside a selection by period and account are never equal.
VERSION_ORDER = ["posted_at", "amount", "fiscal_year", "fiscal_period", "account"]


def period_predicate(cfg: ReportConfig = DEFAULT) -> Column:
    """Lines of the run's posting period (not the document date) on the repair accounts."""
    y, m = cfg.period
    return ((F.col("fiscal_year") == y) & (F.col("fiscal_period") == m)
            & F.col("account").isin(*cfg.repair_accounts))


def all_periods_predicate(cfg: ReportConfig = DEFAULT) -> Column:
    """Lines of every regular posting period (1-12) on the repair accounts."""
    return F.col("fiscal_period").between(1, 12) & F.col("account").isin(*cfg.repair_accounts)


def current_lines(ledger: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per line_id: latest posted_at, then larger amount (NULL lowest); copies count once.

    With ``columns``, only those are returned. Columns behind the last of them can't
    settle a tie between them, so they are neither read nor shuffled.
    """
    if columns is None:
        return latest_per_key(ledger, ["line_id"], VERSION_ORDER)
    last = max((ledger.columns.index(c) for c in columns if c not in VERSION_ORDER), default=-1)
    read = [c for i, c in enumerate(ledger.columns) if i <= last or c in VERSION_ORDER or c == "line_id"]
    return latest_per_key(ledger.select(*read), ["line_id"], VERSION_ORDER).select(*columns)


def scan_lines(ledger: DataFrame, selection: Column) -> DataFrame:
    """Current versions of the ledger lines meeting ``selection``."""
    return latest_in_selection(ledger, selection, "line_id", VERSION_ORDER)


def repair_work(lines: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return lines.where(F.col("work_type").isin(*cfg.repair_work_types))


def order_wagons(orders: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """order_id -> wagon_no for orders dated on or after the cut-off day."""
    return unique_lookup(orders.where(F.col("order_date") >= F.lit(cfg.min_order_date)),
                         "order_id", "wagon_no", "work_orders")


def lookup_join(lines: DataFrame, lookup: DataFrame, key: str, gap: Column) -> DataFrame:
    """Left join of ``lookup`` for the lines with a ``gap``; the others pass with NULLs.

    Most lines have no gap, and one busy key may hold a large share of them. They are dealt by
    line number instead of by key, so no task gets all lines of a key, or all lines without one.
    """
    needed = gap & F.col(key).isNotNull()
    # One struct, as a join on two columns would drop the constant one and deal the lines by key alone.
    side = (lookup.where(F.col(key).isNotNull())
            .withColumn("_key", F.struct(F.col(key).alias("value"), F.lit(0).alias("spread"))).drop(key))
    spread = F.when(needed, 0).otherwise(F.hash("line_id"))
    return (lines.withColumn("_key", F.struct(F.when(needed, F.col(key)).alias("value"), spread.alias("spread")))
            .join(side, "_key", "left").drop("_key"))


def backfill_wagon(lines: DataFrame, orders: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """A missing wagon is taken from the line's work order; a present one is never replaced."""
    o = order_wagons(orders, cfg).withColumnsRenamed({"wagon_no": "_ow", "wagon_no__conflict": "_ow__conflict"})
    return (lookup_join(lines, o, "order_id", F.col("wagon_no").isNull())
            .withColumn("wagon_no", F.coalesce(F.col("wagon_no"), checked("_ow", "work_orders", "order_id", "wagon_no")))
            .drop("_ow", "_ow__conflict"))


def master_values(master: DataFrame, types: DataFrame) -> DataFrame:
    """wagon_no -> type name, that name's code from the type sheet, and contract, each with its conflict flag."""
    per_wagon = master.groupBy("wagon_no").agg(
        F.min("wagon_type").alias("_mt"), (F.min("wagon_type") != F.max("wagon_type")).alias("_mt__conflict"),
        F.min("contract_no").alias("_mk"), (F.min("contract_no") != F.max("contract_no")).alias("_mk__conflict"))
    codes = unique_lookup(types, "wagon_type", "wagon_type_code", "type_lookup").withColumnsRenamed(
        {"wagon_type": "_mt", "wagon_type_code": "_mc", "wagon_type_code__conflict": "_mc__conflict"})
    return per_wagon.join(codes, "_mt", "left")


def backfill_type(lines: DataFrame, master: DataFrame, types: DataFrame) -> DataFrame:
    """Type name and code are filled independently from the wagon's master type.

    The master's contract (``_mk``) comes along for ``backfill_contract``, so the wagon is looked up once.
    """
    gap = F.col("wagon_type").isNull() | F.col("wagon_type_code").isNull() | F.col("contract_no").isNull()
    master_type = checked("_mt", "wagon_master", "wagon_no", "wagon_type")
    return (lookup_join(lines, master_values(master, types), "wagon_no", gap)
            .withColumns({"wagon_type": F.coalesce(F.col("wagon_type"), master_type),
                          "wagon_type_code": F.coalesce(F.col("wagon_type_code"), F.when(
                              master_type.isNotNull(), checked("_mc", "type_lookup", "_mt", "wagon_type_code")))})
            .drop("_mt", "_mt__conflict", "_mc", "_mc__conflict"))


def backfill_contract(lines: DataFrame) -> DataFrame:
    """A missing contract comes from the wagon master, else it is 0."""
    return (lines.withColumn("contract_no", F.coalesce(F.col("contract_no"), checked("_mk", "wagon_master", "wagon_no", "contract_no"),
                                                       F.lit(0).cast("long")))
            .drop("_mk", "_mk__conflict"))


def is_leased(cfg: ReportConfig = DEFAULT) -> Column:
    """Whether the owner on the document date is a lessor, not the own fleet; never NULL."""
    return F.col("owner").isNotNull() & ~F.col("owner").isin("0", cfg.own_name)


def leased_only(enriched: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Lines whose owner on the document date is a lessor, not the own fleet."""
    return enriched.where(is_leased(cfg))


@dataclass
class Enrichment:
    """Every intermediate of one enrichment, for reports and row audits."""

    raw: DataFrame
    scanned: DataFrame
    repair: DataFrame
    wagon_filled: DataFrame
    type_filled: DataFrame
    backfilled: DataFrame
    history: DataFrame
    probes: DataFrame
    owners: DataFrame
    owner_attached: DataFrame
    enriched: DataFrame
    leased: DataFrame


def with_dates(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add document year and month and the wagon-month key, and return the enriched columns and those to ``keep``."""
    return lines.withColumns({"doc_year": F.year("doc_date"), "doc_month": F.month("doc_date"),
                              "wagon_month_key": wagon_month_key(F.col("wagon_no"), F.col("doc_date"))}).select(*ENRICHED_COLUMNS, *keep)


def enrich(tables: TableSource, cfg: ReportConfig = DEFAULT, selection: Column | None = None,
           watch: Callable[[str, DataFrame], DataFrame] = lambda step, df: df) -> Enrichment:
    """Build the enrichment plan for the lines of ``selection`` (default: the run's period).

    ``watch`` may wrap the lines behind each step, to count them while they pass.
    """
    raw = tables.ledger_lines
    scanned = watch("scanned", scan_lines(raw, period_predicate(cfg) if selection is None else selection))
    return enrich_lines(raw, scanned, tables, cfg, watch)


def enrich_lines(raw: DataFrame, scanned: DataFrame, tables: TableSource, cfg: ReportConfig = DEFAULT,
                 watch: Callable[[str, DataFrame], DataFrame] = lambda step, df: df, keep: Sequence[str] = ()) -> Enrichment:
    """The enrichment plan of ``scanned``, versions of lines of ``raw``; its own columns to ``keep`` stay."""
    repair = watch("repair", repair_work(scanned, cfg))
    wagon_filled = watch("wagon_filled", backfill_wagon(repair, tables.work_orders, cfg))
    type_filled = watch("type_filled", backfill_type(wagon_filled, tables.wagon_master, tables.type_lookup))
    backfilled = watch("backfilled", backfill_contract(type_filled))
    history = lease_history(*tables.lease_snapshot)
    probes = probes_of(backfilled)
    owners = owner_as_of(probes, history, cfg)
    owner_attached = attach_owner(backfilled, owners, cfg)
    enriched = with_dates(owner_attached, keep)
    return Enrichment(raw, scanned, repair, wagon_filled, type_filled, backfilled, history, probes, owners,
                      owner_attached, enriched, leased_only(enriched, cfg))


# ---------------------------------------------------------------- jobs over a landing folder

def ledger_period_scan(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Current lines of the run's posting period on the repair accounts, values unchanged."""
    return scan_lines(TableSource(spark, root).ledger_lines, period_predicate(cfg))


def ledger_backfill(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Period repair lines with wagon, type, type code and contract filled."""
    e = enrich(TableSource(spark, root), cfg)
    return e.backfilled.select("line_id", "order_id", "wagon_no", "wagon_type_code", "wagon_type",
                               "contract_no", "amount")


def enriched_ledger(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The enriched ledger of the run's period."""
    return enrich(TableSource(spark, root), cfg).enriched


def leased_ledger(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The leased subset of the enriched ledger."""
    return enrich(TableSource(spark, root), cfg).leased


def ownership_probes(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct (wagon, document date) pairs of the period that need an owner."""
    return enrich(TableSource(spark, root), cfg).probes


def owner_as_of_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Owner of every probe of the period by the lease-history rule."""
    e = enrich(TableSource(spark, root), cfg)
    return e.owners


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the landed tables, with the default
# run date (posting period 2022-06). Tests compare the jobs above with them.

CURRENT_LINES_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY posted_at DESC, amount DESC NULLS LAST,
      fiscal_year DESC NULLS LAST, fiscal_period DESC NULLS LAST, account DESC NULLS LAST, doc_date DESC NULLS LAST,
      order_id DESC NULLS LAST, wagon_no DESC NULLS LAST, wagon_type_code DESC NULLS LAST,
      wagon_type DESC NULLS LAST, contract_no DESC NULLS LAST,
      account_name DESC NULLS LAST, offset_account DESC NULLS LAST, cost_centre DESC NULLS LAST,
      work_type DESC NULLS LAST, report_item DESC NULLS LAST, line_text DESC NULLS LAST) AS rn
    FROM ledger_lines) WHERE rn = 1
)"""

ENRICHMENT_CTES = "WITH" + CURRENT_LINES_CTE + """,
scan AS (
  SELECT * FROM cur WHERE fiscal_year = 2022 AND fiscal_period = 6
    AND account IN (9110302100, 9110303100, 3101001000, 3101002000, 3502001000, 3502001100,
                    3502002000, 3661100001, 3661200001, 3661300001, 3501009000, 3501024000)
),
rep AS (SELECT * FROM scan WHERE work_type IN (111, 112, 113, 114, 121, 122, 190)),
order_wagon AS (
  SELECT order_id, min(wagon_no) AS o_wagon FROM work_orders
  WHERE order_date >= DATE '2018-12-22' AND wagon_no IS NOT NULL GROUP BY order_id
),
master_type AS (SELECT wagon_no, min(wagon_type) AS m_type FROM wagon_master WHERE wagon_type IS NOT NULL GROUP BY 1),
type_code AS (SELECT wagon_type, min(wagon_type_code) AS t_code FROM type_lookup WHERE wagon_type_code IS NOT NULL GROUP BY 1),
master_contract AS (SELECT wagon_no, min(contract_no) AS m_contract FROM wagon_master WHERE contract_no IS NOT NULL GROUP BY 1),
wf AS (
  SELECT r.* REPLACE (coalesce(r.wagon_no, o.o_wagon) AS wagon_no)
  FROM rep r LEFT JOIN order_wagon o ON o.order_id = r.order_id
),
bf AS (
  SELECT w.* REPLACE (coalesce(w.wagon_type, mt.m_type) AS wagon_type,
                      coalesce(w.wagon_type_code, tc.t_code) AS wagon_type_code,
                      coalesce(w.contract_no, mc.m_contract, 0) AS contract_no)
  FROM wf w
  LEFT JOIN master_type mt ON mt.wagon_no = w.wagon_no
  LEFT JOIN type_code tc ON tc.wagon_type = mt.m_type
  LEFT JOIN master_contract mc ON mc.wagon_no = w.wagon_no
),
hist AS (
  SELECT a.act_id, a.wagon_no, a.contract_id, a.act_type, c.partner_id, c.begin_date, c.end_date, p.short_name
  FROM (SELECT DISTINCT act_id, wagon_no, contract_id, act_type FROM lease_act_wagons) a
  JOIN lease_contracts c ON c.contract_id = a.contract_id
  JOIN partners p ON p.partner_id = c.partner_id
),
probes AS (
  SELECT wagon_no, doc_date, count(*) AS lines FROM bf
  WHERE wagon_no IS NOT NULL AND doc_date IS NOT NULL GROUP BY wagon_no, doc_date
),
cand AS (
  SELECT pr.wagon_no, pr.doc_date, h.short_name, h.begin_date, h.end_date,
    row_number() OVER (PARTITION BY pr.wagon_no, pr.doc_date
                       ORDER BY (h.begin_date IS NULL) DESC, h.begin_date DESC, h.contract_id DESC, h.act_id DESC) AS rn
  FROM probes pr JOIN hist h ON h.wagon_no = pr.wagon_no
  WHERE (h.act_type IS NULL OR h.act_type = 'K1')
    AND coalesce(h.begin_date, DATE '1000-01-01') <= pr.doc_date
    AND pr.doc_date <= coalesce(h.end_date, DATE '9999-12-31')
),
owners AS (
  SELECT wagon_no, doc_date, coalesce(short_name, 'ПАО "ПГК"') AS owner,
    CASE WHEN coalesce(short_name, 'ПАО "ПГК"') = 'ПАО "ПГК"' THEN 'ПАО "ПГК"' ELSE 'Арендодатель' END AS ownership,
    coalesce(begin_date, DATE '1000-01-01') AS begin_date, coalesce(end_date, DATE '9999-12-31') AS end_date
  FROM cand WHERE rn = 1
  UNION ALL
  SELECT wagon_no, doc_date, 'ПАО "ПГК"', 'ПАО "ПГК"', DATE '1000-01-01', DATE '9999-12-31'
  FROM probes WHERE wagon_no NOT IN (SELECT wagon_no FROM hist)
),
enriched AS (
  SELECT b.line_id, b.fiscal_year, b.fiscal_period, b.doc_date, b.order_id, b.wagon_no, b.wagon_type_code,
    b.wagon_type, b.contract_no, b.account, b.account_name, b.offset_account, b.cost_centre, b.work_type,
    b.report_item, b.amount, year(b.doc_date) AS doc_year, month(b.doc_date) AS doc_month,
    CAST(b.wagon_no AS VARCHAR) || CAST(month(b.doc_date) AS VARCHAR) || CAST(year(b.doc_date) AS VARCHAR) AS wagon_month_key,
    CASE WHEN o.owner IN ('ПАО "НЛМК"', 'ПАО "ПГК"') THEN 'ОАО ПГК' ELSE o.owner END AS owner
  FROM bf b LEFT JOIN owners o ON o.wagon_no = b.wagon_no AND o.doc_date = b.doc_date
),
leased AS (SELECT * FROM enriched WHERE owner IS NOT NULL AND owner NOT IN ('0', 'ОАО ПГК'))
"""

LEDGER_PERIOD_SCAN_SQL = ENRICHMENT_CTES + "SELECT * FROM scan"
LEDGER_BACKFILL_SQL = ENRICHMENT_CTES + """
SELECT line_id, order_id, wagon_no, wagon_type_code, wagon_type, contract_no, amount FROM bf"""
ENRICHED_LEDGER_SQL = ENRICHMENT_CTES + "SELECT * FROM enriched"
LEASED_LEDGER_SQL = ENRICHMENT_CTES + "SELECT * FROM leased"
OWNERSHIP_PROBES_SQL = ENRICHMENT_CTES + "SELECT * FROM probes"
OWNER_AS_OF_SQL = ENRICHMENT_CTES + "SELECT * FROM owners"
