"""Key-driven extracts from master data: only the rows that some period line needs.

Each extract is a semi-join of a master table with the distinct keys of the
lines that have a gap, so a source is read once and filtered by the keys
instead of being copied whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import DEFAULT, ReportConfig
from fleetledger.operators.lookup import checked, first_by_row, unique_lookup
from fleetledger.plans.ledger import ENRICHMENT_CTES as _CTES
from fleetledger.plans.ledger import enrich
from fleetledger.plans.reports import REPORT_CTES, classify
from fleetledger.sources import TableSource


def _keys(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(col).distinct()


def order_wagon_extract(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Work orders, dated from the cut-off, cited by period lines that lack a wagon."""
    t = TableSource(spark, root)
    e = enrich(t, cfg)
    keys = _keys(e.repair.where(F.col("wagon_no").isNull()), "order_id")
    return (t.work_orders.where(F.col("order_date") >= F.lit(cfg.min_order_date))
            .join(keys, "order_id", "left_semi").select("order_id", "wagon_no", "order_date"))


def wagon_type_extract(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Master type and its code for wagons whose lines still lack a type after wagon recovery."""
    t = TableSource(spark, root)
    e = enrich(t, cfg)
    keys = _keys(e.wagon_filled.where(F.col("wagon_type_code").isNull() | F.col("wagon_type").isNull()),
                 "wagon_no")
    codes = unique_lookup(t.type_lookup, "wagon_type", "wagon_type_code", "type_lookup")
    return (t.wagon_master.join(keys, "wagon_no", "left_semi").select("wagon_no", "wagon_type").distinct()
            .join(codes, "wagon_type", "left")
            .select("wagon_no", "wagon_type",
                    checked("wagon_type_code", "type_lookup", "wagon_type").alias("wagon_type_code")))


def wagon_contract_extract(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Master contract numbers of wagons whose lines still lack a contract after wagon recovery."""
    t = TableSource(spark, root)
    e = enrich(t, cfg)
    keys = _keys(e.wagon_filled.where(F.col("contract_no").isNull()), "wagon_no")
    return t.wagon_master.join(keys, "wagon_no", "left_semi").select("wagon_no", "contract_no").distinct()


def leased_order_centres(orders: DataFrame, leased: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Work centre of each order, dated from the cut-off, that occurs on a leased line."""
    keys = _keys(leased, "order_id")
    return (orders.where(F.col("order_date") >= F.lit(cfg.min_order_date))
            .join(keys, "order_id", "left_semi").select("order_id", "work_centre"))


def order_work_centre_extract(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Work centres of the orders on the period's leased lines."""
    t = TableSource(spark, root)
    return leased_order_centres(t.work_orders, enrich(t, cfg).leased, cfg)


def centre_directory(work_centres: DataFrame) -> DataFrame:
    """One name per exact work-centre code: the first sheet row wins; ``repeats`` counts rows."""
    return first_by_row(work_centres.select("work_centre", "src_row", "work_centre_name"),
                        "work_centre", "src_row").select("work_centre", "work_centre_name", "src_row", "repeats")


def work_centre_directory(spark: SparkSession, root: str) -> DataFrame:
    """The clean work-centre directory."""
    return centre_directory(TableSource(spark, root).work_centres)


def attach_work_centres(lines: DataFrame, orders: DataFrame, leased: DataFrame, work_centres: DataFrame,
                        cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add ``work_centre`` and ``work_centre_name`` through the line's order.

    Only orders that occur on a leased line of the run are looked up, so an
    own-fleet line gets a work centre only by sharing such an order.
    """
    oc = leased_order_centres(orders, leased, cfg)
    names = centre_directory(work_centres).select("work_centre", "work_centre_name")
    return lines.join(oc, "order_id", "left").join(names, "work_centre", "left")


def ledger_work_centres(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Work centre and its short name for every enriched line of the period."""
    t = TableSource(spark, root)
    e = enrich(t, cfg)
    return attach_work_centres(e.enriched, t.work_orders, e.leased, t.work_centres, cfg).select(
        "line_id", "order_id", "work_centre", "work_centre_name")


def work_centre_costs(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Leased cost of the period by work centre and cost class."""
    t = TableSource(spark, root)
    e = enrich(t, cfg)
    lines = attach_work_centres(classify(e.leased, cfg), t.work_orders, e.leased, t.work_centres, cfg)
    return (lines.groupBy("work_centre", "work_centre_name", "cost_class")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))


# ---------------------------------------------------------------- reference SQL

ORDER_WAGON_EXTRACT_SQL = _CTES + """
SELECT order_id, wagon_no, order_date FROM work_orders
WHERE order_date >= DATE '2018-12-22'
  AND order_id IN (SELECT order_id FROM rep WHERE wagon_no IS NULL AND order_id IS NOT NULL)"""
WAGON_TYPE_EXTRACT_SQL = _CTES + """
SELECT DISTINCT m.wagon_no, m.wagon_type, tc.t_code AS wagon_type_code
FROM wagon_master m LEFT JOIN type_code tc ON tc.wagon_type = m.wagon_type
WHERE m.wagon_no IN (SELECT wagon_no FROM wf WHERE wagon_no IS NOT NULL
                     AND (wagon_type_code IS NULL OR wagon_type IS NULL))"""
WAGON_CONTRACT_EXTRACT_SQL = _CTES + """
SELECT DISTINCT wagon_no, contract_no FROM wagon_master
WHERE wagon_no IN (SELECT wagon_no FROM wf WHERE wagon_no IS NOT NULL AND contract_no IS NULL)"""
ORDER_WORK_CENTRE_EXTRACT_SQL = _CTES + """
SELECT order_id, work_centre FROM work_orders
WHERE order_date >= DATE '2018-12-22' AND order_id IN (SELECT order_id FROM leased WHERE order_id IS NOT NULL)"""
WORK_CENTRE_DIRECTORY_SQL = """
SELECT work_centre, arg_min_null(work_centre_name, src_row) AS work_centre_name, min(src_row) AS src_row,
  count(*) AS repeats
FROM work_centres GROUP BY work_centre"""
_CENTRE_CTES = _CTES + """,
oc AS (
  SELECT order_id, work_centre FROM work_orders
  WHERE order_date >= DATE '2018-12-22' AND order_id IN (SELECT order_id FROM leased WHERE order_id IS NOT NULL)
),
dir AS (SELECT work_centre, arg_min_null(work_centre_name, src_row) AS work_centre_name FROM work_centres GROUP BY 1)
"""
LEDGER_WORK_CENTRES_SQL = _CENTRE_CTES + """
SELECT e.line_id, e.order_id, oc.work_centre, dir.work_centre_name
FROM enriched e LEFT JOIN oc ON oc.order_id = e.order_id LEFT JOIN dir ON dir.work_centre = oc.work_centre"""
WORK_CENTRE_COSTS_SQL = REPORT_CTES + """,
oc AS (
  SELECT order_id, work_centre FROM work_orders
  WHERE order_date >= DATE '2018-12-22' AND order_id IN (SELECT order_id FROM leased WHERE order_id IS NOT NULL)
),
dir AS (SELECT work_centre, arg_min_null(work_centre_name, src_row) AS work_centre_name FROM work_centres GROUP BY 1)
SELECT oc.work_centre, dir.work_centre_name, c.cost_class, count(*) AS lines, coalesce(sum(c.amount), 0) AS amount
FROM cl c LEFT JOIN oc ON oc.order_id = c.order_id LEFT JOIN dir ON dir.work_centre = oc.work_centre
GROUP BY oc.work_centre, dir.work_centre_name, c.cost_class"""
