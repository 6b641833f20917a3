"""Lists that people act on: warranty claims, gaps to close in the wagon master, leases to renew or return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import DEFAULT, ReportConfig
from fleetledger.functions import owner_alias
from fleetledger.operators.asof import latest_event
from fleetledger.operators.lookup import checked
from fleetledger.operators.totals import money, zero
from fleetledger.plans.bridge import ALL_PERIODS_CTES
from fleetledger.plans.extracts import centre_directory
from fleetledger.plans.ledger import (ENRICHMENT_CTES, all_periods_predicate, backfill_wagon, current_lines, enrich, enrich_lines, is_leased,
                                      master_values, scan_lines)
from fleetledger.plans.ownership import covering_owner, lease_history
from fleetledger.plans.reports import classify, not_uninvoiced, watchlist_wagons
from fleetledger.sinks import stored
from fleetledger.sources import TableSource

WARRANTY_DAYS = 365
RENEWAL_DAYS = 180
COST_DAYS = 365


def repairs_under_warranty(lines: DataFrame, days: int = WARRANTY_DAYS) -> DataFrame:
    """Current-repair lines with the wagon's latest planned repair, if that was 1 to ``days`` days before.

    ``lines`` are classified, with wagon and document date. Planned repairs are narrowed to one line a
    day and looked up once per wagon and day, so the many lines of a busy wagon don't meet in one task.
    """
    day = ["wagon_no", "doc_date"]
    planned = (lines.where("cost_class = 'planned'").groupBy(*day).agg(F.max(F.struct("line_id", "order_id")).alias("_p"))
               .select("wagon_no", F.col("doc_date").alias("planned_date"), F.col("_p.line_id").alias("planned_line_id"), F.col("_p.order_id").alias("planned_order")))
    current = lines.where("cost_class = 'current'").select("line_id", *day, "owner", "amount")
    before = (latest_event(current.select(*day).distinct(), planned, "wagon_no", "doc_date", "planned_date", before=True)
              .withColumn("gap_days", F.datediff("doc_date", "planned_date")).where(F.col("gap_days") <= days))
    return current.join(before, day)


def warranty_claims(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, days: int = WARRANTY_DAYS) -> DataFrame:
    """Unscheduled repairs soon after a planned repair of the same wagon, with the work centre that did the planned one.

    All posting periods and the own fleet count; works not yet invoiced don't.
    """
    tables = TableSource(spark, root)
    lines = classify(enrich(tables, cfg, all_periods_predicate(cfg)).enriched, cfg).where(
        F.col("cost_class").isin("planned", "current") & F.col("wagon_no").isNotNull() & F.col("doc_date").isNotNull() & not_uninvoiced(cfg))
    lines = stored(lines.select("line_id", "order_id", "wagon_no", "doc_date", "owner", "amount", "cost_class"), "repairs")
    orders = (tables.work_orders.where(F.col("order_date") >= F.lit(cfg.min_order_date))
              .select(F.col("order_id").alias("planned_order"), "work_centre"))
    names = centre_directory(tables.work_centres).select("work_centre", "work_centre_name")
    return (repairs_under_warranty(lines, days).join(orders, "planned_order", "left").join(names, "work_centre", "left")
            .select("line_id", "wagon_no", "doc_date", "owner", "amount", "planned_line_id", "planned_date", "gap_days", "work_centre", "work_centre_name"))


def majority_values(lines: DataFrame, types: DataFrame) -> DataFrame:
    """Per wagon and field (``wagon_type``, ``contract_no``): the value on most of its lines, as text.

    Only type names of the type sheet and contracts other than 0 are values. On a tie the value posted
    last wins, then the smaller one. ``lines`` carry the value, ``other_lines`` another one.
    """
    counted = lines.groupBy("wagon_no", "wagon_type", "contract_no").agg(F.count(F.lit(1)).alias("n"), F.max("posted_at").alias("last"))
    known = types.select("wagon_type").distinct().withColumn("_known", F.lit(True))
    value = lambda field, text, number: F.struct(F.lit(field).alias("field"), text.alias("value"), number.alias("number"))
    contract = F.nullif(F.col("contract_no"), F.lit(0).cast("long"))
    fields = F.inline(F.array(value("wagon_type", F.when(F.col("_known"), F.col("wagon_type")), F.lit(0).cast("long")),
                              value("contract_no", contract.cast("string"), zero(contract))))
    values = (counted.join(known, "wagon_type", "left").select("wagon_no", "n", "last", fields)
              .groupBy("wagon_no", "field", "value", "number").agg(F.sum("n").alias("n"), F.max("last").alias("last")))
    given = F.col("value").isNotNull()
    best = F.min(F.when(given, F.struct((-F.col("n")).alias("n"), (-F.unix_micros("last")).alias("last"), "number", "value")))
    return (values.groupBy("wagon_no", "field").agg(best.alias("_best"), zero(F.sum(F.when(given, F.col("n")))).alias("_all"))
            .select("wagon_no", "field", F.col("_best.value").alias("proposal"), zero(-F.col("_best.n")).alias("lines"), "_all")
            .withColumn("other_lines", F.col("_all") - F.col("lines")).drop("_all"))


def wagon_master_repair(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Types and contracts that the wagon master lacks, as the whole ledger has them for the wagon.

    A wagon whose lines don't tell keeps its row, without a proposal.
    """
    tables = TableSource(spark, root)
    lines = current_lines(tables.ledger_lines, ["line_id", "order_id", "wagon_no", "wagon_type", "contract_no", "posted_at"])
    proposals = majority_values(backfill_wagon(lines, tables.work_orders, cfg).where("wagon_no is not null"), tables.type_lookup)
    master = tables.wagon_master.groupBy("wagon_no").agg(
        F.lit(True).alias("_in"), F.count("wagon_type").alias("_types"), F.count("contract_no").alias("_contracts"))
    held = zero(F.when(F.col("field") == "wagon_type", F.col("_types")).otherwise(F.col("_contracts")))
    return (proposals.join(master, "wagon_no", "left").where(held == 0)
            .select("wagon_no", "field", F.coalesce("_in", F.lit(False)).alias("in_master"), "proposal", "lines", "other_lines"))


def leases_on(wagons: DataFrame, history: DataFrame, day: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The contract and owner that hold each wagon of ``wagons`` (``wagon_no``, ``day``) on its day, lessors only."""
    owner = owner_alias(F.coalesce("short_name", F.lit(cfg.default_owner)), cfg.own_aliases, cfg.own_name)
    return covering_owner(wagons, history, cfg, day).withColumn("owner", owner).where(is_leased(cfg)).select("wagon_no", "owner", "contract_id", "end_date")


def lease_renewal_review(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, horizon: int = RENEWAL_DAYS) -> DataFrame:
    """Leased wagons whose contract ends within ``horizon`` days of the run date, to extend or return.

    Each comes with the contract that follows, its repair cost of the last year and the mean cost of all
    leased wagons of its type.
    """
    tables = TableSource(spark, root)
    today = F.lit(cfg.run_date)
    history = lease_history(*tables.lease_snapshot)
    leased = leases_on(history.select("wagon_no").distinct().withColumn("day", today), history, "day", cfg)

    last_year = F.col("doc_date").between(cfg.run_date - dt.timedelta(days=COST_DAYS - 1), cfg.run_date)
    lines = scan_lines(tables.ledger_lines, all_periods_predicate(cfg)).where(last_year)
    cost = (classify(enrich_lines(tables.ledger_lines, lines, tables, cfg).leased, cfg).where("cost_class is not null")
            .groupBy("wagon_no").agg(F.sum("amount").alias("cost")))
    types = master_values(tables.wagon_master, tables.type_lookup).select("wagon_no", "_mt", "_mt__conflict")
    costed = stored(leased.join(types, "wagon_no", "left").join(cost, "wagon_no", "left").select(
        *leased.columns, checked("_mt", "wagon_master", "wagon_no", "wagon_type").alias("wagon_type"), money(zero(F.col("cost"))).alias("cost")), "leased-wagons")

    per_type = costed.groupBy(F.col("wagon_type").alias("_type")).agg((F.sum("cost").cast("double") / F.count(F.lit(1))).alias("type_cost"))
    due = costed.where(F.col("end_date") <= F.date_add(today, horizon))
    following = covering_owner(due.select("wagon_no", F.date_add("end_date", 1).alias("day")), history, cfg, "day").select(
        "wagon_no", F.col("contract_id").alias("next_contract_id"))
    listed = watchlist_wagons(tables.watchlist).select("wagon_no").withColumn("_listed", F.lit(True))
    return (due.join(following, "wagon_no", "left").join(listed, "wagon_no", "left")
            .join(per_type, F.col("wagon_type").eqNullSafe(F.col("_type")), "left")
            .select("wagon_no", "wagon_type", "owner", "contract_id", "end_date", "next_contract_id",
                    F.coalesce("_listed", F.lit(False)).alias("on_watchlist"), "cost", "type_cost"))


# ---------------------------------------------------------------- reference SQL

WARRANTY_CLAIMS_SQL = ALL_PERIODS_CTES + """,
done AS (
  SELECT * FROM classified WHERE wagon_no IS NOT NULL AND doc_date IS NOT NULL
    AND account_name IS DISTINCT FROM 'Работы по ремонту вагонов, неотфактурованные'
),
pair AS (
  SELECT c.line_id, c.wagon_no, c.doc_date, c.owner, c.amount, p.line_id AS planned_line_id, p.doc_date AS planned_date, p.order_id,
    row_number() OVER (PARTITION BY c.line_id ORDER BY p.doc_date DESC, p.line_id DESC) AS rn
  FROM done c JOIN done p ON p.wagon_no = c.wagon_no AND c.doc_date - p.doc_date BETWEEN 1 AND 365
  WHERE c.cost_class = 'current' AND p.cost_class = 'planned'
),
centre AS (SELECT work_centre, arg_min_null(work_centre_name, src_row) AS work_centre_name FROM work_centres GROUP BY 1)
SELECT line_id, pair.wagon_no, doc_date, owner, amount, planned_line_id, planned_date, doc_date - planned_date AS gap_days,
  o.work_centre, centre.work_centre_name
FROM pair LEFT JOIN work_orders o ON o.order_id = pair.order_id AND o.order_date >= DATE '2018-12-22'
LEFT JOIN centre ON centre.work_centre = o.work_centre WHERE rn = 1"""

WAGON_MASTER_REPAIR_SQL = ENRICHMENT_CTES + """,
l AS (
  SELECT coalesce(c.wagon_no, o.o_wagon) AS wagon_no, c.posted_at, nullif(c.contract_no, 0) AS contract,
    CASE WHEN c.wagon_type IN (SELECT wagon_type FROM type_lookup) THEN c.wagon_type END AS type
  FROM cur c LEFT JOIN order_wagon o ON o.order_id = c.order_id
),
v AS (
  SELECT wagon_no, 'wagon_type' AS field, type AS v, 0 AS num, posted_at FROM l WHERE wagon_no IS NOT NULL
  UNION ALL SELECT wagon_no, 'contract_no', contract::VARCHAR, contract, posted_at FROM l WHERE wagon_no IS NOT NULL
),
n AS (SELECT wagon_no, field, v, num, count(*) AS n, max(posted_at) AS last FROM v GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY wagon_no, field ORDER BY v IS NULL, n DESC, last DESC, num, v) AS rn,
    coalesce(sum(n) FILTER (v IS NOT NULL) OVER (PARTITION BY wagon_no, field), 0) AS total
  FROM n
)
SELECT wagon_no, field, wagon_no IN (SELECT wagon_no FROM wagon_master) AS in_master, v AS proposal,
  CASE WHEN v IS NULL THEN 0 ELSE n END AS lines, CASE WHEN v IS NULL THEN 0 ELSE total - n END AS other_lines
FROM r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wagon_master m WHERE m.wagon_no = r.wagon_no
  AND CASE field WHEN 'wagon_type' THEN m.wagon_type IS NOT NULL ELSE m.contract_no IS NOT NULL END)"""

LEASE_RENEWAL_REVIEW_SQL = ALL_PERIODS_CTES + """,
q AS (
  SELECT *, (begin_date IS NULL, coalesce(begin_date, DATE '1000-01-01'), contract_id, act_id) AS rank,
    coalesce(begin_date, DATE '1000-01-01') AS a, coalesce(end_date, DATE '9999-12-31') AS b
  FROM hist WHERE act_type IS NULL OR act_type = 'K1'
),
best AS (SELECT wagon_no, max(rank) AS rank FROM q WHERE DATE '2022-07-22' BETWEEN a AND b GROUP BY 1),
held AS (
  SELECT DISTINCT q.wagon_no, q.contract_id, q.end_date,
    CASE WHEN coalesce(q.short_name, 'ПАО "ПГК"') IN ('ПАО "НЛМК"', 'ПАО "ПГК"') THEN 'ОАО ПГК' ELSE q.short_name END AS owner
  FROM q JOIN best USING (wagon_no, rank)
),
spent AS (
  SELECT wagon_no, sum(amount) AS cost FROM cl
  WHERE cost_class IS NOT NULL AND doc_date > DATE '2022-07-22' - 365 AND doc_date <= DATE '2022-07-22' GROUP BY 1
),
costed AS (
  SELECT held.*, m_type AS wagon_type, coalesce(cost, 0) AS cost
  FROM held LEFT JOIN master_type USING (wagon_no) LEFT JOIN spent USING (wagon_no) WHERE owner NOT IN ('0', 'ОАО ПГК')
),
valued AS (SELECT *, avg(cost::DOUBLE) OVER (PARTITION BY wagon_type) AS type_cost FROM costed),
due AS (SELECT * FROM valued WHERE end_date <= DATE '2022-07-22' + 180),
after AS (
  SELECT due.wagon_no, arg_max(q.contract_id, q.rank) AS next_contract_id
  FROM due JOIN q ON q.wagon_no = due.wagon_no AND due.end_date + 1 BETWEEN q.a AND q.b GROUP BY 1
)
SELECT wagon_no, wagon_type, owner, contract_id, end_date, next_contract_id,
  wagon_no IN (SELECT wagon_no FROM wl) AS on_watchlist, cost, type_cost
FROM due LEFT JOIN after USING (wagon_no)"""
