"""From the ledger to the cost report: what kept each line out, and what changed after the run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import DEFAULT, ReportConfig
from fleetledger.functions import owner_alias
from fleetledger.operators.totals import money, zero
from fleetledger.operators.versions import version_spans
from fleetledger.plans.ledger import VERSION_ORDER, all_periods_predicate, enrich_lines, is_leased, scan_lines
from fleetledger.plans.ownership import lease_history, owner_spells
from fleetledger.plans.reports import (REPORT_CTES, SUMMARY_BASE, PeriodReport, classify, not_uninvoiced, report_labels,
                                       summary_population, summary_sums)
from fleetledger.sinks import stored
from fleetledger.sources import TableSource

#: What the enrichment and the report rules read of a line.
RULE_COLUMNS = ["line_id", "fiscal_year", "fiscal_period", "doc_date", "order_id", "wagon_no", "wagon_type_code", "wagon_type", "contract_no",
                "account", "account_name", "offset_account", "cost_centre", "work_type", "report_item", "amount"]
REPORT_DAY = 22


def first_rule(cfg: ReportConfig = DEFAULT) -> Column:
    """The first rule that keeps a scanned line out of the enrichment, else NULL."""
    return (F.when(~F.col("account").isin(*cfg.repair_accounts), "other_account")
            .when(~F.coalesce(F.col("work_type").isin(*cfg.repair_work_types), F.lit(False)), "other_work_type"))


def report_outcome(cfg: ReportConfig = DEFAULT) -> Column:
    """The first rule that keeps an enriched, classified line out of the cost summary, else ``reported``."""
    receipt = F.col("cost_class") == "receipt"
    return (F.when(F.col("owner").isNull(), "no_owner").when(~is_leased(cfg), "own_fleet")
            .when(F.col("cost_class").isNull(), "unclassified").when(F.col("wagon_type").isNull(), "no_wagon_type")
            .when(~receipt & ~not_uninvoiced(cfg), "uninvoiced")
            .when(receipt & ~F.col("work_type").isin(*cfg.current_work_types, cfg.planned_receipt_work_type), "other_receipt")
            .otherwise("reported"))


def ledger_report_bridge(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Lines and amounts of every posting period by the first rule that keeps them out of the cost summary.

    The rows of a period add up to its current lines, so each difference between ledger and report has a name.
    """
    tables = TableSource(spark, root)
    lines = scan_lines(tables.ledger_lines, F.col("fiscal_period").between(1, 12)).select(*RULE_COLUMNS)
    lines = stored(lines.withColumn("outcome", first_rule(cfg)), "bridge-lines")
    inside = enrich_lines(lines, lines.where(F.col("outcome").isNull()).drop("outcome"), tables, cfg).enriched
    sums = lambda df: df.groupBy("fiscal_year", "fiscal_period", "outcome").agg(
        F.count(F.lit(1)).alias("lines"), money(zero(F.sum("amount"))).alias("amount"))
    return sums(lines.where(F.col("outcome").isNotNull())).unionByName(sums(classify(inside, cfg).withColumn("outcome", report_outcome(cfg))))


def report_restatement(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, report_day: int = REPORT_DAY) -> DataFrame:
    """Every period's cost summary as published on its run date against the one of today.

    The run date is ``report_day`` of the month after the period. Each version of a line knows from
    when to when it was the latest, so the ledger is read once for the run dates of all periods.
    One total row per period, also where nothing is reported.
    """
    tables = TableSource(spark, root)
    spans = version_spans(tables.ledger_lines.select(*RULE_COLUMNS, "posted_at"), "line_id", "posted_at", VERSION_ORDER[1:])
    run_date = F.date_add(F.add_months(F.make_date("fiscal_year", "fiscal_period", F.lit(1)), 1), report_day - 1)
    then = (F.to_date("posted_at") <= run_date) & (F.col("superseded").isNull() | (F.to_date("superseded") > run_date))
    # The condition on the period keeps make_date from months that do not exist.
    spans = (spans.where(all_periods_predicate(cfg))
             .withColumns({"first": then, "current": F.col("superseded").isNull()}).where("first or current"))
    leased = enrich_lines(spans, spans, tables, cfg, keep=["first", "current"]).leased
    keys = ["fiscal_year", "fiscal_period", "wagon_type", "owner", "contract_no", "cost_class", "work_type"]
    facts = summary_population(classify(leased, cfg), cfg).groupBy(*keys).agg(
        *(F.sum(F.when(F.col(when), F.col("amount"))).alias(f"{when}_amount") for when in ("first", "current")))
    labelled = report_labels(facts, tables.type_lookup, tables.counterparties, cfg)
    period, names = ["fiscal_year", "fiscal_period"], ["report_type", "report_owner"]
    sums = [money(zero(s)).alias(f"{when}_{m}") for when in ("first", "current") for m, s in summary_sums(f"{when}_amount").items()]
    detail = stored(labelled.groupBy(*period, *names).agg(*sums), "restated-summaries")
    columns = detail.columns[4:]
    periods = tables.ledger_lines.where(F.col("fiscal_period").between(1, 12)).select(*period).distinct()
    total = (periods.join(detail.groupBy(*period).agg(*(F.sum(c).alias(c) for c in columns)), period, "left")
             .select(*period, *(F.lit(None).cast("string").alias(n) for n in names), *(money(zero(F.col(c))).alias(c) for c in columns)))
    both = detail.withColumn("is_total", F.lit(False)).unionByName(total.withColumn("is_total", F.lit(True)))
    part = lambda when, *measures: sum((F.col(f"{when}_{m}") for m in measures), F.lit(0))
    parts = {"prep": ["prep"], "current_net": ["current_writeoff", "current_receipt"], "planned_net": ["planned_writeoff", "planned_receipt"]}
    changes = {f"{name}_change": part("current", *of) - part("first", *of) for name, of in parts.items()}
    changes = {"first_total": part("first", *SUMMARY_BASE), "current_total": part("current", *SUMMARY_BASE), **changes,
               "change": part("current", *SUMMARY_BASE) - part("first", *SUMMARY_BASE)}
    return both.select(*period, *names, "is_total", *(money(c).alias(n) for n, c in changes.items()))


def leased_days(spells: DataFrame, years: range, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Wagons and wagon-days that each lessor let in each of ``years``."""
    owner = owner_alias(F.col("owner"), cfg.own_aliases, cfg.own_name)
    year = F.explode(F.sequence(F.year("spell_start"), F.year("spell_end"))).alias("year")
    split = spells.withColumn("owner", owner).where(is_leased(cfg)).select("wagon_no", "owner", "spell_start", "spell_end", year)
    first = F.greatest("spell_start", F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least("spell_end", F.make_date("year", F.lit(12), F.lit(31)))
    per_wagon = split.where(F.col("year").between(years[0], years[-1])).groupBy("owner", "year", "wagon_no").agg(
        F.sum(F.datediff(last, first) + 1).alias("days"))
    return per_wagon.groupBy("owner", "year").agg(F.count(F.lit(1)).alias("wagons"), F.sum("days").alias("wagon_days"))


def lessor_cost_rate(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, years: range = range(2019, 2023)) -> DataFrame:
    """Repair cost per leased wagon-day for each lessor and document year, over all posting periods."""
    report = PeriodReport(spark, root, cfg, all_periods_predicate(cfg), store=False)
    spells = owner_spells(lease_history(*report.tables.lease_snapshot), dt.date(years[0], 1, 1), dt.date(years[-1], 12, 31), cfg)
    cost = (report.classified_leased.groupBy("owner", F.col("doc_year").alias("year"))
            .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("cost")))
    cost_of_day = F.col("cost").cast("double") / F.col("wagon_days")
    return (leased_days(spells, years, cfg).join(cost, ["owner", "year"], "left")
            .select("owner", "year", "wagons", "wagon_days", zero(F.col("lines")).alias("lines"), money(zero(F.col("cost"))).alias("cost"))
            .withColumn("cost_per_wagon_day", cost_of_day))


# ---------------------------------------------------------------- reference SQL
# The enrichment and report statements are for one period; here they take every period.

ALL_PERIODS_CTES = REPORT_CTES.replace("WHERE fiscal_year = 2022 AND fiscal_period = 6", "WHERE fiscal_period BETWEEN 1 AND 12")
LEDGER_REPORT_BRIDGE_SQL = ALL_PERIODS_CTES + """,
named AS (
  SELECT c.fiscal_year, c.fiscal_period, c.amount, CASE
    WHEN s.line_id IS NULL THEN 'other_account'
    WHEN r.line_id IS NULL THEN 'other_work_type'
    WHEN e.owner IS NULL THEN 'no_owner'
    WHEN e.owner IN ('0', 'ОАО ПГК') THEN 'own_fleet'
    WHEN e.cost_class IS NULL THEN 'unclassified'
    WHEN e.wagon_type IS NULL THEN 'no_wagon_type'
    WHEN e.cost_class <> 'receipt' AND e.account_name = 'Работы по ремонту вагонов, неотфактурованные' THEN 'uninvoiced'
    WHEN e.cost_class = 'receipt' AND e.work_type NOT IN (111, 114) THEN 'other_receipt'
    ELSE 'reported' END AS outcome
  FROM cur c LEFT JOIN scan s USING (line_id) LEFT JOIN rep r USING (line_id) LEFT JOIN classified e USING (line_id)
  WHERE c.fiscal_period BETWEEN 1 AND 12
)
SELECT fiscal_year, fiscal_period, outcome, count(*) AS lines, coalesce(sum(amount), 0) AS amount FROM named GROUP BY ALL"""

LESSOR_COST_RATE_SQL = ALL_PERIODS_CTES + """,
days AS (
  SELECT h.wagon_no, d::DATE AS day, arg_max(coalesce(h.short_name, 'ПАО "ПГК"'),
      (h.begin_date IS NULL, coalesce(h.begin_date, DATE '1000-01-01'), h.contract_id, h.act_id)) AS name
  FROM hist h, generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2022-12-31', INTERVAL 1 DAY) g(d)
  WHERE (h.act_type IS NULL OR h.act_type = 'K1') AND coalesce(h.begin_date, DATE '1000-01-01') <= d::DATE
    AND d::DATE <= coalesce(h.end_date, DATE '9999-12-31')
  GROUP BY h.wagon_no, d
),
held AS (
  SELECT CASE WHEN name IN ('ПАО "НЛМК"', 'ПАО "ПГК"') THEN 'ОАО ПГК' ELSE name END AS owner, year(day) AS year,
    count(DISTINCT wagon_no) AS wagons, count(*) AS wagon_days
  FROM days GROUP BY 1, 2
),
spent AS (SELECT owner, doc_year AS year, count(*) AS lines, sum(amount) AS cost FROM cl WHERE cost_class IS NOT NULL GROUP BY 1, 2)
SELECT owner, year, wagons, wagon_days, coalesce(lines, 0) AS lines, coalesce(cost, 0) AS cost,
  coalesce(cost, 0)::DOUBLE / wagon_days AS cost_per_wagon_day
FROM held LEFT JOIN spent USING (owner, year) WHERE owner NOT IN ('0', 'ОАО ПГК')"""


def restatement_sql(year: int, period: int) -> str:
    """The restatement of one posting period, from two whole summaries of that period."""
    run_date = f"DATE '{year + period // 12}-{period % 12 + 1:02d}-{REPORT_DAY}'"
    one = REPORT_CTES.replace("fiscal_year = 2022 AND fiscal_period = 6", f"fiscal_year = {year} AND fiscal_period = {period}")
    then = one.replace("FROM ledger_lines", f"FROM (SELECT * FROM ledger_lines WHERE posted_at::DATE <= {run_date})")
    total = "prep + current_writeoff + current_receipt + planned_writeoff + planned_receipt"
    parts = f"""SELECT report_type, report_owner, is_total, prep, current_writeoff + current_receipt AS current_net,
      planned_writeoff + planned_receipt AS planned_net, {total} AS total FROM summary"""
    change = lambda c: f"coalesce(b.{c}, 0) - coalesce(a.{c}, 0)"
    return f"""SELECT {year} AS fiscal_year, {period} AS fiscal_period, coalesce(a.report_type, b.report_type) AS report_type,
  coalesce(a.report_owner, b.report_owner) AS report_owner, coalesce(a.is_total, b.is_total) AS is_total,
  coalesce(a.total, 0) AS first_total, coalesce(b.total, 0) AS current_total, {change('prep')} AS prep_change,
  {change('current_net')} AS current_net_change, {change('planned_net')} AS planned_net_change, {change('total')} AS change
FROM ({then} {parts}) a FULL JOIN ({one} {parts}) b
  ON a.report_type IS NOT DISTINCT FROM b.report_type AND a.report_owner IS NOT DISTINCT FROM b.report_owner AND a.is_total = b.is_total"""
