"""Data-quality jobs: gaps, conflicting lookups, row audits, duplicates and quarantines.

They make visible what the report would silently drop or multiply: lines
without a wagon or type, sheet keys with two values, lines whose owner could
not be resolved, and ledger lines extracted more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import DEFAULT, ReportConfig
from fleetledger.functions import owner_alias
from fleetledger.plans.ledger import ENRICHMENT_CTES, Enrichment, enrich
from fleetledger.plans.ownership import changelog_intervals, owner_from_changelog
from fleetledger.schemas import LEDGER_COLUMNS
from fleetledger.sources import TableSource


def _rules(df: DataFrame, name: str, rules: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    """One row per input row and rule that holds, the rule's name in column ``name``."""
    arr = F.array(*[F.when(cond, F.lit(r)) for r, cond in rules])
    return (df.select(*keep, F.explode(arr).alias(name)).where(F.col(name).isNotNull())
            .select(keep[0], name, *keep[1:]))


def ledger_gaps(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Period repair lines by gap kind: no wagon, wagon but no type code, no contract after recovery."""
    e = enrich(TableSource(spark, root), cfg)
    recovered = e.wagon_filled.select("line_id", F.col("wagon_no").alias("recovered_wagon"))
    lines = e.repair.join(recovered, "line_id", "left")
    rules = [("no_wagon", F.col("wagon_no").isNull()),
             ("no_type", F.col("wagon_no").isNotNull() & F.col("wagon_type_code").isNull()),
             ("no_contract", F.col("recovered_wagon").isNotNull() & F.col("contract_no").isNull())]
    return _rules(lines, "gap", rules, ["line_id", "wagon_no", "order_id", "recovered_wagon"])


LOOKUP_CHECKS = [
    ("wagon_master", "wagon_no", "wagon_type"),
    ("wagon_master", "wagon_no", "contract_no"),
    ("type_lookup", "wagon_type", "wagon_type_code"),
    ("type_lookup", "wagon_type", "report_type"),
    ("counterparties", "contract_no", "report_owner"),
    ("work_centres", "work_centre", "work_centre_name"),
]


def lookup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the lookups that occur more than once, flagged when their values differ."""
    t = TableSource(spark, root)
    out = None
    for table, key, value in LOOKUP_CHECKS:
        df = (getattr(t, table).groupBy(key)
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(value).alias("distinct_values"))
              .where(F.col("rows") > 1)
              .select(F.lit(table).alias("lookup"), F.lit(value).alias("value_column"),
                      F.col(key).cast("string").alias("key_text"), "rows", "distinct_values",
                      (F.col("distinct_values") > 1).alias("conflict")))
        out = df if out is None else out.unionByName(df)
    return out


def duplicate_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line numbers extracted more than once: copies, distinct versions and amounts, current amount.

    Identical rows are counted first (one aggregate over all columns), so a
    line repeated many times costs one row per distinct version afterwards.
    """
    ledger = TableSource(spark, root).ledger_lines
    versions = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("line_id")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int"))).alias("amounts"),
                 F.min("posted_at").alias("first_posted"), F.max("posted_at").alias("last_posted"),
                 F.max(F.struct("posted_at", "amount")).alias("_cur"))
            .where(F.col("copies") > 1)
            .select("line_id", "copies", "versions", F.col("amounts").cast("long").alias("amounts"),
                    "first_posted", "last_posted", F.col("_cur.amount").alias("current_amount")))


def validate_lines(backfilled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split backfilled lines into (quarantine rows with the rule broken, valid lines unchanged)."""
    period_end = F.last_day(F.make_date(F.col("fiscal_year"), F.least(F.col("fiscal_period"), F.lit(12)), F.lit(1)))
    rules = [("no_doc_date", F.col("doc_date").isNull()), ("no_amount", F.col("amount").isNull()),
             ("no_wagon", F.col("wagon_no").isNull()), ("no_wagon_type", F.col("wagon_type").isNull()),
             ("future_doc_date", F.col("doc_date") > period_end)]
    quarantine = _rules(backfilled, "rule", rules, ["line_id", "wagon_no", "doc_date", "amount"])
    broken = None
    for _, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        broken = c if broken is None else broken | c
    return quarantine, backfilled.where(~broken)


def _outcomes(e: Enrichment, cfg: ReportConfig) -> DataFrame:
    known = e.history.select("wagon_no").distinct().withColumn("_known", F.lit(True))
    return (e.enriched.join(known, "wagon_no", "left")
            .withColumn("outcome",
                        F.when(F.col("wagon_no").isNull() | F.col("doc_date").isNull(), "no_probe")
                        .when(F.col("_known").isNull(), "no_history")
                        .when(F.col("owner").isNull(), "no_cover")
                        .when(F.col("owner") == cfg.own_name, "own_fleet").otherwise("leased")))


def ownership_outcomes(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Lines and amounts of the period by owner-resolution outcome."""
    e = enrich(TableSource(spark, root), cfg)
    return (_outcomes(e, cfg).groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))


def uncovered_lines(enriched: DataFrame) -> DataFrame:
    """Enriched lines with no owner, with the reason."""
    return (enriched.where(F.col("owner").isNull())
            .withColumn("reason", F.when(F.col("wagon_no").isNull(), "no_wagon")
                        .when(F.col("doc_date").isNull(), "no_date").otherwise("no_cover"))
            .select("line_id", "wagon_no", "doc_date", "order_id", "contract_no", "amount", "reason"))


def owner_from_changelog_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Owner of every probe of the period taken from the owner change log."""
    t = TableSource(spark, root)
    e = enrich(t, cfg)
    return owner_from_changelog(e.probes, changelog_intervals(t.owner_changes), t.partners, cfg)


def owner_method_agreement(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Lease-history owner against change-log owner for every probe of the period."""
    t = TableSource(spark, root)
    e = enrich(t, cfg)
    lease = e.owners.select("wagon_no", "doc_date",
                            owner_alias(F.col("owner"), cfg.own_aliases, cfg.own_name).alias("lease_owner"))
    log = owner_from_changelog(e.probes, changelog_intervals(t.owner_changes), t.partners, cfg).select(
        "wagon_no", "doc_date", F.col("owner").alias("changelog_owner"))
    return (e.probes.select("wagon_no", "doc_date").join(lease, ["wagon_no", "doc_date"], "left")
            .join(log, ["wagon_no", "doc_date"], "left")
            .withColumn("agree", F.col("lease_owner").eqNullSafe(F.col("changelog_owner"))))


# ---------------------------------------------------------------- reference SQL

LEDGER_GAPS_SQL = ENRICHMENT_CTES + """,
g AS (SELECT r.line_id, r.wagon_no, r.order_id, w.wagon_no AS recovered_wagon, r.wagon_type_code, r.contract_no
      FROM rep r JOIN wf w ON w.line_id = r.line_id)
SELECT line_id, 'no_wagon' AS gap, wagon_no, order_id, recovered_wagon FROM g WHERE wagon_no IS NULL
UNION ALL
SELECT line_id, 'no_type', wagon_no, order_id, recovered_wagon FROM g WHERE wagon_no IS NOT NULL AND wagon_type_code IS NULL
UNION ALL
SELECT line_id, 'no_contract', wagon_no, order_id, recovered_wagon FROM g
WHERE recovered_wagon IS NOT NULL AND contract_no IS NULL"""

LOOKUP_CONFLICTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS lookup, '{v}' AS value_column, CAST({k} AS VARCHAR) AS key_text, count(*) AS rows,
  count(DISTINCT {v}) AS distinct_values, count(DISTINCT {v}) > 1 AS conflict
FROM {t} GROUP BY {k} HAVING count(*) > 1""" for t, k, v in LOOKUP_CHECKS)

ENRICHMENT_ROW_AUDIT_SQL = ENRICHMENT_CTES + """
SELECT * FROM (VALUES
  (1, 'period_scan', (SELECT count(*) FROM ledger_lines), (SELECT count(*) FROM scan)),
  (2, 'work_type_filter', (SELECT count(*) FROM scan), (SELECT count(*) FROM rep)),
  (3, 'wagon_backfill', (SELECT count(*) FROM rep), (SELECT count(*) FROM wf)),
  (4, 'type_backfill', (SELECT count(*) FROM wf), (SELECT count(*) FROM bf)),
  (5, 'contract_backfill', (SELECT count(*) FROM bf), (SELECT count(*) FROM bf)),
  (6, 'owner_attach', (SELECT count(*) FROM bf), (SELECT count(*) FROM enriched)),
  (7, 'leased_filter', (SELECT count(*) FROM enriched), (SELECT count(*) FROM leased))
) t(step_no, step, rows_in, rows_out)"""

DUPLICATE_LEDGER_LINES_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM ledger_lines GROUP BY ALL)
SELECT line_id, sum(n) AS copies, count(*) AS versions,
  count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS amounts,
  min(posted_at) AS first_posted, max(posted_at) AS last_posted,
  arg_max_null(amount, (posted_at, coalesce(amount, -1e30))) AS current_amount
FROM v GROUP BY line_id HAVING sum(n) > 1"""

LEDGER_VALIDATION_SQL = ENRICHMENT_CTES + """
SELECT line_id, 'no_doc_date' AS rule, wagon_no, doc_date, amount FROM bf WHERE doc_date IS NULL
UNION ALL SELECT line_id, 'no_amount', wagon_no, doc_date, amount FROM bf WHERE amount IS NULL
UNION ALL SELECT line_id, 'no_wagon', wagon_no, doc_date, amount FROM bf WHERE wagon_no IS NULL
UNION ALL SELECT line_id, 'no_wagon_type', wagon_no, doc_date, amount FROM bf WHERE wagon_type IS NULL
UNION ALL SELECT line_id, 'future_doc_date', wagon_no, doc_date, amount FROM bf
  WHERE doc_date > last_day(make_date(fiscal_year, least(fiscal_period, 12), 1))"""

OWNERSHIP_OUTCOMES_SQL = ENRICHMENT_CTES + """
SELECT outcome, count(*) AS lines, coalesce(sum(amount), 0) AS amount FROM (
  SELECT amount, CASE WHEN wagon_no IS NULL OR doc_date IS NULL THEN 'no_probe'
    WHEN wagon_no NOT IN (SELECT wagon_no FROM hist) THEN 'no_history'
    WHEN owner IS NULL THEN 'no_cover' WHEN owner = 'ОАО ПГК' THEN 'own_fleet' ELSE 'leased' END AS outcome
  FROM enriched) GROUP BY outcome"""

UNCOVERED_COST_LINES_SQL = ENRICHMENT_CTES + """
SELECT line_id, wagon_no, doc_date, order_id, contract_no, amount,
  CASE WHEN wagon_no IS NULL THEN 'no_wagon' WHEN doc_date IS NULL THEN 'no_date' ELSE 'no_cover' END AS reason
FROM enriched WHERE owner IS NULL"""

CHANGELOG_CTES = """,
kept AS (
  SELECT wagon_no, begin_date, partner_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY wagon_no, begin_date
                                 ORDER BY created_at DESC, partner_id DESC NULLS LAST) AS rn
    FROM owner_changes) WHERE rn = 1
),
intervals AS (
  SELECT wagon_no, begin_date, partner_id, created_at,
    coalesce(lead(begin_date) OVER (PARTITION BY wagon_no ORDER BY begin_date), DATE '9999-12-31') AS end_date
  FROM kept
),
log_owner AS (
  SELECT wagon_no, doc_date, owner,
    CASE WHEN owner IN ('ОАО ПГК', 'НЛМК') THEN owner ELSE 'Арендодатель' END AS ownership, begin_date, end_date
  FROM (
    SELECT pr.wagon_no, pr.doc_date, i.begin_date, i.end_date,
      CASE WHEN i.partner_id IS NULL OR p.short_name IS NULL
             OR p.short_name IN ('ПАО "ПГК"', 'Центральный аппарат ПАО "ПГК"') THEN 'ОАО ПГК'
           WHEN p.short_name = 'ПАО "НЛМК"' THEN 'НЛМК' ELSE p.short_name END AS owner,
      row_number() OVER (PARTITION BY pr.wagon_no, pr.doc_date ORDER BY i.begin_date DESC) AS rn
    FROM probes pr JOIN intervals i ON i.wagon_no = pr.wagon_no
      AND i.begin_date <= pr.doc_date AND pr.doc_date <= i.end_date
    LEFT JOIN partners p ON p.partner_id = i.partner_id) WHERE rn = 1
)
"""
CHANGELOG_INTERVALS_SQL = "WITH " + CHANGELOG_CTES.split("log_owner AS")[0].strip().lstrip(",").rstrip(",") + """
SELECT wagon_no, begin_date, partner_id, created_at, end_date FROM intervals"""
OWNER_FROM_CHANGELOG_SQL = ENRICHMENT_CTES + CHANGELOG_CTES + "SELECT * FROM log_owner"
OWNER_METHOD_AGREEMENT_SQL = ENRICHMENT_CTES + CHANGELOG_CTES + """
SELECT pr.wagon_no, pr.doc_date,
  CASE WHEN o.owner IN ('ПАО "НЛМК"', 'ПАО "ПГК"') THEN 'ОАО ПГК' ELSE o.owner END AS lease_owner,
  l.owner AS changelog_owner,
  (CASE WHEN o.owner IN ('ПАО "НЛМК"', 'ПАО "ПГК"') THEN 'ОАО ПГК' ELSE o.owner END) IS NOT DISTINCT FROM l.owner AS agree
FROM probes pr
LEFT JOIN owners o ON o.wagon_no = pr.wagon_no AND o.doc_date = pr.doc_date
LEFT JOIN log_owner l ON l.wagon_no = pr.wagon_no AND l.doc_date = pr.doc_date"""
