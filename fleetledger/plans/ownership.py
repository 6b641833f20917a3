"""Who owned a wagon on a date: lease history, change log, spells and snapshots.

Lease history chains act wagons to contracts to partners. The owner of a
wagon on a date is the partner of the qualifying contract covering the date
with the latest start (an open start first). A wagon with no history at all
belongs to the own fleet; a wagon with history but no covering contract gets
no owner, which is a different outcome and must stay visible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger import config as C
from fleetledger.config import DEFAULT, ReportConfig
from fleetledger.functions import owner_alias
from fleetledger.operators.asof import latest_event
from fleetledger.sources import TableSource

# Days are counted from here while leases are swept.
EPOCH = dt.date(1000, 1, 1)
FOREVER = 1 << 30


def lease_history(act_wagons: DataFrame, contracts: DataFrame, partners: DataFrame) -> DataFrame:
    """Distinct act-wagon rows with their contract's partner and bounds and the
    partner's name; a row whose contract or partner is unknown drops out."""
    c = contracts.select("contract_id", "partner_id", "begin_date", "end_date")
    p = partners.select("partner_id", "short_name")
    return (act_wagons.select("act_id", "wagon_no", "contract_id", "act_type").distinct()
            .join(c, "contract_id", "inner")
            .join(p, "partner_id", "inner")
            .select("act_id", "wagon_no", "contract_id", "act_type", "partner_id",
                    "begin_date", "end_date", "short_name"))


def qualifying(history: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """History rows that hand a wagon over: act type NULL or exactly the lease type,
    with open bounds replaced by the sentinels."""
    return (history.where(F.col("act_type").isNull() | (F.col("act_type") == cfg.lease_act_type))
            .withColumn("valid_from", F.coalesce("begin_date", F.lit(C.OPEN_BEGIN)))
            .withColumn("valid_to", F.coalesce("end_date", F.lit(C.OPEN_END))))


def _rank_key() -> Column:
    """Best covering contract first: open start, then latest start, largest contract, largest act."""
    return F.struct(F.col("begin_date").isNull().alias("open_start"), "begin_date", "contract_id", "act_id",
                    "short_name", "end_date", "partner_id")


def covering_owner(probes: DataFrame, history: DataFrame, cfg: ReportConfig = DEFAULT,
                   date_col: str = "doc_date") -> DataFrame:
    """Best qualifying contract per probe ``(wagon_no, date_col)``; probes with none are absent.

    An equi-join on the wagon with the date range as a residual condition; the
    top-1 pick is an aggregate of a ranking struct, combined map-side.
    """
    q = qualifying(history, cfg).select("wagon_no", "contract_id", "act_id", "partner_id", "begin_date",
                                        "end_date", "short_name", "valid_from", "valid_to")
    cand = (probes.select("wagon_no", date_col).join(q, "wagon_no", "inner")
            .where((F.col("valid_from") <= F.col(date_col)) & (F.col(date_col) <= F.col("valid_to"))))
    best = cand.groupBy("wagon_no", date_col).agg(F.max(_rank_key()).alias("_best"))
    return best.select("wagon_no", date_col, *[F.col(f"_best.{c}").alias(c) for c in
                                                ("begin_date", "end_date", "contract_id", "act_id",
                                                 "partner_id", "short_name")])


def _owner_row(owner: Column, begin: Column, end: Column, cfg: ReportConfig, own: bool = False) -> list[Column]:
    ownership = (F.lit(cfg.default_owner) if own else
                 F.when(owner == F.lit(cfg.default_owner), F.lit(cfg.default_owner)).otherwise(F.lit(cfg.lessor_label)))
    return [owner.alias("owner"), ownership.alias("ownership"), begin.alias("begin_date"), end.alias("end_date")]


def owner_as_of(probes: DataFrame, history: DataFrame, cfg: ReportConfig = DEFAULT,
                date_col: str = "doc_date") -> DataFrame:
    """Owner per probe by the lease-history rule (see module doc); at most one row per probe.

    Columns: wagon_no, ``date_col``, owner, ownership, begin_date, end_date.
    """
    probes = probes.select("wagon_no", date_col)
    known = history.select("wagon_no").distinct()
    covered = covering_owner(probes, history, cfg, date_col).select(
        "wagon_no", date_col,
        *_owner_row(F.coalesce(F.col("short_name"), F.lit(cfg.default_owner)),
                    F.coalesce(F.col("begin_date"), F.lit(C.OPEN_BEGIN)),
                    F.coalesce(F.col("end_date"), F.lit(C.OPEN_END)), cfg))
    own_fleet = probes.join(known, "wagon_no", "left_anti").select(
        "wagon_no", date_col, *_owner_row(F.lit(cfg.default_owner), F.lit(C.OPEN_BEGIN), F.lit(C.OPEN_END), cfg, own=True))
    return covered.unionByName(own_fleet)


def probes_of(lines: DataFrame) -> DataFrame:
    """Distinct (wagon_no, doc_date) pairs of ``lines`` with both set, with their line count.

    Distinct pairs also take the skew out of a busy wagon: it contributes one
    probe per document date, however many lines it carries.
    """
    return (lines.where(F.col("wagon_no").isNotNull() & F.col("doc_date").isNotNull())
            .groupBy("wagon_no", "doc_date").agg(F.count(F.lit(1)).alias("lines")))


def attach_owner(lines: DataFrame, owners: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add ``owner`` on the line's (wagon_no, doc_date), own-fleet aliases folded to one name."""
    o = owners.select("wagon_no", "doc_date", F.col("owner").alias("_owner"))
    return (lines.join(o, ["wagon_no", "doc_date"], "left")
            .withColumn("owner", owner_alias(F.col("_owner"), cfg.own_aliases, cfg.own_name))
            .drop("_owner"))


# ---------------------------------------------------------------- change log

def changelog_intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals of the owner change log.

    Per (wagon, start) the latest record wins (then the larger partner, NULL
    lowest); each kept record lasts until the wagon's next start, inclusive, or
    the open end. The window runs per wagon over its kept records only.
    """
    kept = (changes.groupBy("wagon_no", "begin_date")
            .agg(F.max(F.struct("created_at", "partner_id")).alias("_r"))
            .select("wagon_no", "begin_date", F.col("_r.partner_id").alias("partner_id"),
                    F.col("_r.created_at").alias("created_at")))
    w = Window.partitionBy("wagon_no").orderBy("begin_date")
    return kept.withColumn("end_date", F.coalesce(F.lead("begin_date").over(w), F.lit(C.OPEN_END)))


def decode_changelog_owner(short_name: Column, partner_id: Column) -> Column:
    """Change-log owner names: own-fleet names (and unknown or unnamed partners) give the
    own name, the steel works its short name, others stay as they are."""
    return (F.when(partner_id.isNull() | short_name.isNull() | short_name.isin(*C.CHANGELOG_OWN_NAMES),
                   F.lit(C.OWN_NAME))
            .when(short_name == F.lit(C.CHANGELOG_STEEL_NAME), F.lit(C.CHANGELOG_STEEL_OWNER))
            .otherwise(short_name))


def owner_from_changelog(probes: DataFrame, intervals: DataFrame, partners: DataFrame,
                         cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Owner per probe from change-log intervals; on a change date the new record wins.

    Intervals of a wagon follow one another without a gap, so the latest start decides.
    """
    best = latest_event(probes.select("wagon_no", "doc_date").distinct(), intervals, "wagon_no", "doc_date", "begin_date")
    p = partners.select("partner_id", "short_name")
    owner = decode_changelog_owner(F.col("short_name"), F.col("partner_id"))
    return (best.join(p, "partner_id", "left")
            .withColumn("owner", owner)
            .select("wagon_no", "doc_date", "owner",
                    F.when(F.col("owner").isin(C.OWN_NAME, C.CHANGELOG_STEEL_OWNER), F.col("owner"))
                    .otherwise(F.lit(cfg.lessor_label)).alias("ownership"),
                    "begin_date", "end_date"))


# ---------------------------------------------------------------- spells, overlaps, snapshot

def _swept(leases: Iterator[tuple]) -> Iterator[tuple]:
    """(wagon, owner, contract, first day, last day) of the leases that decide, in order of days.

    ``leases`` are (wagon, first day, last day, rank, owner, contract), sorted by wagon and first day, with days as numbers
    and the lease of the smallest rank deciding. Only leases that may still decide are held.
    """
    spell = None  # the open run: wagon, owner, contract, first day, day behind it
    for wagon, own in groupby(leases, key=itemgetter(0)):
        held: list[tuple] = []
        day = 0
        for _, first, last, *lease in chain(own, [(wagon, FOREVER, FOREVER, (), None, None)]):
            while held and day < first:
                _, owner, contract, end = held[0]
                if end < day:
                    heappop(held)
                    continue
                stop = min(end + 1, first)
                if spell and spell[:3] == (wagon, owner, contract) and spell[4] == day:
                    spell = *spell[:4], stop
                else:
                    if spell:
                        yield *spell[:4], spell[4] - 1
                    spell = wagon, owner, contract, day, stop
                day = stop
            day = first
            heappush(held, (*lease, last))
    if spell:
        yield *spell[:4], spell[4] - 1


def owner_spells(history: DataFrame, start: dt.date, end: dt.date, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Maximal day ranges in [start, end] with the same resolved owner and contract per wagon.

    The leases of a wagon pass in order of their first day, and the owner is worked out only where
    a lease begins or ends, so the cost does not depend on how long leases run. A wagon's leases pass
    through one task, which holds those that are still running.
    """
    q = qualifying(history, cfg)
    day = lambda c: F.datediff(c, F.lit(EPOCH))
    number = lambda c: (-F.coalesce(F.col(c), F.lit(-1 << 62))).alias(c)
    rank = F.struct(F.col("begin_date").isNotNull().alias("dated"), (-F.coalesce(day("begin_date"), F.lit(0))).alias("begin"),
                    number("contract_id"), number("act_id"))
    leases = (q.select("wagon_no", day(F.greatest("valid_from", F.lit(start))).alias("first"), day(F.least("valid_to", F.lit(end))).alias("last"),
                       rank.alias("rank"), F.coalesce("short_name", F.lit(cfg.default_owner)).alias("owner"), "contract_id")
              .where("first <= last").repartition("wagon_no").sortWithinPartitions("wagon_no", "first"))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((w, a, b, tuple(r.values()), o, c) for x in batches for w, a, b, r, o, c in zip(*(col.to_pylist() for col in x.columns)))
        swept = _swept(rows)
        while some := list(islice(swept, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), (pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int32()))],
                                             names=["wagon_no", "owner", "contract_id", "first", "last"])

    spells = leases.mapInArrow(sweep, "wagon_no bigint, owner string, contract_id bigint, first int, last int")
    date = lambda c: F.date_add(F.lit(EPOCH), F.col(c))
    return spells.select("wagon_no", "owner", "contract_id", date("first").alias("spell_start"), date("last").alias("spell_end"))


def contract_overlaps(history: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Pairs of qualifying rows of one wagon with different partners whose intervals share a day.

    Rows whose interval ends before it begins are ignored. The pair is ordered
    so that side ``a`` has the smaller (contract_id, act_id). The self-join is
    on the wagon with the overlap and partner test as residual, so candidates
    stay within one wagon's lease rows.
    """
    q = (qualifying(history, cfg).where(F.col("valid_from") <= F.col("valid_to"))
         .select("wagon_no", "act_id", "contract_id", "partner_id", "valid_from", "valid_to").distinct())
    a = q.select(*[F.col(c).alias(f"{c}_a") if c != "wagon_no" else F.col(c) for c in q.columns])
    b = q.select(*[F.col(c).alias(f"{c}_b") if c != "wagon_no" else F.col(c) for c in q.columns])
    cond = ((F.struct("contract_id_a", "act_id_a") < F.struct("contract_id_b", "act_id_b"))
            & (F.col("partner_id_a") != F.col("partner_id_b"))
            & (F.col("valid_from_a") <= F.col("valid_to_b")) & (F.col("valid_from_b") <= F.col("valid_to_a")))
    return (a.join(b, "wagon_no", "inner").where(cond)
            .select("wagon_no", "act_id_a", "contract_id_a", "act_id_b", "contract_id_b",
                    F.greatest("valid_from_a", "valid_from_b").alias("overlap_start"),
                    F.least("valid_to_a", "valid_to_b").alias("overlap_end")))


def fleet_owner_snapshot(wagons: DataFrame, history: DataFrame, on_date, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Owner of every wagon on one date with status no_history, no_cover or covered."""
    probes = wagons.select("wagon_no").distinct().withColumn("doc_date", F.lit(on_date).cast("date"))
    owners = owner_as_of(probes, history, cfg).drop("doc_date")
    known = history.select("wagon_no").distinct().withColumn("_known", F.lit(True))
    return (probes.select("wagon_no").join(known, "wagon_no", "left").join(owners, "wagon_no", "left")
            .select("wagon_no",
                    F.when(F.col("_known").isNull(), F.lit("no_history"))
                    .when(F.col("owner").isNull(), F.lit("no_cover")).otherwise(F.lit("covered")).alias("status"),
                    "owner", "ownership", "begin_date", "end_date"))


# ---------------------------------------------------------------- jobs over a landing folder

def lease_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Lease history chained from the three lease tables of ``root``."""
    t = TableSource(spark, root)
    return lease_history(*t.lease_snapshot)


def changelog_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    """Owner change log of ``root`` as validity intervals."""
    return changelog_intervals(TableSource(spark, root).owner_changes).select(
        "wagon_no", "begin_date", "partner_id", "created_at", "end_date")


def owner_spells_job(spark: SparkSession, root: str) -> DataFrame:
    """Owner spells of every leased wagon over 2019-2022."""
    return owner_spells(lease_history_job(spark, root), dt.date(2019, 1, 1), dt.date(2022, 12, 31))


def contract_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping qualifying lease contracts with different partners."""
    return contract_overlaps(lease_history_job(spark, root))


def fleet_owner_snapshot_job(spark: SparkSession, root: str, on_date=None) -> DataFrame:
    """Owner of every known wagon on ``on_date`` (default 2022-06-30)."""
    t = TableSource(spark, root)
    wagons = t.wagon_master.select("wagon_no").unionByName(t.lease_act_wagons.select("wagon_no"))
    return fleet_owner_snapshot(wagons, lease_history(*t.lease_snapshot), on_date or dt.date(2022, 6, 30))


# ---------------------------------------------------------------- reference SQL

HISTORY_CTE = """
hist AS (
  SELECT a.act_id, a.wagon_no, a.contract_id, a.act_type, c.partner_id, c.begin_date, c.end_date, p.short_name
  FROM (SELECT DISTINCT act_id, wagon_no, contract_id, act_type FROM lease_act_wagons) a
  JOIN lease_contracts c ON c.contract_id = a.contract_id
  JOIN partners p ON p.partner_id = c.partner_id
),
q AS (
  SELECT *, coalesce(begin_date, DATE '1000-01-01') AS valid_from, coalesce(end_date, DATE '9999-12-31') AS valid_to
  FROM hist WHERE act_type IS NULL OR act_type = 'K1'
)"""

LEASE_HISTORY_SQL = "WITH" + HISTORY_CTE + " SELECT * FROM hist"

CONTRACT_OVERLAPS_SQL = "WITH" + HISTORY_CTE + """,
qd AS (SELECT DISTINCT wagon_no, act_id, contract_id, partner_id, valid_from, valid_to FROM q WHERE valid_from <= valid_to)
SELECT a.wagon_no, a.act_id AS act_id_a, a.contract_id AS contract_id_a, b.act_id AS act_id_b,
  b.contract_id AS contract_id_b, greatest(a.valid_from, b.valid_from) AS overlap_start,
  least(a.valid_to, b.valid_to) AS overlap_end
FROM qd a JOIN qd b ON a.wagon_no = b.wagon_no
WHERE (a.contract_id, a.act_id) < (b.contract_id, b.act_id) AND a.partner_id <> b.partner_id
  AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to"""

FLEET_OWNER_SNAPSHOT_SQL = "WITH" + HISTORY_CTE + """,
w AS (SELECT wagon_no FROM wagon_master UNION SELECT wagon_no FROM lease_act_wagons),
best AS (
  SELECT * FROM (
    SELECT w.wagon_no, q.short_name, q.begin_date, q.end_date,
      row_number() OVER (PARTITION BY w.wagon_no ORDER BY (q.begin_date IS NULL) DESC, q.begin_date DESC,
                         q.contract_id DESC, q.act_id DESC) AS rn
    FROM w JOIN q ON q.wagon_no = w.wagon_no
    WHERE q.valid_from <= DATE '2022-06-30' AND DATE '2022-06-30' <= q.valid_to) WHERE rn = 1
)
SELECT w.wagon_no,
  CASE WHEN w.wagon_no NOT IN (SELECT wagon_no FROM hist) THEN 'no_history'
       WHEN b.wagon_no IS NULL THEN 'no_cover' ELSE 'covered' END AS status,
  CASE WHEN w.wagon_no NOT IN (SELECT wagon_no FROM hist) THEN 'ПАО "ПГК"'
       WHEN b.wagon_no IS NOT NULL THEN coalesce(b.short_name, 'ПАО "ПГК"') END AS owner,
  CASE WHEN w.wagon_no NOT IN (SELECT wagon_no FROM hist) THEN 'ПАО "ПГК"'
       WHEN b.wagon_no IS NOT NULL THEN
         CASE WHEN coalesce(b.short_name, 'ПАО "ПГК"') = 'ПАО "ПГК"' THEN 'ПАО "ПГК"' ELSE 'Арендодатель' END
  END AS ownership,
  CASE WHEN w.wagon_no NOT IN (SELECT wagon_no FROM hist) THEN DATE '1000-01-01'
       WHEN b.wagon_no IS NOT NULL THEN coalesce(b.begin_date, DATE '1000-01-01') END AS begin_date,
  CASE WHEN w.wagon_no NOT IN (SELECT wagon_no FROM hist) THEN DATE '9999-12-31'
       WHEN b.wagon_no IS NOT NULL THEN coalesce(b.end_date, DATE '9999-12-31') END AS end_date
FROM w LEFT JOIN best b ON b.wagon_no = w.wagon_no"""

OWNER_SPELLS_SQL = "WITH" + HISTORY_CTE + """,
days AS (
  SELECT q.*, d::DATE AS day FROM q,
    generate_series(greatest(q.valid_from, DATE '2019-01-01')::TIMESTAMP,
                    least(q.valid_to, DATE '2022-12-31')::TIMESTAMP, INTERVAL 1 DAY) g(d)
  WHERE greatest(q.valid_from, DATE '2019-01-01') <= least(q.valid_to, DATE '2022-12-31')
),
best AS (
  SELECT wagon_no, day, contract_id, coalesce(short_name, 'ПАО "ПГК"') AS owner FROM (
    SELECT *, row_number() OVER (PARTITION BY wagon_no, day ORDER BY (begin_date IS NULL) DESC, begin_date DESC,
                                 contract_id DESC, act_id DESC) AS rn FROM days) WHERE rn = 1
),
isl AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY wagon_no, owner, contract_id ORDER BY day) AS INTEGER) AS grp
  FROM best
)
SELECT wagon_no, owner, contract_id, min(day) AS spell_start, max(day) AS spell_end
FROM isl GROUP BY wagon_no, owner, contract_id, grp"""
