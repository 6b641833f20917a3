"""Structured Streaming jobs over landed ledger and page files.

Every stream keeps its progress in a checkpoint folder and writes through a
sink that is safe to replay: the file sink for appends (exactly once through
its own log), and ``foreachBatch`` merges that give the same table when a batch
is replayed after a stop or a lost executor.

The ``*_job`` functions run a stream over everything landed so far
(``availableNow``) and return the table it maintains, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from fleetledger.config import DEFAULT, ReportConfig
from fleetledger.operators.totals import money, zero
from fleetledger.plans.ledger import CURRENT_LINES_CTE, VERSION_ORDER, backfill_wagon
from fleetledger.plans.listings import PAGE_SETTINGS, extract_cars
from fleetledger.plans.ownership import attach_owner, lease_history, owner_as_of, probes_of
from fleetledger.plans.publish import published_table
from fleetledger.plans.upsert import current_ledger_table, merge_batch
from fleetledger.schemas import SCHEMAS
from fleetledger.session import session_settings
from fleetledger.sinks import KeyedTable, StageStore, stored
from fleetledger.sources import TableSource, stream_table

UPSERT_COLUMNS = ["line_id", "fiscal_year", "fiscal_period", "doc_date", "posted_at", "wagon_no", "account",
                  "work_type", "amount"]
LATE_COLUMNS = ["line_id", "fiscal_year", "fiscal_period", "posted_at", "amount", "days_late"]
TOTALS_KEYS = ["fiscal_year", "fiscal_period", "account"]
ENRICHED_STREAM_COLUMNS = ["line_id", "fiscal_year", "fiscal_period", "wagon_no", "doc_date", "amount", "owner"]


def _tag(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:10]


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` over everything landed so far and wait for it to finish."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- current ledger

def upsert_stream(ledger: DataFrame, table: KeyedTable, checkpoint: str):
    """A stream writer merging every micro-batch of ``ledger`` into ``table``.

    A later posting of a line always wins over an earlier one, whatever order the
    batches arrive in, so a batch replayed after a stop changes nothing.
    """
    prefix = f"s{_tag(checkpoint)}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch, f"{prefix}-{batch_id}")

    return ledger.writeStream.foreachBatch(merge), checkpoint


def streaming_ledger_upsert(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or published_table(spark, root, "streams/current_ledger")
    table = current_ledger_table(spark, f"{out}/table")
    writer, ck = upsert_stream(stream_table(spark, root, "ledger_lines", max_files_per_trigger), table,
                               f"{out}/_checkpoint")
    run_available(writer, ck)
    return table.read().select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------- running period totals

TOTALS_SCHEMA = StructType([
    StructField("fiscal_year", IntegerType()), StructField("fiscal_period", IntegerType()),
    StructField("account", LongType()), StructField("lines", LongType()),
    StructField("amount", DecimalType(38, 2)),
])
#: All that is kept of a line: what orders its postings, which is also all that the totals are made of.
LINE_STATE_SCHEMA = StructType([SCHEMAS["ledger_lines"][c] for c in ["line_id", *VERSION_ORDER]])


def totals_stream(ledger: DataFrame, lines: KeyedTable, store: StageStore, checkpoint: str):
    """A stream writer keeping per-(period, account) totals of current lines.

    ``lines`` holds the current posting of every line, so a correction takes the place of what the
    replaced posting added. Totals are kept per folder of ``lines``: a micro-batch sums only the folders
    that hold its lines, takes over the other totals and commits both as its version. A replayed batch finds
    its version committed, or merges the same postings again and gets the same sums.
    """
    keys = ["key_range", *TOTALS_KEYS]

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"v{batch_id:012d}"
        if store.committed(name) is not None:
            return
        folders = lines.merge_latest(batch, VERSION_ORDER)
        totals = lines.in_folders(folders).groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), money(F.sum("amount")).alias("amount"))
        previous = latest_totals(store, below=name)
        if previous is not None:
            totals = totals.unionByName(previous.where(~F.col("key_range").isin(folders)))
        store.write(name, totals)

    return ledger.select(*LINE_STATE_SCHEMA.names).writeStream.foreachBatch(apply), checkpoint


def latest_totals(store: StageStore, below: str | None = None) -> DataFrame | None:
    """The totals per folder of lines of the last committed micro-batch (before ``below`` when given)."""
    for name in reversed(store.names()):
        if (below is None or name < below) and store.committed(name) is not None:
            return store.read(name)
    return None


def streaming_period_totals(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or published_table(spark, root, "streams/period_totals")
    store = StageStore(spark, out, "line-totals")
    lines = KeyedTable(spark, f"{out}/lines", "line_id", LINE_STATE_SCHEMA)
    writer, ck = totals_stream(stream_table(spark, root, "ledger_lines", max_files_per_trigger), lines, store,
                               f"{out}/_checkpoint")
    run_available(writer, ck)
    done = latest_totals(store)
    if done is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return done.groupBy(*TOTALS_KEYS).agg(F.sum("lines").alias("lines"), money(zero(F.sum("amount"))).alias("amount"))


# ---------------------------------------------------------------- late postings

def period_close(year, period):
    """Start of the 11th day of the month after the posting period."""
    first = F.make_date(year, period, F.lit(1))
    return F.date_add(F.add_months(first, 1), 10)


def late_postings_stream(ledger: DataFrame) -> DataFrame:
    """Lines of regular periods posted on or after their period's close, each
    distinct row once; only late rows are kept in the de-duplication state."""
    close = period_close(F.col("fiscal_year"), F.col("fiscal_period"))
    late = ledger.where(F.col("fiscal_period").between(1, 12)
                        & (F.col("posted_at") >= F.to_timestamp(close)))
    return (late.dropDuplicates()
            .select("line_id", "fiscal_year", "fiscal_period", "posted_at", "amount",
                    F.datediff(F.to_date("posted_at"), close).alias("days_late")))


def streaming_late_postings(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or published_table(spark, root, "streams/late_postings")
    alerts = late_postings_stream(stream_table(spark, root, "ledger_lines", max_files_per_trigger))
    run_available(alerts.writeStream.format("parquet").option("path", f"{out}/alerts"), f"{out}/_checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{out}/alerts").select(*LATE_COLUMNS)


# ---------------------------------------------------------------- listings from pages

LISTING_STREAM_COLUMNS = ["page_id", "item_no", "url", "fetched_at", "brand", "name", "color", "fuel_type",
                          "href", "year", "transmission", "power", "engine_displacement", "price"]


def listings_stream(pages: DataFrame) -> DataFrame:
    """Car listings of each arriving page, with the page's url and fetch time carried
    through the parser, so no stream-to-stream join is needed."""
    return extract_cars(pages, carry=("url", "fetched_at"))


def streaming_listing_ingest(spark: SparkSession, root: str, out: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or published_table(spark, root, "streams/listings")
    listings = listings_stream(stream_table(spark, root, "listing_pages", max_files_per_trigger))
    listings = listings.select(*LISTING_STREAM_COLUMNS)
    with session_settings(spark, PAGE_SETTINGS):
        run_available(listings.writeStream.format("parquet").option("path", f"{out}/listings"), f"{out}/_checkpoint")
    return spark.read.schema(listings.schema).parquet(f"{out}/listings").select(*LISTING_STREAM_COLUMNS)


# ---------------------------------------------------------------- owner enrichment

ENRICHED_STREAM_SCHEMA = StructType([*SCHEMAS["ledger_lines"].fields, StructField("filled_wagon_no", LongType()),
                                     StructField("owner", StringType()), StructField("is_repair", BooleanType())])


def enrich_postings(lines: DataFrame, tables: TableSource, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Postings with the recovered wagon and the owner on the document date; ``is_repair`` tells which lines need them."""
    repair = F.coalesce(F.col("account").isin(*cfg.repair_accounts) & F.col("work_type").isin(*cfg.repair_work_types), F.lit(False))
    lines = lines.withColumns({"is_repair": repair, "posted_wagon_no": F.col("wagon_no")})
    filled = backfill_wagon(lines.where("is_repair"), tables.work_orders, cfg)
    owners = owner_as_of(probes_of(filled), lease_history(*tables.lease_snapshot), cfg)
    others = lines.where("not is_repair").withColumn("owner", F.lit(None).cast("string"))
    rows = attach_owner(filled, owners, cfg).unionByName(others)
    return rows.withColumns({"filled_wagon_no": F.col("wagon_no"), "wagon_no": F.col("posted_wagon_no")}).select(*ENRICHED_STREAM_SCHEMA.names)


def owner_enrichment_stream(ledger: DataFrame, enriched: KeyedTable, tables: TableSource, checkpoint: str,
                            cfg: ReportConfig = DEFAULT):
    """A stream writer that enriches each micro-batch and merges it into ``enriched``, where the latest posting of a line wins.

    The lease and order tables are static lookups; only the postings of the
    batch are enriched, so the cost of a batch follows its size.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Stored first, as a merge reads its batch twice.
        enriched.merge_latest(stored(enrich_postings(batch, tables, cfg), "enriched-postings"), VERSION_ORDER)

    return ledger.writeStream.foreachBatch(apply), checkpoint


def streaming_owner_enrichment(spark: SparkSession, root: str, out: str | None = None,
                               max_files_per_trigger: int | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    out = out or published_table(spark, root, "streams/owner_enrichment")
    enriched = KeyedTable(spark, f"{out}/enriched", "line_id", ENRICHED_STREAM_SCHEMA)
    writer, ck = owner_enrichment_stream(stream_table(spark, root, "ledger_lines", max_files_per_trigger), enriched,
                                         TableSource(spark, root), f"{out}/_checkpoint", cfg)
    run_available(writer, ck)
    return enriched.read().where("is_repair").withColumn("wagon_no", F.col("filled_wagon_no")).select(*ENRICHED_STREAM_COLUMNS)


__all__ = [
    "streaming_ledger_upsert", "streaming_period_totals", "streaming_late_postings", "streaming_listing_ingest",
    "streaming_owner_enrichment", "upsert_stream", "totals_stream", "late_postings_stream", "listings_stream",
    "owner_enrichment_stream", "run_available",
]


# DuckDB statements over a view named after the landed table; tests compare the
# final tables of the streams with them.

STREAMING_LEDGER_UPSERT_SQL = "WITH" + CURRENT_LINES_CTE + """
SELECT line_id, fiscal_year, fiscal_period, doc_date, posted_at, wagon_no, account, work_type, amount FROM cur"""

STREAMING_PERIOD_TOTALS_SQL = "WITH" + CURRENT_LINES_CTE + """
SELECT fiscal_year, fiscal_period, account, count(*) AS lines,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM cur GROUP BY 1, 2, 3"""

STREAMING_LATE_POSTINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ledger_lines WHERE fiscal_period BETWEEN 1 AND 12),
c AS (SELECT *, CAST(make_date(fiscal_year, fiscal_period, 1) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS DATE) AS closes
      FROM d)
SELECT line_id, fiscal_year, fiscal_period, posted_at, amount,
  CAST(date_diff('day', closes, CAST(posted_at AS DATE)) AS INTEGER) AS days_late
FROM c WHERE posted_at >= CAST(closes AS TIMESTAMP)"""
