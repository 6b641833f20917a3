"""The history of every car offer as dated versions, kept up to date as pages arrive.

Two tables lie side by side. ``observations`` holds what was read of an offer each time one of its pages
was fetched, and ``versions`` the runs of equal observations. Both are cut into the same folders by a hash
of the offer's link. A batch of pages adds its observations and works out the versions of its folders anew,
so pages may arrive late, twice or in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.operators.versions import latest_per_key
from fleetledger.plans.listings import FIELD_NAMES, stored_cars
from fleetledger.session import new_run_dir
from fleetledger.sinks import stored
from fleetledger.sources import TableSource

FIELDS = [c for c in FIELD_NAMES if c != "href"]
FOLDERS = 64
#: The page stores; of an offer seen in both at one time, the dealer's page counts.
LISTINGS, DEALERS = 0, 1
OBSERVATION = "href string, fetched_at timestamp, store int, page_id bigint, item_no int, " + ", ".join(f"{c} string" for c in FIELDS)
VERSION = "href string, version int, valid_from timestamp, valid_to timestamp, " + ", ".join(f"{c} string" for c in FIELDS) + ", sightings bigint"


def offers_seen(pages: DataFrame, store: int) -> DataFrame:
    """What ``pages`` show of each offer. Of pages fetched at one time, those of the larger ``store`` number count."""
    seen = stored_cars(pages, carry=("fetched_at",)).where("href is not null")
    return seen.select("href", "fetched_at", F.lit(store).alias("store"), "page_id", "item_no", *FIELDS)


def offer_versions(observations: DataFrame) -> DataFrame:
    """Runs of an offer's successive observations with equal fields, one row each.

    ``observations`` hold one row per offer and fetch time. A return to old values starts a new version.
    """
    by_time = Window.partitionBy("href").orderBy("fetched_at")
    fields = F.struct(*FIELDS)
    changed = ~fields.eqNullSafe(F.lag(fields).over(by_time))  # true for the first one, too
    marked = observations.withColumn("_new", changed.cast("int"))
    runs = (marked.withColumn("version", F.sum("_new").over(by_time).cast("int"))
            .groupBy("href", "version", *FIELDS).agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("sightings")))
    until = F.lead("valid_from").over(Window.partitionBy("href").orderBy("version"))
    return runs.withColumn("valid_to", until).select("href", "version", "valid_from", "valid_to", *FIELDS, "sightings")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    empty = spark.createDataFrame([], f"{schema}, folder int")
    empty.write.mode("ignore").partitionBy("folder").parquet(path)
    return spark.read.schema(empty.schema).parquet(path)


def _replace_folders(rows: DataFrame, path: str) -> None:
    (rows.repartition("folder").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(path))


def add_observations(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Bring a batch of ``offers_seen`` into the history at ``table``.

    If a run stops on the way, the same batch is added again: nothing counts twice.
    """
    order = ["store", "page_id", "item_no"]
    folder = F.pmod(F.xxhash64("href"), F.lit(FOLDERS)).cast("int")
    batch = stored(latest_per_key(batch.withColumn("folder", folder), ["href", "fetched_at"], order), "offers-seen")
    touched = [r[0] for r in batch.select("folder").distinct().collect()]
    if not touched:
        return
    held = _table(spark, f"{table}/observations", OBSERVATION).where(F.col("folder").isin(touched))
    # Stored first, as the files it is made of are about to be replaced.
    merged = stored(latest_per_key(held.unionByName(batch), ["href", "fetched_at"], order), "observations")
    versions = stored(offer_versions(merged).withColumn("folder", folder), "versions")
    _replace_folders(merged, f"{table}/observations")
    _table(spark, f"{table}/versions", VERSION)
    _replace_folders(versions, f"{table}/versions")


def offer_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored versions of all offers."""
    return _table(spark, f"{table}/versions", VERSION).drop("folder")


def market_on(history: DataFrame, time) -> DataFrame:
    """The offers as they stood at ``time``."""
    return history.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))


def listing_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Bring both page stores into the offer history, one after the other, and return it."""
    table = table or new_run_dir(spark, "offer-history")
    tables = TableSource(spark, root)
    add_observations(spark, table, offers_seen(tables.dealer_pages, DEALERS))
    add_observations(spark, table, offers_seen(tables.listing_pages, LISTINGS))
    return offer_history(spark, table)
