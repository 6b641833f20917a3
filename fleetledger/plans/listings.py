"""Car listings from stored web pages.

Pages are parsed inside Spark tasks (``mapInArrow``, a few pages at a time, so
that a task never holds the items of many); everything after the parse (deduplication, price history,
statistics, the CSV export) is plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetledger.functions import microdata, strip_unit
from fleetledger.operators.quantiles import join_on_keys, lower_median_of_counts, value_counts
from fleetledger.session import session_settings
from fleetledger.sinks import new_run_dir, stored
from fleetledger.sources import TableSource
from fleetledger.sources.pages import pages_in_range

# The page parser travels to the workers by value, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(microdata)

CAR_TYPE = "http://schema.org/Car"
# Output column and the microdata property it comes from, in export order.
CAR_FIELDS = (
    ("brand", "brand"), ("name", "name"), ("color", "color"), ("fuel_type", "fuelType"),
    ("href", "url"), ("year", "productionDate"), ("transmission", "vehicleTransmission"),
    ("power", "enginePower"), ("engine_displacement", "engineDisplacement"), ("price", "price"),
)
FIELD_NAMES = [c for c, _ in CAR_FIELDS]
# CSV header of the export, one title per field above.
CSV_HEADER = ("Бренд", "Модель", "Цвет", "Тип топлива", "Ссылка", "Год", "Трансмиссия", "Мощность",
              "Объем двигателя", "Цена")
CSV_ENCODING = "windows-1251"
# Fields cut at the first ASCII space (``149 л.с.`` gives ``149``).
UNIT_FIELDS = ("power", "engine_displacement")

# Pages whose items a task holds at a time.
PAGES_AT_ONCE = 100
# A page is a long row: by thousands, as Spark reads rows and hands them to Python, pages would fill an executor.
PAGE_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": str(PAGES_AT_ONCE),
                 "spark.sql.execution.arrow.maxRecordsPerBatch": str(PAGES_AT_ONCE),
                 "spark.sql.files.maxRecordsPerFile": "100000"}
# Grouping whole cars makes each task hold all that it reads. With these a task reads one file of stored cars,
# and few megabytes after a shuffle, however many cars there are.
CAR_SETTINGS = {"spark.sql.files.maxPartitionBytes": "4m", "spark.sql.files.openCostInBytes": "4m",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

LISTING_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("item_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in FIELD_NAMES])


def _parse_pages(item_type: str, props: tuple[str, ...], carry: tuple[str, ...] = ()):
    columns = LISTING_SCHEMA.fieldNames() + list(carry)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                pages = batch.slice(at, PAGES_AT_ONCE)
                items = [(j, i, values) for j, html in enumerate(pages.column("html").to_pylist())
                         for i, values in enumerate(microdata.extract_items(html, item_type, props), start=1)]
                page = pa.array([j for j, _, _ in items], pa.int32())
                texts = [pa.array([values[k] for _, _, values in items], pa.string()) for k in range(len(props))]
                yield pa.RecordBatch.from_arrays(
                    [pages.column("page_id").take(page), pa.array([i for _, i, _ in items], pa.int32()), *texts,
                     *[pages.column(c).take(page) for c in carry]], names=columns)
    return parse


def extract_cars(pages: DataFrame, item_type: str = CAR_TYPE, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per car item of ``pages`` (``page_id``, ``html``): ``page_id``, ``item_no``
    (1-based within the page) and the ten text fields, units stripped, followed by
    the page columns named in ``carry``."""
    props = tuple(p for _, p in CAR_FIELDS)
    schema = T.StructType(LISTING_SCHEMA.fields + [pages.schema[c] for c in carry])
    raw = pages.select("page_id", "html", *carry).mapInArrow(_parse_pages(item_type, props, tuple(carry)), schema)
    return raw.withColumns({c: strip_unit(F.col(c)) for c in UNIT_FIELDS})


def stored_cars(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``extract_cars``, stored, so that each page is read and parsed once, ``PAGES_AT_ONCE`` at a time."""
    with session_settings(pages.sparkSession, PAGE_SETTINGS):
        return stored(extract_cars(pages, carry=carry), "car-listings")


def car_listings(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Car items of the stored pages, optionally of the page range ``[first, last)``."""
    return stored_cars(pages_in_range(TableSource(spark, root).listing_pages, first, last))


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Car items with their page's fetch time."""
    pages = TableSource(spark, root).listing_pages
    return stored_cars(pages, carry=("fetched_at",))


def all_listings(spark: SparkSession, root: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Car items of the listing pages and of the dealers' stock pages."""
    tables = TableSource(spark, root)
    return stored_cars(tables.listing_pages.unionByName(tables.dealer_pages), carry=carry)


def _observed_order() -> list[Column]:
    # Later fetch first, then the larger page, then the earlier item on the page.
    return [F.col("fetched_at"), F.col("page_id"), -F.col("item_no")]


def latest_offers(obs: DataFrame) -> DataFrame:
    """One row per non-NULL ``href``: its latest observation and ``sightings``.

    A plain aggregate of a struct: partial aggregation before the shuffle keeps
    a much-repeated offer to one row per map task.
    """
    rest = [c for c in FIELD_NAMES if c != "href"] + ["page_id", "fetched_at"]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(_observed_order())], *rest)
    return (obs.where(F.col("href").isNotNull())
            .groupBy("href")
            .agg(F.max(packed).alias("_latest"), F.count(F.lit(1)).alias("sightings"))
            .select("href", *[F.col(f"_latest.{c}").alias(c) for c in rest], "sightings"))


def listing_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The latest observation of each offer, stored."""
    seen = observations(spark, root)
    with session_settings(spark, CAR_SETTINGS):
        return stored(latest_offers(seen), "current-offers")


def price_changes(obs: DataFrame) -> DataFrame:
    """Observations whose price text differs from the previous one of the same offer."""
    w = Window.partitionBy("href").orderBy("fetched_at", "page_id", "item_no")
    seen = (obs.where(F.col("href").isNotNull() & F.col("price").isNotNull())
            .select("href", "price", "fetched_at", "page_id", "item_no")
            .withColumn("prev_price", F.lag("price").over(w))
            .withColumn("prev_fetched_at", F.lag("fetched_at").over(w)))
    return (seen.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("href", "prev_price", "price", "prev_fetched_at", "fetched_at"))


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return price_changes(observations(spark, root))


def price_value(price: Column) -> Column:
    """The value of a price of ASCII digits only, else NULL.

    Decimals hold 37 digits; a longer price counts as 10^37, above all others.
    """
    digits = F.regexp_replace(price, "^0+(?=[0-9])", "")
    return F.when(price.rlike(r"^[0-9]+\z"), F.when(F.length(digits) > 37, F.lit("1" + 37 * "0")).otherwise(digits).cast("decimal(38,0)"))


def as_long(value: Column) -> Column:
    """A price as a long; NULL when it is too large for one."""
    return value.try_cast("long")


def mean_price(value: Column, n: Column) -> Column:
    """Mean of prices that occur ``n`` times each: exact, or in doubles where a price does not fit a long."""
    exact = F.try_sum(F.try_multiply(value, n)).cast("double")
    return F.when(F.max(value) < F.lit(10 ** 18), exact).otherwise(F.sum(value.cast("double") * n)) / F.sum(F.when(value.isNotNull(), n))


def priced_offers(offers: DataFrame) -> DataFrame:
    """Offers whose price is ASCII digits only, with its ``price_value``."""
    return offers.withColumn("price_value", price_value(F.col("price"))).where(F.col("price_value").isNotNull())


def price_stats(offers: DataFrame, keys: list[str]) -> DataFrame:
    """Count, min, max, lower median and mean of ``price_value`` per ``keys`` (NULL keys group).

    A price too large for a long still counts, and is NULL where it would be returned. The median is exact: prices are first counted per (keys, price), which
    bounds the data per group by its distinct prices, and a model's distinct
    prices are then split into value buckets so that no group is sorted in
    one task.
    """
    counted = value_counts(offers, keys, "price_value")
    summary = counted.groupBy(*keys).agg(
        F.sum("n").alias("offers"), as_long(F.min("price_value")).alias("min_price"),
        as_long(F.max("price_value")).alias("max_price"), mean_price(F.col("price_value"), F.col("n")).alias("mean_price"))
    median = lower_median_of_counts(counted, keys, "price_value", name="median_price").drop("count")
    return (join_on_keys(summary, median, keys)
            .select(*keys, "offers", "min_price", "max_price", as_long(F.col("median_price")).alias("median_price"), "mean_price"))


def listing_price_by_model(spark: SparkSession, root: str) -> DataFrame:
    return price_stats(priced_offers(listing_dedup(spark, root)), ["brand", "name", "year"])


def offer_mix(offers: DataFrame) -> DataFrame:
    """Per ``brand``, ``fuel_type`` and ``transmission`` (NULLs group): ``offers``,
    their ``share`` of the brand's offers, ``priced`` = offers with a digits-only
    price and their ``mean_price`` (NULL when none is priced).

    One aggregate, combined map-side; the brand total is a window over the
    aggregated rows, so a brand costs one row per fuel and transmission pair.
    """
    value = price_value(F.col("price"))
    per_pair = offers.groupBy("brand", "fuel_type", "transmission").agg(
        F.count(F.lit(1)).alias("offers"), F.count(value).alias("priced"),
        mean_price(value, F.lit(1)).alias("mean_price"))
    brand_total = F.sum("offers").over(Window.partitionBy("brand"))
    return per_pair.select(
        "brand", "fuel_type", "transmission", "offers",
        (F.col("offers") / brand_total).alias("share"), "priced", "mean_price")


def listing_mix(spark: SparkSession, root: str) -> DataFrame:
    """Fuel and transmission mix of each brand's current offers."""
    return offer_mix(listing_dedup(spark, root))


def approx_price_quantiles(offers: DataFrame, key: str, quantiles=(0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate price quantiles per ``key`` with a mergeable sketch (rank error
    at most n / ``accuracy``), combined map-side before the shuffle."""
    q = F.percentile_approx("price_value", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (offers.groupBy(key).agg(F.count(F.lit(1)).alias("offers"), q.alias("_q"))
            .select(key, "offers", *[as_long(F.col("_q")[i]).alias(n) for i, n in enumerate(names)]))


def approx_listing_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles(priced_offers(listing_dedup(spark, root)), "brand")


def codepage_pattern(encoding: str = CSV_ENCODING) -> str:
    """Java regex matching one character that a single-byte ``encoding`` cannot hold.

    The class is built from the codec itself: every character that one of
    the 256 byte values decodes to.
    """
    held = bytes(range(256)).decode(encoding, errors="ignore")
    return "[^" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in held) + "]"


def unmappable(col: Column, encoding: str = CSV_ENCODING) -> Column:
    """True when ``col`` holds a character the code page cannot hold."""
    return col.rlike(codepage_pattern(encoding))


def _csv_field(col: Column) -> Column:
    """A field as written: quoted only when it holds ``;``, a quote or a line break; NULL as empty."""
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(col.rlike('[;"\\r\\n]'), quoted).otherwise(col), F.lit(""))


def write_listing_csv(listings: DataFrame, path: str, encoding: str = CSV_ENCODING) -> None:
    """Write the ten fields under the Russian header: ``;``-separated, CRLF, in ``encoding``.

    The folder replaces any earlier output. Its part files, joined in name order, are one
    CSV: tasks write them in parallel, and the header is in the first. Characters that
    the code page cannot hold are written as ``?``.
    """
    spark = listings.sparkSession
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")  # code pages besides the Unicode ones
    lines = listings.select(F.concat_ws(";", *[_csv_field(F.col(c)) for c in FIELD_NAMES]).alias("line"))
    header = spark.range(1, numPartitions=1).select(F.lit(";".join(CSV_HEADER)).alias("line"))
    held = F.regexp_replace("line", codepage_pattern(encoding), "?")
    # The text writer passes bytes on as they are, so the encoded line goes out unchanged.
    (header.unionByName(lines).select(F.encode(held, encoding).cast("string").alias("value"))
     .write.mode("overwrite").option("lineSep", "\r\n").text(path))


def read_listing_csv(spark: SparkSession, path: str, encoding: str = CSV_ENCODING) -> DataFrame:
    """All records of a written export, the header's among them; empty fields are NULL."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    records = spark.read.csv(path, schema=", ".join(f"{c} string" for c in FIELD_NAMES), sep=";", quote='"', escape='"', encoding=encoding,
                             lineSep="\r\n", multiLine=True, mode="FAILFAST")
    return records.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in FIELD_NAMES])


def export_round_trip(listings: DataFrame, path: str, encoding: str = CSV_ENCODING) -> DataFrame:
    """Export ``listings`` to ``path``, read the file back and set its records against what was sent.

    One row per distinct record: ``file_rows`` in the file, ``listings`` that should read so, and
    ``lost_characters`` of them, which the code page cannot hold. The export is whole where both counts agree.
    """
    write_listing_csv(listings, path, encoding)
    lost = codepage_pattern(encoding)
    counts = lambda rows, sent, gone: [rows.cast("long").alias("file_rows"), sent.cast("long").alias("listings"), gone.cast("long").alias("lost_characters")]
    none, one = F.lit(0), F.lit(1)
    sent = listings.select(*[F.nullif(F.regexp_replace(c, lost, "?"), F.lit("")).alias(c) for c in FIELD_NAMES],
                           *counts(none, one, F.regexp_count(F.concat_ws("", *FIELD_NAMES), F.lit(lost))))
    back = read_listing_csv(listings.sparkSession, path, encoding).select(*FIELD_NAMES, *counts(one, none, none))
    # The one header record is no listing, even if a listing reads the same.
    header = listings.sparkSession.range(1).select(*[F.lit(t).alias(c) for c, t in zip(FIELD_NAMES, CSV_HEADER)], *counts(-one, none, none))
    return (sent.unionByName(back).unionByName(header).groupBy(*FIELD_NAMES)
            .agg(*[F.sum(c).alias(c) for c in ("file_rows", "listings", "lost_characters")])
            .where("file_rows <> 0 or listings <> 0"))


def listing_export_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export every car listing to the legacy CSV and prove that the file holds them."""
    listings = all_listings(spark, root).select(*FIELD_NAMES)
    with session_settings(spark, CAR_SETTINGS):
        return stored(export_round_trip(listings, path or new_run_dir(spark, "listing-export")), "export-records")


def unmappable_characters(listings: DataFrame, encoding: str = CSV_ENCODING) -> DataFrame:
    """``character, occurrences`` of what the code page cannot hold in the ten fields."""
    text = F.concat_ws("", *FIELD_NAMES)
    return (listings.select(F.explode(F.regexp_extract_all(text, F.lit(codepage_pattern(encoding)), F.lit(0))).alias("character"))
            .groupBy("character").agg(F.count("*").alias("occurrences")))


def write_counting_lossy(listings: DataFrame, path: str, encoding: str = CSV_ENCODING) -> int:
    """``write_listing_csv``, with ``unmappable_characters`` published beside it as
    ``<path>-unmappable``; returns how many rows hold such a character."""
    from pyspark.sql import Observation

    lossy = F.greatest(*[F.coalesce(unmappable(F.col(c), encoding), F.lit(False)).cast("int")
                         for c in FIELD_NAMES])
    obs = Observation("listing_export")
    write_listing_csv(listings.observe(obs, F.coalesce(F.sum(lossy), F.lit(0)).alias("lossy_rows")), path, encoding)
    unmappable_characters(listings, encoding).write.mode("overwrite").parquet(f"{path.rstrip('/')}-unmappable")
    return int(obs.get["lossy_rows"])


def export_listings(spark: SparkSession, root: str, path: str, first: int | None = None,
                    last: int | None = None) -> int:
    """Write the car listings of pages ``[first, last)`` to ``path``; returns the
    number of rows with characters the code page cannot hold."""
    return write_counting_lossy(car_listings(spark, root, first, last), path)


def listing_export(spark: SparkSession, root: str, path: str | None = None, first: int | None = None,
                   last: int | None = None) -> DataFrame:
    """The listing export job: writes the CSV (under the session's work folder
    unless ``path`` is given) and returns the exported car listings."""
    from fleetledger.session import work_dir

    path = path or f"{work_dir(spark)}/listing_export"
    lossy = export_listings(spark, root, path, first, last)
    if lossy:
        import logging

        logging.getLogger(__name__).warning("%d exported listing rows hold characters %s cannot hold",
                                            lossy, CSV_ENCODING)
    return car_listings(spark, root, first, last)
