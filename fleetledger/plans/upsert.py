"""The current-ledger table: one row per line, kept up to date batch by batch.

Each landed batch is merged by line_id so a line is replaced only by a later
posting (then a larger amount, NULL lowest). The merge is a max over
(posted_at, amount, row), so merging a batch twice or batches in another order
gives the same table. Every merge records the batch's bounds in a log beside
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.plans.ledger import CURRENT_LINES_CTE, VERSION_ORDER
from fleetledger.plans.publish import published_table
from fleetledger.schemas import SCHEMAS
from fleetledger.sinks import KeyedTable
from fleetledger.sources import TableSource

BATCH_LOG = "_batches"


def current_ledger_table(spark: SparkSession, path: str) -> KeyedTable:
    """The current-ledger table at ``path``."""
    return KeyedTable(spark, path, "line_id", SCHEMAS["ledger_lines"])


def batch_bounds(batch: DataFrame, label: str) -> DataFrame:
    """One row describing a landed batch: rows, distinct lines and posted_at range."""
    return batch.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("line_id").alias("lines"),
                     F.min("posted_at").alias("first_posted_at"), F.max("posted_at").alias("last_posted_at"),
                     ).select(F.lit(label).alias("batch"), "*")


def merge_batch(table: KeyedTable, batch: DataFrame, label: str) -> None:
    """Merge one landed batch into ``table`` and record its bounds under ``label``."""
    table.merge_latest(batch, VERSION_ORDER)
    (batch_bounds(batch, label).withColumn("merged_at", F.current_timestamp())
     .write.mode("overwrite").parquet(f"{table.path}/{BATCH_LOG}/batch={label}"))


def batch_log(spark: SparkSession, table: KeyedTable) -> DataFrame:
    return spark.read.parquet(f"{table.path}/{BATCH_LOG}")


def ledger_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Land the ledger of ``root`` into the current-ledger table, one batch per
    posting year, and return the table. A rerun changes nothing.

    The newest year comes first: it is the one still running, and every merge rewrites what came before it.
    """
    t = current_ledger_table(spark, table or published_table(spark, root, "current_ledger"))
    ledger = TableSource(spark, root).ledger_lines
    for y in sorted((r[0] for r in ledger.select(F.year("posted_at")).distinct().collect()), reverse=True):
        merge_batch(t, ledger.where(F.year("posted_at") == y), f"posted-{y}")
    return t.read()


# DuckDB statement over a view named after the landed table; tests compare the job with it.
LEDGER_UPSERT_SQL = "WITH" + CURRENT_LINES_CTE + " SELECT * FROM cur"
