"""Writers of the published tables and the store of reusable stages.

Period tables are partitioned by posting period, and a run replaces exactly
its own period: the period's folder is overwritten as a unit, so classes or
wagons that vanished since the last run do not linger, and other periods are
never touched.

Stages are written to a fresh attempt folder and published by renaming a
small commit file into place. A reader only follows a committed pointer, so a
stage cut short by a lost executor or a stopped run is never read; its attempt
folder is simply left behind and a new attempt is made. Nothing is deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger.operators.versions import latest_per_key
from fleetledger.session import new_run_dir

COMMIT_FILE = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` by an atomic rename; False when it already exists."""
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(tmp, p))


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short digest of the names, sizes and modification times of the files under
    ``paths``, so that stages are not reused over changed input."""
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


class StageStore:
    """Stages of one run, stored under ``root``/``key``/``name``.

    ``key`` names everything that changes a stage's output (period, settings,
    input fingerprint), so a stage made for another period or other settings is
    never found.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key

    def path(self, name: str) -> str:
        return f"{self.root}/{self.key}/{name}"

    def names(self) -> list[str]:
        """Names of the stages started under this key, committed or not, sorted."""
        fs, p = _fs(self.spark, f"{self.root}/{self.key}")
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())

    def _commit_record(self, name: str) -> list[str] | None:
        text = _read_text(self.spark, f"{self.path(name)}/{COMMIT_FILE}")
        return text.split("\t") if text else None

    def committed(self, name: str) -> str | None:
        """The folder of the committed attempt of stage ``name``, if any."""
        rec = self._commit_record(name)
        return f"{self.path(name)}/{rec[0]}" if rec else None

    def note(self, name: str) -> str | None:
        """The note committed with stage ``name``."""
        rec = self._commit_record(name)
        return rec[1] if rec and len(rec) > 1 else None

    def read(self, name: str) -> DataFrame | None:
        where = self.committed(name)
        return self.spark.read.parquet(where) if where else None

    def write(self, name: str, df: DataFrame, note: str = "") -> DataFrame:
        """Write ``df`` as a new attempt of stage ``name`` and commit it with a one-line
        ``note``, unless another attempt committed first; returns the committed stage
        read back."""
        attempt = f"attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.path(name)}/{attempt}")
        _publish_text(self.spark, f"{self.path(name)}/{COMMIT_FILE}", f"{attempt}\t{note}")
        return self.read(name)

    def get_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The committed stage ``name``, building and committing it first when missing."""
        done = self.read(name)
        return done if done is not None else self.write(name, build())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Later steps then start from committed files, whatever happens to the executors that made them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_period(df: DataFrame, table: str, year: int, period: int,
                     partition_by: Sequence[str] = ()) -> None:
    """Replace the ``year``/``period`` partition of ``table`` with ``df``.

    Only that period's folder is rewritten; ``partition_by`` adds finer
    partitions inside it. ``df`` must hold only rows of that period.
    """
    target = f"{table.rstrip('/')}/fiscal_year={year}/fiscal_period={period}"
    (df.drop("fiscal_year", "fiscal_period").write
     .option("partitionOverwriteMode", "static").mode("overwrite")
     .partitionBy(*partition_by).parquet(target))


def read_partitioned(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """A table written by ``overwrite_period``, with its partition columns.

    A table that may hold no rows yet needs its ``schema``, as it has no file to tell it.
    """
    reader = spark.read.option("basePath", table)
    return (reader.schema(schema) if schema else reader).parquet(table)


@dataclass
class KeyedTable:
    """A Parquet table with one row per whole-number ``key``, in folders of neighbouring keys.

    A merge rewrites only the folders that hold keys of the batch, by Spark's dynamic partition
    overwrite. A key never changes its folder, so no other folder can hold an older row of it.
    """

    spark: SparkSession
    path: str
    key: str
    schema: StructType
    keys_per_folder: int = 4_000_000
    #: A folder is written by up to this many tasks, each with its own neighbouring keys.
    slices: int = 8

    def _rows(self) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema).withColumn("key_range", F.lit(0).cast("bigint"))
        empty.write.mode("ignore").partitionBy("key_range").parquet(self.path)
        return self.spark.read.schema(empty.schema).parquet(self.path)

    def read(self) -> DataFrame:
        """The table, empty before the first merge."""
        return self._rows().select(*self.schema.fieldNames())

    def in_folders(self, folders: Sequence[int]) -> DataFrame:
        """The rows of some ``folders``, each with its folder as ``key_range``."""
        return self._rows().where(F.col("key_range").isin(list(folders)))

    def merge_latest(self, batch: DataFrame, order: Sequence[str]) -> list[int]:
        """Let every key keep its row with the largest ``order`` tuple (NULL lowest) of the table and the batch.

        Returns the folders that hold keys of the batch. ``batch`` is read twice, once for its keys alone. Merging
        a batch again, or batches in another order, leaves the same table; so a merge that was stopped half-way
        is simply done again. Folders without a newer row are not written.
        """
        key_range = F.floor(F.col(self.key) / self.keys_per_folder).cast("bigint")
        batch = batch.select(*self.schema.fieldNames()).withColumn("key_range", key_range)
        folders = [r[0] for r in batch.select("key_range").distinct().collect()]
        if not folders:
            return []
        # Old and new rows of a key meet in one shuffle, by neighbouring keys, and go from there to their folder.
        # Of equal rows the held one stays. Spark replaces the old files only when all new ones are written.
        dealt = (self.in_folders(folders).withColumn("_held", F.lit(True)).unionByName(batch.withColumn("_held", F.lit(False)))
                 .withColumn("_slice", F.floor(F.col(self.key) * self.slices / self.keys_per_folder)).repartition("key_range", "_slice"))
        merged = latest_per_key(dealt, ["key_range", "_slice", self.key], order).drop("_slice").persist(StorageLevel.DISK_ONLY)
        changed = [r[0] for r in merged.where("not _held").select("key_range").distinct().collect()]
        if changed:
            (merged.where(F.col("key_range").isin(changed)).drop("_held").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("key_range").parquet(self.path))
        merged.unpersist()
        return folders
