"""Parquet scans of the landed tables, always with their declared schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetledger.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the read
    stays a plain relation; callers add ``where``/``select`` on top.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class TableSource:
    """Lazy handles on the tables of one landing folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = read_table(self.spark, self.root, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def lease_snapshot(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The three lease tables, read together as one snapshot."""
        return self.lease_act_wagons, self.lease_contracts, self.partners


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream of its files, with its declared schema.

    A table landed as a folder of files streams that folder; a table landed as
    one file streams the landing folder filtered to that file name, so new
    files under the same name pattern are picked up as they arrive.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
