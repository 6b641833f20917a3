"""Row numbers in a given order, without a single task that sorts everything."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.quantiles import join_on_keys
from fleetledger.sinks import stored


def numbered_rows(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Add ``name``: each row's number in its ``group``, from 1, by ascending ``order`` (NULL first).

    Rows are sorted over ranges of (group, order), so a large group spans many tasks. Each task
    counts its rows of a group; the counts of the tasks before it, one number a task and group, give the
    number its first row starts from. Rows that tie in ``order`` are numbered in no promised order.
    """
    keys = [*group, *order]
    rows = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()),
                  "sorted-rows").withColumn("_task", F.shiftright("_id", 33))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = (rows.groupBy(*group, "_task").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
            .select(*group, "_task", (F.col("_first") - F.coalesce(before, F.lit(0))).alias("_zero")))
    return (join_on_keys(rows, runs, [*group, "_task"])
            .withColumn(name, (F.col("_id") - F.col("_zero") + 1).cast("int")).drop("_id", "_task", "_zero"))
