"""Current version of keyed rows: the latest posting wins, deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple.

    Ordering compares ``order`` columns left to right with NULL lowest, then the
    remaining columns, so ties between different rows are still settled the
    same way on every run and every partitioning. It is a plain aggregate of a
    struct, so Spark combines map-side before the shuffle: a key repeated many
    times costs one row per map task, not one row per copy.
    """
    key, order = list(key), list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (df.groupBy(*key).agg(F.max(packed).alias("_latest"))
            .select(*key, *[F.col(f"_latest.{c}").alias(c) for c in order + rest])
            .select(*df.columns))


def version_spans(df: DataFrame, key: str, posted: str, order: Sequence[str]) -> DataFrame:
    """Every version of each ``key`` that was the latest for a while, with ``superseded`` = when the next one was posted.

    The latest version of a key at any time t is the one row with ``posted <= t`` and ``superseded``
    NULL or later than t. So one pass answers for any number of times. ``order`` settles versions
    posted at the same time; of these, and of copies, one row is left before the keys are sorted.
    """
    kept = latest_per_key(df, [key, posted], order)
    return kept.withColumn("superseded", F.lead(posted).over(Window.partitionBy(key).orderBy(posted)))


def latest_in_selection(df: DataFrame, selected: Column, key: str, order: Sequence[str]) -> DataFrame:
    """Current versions of ``df`` (latest ``order`` per ``key``) that satisfy ``selected``.

    Exact even when older or newer versions of a key lie outside the
    selection, without shuffling whole rows of the unselected part: only the
    key and ordering columns of unselected rows travel, and only for keys that
    occur in the selection. ``selected`` should be a predicate the scan can push
    down (period and account filters on a partitioned ledger). ``order`` should
    hold the columns that ``selected`` reads, else a version inside that ties
    with one outside is kept.
    """
    order = list(order)
    inside = df.where(selected)
    outside = df.where(~F.coalesce(selected, F.lit(False))).select(key, *order)
    outside = outside.join(inside.select(key), key, "left_semi")
    newest_outside = outside.groupBy(key).agg(F.max(F.struct(*order)).alias("_outside"))
    current = latest_per_key(inside, [key], order)
    mine = F.struct(*[F.col(c) for c in order])
    return (current.join(newest_outside, key, "left")
            .where(F.col("_outside").isNull() | (mine >= F.col("_outside")))
            .drop("_outside"))
