"""The latest event of a key up to a day, for many probes at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_event(probes: DataFrame, events: DataFrame, key: str, day: str, event_day: str, before: bool = False) -> DataFrame:
    """``probes`` (distinct ``key``, ``day``) with the columns of the key's latest event on or before that day.

    ``before`` leaves out events of the day itself. Probes without an event drop out. ``events`` holds
    one row per ``key`` and ``event_day``, neither of them NULL. Both inputs are sorted together once,
    so the cost grows with their rows and not with the pairs they form.
    """
    rest = [c for c in events.columns if c != key]
    both = (events.select(key, F.unix_date(event_day).alias("_day"), F.struct(*rest).alias("_event"), F.lit(None).cast("date").alias(day))
            .unionByName(probes.select(key, F.unix_date(day).alias("_day"), day), allowMissingColumns=True))
    upto = Window.partitionBy(key).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1 if before else 0)
    return (both.withColumn("_event", F.last("_event", ignorenulls=True).over(upto))
            .where(F.col(day).isNotNull() & F.col("_event").isNotNull()).select(key, day, "_event.*"))
