"""Lookups from hand-kept sheets and master data that never multiply lines.

Identical repeated lookup rows collapse to one; a key with two different
non-NULL values is a conflict. The conflict is carried as a flag and raised
only where a line actually uses that key, so a bad sheet row that no line
needs does not stop a run, while one that would change a cost does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_lookup(df: DataFrame, key: str | list[str], value: str, name: str) -> DataFrame:
    """``key`` -> ``value`` with NULL values ignored, one row per key.

    Columns: the key columns, ``value`` and ``<value>__conflict`` (boolean).
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys)
            .agg(F.min(value).alias(value), (F.min(value) != F.max(value)).alias(f"{value}__conflict")))


def checked(value: str, name: str, key: str | Column, what: str | None = None) -> Column:
    """The looked-up ``value``, failing the job if its key has conflicting values.

    ``what`` names the looked-up column in the error when ``value`` is a
    renamed copy of it.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    msg = F.concat(F.lit(f"lookup {name}: key "), key_col.cast("string"),
                   F.lit(f" has more than one {what or value}"))
    return F.when(F.col(f"{value}__conflict"), F.raise_error(msg)).otherwise(F.col(value))


def first_by_row(df: DataFrame, key: str, row: str) -> DataFrame:
    """One row per ``key``: the one with the smallest ``row`` number (the first in the
    source sheet), with ``repeats`` = number of rows sharing the key."""
    rest = [c for c in df.columns if c not in (key, row)]
    return (df.groupBy(key)
            .agg(F.min(F.struct(row, *rest)).alias("_first"), F.count(F.lit(1)).alias("repeats"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in [row] + rest], "repeats"))
