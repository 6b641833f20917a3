"""Totals: grouped sums with a grand-total row, cross-tabs and fixed-row statements.

A total row is computed by its own global aggregate rather than a grouping
set, so it exists even when there are no detail rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def money(col: Column, scale: int = 2) -> Column:
    return col.cast(f"decimal(38,{scale})")


def conditional_sum(value: str, cond: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; NULL when no row does."""
    return F.sum(F.when(cond, F.col(value)))


def zero(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def with_total(detail: DataFrame, total: DataFrame) -> DataFrame:
    """Detail rows flagged ``is_total = false`` followed by total rows flagged true;
    columns absent from the total rows are NULL there."""
    d = detail.withColumn("is_total", F.lit(False))
    t = total.withColumn("is_total", F.lit(True))
    return d.unionByName(t, allowMissingColumns=True).select(*d.columns)


def sums_with_total(df: DataFrame, keys: Sequence[str], measures: dict[str, Column],
                    zero_in_total: Sequence[str] = (), scale: int = 2) -> DataFrame:
    """One row per ``keys`` with the ``measures`` aggregates, plus one total row
    aggregating every input row; ``zero_in_total`` measures read 0 there when empty."""
    detail = df.groupBy(*keys).agg(*[money(e, scale).alias(n) for n, e in measures.items()])
    total = df.agg(*[money(zero(e) if n in zero_in_total else e, scale).alias(n)
                     for n, e in measures.items()])
    for k in keys:
        total = total.withColumn(k, F.lit(None).cast(df.schema[k].dataType))
    return with_total(detail, total.select(*keys, *measures))


def crosstab_measures(value: str, pivot: str, pivot_values: Sequence, prefix: str) -> dict[str, Column]:
    """One conditional sum per pivot value (NULL where a row has no such line) and the row sum."""
    m = {f"{prefix}{v}": conditional_sum(value, F.col(pivot) == F.lit(v)) for v in pivot_values}
    m[value] = F.sum(value)
    return m


def stack_rows(one_row: DataFrame, rows: Sequence[tuple[int, str, dict[str, Column]]],
               measures: Sequence[str], scale: int = 6) -> DataFrame:
    """Expand a one-row frame into labelled statement rows ``(row_no, label, measures...)``.

    ``rows`` gives, per output row, its number, label and one expression per
    measure over the columns of ``one_row``.
    """
    structs = [F.struct(F.lit(n).cast("int").alias("row_no"), F.lit(label).alias("label"),
                        *[money(exprs[m], scale).alias(m) for m in measures])
               for n, label, exprs in rows]
    return one_row.select(F.inline(F.array(*structs)))
