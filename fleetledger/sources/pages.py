"""Stored listing pages, selected by the page number in their url."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def page_number(url: Column) -> Column:
    """Integer value of the url's ``page`` query parameter; NULL when absent or not a number."""
    return F.regexp_extract(url, r"[?&]page=([0-9]+)(&|#|$)", 1).try_cast("long")


def pages_in_range(pages: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Pages whose page number lies in ``[first, last)``; both bounds are optional.

    With no bound every page is kept, including those without a page number.
    """
    if first is None and last is None:
        return pages
    n = page_number(F.col("url"))
    cond = F.lit(True)
    if first is not None:
        cond = cond & (n >= F.lit(first))
    if last is not None:
        cond = cond & (n < F.lit(last))
    return pages.where(cond)
