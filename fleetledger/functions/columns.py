"""Scalar column functions of the report."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger import config as C


def previous_period(run_date: Column | str) -> tuple[Column, Column]:
    """Year and month of the calendar month before ``run_date`` (January gives December)."""
    d = F.add_months(F.trunc(F.to_date(F.col(run_date) if isinstance(run_date, str) else run_date), "month"), -1)
    return F.year(d), F.month(d)


def wagon_month_key(wagon_no: Column, doc_date: Column) -> Column:
    """Wagon number, unpadded month and year as one digit string: 50000001 on 2022-06-15
    gives ``5000000162022``; NULL when either input is NULL."""
    return F.concat(wagon_no.cast("string"), F.month(doc_date).cast("string"), F.year(doc_date).cast("string"))


def word_prefix_pattern(prefixes: Iterable[str]) -> str:
    """Regex matching any prefix at the start of a word, case-sensitively.

    A word starts at the beginning of the text or after a character that is not
    a Unicode letter, digit or underscore. The explicit class agrees between
    Java regexes and other engines, unlike ``\\b``.
    """
    alt = "|".join(re.escape(p) for p in prefixes)
    return r"(^|[^\p{L}\p{N}_])(" + alt + ")"


def word_prefix_match(col: Column, prefixes: Iterable[str]) -> Column:
    """True when ``col`` has a word starting with one of ``prefixes``; NULL stays NULL."""
    return col.rlike(word_prefix_pattern(prefixes))


def owner_alias(owner: Column, aliases=C.OWN_ALIASES, name=C.OWN_NAME) -> Column:
    """Exact alias names of the own fleet become one name."""
    return F.when(owner.isin(*aliases), F.lit(name)).otherwise(owner)


def null_safe_not_in(col: Column, values: Iterable) -> Column:
    """True when ``col`` is NULL or not among ``values`` (a missing value is kept)."""
    return col.isNull() | ~col.isin(*list(values))


def strip_unit(col: Column) -> Column:
    """Text before the first ASCII space (``1.6 LTR`` gives ``1.6``); other spaces do not split."""
    return F.substring_index(col, " ", 1)


def cast_identifier(col: Column) -> Column:
    """Integer identifier from text or a float-looking value (``'5.0'``), NULL when not a number."""
    return col.try_cast("decimal(20,0)").try_cast("long")


def period_label(year: Column, month: Column, months=C.MONTH_NAMES, suffix=C.PERIOD_LABEL_SUFFIX) -> Column:
    """``2022 июнь привлеченные`` for year 2022 and month 6."""
    names = F.array(*[F.lit(m) for m in months])
    return F.concat_ws(" ", year.cast("string"), F.element_at(names, month.cast("int")), F.lit(suffix))
