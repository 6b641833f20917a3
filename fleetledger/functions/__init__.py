"""Column helpers: every function returns a Spark ``Column`` built from built-in
expressions, so it stays inside whole-stage code generation."""

from fleetledger.functions.columns import (
    cast_identifier,
    null_safe_not_in,
    owner_alias,
    period_label,
    previous_period,
    strip_unit,
    wagon_month_key,
    word_prefix_match,
    word_prefix_pattern,
)

__all__ = [
    "cast_identifier", "null_safe_not_in", "owner_alias", "period_label", "previous_period",
    "strip_unit", "wagon_month_key", "word_prefix_match", "word_prefix_pattern",
]
