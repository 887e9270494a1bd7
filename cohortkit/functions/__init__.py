"""Column expressions shared by the operators."""

from cohortkit.functions.expressions import (
    assign_bands,
    is_missing,
    parse_decimal,
    quoted,
    render_text,
    utc_day_number,
    utc_day_start,
    utc_month,
    weighted_sum,
)

__all__ = [
    "assign_bands",
    "is_missing",
    "parse_decimal",
    "quoted",
    "render_text",
    "utc_day_number",
    "utc_day_start",
    "utc_month",
    "weighted_sum",
]
