"""Built-in Spark column expressions used throughout the library.

Everything here returns a ``Column`` made of JVM-side expressions, so the
operators that use them stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent, surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

MICROS_PER_DAY = 86_400_000_000


def quoted(name: str) -> Column:
    """Reference a column whose name may hold spaces, dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def parse_decimal(text: Column) -> Column:
    """Read text as a plain decimal number, or NULL when it is anything else.

    Unlike a bare cast, band phrases, ``NaN``, ``Infinity`` and Java-style
    suffixes such as ``7d`` are rejected, and the expression never throws
    under ANSI mode.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def is_missing(column: Column, data_type: T.DataType) -> Column:
    """NULL, or NaN for a floating column; text such as 'NaN' is a value."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def weighted_sum(terms: Sequence[tuple[Column, float]]) -> Column:
    """Sum of ``column * weight`` added left to right in double arithmetic."""
    total = None
    for column, weight in terms:
        term = column.cast("double") * F.lit(float(weight))
        total = term if total is None else total + term
    if total is None:
        raise ValueError("weighted_sum needs at least one term")
    return total


def assign_bands(
    value: Column,
    bands: Sequence[tuple],
    fallback: str,
) -> Column:
    """Label ``value`` with the first band that contains it.

    Each band is ``(label, low, high)`` or ``(label, low, high, closed)`` where
    ``closed`` is ``"both"`` (the default), ``"left"``, ``"right"`` or
    ``"neither"``; a ``None`` bound is open. A value in no band, NULL or NaN
    gets ``fallback``.
    """
    expr = None
    for band in bands:
        label, low, high = band[0], band[1], band[2]
        closed = band[3] if len(band) > 3 else "both"
        cond = ~F.isnan(value.cast("double"))
        if low is not None:
            cond = cond & ((value >= F.lit(low)) if closed in ("both", "left") else (value > F.lit(low)))
        if high is not None:
            cond = cond & ((value <= F.lit(high)) if closed in ("both", "right") else (value < F.lit(high)))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(fallback)
    return expr.otherwise(fallback)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar day, whatever the session zone."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_day_start(ts: Column) -> Column:
    """Timestamp of UTC midnight starting the day of ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))


def utc_month(ts: Column) -> Column:
    """First day (a date) of the UTC calendar month of ``ts``."""
    return F.trunc(F.date_from_unix_date(utc_day_number(ts)), "month")


def render_text(column: Column, data_type: T.DataType) -> Column:
    """Render a value as text: numbers in Spark's shortest form, timestamps as ISO-8601 UTC."""
    if isinstance(data_type, T.TimestampType):
        # From the microseconds, as the session zone may lack the hour that the UTC clock shows.
        micros = F.pmod(F.unix_micros(column), F.lit(MICROS_PER_DAY))
        seconds = F.floor(micros / 1_000_000)
        clock = [F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, micros % 1_000_000]
        day = F.date_from_unix_date(utc_day_number(column)).cast("string")
        return F.when(column.isNotNull(), F.concat(day, F.format_string("T%02d:%02d:%02d.%06dZ", *clock)))
    if isinstance(data_type, T.StringType):
        return column
    return column.cast("string")
