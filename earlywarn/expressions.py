"""Arithmetic column expressions that safely handle missing values, zero denominators and very large counts."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit, when

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def is_finite(*col_names: str) -> Column:
    """Check that no named column is null, NaN or infinite. The predicate is never null and pushes down to Parquet."""
    all_finite = lit(True)
    for name in col_names:
        # Spark orders NaN above infinity, so the upper bound rejects it too.
        all_finite &= (
            col(name).isNotNull() & (col(name) > -math.inf) & (col(name) < math.inf)
        )
    return all_finite


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = col(column) if isinstance(column, str) else column
    return when(F.abs(column) < math.inf, column)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 when ``denominator`` is 0."""
    return when(denominator == 0, 0.0).otherwise(numerator / denominator)


def to_decimal_count(count: Column | str) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow or lose precision."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(18,0)")


def exact_fraction_of(count: Column | str, fraction: float) -> Column:
    """Compute ``fraction * count`` in decimal arithmetic, so 0.8 is exactly four fifths."""
    return to_decimal_count(count) * lit(Decimal(str(fraction)))


def floor_fraction_of(count: Column, fraction: float) -> Column:
    """Compute ``floor(fraction * count)`` in integer arithmetic."""
    numerator, denominator = Decimal(f"{fraction:.6f}").as_integer_ratio()
    return floor_div(count * numerator, denominator)


def floor_div(count: Column, divisor: int) -> Column:
    """Divide a non-negative count by ``divisor`` using integer division."""
    return call_function("div", count, lit(divisor))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds between two TIMESTAMP_NTZ values, regardless of the session time zone."""
    return (end - start).cast("decimal(18,6)").cast("double")


def to_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch, regardless of the session time zone."""
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ (the inverse of ``to_micros``)."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros
