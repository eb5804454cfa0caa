"""Arithmetic on prices and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null when the denominator is null or zero."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def safe_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 4
) -> Column:
    """Return ``ratio`` rounded half away from zero.

    Scaling before rounding resolves ties on the binary value, as other SQL engines do, whereas
    Spark's ``round(x, places)`` would resolve them on the shortest decimal representation.
    """
    scale = 10.0**places
    return F.round(ratio(numerator, denominator) * scale) / scale


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
