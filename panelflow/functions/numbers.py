"""Arithmetic that propagates nulls and tolerates non-finite or out-of-range values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, expr, lit, try_divide, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL = "decimal(38,2)"
AMOUNT_LIMIT = 1e16


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def fits_amount(value: Column) -> Column:
    """Check whether a double fits in ``decimal(18,2)``."""
    return F.abs(value) < AMOUNT_LIMIT


def _round_half_even(value: Column, scale: int) -> Column:
    """Round half to even, casting to six decimals first so 2.5000000000000004 counts as a tie."""
    return when(fits_amount(value), bround(value.cast("decimal(23,6)"), scale))


def to_count(value: Column) -> Column:
    """Round a double half to even to an integer count; null if it is out of range."""
    return _round_half_even(value, 0).cast("bigint")


def to_amount(value: Column) -> Column:
    """Round a double half to even to a two-decimal amount; null if it is out of range."""
    return _round_half_even(value, 2).cast(AMOUNT_TYPE)


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def rate(measure: Column, base: Column, per: float) -> Column:
    """Compute ``per * measure / base`` as a double; null where the base is 0."""
    return try_divide(per * measure.cast("double"), base.cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 when every value is null."""
    return coalesce(F.sum(value), lit(0))


def exact_sum(value: Column) -> Column:
    """Sum a column of counts or amounts exactly, as ``decimal(38,2)``."""
    return sum_or_zero(value.cast(TOTAL)).cast(TOTAL)


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the weighted mean of a double column, clamped to the range of its values.

    Clamping makes the mean of identical values exact regardless of row count, so downstream steps
    can still detect a constant column. Null values must have a weight of 0.
    """
    mean = f"try_divide(sum({weight} * {value}), sum({weight}))"
    return expr(f"least(greatest({mean}, min({value})), max({value}))")


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Variance is unreliable for this, as floating-point error can make it positive.
    """
    return F.min(value) < F.max(value)
