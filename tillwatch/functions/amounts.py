"""Arithmetic on monetary amounts and counts, exact wherever a check result depends on it."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_multiply, when

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_BILLION = 10**9


def sum_or_zero(amount: Column | str) -> Column:
    """Return an aggregate that sums the non-null amounts, or yields zero if there are none."""
    return or_zero(F.sum(amount))


def or_zero(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def subtract_amounts(left: Column, right: Column) -> Column:
    """Return ``left - right``, reserving one digit so Spark does not round to six decimal places."""
    return left.cast("decimal(37,9)") - right.cast("decimal(37,9)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(current: Column, previous: Column) -> Column:
    return (safe_divide(current, previous) - 1) * 100


def multiply_counts(left: Column, right: Column) -> Column:
    """Multiply two row counts exactly, using decimals to avoid bigint overflow."""
    return left.cast(_INTEGER_DECIMAL_TYPE) * right


def falls_below_mean(
    amount: Column, total: Column, count: Column, threshold_pct: float
) -> Column:
    """Return whether ``(mean - amount) / mean * 100 > threshold_pct`` for ``mean = total / count``.

    Doubles can misclassify amounts exactly at the threshold, and Spark rounds products of
    high-precision decimals to six places. The comparison is therefore cross-multiplied and
    evaluated on integer billionths; only values that overflow 38 digits fall back to doubles.
    A zero mean never matches.
    """
    threshold_ratio = 1 - Fraction(str(threshold_pct)) / 100
    scaled_amount = try_multiply(
        _to_billionths(amount), count * threshold_ratio.denominator
    )
    scaled_total = try_multiply(_to_billionths(total), lit(threshold_ratio.numerator))
    exact_result = when(total > 0, scaled_amount < scaled_total).otherwise(
        scaled_amount > scaled_total
    )
    return (total != 0) & coalesce(
        exact_result, safe_divide(amount, total) * count < float(threshold_ratio)
    )


def _to_billionths(amount: Column) -> Column:
    return try_multiply(amount.try_cast("decimal(38,9)"), lit(_BILLION)).cast(
        _INTEGER_DECIMAL_TYPE
    )
