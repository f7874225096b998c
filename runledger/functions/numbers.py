"""Exact arithmetic, for results that must not depend on floating-point error or on summation order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    nullif,
    pmod,
    rint,
    try_divide,
    when,
)

_BASIS_POINTS_PER_UNIT = 10_000
_EXACT_CENTS_LIMIT = 1e12
_MONEY_TYPE = "decimal(30,2)"


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to decimal so that sums and products of 64-bit values cannot overflow."""
    return (col(value) if isinstance(value, str) else value).cast("decimal(20,0)")


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def _wide_floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative decimals whose quotient may exceed 64 bits."""
    return ((value - value % divisor) / divisor).cast("decimal(30,0)")


def exact_mean(value: Column | str) -> Column:
    """Aggregate integers into a mean that is bit-identical regardless of summation order."""
    return try_divide(F.sum(to_wide_decimal(value)).cast("double"), count(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate like ``exact_mean``, weighting each value by ``weight``."""
    return try_divide(
        F.sum(to_wide_decimal(value) * weight).cast("double"),
        F.sum(when(value.isNotNull(), weight)),
    )


def percent_change(before: Column, after: Column) -> Column:
    """Compute ``100 * (after - before) / before`` to two decimal places, rounding half away from zero.

    Returns null if ``before`` is zero. Rounding uses integer arithmetic: 160 to 183 gives 14.38, where doubles
    would give 14.37.
    """
    change = to_wide_decimal(after) - to_wide_decimal(before)
    base = F.abs(to_wide_decimal(nullif(before, lit(0))))
    basis_points = _wide_floor_div(
        F.abs(change) * (2 * _BASIS_POINTS_PER_UNIT) + base, base * 2
    )
    signed_basis_points = when((change < 0) != (before < 0), -basis_points).otherwise(
        basis_points
    )
    return signed_basis_points.cast("double") / 100


def min_change_for_threshold(before: Column, threshold: float) -> Column:
    """Return the smallest absolute change from ``before`` at which ``abs(percent_change)`` reaches ``threshold``."""
    if threshold < 0:
        raise ValueError(f"The threshold must not be negative, got {threshold}.")
    basis_points = math.ceil(Decimal(str(threshold)) * 100)
    half_basis_points = max(2 * basis_points - 1, 0)
    scale = 2 * _BASIS_POINTS_PER_UNIT
    return _wide_floor_div(
        F.abs(to_wide_decimal(before)) * half_basis_points + (scale - 1), scale
    )


def is_slower_by(before: Column, after: Column, threshold: float) -> Column:
    """Check whether ``after`` exceeds a positive ``before`` by at least ``threshold`` percent, without rounding."""
    return to_wide_decimal(after) * 100 >= to_wide_decimal(before) * lit(
        100 + Decimal(str(threshold))
    )


def to_money(column: str) -> Column:
    """Convert a floating-point amount below 1e28 to a two-place decimal. NaN and infinities become null."""
    amount = col(column)
    cents = rint(amount * 100)
    # The general cast goes through a string. Skip that for whole-cent amounts, which are the common case.
    is_whole_cents = (F.abs(amount) < _EXACT_CENTS_LIMIT) & (cents / 100 == amount)
    exact_amount = (
        cents.cast("long").cast("decimal(15,0)") * lit(Decimal("0.01"))
    ).cast(_MONEY_TYPE)
    return when(is_whole_cents, exact_amount).when(
        F.abs(amount) < math.inf, amount.cast(_MONEY_TYPE)
    )


def tier(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the tier containing ``value``. A value equal to a bound belongs to the higher tier."""
    if len(labels) != len(bounds) + 1:
        raise ValueError(
            f"{len(bounds)} bounds need {len(bounds) + 1} labels, got {len(labels)}."
        )
    if any(lower >= upper for lower, upper in pairwise(bounds)):
        raise ValueError(f"Tier bounds must be strictly ascending, got {list(bounds)}.")
    tier_expr = when(value.isNull(), lit(None).cast("string"))
    for bound, label in zip(bounds, labels):
        tier_expr = tier_expr.when(value < lit(Decimal(str(bound))), label)
    return tier_expr.otherwise(labels[-1])
