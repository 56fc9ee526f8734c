"""Aggregates and arithmetic that stay exact over the full 64-bit range."""

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log sums use a lookup table up to this many terms; beyond that, the series error is below 1e-11.
_TABULATED_TERMS = 64
# The constant term in the Euler-Maclaurin series for the sum of ln(i)^2.
_SQUARED_LOG_CONSTANT = -2.0063564559085849


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_mean(value: Column | str) -> Column:
    """Compute the mean from an integer sum, so the result does not depend on row order.

    Falls back to floating point instead of failing if the sum overflows 64 bits.
    """
    return F.coalesce(F.try_divide(F.try_sum(value), F.count(value)), F.avg(value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_percent(total: Column, percent: int) -> Column:
    """Return `percent` percent of a non-negative `total`, rounded up to an integer."""
    return integer_divide(total.cast("decimal(20,0)") * percent + 99, 100)


def doubling_band(value: Column) -> Column:
    """Round `value` down to a power of two; return 0 for zero and -1 for negative values."""
    # log2 is inexact, so take the nearest power of two and halve it if it exceeds the value.
    exponent = F.least(F.rint(F.log2(value)), F.lit(62)).cast("int")
    nearest_power = F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)
    return (
        F.when(value <= 0, F.signum(value).cast("bigint"))
        .when(nearest_power > value, F.shiftright(nearest_power, 1))
        .when(nearest_power <= value, nearest_power)
    )


def sum_of_logs(n: Column) -> Column:
    """Compute ln(1) + ... + ln(n) in constant time using Stirling's series."""
    x = n.cast("double")
    series = (
        (x + 0.5) * F.ln(x) - x + math.log(2 * math.pi) / 2 + x**-1 / 12 - x**-3 / 360
    )
    return _lookup_or_approximate(series, n, math.log)


def sum_of_squared_logs(n: Column) -> Column:
    """Compute ln(1)^2 + ... + ln(n)^2 in constant time using the Euler-Maclaurin formula."""
    x = n.cast("double")
    log = F.ln(x)
    integral = x * (log * log - 2 * log + 2)
    boundary_terms = log * log / 2 + log * x**-1 / 6 - (2 * log - 3) * x**-3 / 360
    series = integral + boundary_terms + _SQUARED_LOG_CONSTANT
    return _lookup_or_approximate(series, n, lambda i: math.log(i) ** 2)


def _lookup_or_approximate(
    series: Column, n: Column, term_fn: Callable[[int], float]
) -> Column:
    prefix_sums = accumulate(map(term_fn, range(1, _TABULATED_TERMS + 1)), initial=0.0)
    # Build the array as a SQL expression so it takes one JVM call instead of one per element.
    lookup_table = F.expr(
        "array({})".format(", ".join(f"{total}D" for total in prefix_sums))
    )
    return F.when(n <= _TABULATED_TERMS, F.get(lookup_table, n.cast("int"))).otherwise(
        series
    )
