"""Percentage and size expressions with exact half-even rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    get,
    lit,
    nullifzero,
    percentile_approx,
    pmod,
    rint,
    try_divide,
    try_multiply,
    when,
)

# Human-readable size units, in powers of 1024.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# For dividends up to this limit, double division gives an exact .5 tie only if the true quotient does.
_MAX_EXACT_DOUBLE = 2**51


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact(col: Column | str) -> Column:
    """Cast an integer to a decimal so that multiplication cannot overflow."""
    return _to_column(col).cast("decimal(19,0)")


def _rounded_quotient(
    dividend: Column | str, divisor: Column | str, decimals: int, times: int = 1
) -> Column:
    """Return `times * dividend / divisor` as a decimal. Slow decimal division is used only for very large dividends."""
    factor = times * 10**decimals
    scaled = _to_column(dividend) * float(factor)
    double_result = rint(try_divide(scaled, divisor)).cast("bigint")
    decimal_result = _divide_half_even(exact(dividend) * factor, exact(divisor))
    return when(F.abs(scaled) < _MAX_EXACT_DOUBLE, double_result).otherwise(
        decimal_result
    ) * Decimal(1).scaleb(-decimals)


def _divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide by a positive divisor, rounding half-even: floor to an even integer, then add 0, 1 or 2 by remainder."""
    remainder = pmod(dividend, nullifzero(divisor) * 2)
    even_floor = F.round(try_divide(dividend - remainder, divisor))
    return even_floor + when(remainder * 2 >= divisor * 3, 2).when(
        remainder * 2 > divisor, 1
    ).otherwise(0)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return try_divide(try_multiply(lit(100.0), part), total)


def rounded_percent(
    part: Column | str, total: Column | str, decimals: int = 2
) -> Column:
    """Return `part` as a decimal percentage of `total`, rounded half-even, or null if `total` is 0."""
    return _rounded_quotient(part, total, decimals, times=100)


def bytes_to_megabytes(size_bytes: Column | str) -> Column:
    """Convert bytes to MB, rounded to one decimal place."""
    return _rounded_quotient(size_bytes, lit(1024**2), 1).cast("double")


def format_size(size_bytes: Column | str) -> Column:
    """Format a byte count in the largest applicable unit, e.g. `1.50 KB`."""
    magnitude = F.abs(_to_column(size_bytes).cast("double"))
    unit_cases = [
        when(magnitude >= 1024**power, power)
        for power in range(len(SIZE_UNITS) - 1, 0, -1)
    ]
    unit_index = coalesce(*unit_cases, lit(0))
    scaled_size = _rounded_quotient(size_bytes, F.pow(1024, unit_index), 2)
    return concat(
        scaled_size.cast("string"), lit(" "), get(lit(list(SIZE_UNITS)), unit_index)
    )


def format_thousands(col: Column | str) -> Column:
    """Format an integer with thousands separators, e.g. `1,234,567`."""
    return format_number(col, 0)


def quantiles(col: Column | str, **probabilities: float) -> list[Column]:
    """Return one named quantile aggregate per probability, all from one mergeable sketch and without interpolation."""
    estimates = percentile_approx(col, list(probabilities.values()), QUANTILE_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(probabilities)]
