"""Ratios, rounding and number parsing.

Spark rounds a double using its shortest decimal representation, with ties away from zero. A single division of
two integers yields the double nearest to the true quotient, so exact ties are preserved. These functions
therefore divide only once, as the last step before rounding.
"""

# Values are summed as integer millionths, which doubles add exactly, so the sum is independent of row order.
FIXED_POINT_SCALE = "1000000D"

# Decimal strings up to this length round to the same integer whether parsed as a double or as a decimal.
DOUBLE_SAFE_LENGTH = 15


def ratio(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return f"try_divide(double({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator`, or zero if the denominator is zero or either input is null."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def percent(numerator: str, denominator: str) -> str:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if the denominator is zero."""
    return ratio(f"100D * ({numerator})", denominator)


def rounded_percent(numerator: str, denominator: str) -> str:
    """Return `numerator` as a percentage of `denominator`, rounded to two decimal places."""
    return f"round({percent(numerator, denominator)}, 2)"


def rounded_mean(value: str, decimals: int) -> str:
    """Aggregate floating-point values into a rounded mean that is independent of row order."""
    return f"round({ratio(f'sum(rint({value} * {FIXED_POINT_SCALE}))', f'count({value}) * {FIXED_POINT_SCALE}')}, {decimals})"


def midpoint(low: str, high: str) -> str:
    """Average two values using fixed-point arithmetic to avoid floating-point error in the sum."""
    return f"((rint({low} * {FIXED_POINT_SCALE}) + rint({high} * {FIXED_POINT_SCALE})) / (2 * {FIXED_POINT_SCALE}))"


def rounded_fraction(value: str, decimals: int = 4) -> str:
    """Round a fraction after removing the floating-point error accumulated during summation."""
    return f"round(round({value}, 12), {decimals})"


def is_plain_decimal(text: str) -> str:
    """Check whether a string is an optional minus sign, one to nine digits and an optional fractional part."""
    return rf"({text} RLIKE r'^-?\d{{1,9}}(?:\.\d+)?\z')"


def parse_rounded_int(text: str) -> str:
    """Parse a decimal string such as '12.00' as an integer, rounding half to even. Non-numeric input yields null."""
    return (
        f"try_cast(if(length({text}) <= {DOUBLE_SAFE_LENGTH}, rint(try_cast({text} AS double)),"
        f" bround(try_cast({text} AS decimal(38, 28)))) AS int)"
    )
