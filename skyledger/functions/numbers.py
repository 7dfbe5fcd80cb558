"""SQL expression builders for arithmetic and unit conversion. Rounding is half away from zero throughout."""

from __future__ import annotations

ZERO_CELSIUS_IN_KELVIN = 273.15


def finite_or_null(value: str) -> str:
    """Replace NaN and infinity with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def kelvin_to_celsius(kelvin: str) -> str:
    """Convert Kelvin to degrees Celsius without rounding."""
    return f"({kelvin} - {ZERO_CELSIUS_IN_KELVIN}D)"


def fast_round(value: str, scale: int) -> str:
    """Round a double, avoiding the slow decimal string conversion in `round`, which only matters near a tie."""
    scaled = f"({value} * {10**scale})"
    can_use_rint = f"abs({scaled}) < 1e9 AND abs({scaled} - rint({scaled})) < 0.499D"
    return f"if({can_use_rint}, rint({scaled}) / {10**scale} + 0D, round({value}, {scale}))"


def exact_mean(value: str) -> str:
    """Return the decimal mean of values with up to two decimal places, precise enough to avoid double rounding.

    `avg` rounds a decimal to four extra places, which can push the mean onto a rounding tie.
    """
    return f"try_divide(CAST(sum({value}) AS decimal(22, 2)), count({value}))"


def rounded_weighted_mean(value: str, weight: str, scale: int) -> str:
    """Return the weighted mean of decimals, rounded to their own `scale`.

    Weights must be positive integers. Integer arithmetic keeps rounding ties exact.
    """
    weighted_sum = (
        f"sum(CAST(bigint({value} * {10**scale}) * {weight} AS decimal(20, 0)))"
    )
    total_weight = f"sum(if(isnull({value}), NULL, {weight}))"
    scaled = f"bigint(sign({weighted_sum})) * ((2 * abs({weighted_sum}) + {total_weight}) DIV (2 * {total_weight}))"
    return f"(CAST({scaled} AS decimal(20, 0)) / {10**scale})"


def to_tenths(value: str) -> str:
    """Convert a decimal with scale 1 to integer tenths, so that sums and squares are exact."""
    return f"bigint({value} * 10)"
