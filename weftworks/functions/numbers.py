"""Numeric parsing, clipping and rounding. Invalid input returns null, even in ANSI mode."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.text import SPACE, strip, anchor_pattern
from weftworks.java_functions import get_java_udf

NumberParser = Callable[..., Column]

MONEY_TOTAL_TYPE = "decimal(28,2)"

# Tolerance for the floating-point error caused by summing doubles in a different row order.
EPSILON_DIGITS = 9
EPSILON = 10.0**-EPSILON_DIGITS

_INTEGER_PATTERN = anchor_pattern(r"([+-]?\d++)")
_NUMBER_PATTERN = anchor_pattern(r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)")

# If no character matches this, a cast accepts exactly the plain numbers, far faster than a regex.
_NON_NUMERIC_CHARACTER = "[^-.0123456789]"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Unlike in a CASE, `number` is a common subexpression here, so
    # Spark evaluates it once, in a separate generated method that is small enough to JIT-compile.
    return F.nanvl(number + number * 0.0, F.lit(None))


def plain_number(text: Column, quick: NumberParser | None = None) -> Column:
    """Parse a string such as ``-1.5e3`` as a finite double. ``1,5`` and ``nan`` return null."""
    number = _to_double(text, if_unusual=text)
    return finite(F.coalesce(quick(text, F.lit(False)), number) if quick else number)


def local_number(text: Column, quick: NumberParser | None = None) -> Column:
    """Parse a string with space-grouped digits and a decimal comma (``1 234,50``) as a double."""
    normalized = text
    for old, new in {" ": "", "\N{NO-BREAK SPACE}": "", ",": "."}.items():
        normalized = F.replace(normalized, F.lit(old), F.lit(new))
    number = _to_double(normalized, if_unusual=F.regexp_replace(normalized, SPACE, ""))
    return finite(F.coalesce(quick(text, F.lit(True)), number) if quick else number)


def get_fast_parser(df: DataFrame) -> NumberParser | None:
    """Return a regex-free parser for short numbers, to pass as ``quick`` to the functions above.

    Return ``None`` for a streaming DataFrame, because a streaming query runs in its own session.
    """
    if df.isStreaming:
        return None
    return get_java_udf(df.sparkSession, "weftworks.functions.ShortNumber", "double")


def is_integer_string(text: Column) -> Column:
    """Check whether the string is an optionally signed integer of any length."""
    return text.rlike(_INTEGER_PATTERN)


def whole_number(text: Column) -> Column:
    """Parse a string as a bigint; null if it is not an integer or overflows."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def money(text: Column) -> Column:
    """Parse a plain number as a decimal rounded half-up to cents, avoiding floating-point error."""
    digits = F.regexp_extract(text, _NUMBER_PATTERN, 1)
    magnitude = F.abs(digits.try_cast("double"))
    # Guard against extreme exponents, which make even try_cast to decimal fail.
    return (
        F.when(magnitude < 0.001, "0")
        .when(magnitude < 1e17, digits)
        .try_cast("decimal(18,2)")
    )


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column exactly, returning 0 if all values are null."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if all values are null."""
    return F.coalesce(F.sum(value), F.lit(0))


def clip(
    number: Column, low: float = float("-inf"), high: float = float("inf")
) -> Column:
    """Clip values to ``[low, high]``, preserving nulls."""
    return F.when(
        number.isNotNull(), F.least(F.greatest(number, F.lit(low)), F.lit(high))
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as a double; null if ``total`` is 0."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def minmax_scale(number: Column, low: Column, high: Column) -> Column:
    """Scale values from ``[low, high]`` to ``[0, 1]``; 0 if the bounds are equal."""
    return (number - low) / F.when(high > low, high - low).otherwise(1.0)


def log_bin(number: Column, bins_per_log_unit: int) -> Column:
    """Return a monotonic log-scale bin index. Bin width is proportional to ``1 + |number|``."""
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * bins_per_log_unit)


def snap_to_zero(number: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0 to remove floating-point error."""
    # Avoid CASE for the reason given in `finite`. Adding zero normalizes -0.0 to 0.0.
    return number * (F.abs(number) > EPSILON).cast("double") + 0.0


def snap_to_bounds(number: Column, low: Column, high: Column) -> Column:
    """Clip only those values that exceed a bound by no more than the floating-point tolerance."""
    tolerance = EPSILON * F.greatest(F.abs(low), F.abs(high), F.lit(1.0))
    return (
        F.when(number.between(low - tolerance, low), low)
        .when(number.between(high, high + tolerance), high)
        .otherwise(number)
    )


def round_half_even(number: Column, digits: int) -> Column:
    """Apply banker's rounding to a double, first removing float error that could break a tie."""
    return F.bround(F.round(number, EPSILON_DIGITS), digits)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two decimals and round the exact quotient half-even to an integer-valued double.

    Decimal division already rounds, so the remainder is used to avoid double-rounding errors.
    """
    abs_dividend = F.abs(dividend)
    abs_divisor = F.abs(divisor)
    remainder = F.try_mod(abs_dividend, abs_divisor)
    quotient = F.rint(
        F.try_divide(
            (abs_dividend - remainder).cast("double"), abs_divisor.cast("double")
        )
    )
    round_up = (remainder * 2 > abs_divisor) | (
        (remainder * 2 == abs_divisor) & (quotient % 2 == 1)
    )
    return (quotient + round_up.cast("int")) * F.signum(dividend) * F.signum(
        divisor
    ) + 0.0


def _to_double(text: Column, if_unusual: Column) -> Column:
    validated = F.when(if_unusual.rlike(_NUMBER_PATTERN), strip(if_unusual))
    digits = F.when(text.rlike(_NON_NUMERIC_CHARACTER), validated).otherwise(text)
    return digits.try_cast("double")
