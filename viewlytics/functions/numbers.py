"""Column expressions for validating, converting and clipping numbers.

Casts are too lenient for dirty data (``12d`` and ``inf`` parse as doubles) and lose precision on
long IDs (a double holds 15 digits). These expressions operate on the digits and are exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    rpad,
    rtrim,
    when,
)

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_LONG_OVERFLOW_DIGITS = 20


def is_integer_string(text: Column) -> Column:
    """Check whether a string consists of an optional minus sign and 1 to 18 digits."""
    return text.rlike(_INTEGER_PATTERN)


def is_numeric_string(text: Column) -> Column:
    """Check for a decimal number with optional sign, fraction, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def _significant_digits(number: Column) -> Column:
    return regexp_replace(number, r"\A[ +\-0.]++|\.|[eE ].*+", "")


def _integer_digit_count(number: Column) -> Column:
    """Count the integer-part digits after applying the exponent, ignoring leading zeros."""
    fraction = regexp_extract(number, r"\.([0-9]*)", 1)
    exponent = regexp_extract(concat(number, lit("e0")), r"[eE]([+-]?[0-9]+)", 1)
    count = (
        length(_significant_digits(number)) - length(fraction) + exponent.cast("double")
    )
    return greatest(count, lit(0))


def is_whole_number(number: Column) -> Column:
    """Check whether a numeric string represents a whole number, such as ``5.0`` or ``1e3``."""
    trimmed_digits = rtrim(_significant_digits(number), lit("0"))
    return length(trimmed_digits) <= _integer_digit_count(number)


def is_exact_as_double(number: Column) -> Column:
    """Check whether a numeric string round-trips through a double without losing digits."""
    round_trip = number.try_cast("double").cast("string")
    before, after = (
        rtrim(_significant_digits(n), lit("0")) for n in (number, round_trip)
    )
    return before == after


def to_integer(
    text: Column, default: int | None = 0, overflow: int | None = 0
) -> Column:
    """Convert a numeric string to a long, truncating toward zero.

    Return ``default`` for null or non-numeric input and ``overflow`` for values beyond 64 bits.
    """
    width = least(_integer_digit_count(text), lit(_LONG_OVERFLOW_DIGITS)).cast("int")
    sign = when(ltrim(text).startswith("-"), "-0").otherwise("0")
    truncated = concat(sign, rpad(_significant_digits(text), width, "0")).try_cast(
        "long"
    )
    return (
        when(is_integer_string(text), text.try_cast("long"))
        .when(is_numeric_string(text), coalesce(truncated, lit(overflow)))
        .otherwise(default)
    )


def clip(number: Column, low: int | None = None, high: int | None = None) -> Column:
    """Clip a number to inclusive bounds, preserving nulls."""
    result = number
    if high is not None:
        result = when(number > high, high).otherwise(result)
    if low is not None:
        result = when(number < low, low).otherwise(result)
    return result


def total(number: Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(number), lit(0))
