"""Strict parsers for raw string columns. Each parser returns null for invalid input.

Spark's casts alone are too lenient: they accept tabs, non-ASCII digits, NaN and single-digit
months. Input is therefore validated with a regex, and the cast is used only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DecimalType

from gridcarbon.functions.columns import ColumnOrName, as_column

_HOUR_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}\z"
_MANTISSA_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"\A *+{_MANTISSA_PATTERN} *+\z"
_NUMBER_PATTERN = rf"\A *+{_MANTISSA_PATTERN}(?:[eE][+-]?+[0-9]++)?+ *+\z"


def parse_hour(text: ColumnOrName) -> Column:
    """Parse a valid date and hour, formatted exactly like 2024-03-15T07, as a UTC timestamp."""
    text = as_column(text)
    return when(text.rlike(_HOUR_PATTERN), text.try_cast("timestamp_ntz"))


def is_number(text: ColumnOrName) -> Column:
    """Check for a decimal number with optional sign, fraction, exponent and surrounding spaces."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def parse_double(text: ColumnOrName) -> Column:
    return when(is_number(text), as_column(text).try_cast("double"))


def parse_decimal(text: ColumnOrName, decimal_type: DecimalType) -> Column:
    """Parse a number as `decimal_type`, rounding half away from zero. Return null on overflow."""
    text = as_column(text)
    # Casting 0e99 fails and casting 1e-999999999 takes minutes, although both should yield zero.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-40
    scientific_value = when(is_near_zero, lit(0).cast(decimal_type)).otherwise(
        text.try_cast(decimal_type)
    )
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(decimal_type)).when(
        is_number(text), scientific_value
    )


def parse_count(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a long."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]++\z"), text.try_cast("long"))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse an integer-valued number in any notation, such as 39.0 or 1e2, as a long."""
    number = parse_decimal(text, DecimalType(38, 19))
    return when(number % 1 == 0, number.try_cast("long"))
