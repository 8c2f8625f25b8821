"""Cast string columns to typed values, returning null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

# Stricter than Spark's casts, which accept "NaN", "1d" and "0x1p3" as numbers and "2020" as a date.
_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,4})?\s*$"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def text_to_double(text: Column) -> Column:
    """Parse ``text`` as a finite double."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def text_to_integer(text: Column, dtype: IntegralType) -> Column:
    """Parse ``text`` as an integer, accepting "12", "12.0" and "1.2e1" but not "12.5"."""
    as_decimal = text.try_cast("decimal(38, 18)")
    fallback = when(
        text.rlike(_NUMBER_PATTERN) & (as_decimal % 1 == 0), as_decimal.try_cast(dtype)
    )
    # Fast path: plain digits, by far the most common input, skip the decimal arithmetic.
    return coalesce(text.try_cast(dtype), fallback)


def text_to_date(text: Column) -> Column:
    """Parse ``text`` as a valid calendar date in yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def try_cast_text(text: Column, dtype: DataType) -> Column:
    """Cast ``text`` to the scalar type ``dtype``, returning null on failure."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, DoubleType):
        return text_to_double(text)
    if isinstance(dtype, IntegralType):
        return text_to_integer(text, dtype)
    if isinstance(dtype, DateType):
        return text_to_date(text)
    return text.try_cast(dtype)
