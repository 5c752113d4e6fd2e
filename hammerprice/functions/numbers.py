"""Tolerant numeric casts for values stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def to_decimal_double(text: Column) -> Column:
    """The text as a double when it reads as a decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """The text as an int when it reads as an integer, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_double_or_null(text: Column) -> Column:
    """Any text Spark reads as a double (exponents included), else NULL."""
    return text.try_cast("double")
