"""Finite-value checks and strict parsing of numeric strings."""

import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform, when

# Numeric regex patterns that behave the same in Java and Python.
DIGITS = r"[0-9]+"
INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite, using a range for predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def parse_decimal(text: Column | str) -> Column:
    """Parse the entire string as a decimal number; return null if it is invalid or not finite."""
    return finite_or_null(_cast_if_matches(text, DECIMAL, "double"))


def parse_integer(text: Column | str, data_type: str, pattern: str = INTEGER) -> Column:
    """Parse the entire string as an integer; return null if it is invalid or overflows the type."""
    return _cast_if_matches(text, pattern, data_type)


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    # A plain cast would also accept padding, "NaN", "1d" and hexadecimal notation.
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
