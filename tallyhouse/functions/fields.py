"""Strict type parsing for raw source strings.

Spark's casts accept values that are invalid in the sources, such as ``1e3``, ``2024-1`` or a time
zone offset, so each value must match its type's regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format of each type in source files. Only numbers may have leading or trailing spaces.
PATTERNS = {
    IntegerType: r" *[+-]?[0-9]+ *",
    DecimalType: r" *[+-]?[0-9]+(\.[0-9]+)? *",
    DateType: _DATE,
    TimestampNTZType: _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def _matches_type_pattern(text: Column, data_type: type[DataType]) -> Column:
    return text.rlike(rf"\A{PATTERNS[data_type]}\z")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``; return null for malformed text, overflow or invalid dates or times."""
    if isinstance(data_type, StringType):
        return text
    return when(_matches_type_pattern(text, type(data_type)), text.try_cast(data_type))


def infer_narrowest_type(text: Column) -> Column:
    """Infer the type: ``empty``, ``integer``, ``decimal``, ``date``, ``timestamp`` or ``text``."""
    return (
        when(text.isNull() | (text == ""), "empty")
        # Skip the regex checks for values that start with a letter.
        .when(text >= "A", "text")
        .when(_matches_type_pattern(text, IntegerType), "integer")
        .when(_matches_type_pattern(text, DecimalType), "decimal")
        .when(parse_field(text, DateType()).isNotNull(), "date")
        .when(parse_field(text, TimestampNTZType()).isNotNull(), "timestamp")
        .otherwise("text")
    )
