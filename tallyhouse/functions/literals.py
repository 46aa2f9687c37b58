"""Numeric array and map literals, built with one JVM call per array regardless of its length."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, map_from_arrays, try_element_at


def number_array(numbers: Iterable[int | float]) -> Column:
    """Build an array literal from finite numbers."""
    literals = (
        f"{number}D" if isinstance(number, float) else str(number) for number in numbers
    )
    return expr(f"array({', '.join(literals)})")


def map_lookup(mapping: Mapping[int, int | float], key: Column) -> Column:
    """Look up ``key`` in a small, non-empty mapping, returning null if it is missing."""
    map_literal = map_from_arrays(number_array(mapping), number_array(mapping.values()))
    return try_element_at(map_literal, key)
