"""A keyed, format-preserving permutation of integer arrays, using only Spark SQL functions.

This is an alternating Feistel network with position-wise modular addition (Bellare, Rogaway and
Spies, "The FFX Mode of Operation for Format-Preserving Encryption", 2010). The halves are the
even and the odd positions. Each position has its own range, so every output is valid without
cycle walking. The round function is keyed SHA-256; this is not NIST's FF1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inside a lambda, Spark recomputes it at each use."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_enclosing_range(value: Column, *ranges: tuple[int, int]) -> Column:
    """Return ``[start, size]`` of the inclusive range containing ``value``, or ``[value, 1]``."""
    matches = (
        when(value.between(low, high), lit([low, high - low + 1]))
        for low, high in ranges
    )
    return coalesce(*matches, array(value, lit(1)))


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel cipher keyed by ``secret``. Set ``inverse`` to decrypt."""

    secret: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.secret:
            raise ValueError("The secret must not be empty")

    def permute(
        self, values: Column, range_fn: Callable[[Column, Column], Column], tweak: str
    ) -> Column:
        """Apply a bijection to an integer array, keeping each element within its range.

        ``range_fn(value, position)`` must return the value's range, as ``find_enclosing_range``
        does. Each ``tweak`` selects an independent permutation.
        """
        key = hashlib.sha256(f"{tweak}:{self.secret}".encode()).hexdigest()
        direction = -1 if self.inverse else 1

        def apply_round(state: Column, round_index: Column) -> Column:
            def is_fixed(position: Column) -> Column:
                return (position + round_index) % 2 == 0

            def shift_value(value: Column, position: Column, digest: Column) -> Column:
                shift = direction * shiftrightunsigned(xxhash64(digest, position), 2)
                shifted = let(
                    range_fn(value, position),
                    lambda span: span[0] + pmod(value - span[0] + shift, span[1]),
                )
                return when(is_fixed(position), value).otherwise(shifted.cast("int"))

            fixed_half = F.filter(state, lambda _, position: is_fixed(position)).cast(
                "array<string>"
            )
            message = concat_ws(":", lit(key), size(state), round_index, fixed_half)
            return let(
                sha2(message, 256),
                lambda digest: transform(
                    state, lambda value, i: shift_value(value, i, digest)
                ),
            )

        round_indices = lit(list(range(ROUNDS))[::direction])
        return aggregate(round_indices, values.cast("array<int>"), apply_round)
