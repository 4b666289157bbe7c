"""Banded bit-parallel edit distance as a SQL expression.

In the dynamic programming matrix, only the 2k + 1 diagonals around the main diagonal can hold a distance of
at most k. This band fits in an integer bit vector that encodes the deltas between adjacent cells of a column,
so a few bitwise operations advance the whole band by one character (Hyyrö, "A Bit-Vector Algorithm for
Computing Levenshtein and Damerau Edit Distances", 2003).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    expr,
    get,
    getbit,
    least,
    length,
    lit,
    shiftright,
    size,
    split,
    struct,
    substr,
    when,
)

from tideweir.llm.frames import evaluate_once

# The band plus the carry bit from addition must fit in a signed 64-bit integer.
MAX_BAND_EDITS = 30


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``, or null if either input is null."""
    if not 0 <= max_edits <= MAX_BAND_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_BAND_EDITS}")

    def strip_prefix(prefix_len: Column) -> Column:
        return struct(
            substr(left, prefix_len + 1).alias("a"),
            substr(right, prefix_len + 1).alias("b"),
        )

    def strip_suffix_and_split(pair: Column) -> Column:
        def to_code_points(suffix_len: Column) -> Column:
            return struct(
                *(
                    _split_code_points(pair[side], suffix_len).alias(side)
                    for side in "ab"
                )
            )

        return evaluate_once(
            _common_affix_length(pair["a"], pair["b"], F.right), to_code_points
        )

    # Stripping the common prefix and suffix doesn't change the distance.
    trimmed = evaluate_once(
        evaluate_once(_common_affix_length(left, right, F.left), strip_prefix),
        strip_suffix_and_split,
    )
    length_diff = F.abs(length(left) - length(right))
    distance = evaluate_once(
        trimmed, lambda pair: _scan_band(pair["a"], pair["b"], max_edits)
    )
    return when(length_diff <= max_edits, distance).when(
        length_diff > max_edits, max_edits + 1
    )


def _common_affix_length(
    left: Column, right: Column, affix_fn: Callable[[Column, Column], Column]
) -> Column:
    """Binary search for the largest n for which ``affix_fn(text, n)`` is equal for both strings."""
    steps = expr(f"array({', '.join(str(1 << bit) for bit in reversed(range(31)))})")

    def binary_search(min_length: Column) -> Column:
        def extend_match(n: Column, step: Column) -> Column:
            is_match = (step <= min_length - n) & (
                affix_fn(left, n + step) == affix_fn(right, n + step)
            )
            return when(is_match, n + step).otherwise(n)

        return aggregate(steps, lit(0), extend_match)

    return evaluate_once(least(length(left), length(right)), binary_search)


def _split_code_points(text: Column, suffix_len: Column) -> Column:
    """Split ``text`` into an array of code points, excluding the last ``suffix_len``."""
    trimmed = F.left(text, length(text) - suffix_len)
    return array_remove(split(trimmed, ""), "")


def _scan_band(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Compute the distance along the diagonal that ends in the last cell of the matrix.

    Bit t of each vector represents the row t - max_edits below the main diagonal.
    """
    band_mask = lit((1 << (2 * max_edits + 1)) - 1).cast("bigint")
    above_first_row = lit((1 << max_edits) - 1).cast("bigint")
    diagonal_offset = size(row_chars) - size(column_chars)

    # Notation follows the paper: vp and vn flag vertical deltas of +1 and -1, hp flags horizontal
    # deltas of +1, and d0 flags diagonal deltas of 0.
    def make_state(
        vp: Column, vn: Column, distance: Column, position: Column
    ) -> Column:
        return struct(
            vp.alias("rises"),
            vn.alias("falls"),
            distance.alias("distance"),
            position.alias("at"),
        )

    def advance(state: Column, character: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def compute_d0(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def compute_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(d0.bitwiseOR(vp).bitwiseXOR(band_mask))
            d0_shifted = shiftright(d0, 1)
            return make_state(
                d0.bitwiseAND(vp).bitwiseOR(
                    d0_shifted.bitwiseOR(hp).bitwiseXOR(band_mask)
                ),
                d0_shifted.bitwiseAND(hp),
                state["distance"] + 1 - getbit(d0, diagonal_offset + max_edits),
                state["at"] + 1,
            )

        match_bits = [
            when(get(row_chars, state["at"] + (bit - max_edits)) == character, 1 << bit)
            .otherwise(0)
            .cast("bigint")
            for bit in range(2 * max_edits + 1)
        ]
        next_state = evaluate_once(
            evaluate_once(reduce(add, match_bits), compute_d0), compute_next_state
        )
        # Distances never decrease along a diagonal, so stop updating once the limit is exceeded.
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        band_mask.bitwiseXOR(above_first_row),
        above_first_row,
        F.abs(diagonal_offset),
        lit(0),
    )
    return aggregate(column_chars, initial_state, advance)["distance"]
