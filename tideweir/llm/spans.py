"""Utilities for half-open text spans."""

from __future__ import annotations

from collections.abc import Iterable

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def replaced(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Apply each (start, end, replacement) to ``text``. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(
        replacements, key=lambda span: (span[0], -span[1])
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
