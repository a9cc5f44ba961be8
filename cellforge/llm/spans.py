"""Spans found in texts: (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

SPANS = "array<struct<kind: string, start: int, end: int>>"
Span = tuple[str, int, int]


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def masked(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """The text with each (start, end, replacement) applied; of overlapping ones the first wins, widened to the last end."""
    parts, done = [], 0
    for start, end, replacement in sorted(replacements, key=lambda found: (found[0], -found[1])):
        if start >= done:
            parts += [text[done:start], replacement]
        done = max(done, end)
    return "".join([*parts, text[done:]])
