"""Batches of texts as NumPy arrays of characters.

Operators that look at every character work on whole batches at once. A batch
is cut into groups of bounded length first, so memory does not follow the
number or the length of the rows that Spark hands over together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

GROUP_CHARS = 1 << 20


def text_groups(texts: Sequence[str | None], most: int = GROUP_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` with about ``most`` characters each, or one longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text or "") + 1
        if held and held + size > most:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(texts):
        yield slice(start, len(texts))


def join_codes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, a line feed after each, and where each text starts."""
    joined = "".join(f"{text or ''}\n" for text in texts)
    starts = np.cumsum([0] + [len(text or "") + 1 for text in texts])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), starts


@cache
def lower_letters() -> np.ndarray:
    """Lower-case code point of every letter by code point; 0 for all else."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def word_bounds(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]
