"""Reading very long texts a portion at a time, so that the memory of a task does not grow with them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from feedkeep.llm.text import text_bytes

PORTION_BYTES = 1 << 20


def _next(flags: np.ndarray) -> int:
    """Where the first true value lies, or the length if there is none."""
    return int(flags.argmax()) if flags.any() else len(flags)


def portions(texts: pa.Array, inside: np.ndarray, limit: int = PORTION_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Cut the bytes of all texts into runs of about ``limit`` bytes, never within a word.

    ``inside`` tells for each of the 256 byte values whether words consist of it.
    Gives the bytes, with a blank for every other byte, the offsets of the texts
    in them, and the number of the first of these texts. A text may go on in the
    next portion. A longer word than a portion makes its portion longer.
    """
    data, offsets = text_bytes(texts)
    begin = 0
    while begin < len(data):
        end = min(begin + limit, len(data))
        if end < len(data):
            blanks = np.flatnonzero(~inside[data[begin:end]])
            edge = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            last = max(begin + int(blanks[-1]) + 1 if len(blanks) else begin, edge)
            if last <= begin:
                stop = int(offsets[np.searchsorted(offsets, end, side="right")])
                while end < stop and (step := _next(~inside[data[end : min(end + limit, stop)]])) == min(limit, stop - end):
                    end += step
                last = min(end + (step if end < stop else 0), stop)
            end = last
        first = int(np.searchsorted(offsets, begin, side="right")) - 1
        after = int(np.searchsorted(offsets, end, side="left"))
        part = data[begin:end]
        yield np.where(inside[part], part, 32), np.clip(offsets[first : after + 1], begin, end) - begin, first
        begin = end
