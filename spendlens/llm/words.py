"""Splitting whole columns of text into words with array operations.

A text column is turned into one byte buffer in which every word is followed by exactly one separator:
a space inside a text, a newline after the text's last word. Word classes are stated over UTF-8 bytes,
so no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, NEWLINE = 32, 10

#: A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Bytes of words separated by ASCII white space only.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, *range(9, 14)]] = False


@dataclass
class Words:
    """Words of consecutive texts: word w is ``buffer[starts[w]:ends[w]]``, text t holds words first[t] to first[t + 1]."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``max_bytes`` each; a longer text is a part of its own."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
    at = 0
    while at < len(column):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield column.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and split every text; a null text has no words."""
    end, empty = pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary())
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), empty), empty, end)
    _, offsets, data = closed.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[closed.offset:closed.offset + len(closed) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    word = word_bytes[raw]
    kept = word.copy()
    kept[1:] |= word[:-1]  # the byte after a word separates it from the next
    last = np.flatnonzero(kept & ~word)
    first = np.searchsorted(last, offsets)
    buffer = LOWER[raw[kept]]
    ends = np.flatnonzero(~word[kept])
    buffer[ends] = SPACE
    closing = first[1:][np.diff(first) > 0] - 1
    buffer[ends[closing]] = NEWLINE
    starts = np.empty_like(ends)
    starts[:1] = 0
    starts[1:] = ends[:-1] + 1
    return Words(buffer, starts, ends, first)
