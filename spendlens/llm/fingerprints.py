"""SimHash fingerprints of texts over word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.llm.words import NOT_BLANK, slices, split_words

SEED = 42
PART_BYTES = 1 << 20  # text taken at once; a longer text is one part
RUNS = 50_000  # shingles hashed at once, however long their text is


def simhash(texts: pa.Array, shingle: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text: a bit is set if it is set in over half the shingle hashes.

    Shingles are runs of ``shingle`` consecutive words; fewer words make one shingle, no words the fingerprint zero.
    """
    words = split_words(texts, NOT_BLANK)
    counts = words.counts
    runs = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    ends_at = np.cumsum(runs)
    data, digest = memoryview(words.buffer), xxhash.xxh64_intdigest
    ones = np.zeros((len(counts), 64), dtype=np.int64)
    for at in range(0, int(runs.sum()), RUNS):
        places = np.arange(at, min(at + RUNS, ends_at[-1]))
        texts_of = np.searchsorted(ends_at, places, side="right")
        first = words.first[texts_of] + places - (ends_at - runs)[texts_of]
        last = first + np.minimum(counts, shingle)[texts_of] - 1
        hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist())),
                             dtype="<u8", count=len(first))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begins = np.flatnonzero(np.diff(texts_of, prepend=-1))
        ones[texts_of[begins]] += np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > runs[:, None], axis=1, bitorder="little").view("<u8")[:, 0].astype(np.uint64)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a long with the same 64 bits."""
    def compute(texts: pa.Array) -> pa.Array:
        parts = [simhash(part, shingle) for part in slices(texts, PART_BYTES)]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else [], pa.int64())

    return F.arrow_udf(compute, "bigint").asNondeterministic()(text)
