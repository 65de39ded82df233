"""Token-id files: every document's ids compressed on their own with one shared zstandard dictionary.

A file holds the compressed documents one after the other, then an index with each document's id, length and place,
then the hash of the dictionary. So a short document is read without its neighbours, yet compresses as if it had
them. File numbers follow the documents' order.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.byte_files import new_file, open_file, read_ranges
from spendlens.llm.words import slices

KEPT = 1_000_000  # words remembered by a worker, about 200 bytes each
SAMPLE_ROWS = 1_000
DICTIONARY_BYTES = 64 << 10
#: One index entry per document: id, whether the id is null, number of ids, offset and length of the compressed ids.
ENTRY = np.dtype([("key", "<i8"), ("no_key", "<i8"), ("n_tokens", "<i8"), ("offset", "<i8"), ("length", "<i8")])
TAIL = 48  # index offset, number of documents, SHA-256 of the dictionary


class TextEncoder:
    """Encodes texts with a tokenizer file whose tokens never span a space, remembering the ids of frequent words."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str], end: bytes) -> list[bytes]:
        """The ids of each text and the end id, as little-endian unsigned 32-bit integers."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*words).difference(self.known))
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            self.known.update((word, array("I", found.ids).tobytes())
                              for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)))
        ids = self.known.__getitem__
        encoded = [b"".join(map(ids, ws)) + end for ws in words]
        if len(self.known) > KEPT:
            self.known = {word: self.known[word] for ws in words for word in ws}
        return encoded


_encoders: dict[int, TextEncoder] = {}


def _encoder(tokenizer: str) -> TextEncoder:
    """One encoder for each worker process and tokenizer."""
    if hash(tokenizer) not in _encoders:
        _encoders.clear()
        _encoders[hash(tokenizer)] = TextEncoder(tokenizer)
    return _encoders[hash(tokenizer)]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for id arrays; too few samples to train on are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode and write all documents in ascending order of ``key``; a null text has only the end id.

    The dictionary is trained on the ``SAMPLE_ROWS`` documents with the lowest hash of their key and stored beside the
    files. Returns the written table of files: part, path, n_documents, n_tokens.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def encode_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = _encoder(tokenizer.value).encode([t or "" for t in batch.column(0).to_pylist()], end)
            yield pa.RecordBatch.from_arrays([pa.array(encoded, pa.binary())], names=["ids"])

    chosen = rows.select("key").where("key is not null").orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).distinct()
    samples = rows.join(F.broadcast(chosen), "key").select("text").mapInArrow(encode_samples, "ids binary").collect()
    content = train_dictionary([bytes(r["ids"]) for r in samples])
    with new_file(f"{folder}/dictionary") as out:
        out.write(content)
    dictionary = spark.sparkContext.broadcast(content)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}.ids"
        packer = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(dictionary.value))
        entries, offset = [], 0
        with new_file(path) as out:
            for batch in batches:
                keys, at = batch.column(0).to_pylist(), 0
                for texts in slices(batch.column(1)):
                    for ids in _encoder(tokenizer.value).encode([t or "" for t in texts.to_pylist()], end):
                        packed = packer.compress(ids)
                        out.write(packed)
                        entries.append((keys[at] or 0, keys[at] is None, len(ids) // 4, offset, len(packed)))
                        offset, at = offset + len(packed), at + 1
            index = np.array(entries, dtype=ENTRY)
            out.write(index.tobytes() + np.array([offset, len(index)], dtype="<i8").tobytes() + hashlib.sha256(dictionary.value).digest())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_documents": [len(index)], "n_tokens": [int(index["n_tokens"].sum())]})

    written = (rows.repartitionByRange("key").sortWithinPartitions("key")
               .mapInArrow(write, "part bigint, path string, n_documents bigint, n_tokens bigint"))
    written.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_index(source) -> tuple[np.ndarray, bytes]:
    """The index of an open file and the hash of its dictionary."""
    size = source.size()
    tail = source.read_at(TAIL, size - TAIL)
    offset, count = np.frombuffer(tail[:16], dtype="<i8").tolist()
    return np.frombuffer(source.read_at(count * ENTRY.itemsize, offset), dtype=ENTRY), tail[16:]


def read_documents(path: str, dictionary: bytes, keys: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(key, ids of the file before it, ids) of a file's documents, or of those named by ``keys`` alone."""
    with open_file(path) as source:
        index, digest = read_index(source)
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was written with another dictionary")
        before = np.cumsum(index["n_tokens"]) - index["n_tokens"]
        chosen = np.arange(len(index)) if keys is None else np.flatnonzero(np.isin(index["key"], list(keys)) & (index["no_key"] == 0))
        unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        ranges = list(zip(index["offset"][chosen].tolist(), index["length"][chosen].tolist()))
        for k, packed in zip(chosen.tolist(), read_ranges(source, ranges)):
            yield None if index["no_key"][k] else int(index["key"][k]), int(before[k]), unpacker.decompress(packed)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, ids) of every document: ``start`` counts the ids of all documents before it, ``ids`` are their bytes."""
    files = spark.read.parquet(f"{folder}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_file(f"{folder}/dictionary") as source:
            dictionary = source.read()
        names, rows, size = ["key", "start", "ids"], [], 0
        schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for key, before, ids in read_documents(path, dictionary):
                    rows.append((key, start + before, ids))
                    size += len(ids)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema=schema)

    n_files = max(1, files.count())
    return files.select("path", "start").repartition(n_files, "path").mapInArrow(read, "key bigint, start bigint, ids binary")
