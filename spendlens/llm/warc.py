"""WARC archives of web pages with an index, written and read by tasks.

Each record is a gzip member of its own. Writing returns an index of every record's file, offset, length, URL and
payload digest. Reading starts from that index: the chosen records are sorted by place and neighbours fetched by one
read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.byte_files import new_file, open_file, read_ranges

MIN_REVISIT_BYTES = 100
INDEX = "page_id bigint, url string, payload_digest string, path string, offset bigint, length bigint"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that points to the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*lines, f"Content-Length: {len(body)}"]).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """What a record says about its page; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To"))}


def find_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload the page with the smallest id already has."""
    sums = pages.select("page_id", "digest").where(F.octet_length("html") >= MIN_REVISIT_BYTES)
    first = sums.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return sums.join(first, "digest").where("page_id != refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files into ``folder`` and return the stored index.

    A null html is an empty payload. Rows of one page id are archived as they are; ``date`` is stamped on every record.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, offset = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(path) as out:
            for batch in batches:
                index = []
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    page_id, digest, url, html, refers_to = row
                    packed = gzip.compress(build_record(page_id, url, html.encode(), digest, refers_to, date), 1, mtime=0)
                    out.write(packed)
                    index.append((page_id, url, digest, path, offset, len(packed)))
                    offset += len(packed)
                if index:
                    types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)],
                                                     names=["page_id", "url", "payload_digest", "path", "offset", "length"])

    marked = rows.join(find_revisits(rows), ["page_id", "digest"], "left").select("page_id", "digest", "url", "html", "refers_to")
    marked.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column(0).to_pylist()
            ranges = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            at = 0
            while at < len(paths):
                to = at + paths[at:].count(paths[at])
                with open_file(paths[at]) as source:
                    found = [parse_record(gzip.decompress(packed)) for packed in read_ranges(source, ranges[at:to])]
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())]))
                at = to

    n_files = max(1, index.select("path").distinct().count())  # index rows are small, the records behind them are not
    return (index.select("path", "offset", "length").repartition(n_files, "path").sortWithinPartitions("path", "offset")
            .mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"))
