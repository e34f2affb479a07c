"""Web archives: WARC records, revisits of repeated payloads, and a merged capture index.

Payloads that occur more than once are stored once; other captures refer to
that record.  Reading an archive yields one run of index entries, sorted by URL
key and capture time.  The runs are merged by a loser tree in every range of
keys, which gives the capture history of all archives in one global order.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.session import run_folder
from sparkclassify.sources.tables import read_table

BREAK = "\r\n"
ENTRIES_A_RANGE = 50_000
FIRST_DATE = "1970-01-01T00:00:00Z"
ENTRY = ("url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long, archive string, offset long, length long")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the right, then path and query; empty if there is no URL."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower() \
        if url else ""


def write_record(page_id: int | None, url: str | None, captured_at: str, html: str | None, digest: str,
                 refers_to: int | None) -> str:
    """One record without the two line breaks that end it.  A revisit has HTTP headers only."""
    payload = html or ""
    size = len(payload.encode())
    http = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: {size}{BREAK}{BREAK}"
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {captured_at}",
             f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return BREAK.join([*lines, f"Content-Length: {len(block.encode())}", "", block])


def read_records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, length, headers, block) of each record; names of headers are lower-case."""
    at, end = 0, len(archive)
    while at < end:
        head = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:head].decode().split(BREAK)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        block = head + 4 + int(headers["content-length"])
        yield at, block + 4 - at, headers, archive[head + 4:block]
        at = block + 4


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison a level for each entry."""
    runs = [iter(r) for r in runs]
    size = len(runs)
    heads = [next(r, None) for r in runs]

    def before(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and (heads[a], a) <= (heads[b], b))

    # Node i has the children 2i and 2i + 1; run r is the leaf size + r.  Nodes keep the loser.
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if size > 1 else 0
    while size and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (size + winner) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def write_archives(pages: DataFrame, path: str, least_repeated_bytes: int = 0) -> None:
    """Write ``page_id``, ``url``, ``html`` and, if present, ``captured_at`` as WARC files.

    Of equal payloads of at least ``least_repeated_bytes`` bytes, the one with the
    largest ``page_id`` is stored; rows that repeat that id are stored as well.
    Null payloads are empty.  Rows without ``page_id`` are always stored whole.
    ``captured_at`` is text in WARC's date format; without it all captures have the same date.
    """
    date = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(None).cast("string")
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce(date, F.lit(FIRST_DATE)).alias("captured_at"), F.coalesce("html", F.lit("")).alias("html"),
                        digest.alias("sha1"))
    repeated = (rows.where(F.octet_length("html") >= least_repeated_bytes).groupBy("sha1")
                .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("sha1", "stored"))
    marked = rows.join(repeated, "sha1", "left").withColumn(
        "refers_to", F.when(F.col("page_id") < F.col("stored"), F.col("stored")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("page_id", "url", "captured_at", "html", "sha1", "refers_to")]
            yield pa.RecordBatch.from_pydict({"value": pa.array(
                [write_record(i, u, d, h, base64.b32encode(bytes.fromhex(s)).decode(), r)
                 for i, u, d, h, s, r in zip(*columns)], pa.string())})

    (marked.select("page_id", "url", "captured_at", "html", "sha1", "refers_to").mapInArrow(records, "value string")
     .write.option("lineSep", BREAK * 2).text(path))


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives below ``path``, one sorted run per archive."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                run = []
                for offset, length, headers, block in read_records(content.as_py()):
                    http = block[:block.index(b"\r\n\r\n")].decode()
                    size = int(re.search(r"(?i)^content-length: *(\d+)", http, re.MULTILINE)[1])
                    ids = [headers.get(k, "").removeprefix("<urn:page:").removesuffix(">")
                           for k in ("warc-record-id", "warc-refers-to")]
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if headers["warc-type"] == "response" and payload_digest(block[len(http) + 4:]) != digest:
                        raise ValueError(f"{name}: the payload at byte {offset} doesn't match its digest")
                    run.append((url_key(headers["warc-target-uri"]), headers["warc-date"], int(ids[0]) if ids[0] else None,
                                headers["warc-type"], size, digest, int(ids[1]) if ids[1] else None, name, offset, length))
                run.sort(key=_order)
                yield from pa.Table.from_pandas(pd.DataFrame(run, columns=[c.split()[0] for c in ENTRY.split(", ")]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"}), preserve_index=False).to_batches()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(index, ENTRY)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[7], entry[8]


def merge_index(runs: DataFrame) -> DataFrame:
    """All captures ordered by URL key, capture time and page, over consecutive partitions.

    Each partition gets one range of the order and merges its part of every run.
    Ranges are cut within a URL too, so a URL with very many captures is spread.
    """
    ranges = max(1, -(-runs.count() // ENTRIES_A_RANGE))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(row[7], []).append(row)
        if parts:
            keyed = [sorted((_order(r), r) for r in part) for part in parts.values()]
            merged = [row for _, row in merge_runs(keyed)]
            for at in range(0, len(merged), 10_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*merged[at:at + 10_000]), schema)], schema=schema)

    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id", "archive", "offset").mapInArrow(merge, ENTRY)


def capture_history(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and list the captures in global order."""
    path = f"{run_folder(spark, 'archives')}/warc"
    write_archives(read_table(spark, root, "pages"), path)
    runs = f"{run_folder(spark, 'archives')}/runs"
    index_archives(spark, path).write.parquet(runs)
    return merge_index(spark.read.parquet(runs)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at", "archive", "offset", "length")
