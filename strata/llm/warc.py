"""Web archives with revisit records, and a merged index of their captures.

Pages are written as WARC 1.1 files: the first capture of a payload as a response,
later ones as revisits that refer to it.  Reading an archive gives the captures of
each file as a locally sorted run.  The index then merges runs by URL key and time
with a loser tree, one key range to a task, which puts the whole history of every
URL in global order.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read, settle
from strata.session import new_work_dir

FIRST_CAPTURE = dt.datetime(2024, 1, 1)
RECORD_END = "\r\n\r\n"
FILE_RECORDS = 4000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONTROL = re.compile(r"[\x00-\x20\x7f]")
CAPTURES = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, position long"
NAMES = [part.split()[0] for part in CAPTURES.split(", ")]
KINDS = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]


def _record(page_id: int, url: str | None, page: str, first: int | None) -> str:
    """One WARC record without its end; ``first`` is the page that has the same payload."""
    payload = page.encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    date = FIRST_CAPTURE + dt.timedelta(seconds=page_id % 10**10)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = first is not None
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {CONTROL.sub(lambda m: f'%{ord(m[0]):02X}', url or '')}", f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else len(payload))}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head) + "\r\n\r\n" + http + ("" if revisit else page)


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` as a folder of WARC files.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest page_id is the response.  A NULL page has an empty payload, a NULL
    url is written as an empty one, rows without a page_id are left out.  Spark
    commits the files, so a lost executor leaves none half written."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id is not null").select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = settle(repeated.where("n > 1").select("digest", "first"), "payloads")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("page_id", "url", "html", "first"))
            yield pa.RecordBatch.from_arrays([pa.array([_record(*row) for row in zip(*columns, strict=True)], pa.string())], ["value"])

    first = F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first")
    records = pages.join(repeated, "digest", "left").select("page_id", "url", "html", first).mapInArrow(run, "value string")
    records.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def url_key(url: str) -> str:
    """Host parts from the right, then path and query: ``com,example)/a?b``."""
    try:
        parts = urlsplit(url.lower())
        host = re.sub(r"^www\d*\.", "", parts.netloc.rpartition("@")[2])
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path.rstrip("/") or "/") + (f"?{parts.query}" if parts.query else "")


def _page(record: str | None) -> int | None:
    return int(record.removeprefix("<urn:page:").removesuffix(">")) if record else None


def captures(data: bytes, file: str) -> Iterator[tuple]:
    """Read one WARC file record by record; a wrong digest or a cut record is an error."""
    at = 0
    while at < len(data):
        start, end = at, data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        begin = end + 4
        at = begin + int(head["Content-Length"])
        if data[at : at + 4] != RECORD_END.encode():
            raise ValueError(f"{file}: the record at {start} is damaged")
        http = data.index(b"\r\n\r\n", begin) + 4
        length = int(re.search(rb"Content-Length: (\d+)", data[begin:http])[1])
        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
        if kind == "response" and base64.b32encode(hashlib.sha1(data[http:at]).digest()).decode() != digest:
            raise ValueError(f"{file}: the payload at {start} does not match its digest")
        page, first = (_page(head.get(name)) for name in ("WARC-Record-ID", "WARC-Refers-To"))
        yield url_key(head.get("WARC-Target-URI", "")), head["WARC-Date"], page, length, digest, kind, first, file, start
        at += 4


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so one
    row costs one comparison per level."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * max(1, len(runs))
        for k in range(len(runs)):
            self._play(k)

    def _before(self, a: int, b: int) -> bool:
        one, two = self.heads[a], self.heads[b]
        return two is None or one is not None and (*one[:3], a) < (*two[:3], b)

    def _play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            if self.losers[node] == -1:
                self.losers[node] = winner
                return
            if self._before(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (row := self.heads[winner := self.losers[0]]) is not None:
            yield row
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every file, each file a run in order of URL key and time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows = sorted(captures(data.as_py(), file.rpartition("/")[2]), key=lambda row: row[:3])
                columns = zip(*rows, strict=True) if rows else [()] * len(NAMES)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, KINDS, strict=True)], NAMES)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(run, CAPTURES)


def merged_index(runs: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page.

    Key ranges include the time, so one URL with very many captures is spread
    over tasks."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.setdefault(row[7], []).append(row)
        ordered = iter(LoserTree([iter(sorted(rows, key=lambda row: row[:3])) for rows in held.values()]))
        while rows := [row for _, row in zip(range(10_000), ordered)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), KINDS, strict=True)], NAMES)

    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new archive and index what is read back from it."""
    path = new_work_dir(spark, "warc")
    write_archive(read(spark, folder, "pages"), path)
    index = merged_index(settle(read_archive(spark, path), "runs"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
