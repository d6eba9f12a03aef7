"""Token archives: all documents' ids in ascending doc_id order, range coded.

An archive is a folder of Parquet files.  Each row is a segment: the ids of a
run of documents in independently readable blocks with checksums, see
``range_coder``.  Spark commits the files, so a lost executor leaves none half
written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from strata.llm.range_coder import decode, encode
from strata.llm.tables import read
from strata.llm.tokens import WordEncoder, tokenizer_file
from strata.llm.words import slices
from strata.session import new_work_dir

END = 1
#: Bytes of text in a segment: enough blocks to step through side by side.
SEGMENT_BYTES = 16 << 20
SEGMENTS = pa.schema([
    ("part", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("checksums", pa.list_(pa.int64())), ("data", pa.binary()),
])
SEGMENT_SCHEMA = (
    "part long, first long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "sizes array<int>, checksums array<long>, data binary"
)


def write_tokens(documents: DataFrame, vocabulary: str, path: str) -> None:
    """Encode every whole text, end each with id 1, and write the archive.

    A NULL or empty text has the end id alone; repeated rows are kept.  Only
    ``doc_id`` and ``text`` are read.  An empty table gives an archive without
    segments."""
    encoder, end = WordEncoder(vocabulary), END.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 0
        for batch in slices(joined(batches), limit=SEGMENT_BYTES):
            coded = [ids + end for ids in encoder.encode(batch["text"])]
            ids = np.frombuffer(b"".join(coded), dtype="<u4").astype(np.int64)
            data, sizes, checksums = encode(ids)
            row = {"part": TaskContext.get().partitionId(), "first": first, "n_tokens": len(ids),
                   "doc_ids": batch["doc_id"].to_pylist(), "lengths": [len(x) // 4 for x in coded],
                   "sizes": sizes, "checksums": checksums, "data": data}
            first += len(ids)
            yield pa.RecordBatch.from_pylist([row], SEGMENTS)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together until they hold the bytes of a segment."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= SEGMENT_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit) of every document in an archive.  A damaged block is an error."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each file that was written.
    totals = {r["part"]: r["n"] for r in segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before, at = {}, 0
    for part in sorted(totals):
        before[part], at = at, at + totals[part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = decode(row["data"], row["sizes"], row["checksums"], row["n_tokens"]).astype("<u4").tobytes()
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                ids = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + before[row["part"]]), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return segments.mapInArrow(run, "doc_id long, start long, ids binary")


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new archive and report what is read back from it."""
    path = new_work_dir(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    found = read_tokens(spark, path)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
