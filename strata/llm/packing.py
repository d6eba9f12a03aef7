"""Packing documents into training windows by the sum-of-squares rule.

Each task packs the documents that it reads: a document goes to the fill level
at which the squares of the numbers of equally filled open windows add up to
least.  That keeps windows at many levels in stock, so later documents find one
that they fill.  What is still open at the end is cut to fill up the fullest
windows first, so nothing is left to pad but, at most, one short window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from strata.llm.tables import read
from strata.llm.tokens import WordEncoder, tokenizer_file
from strata.llm.words import slices

END = 1
Piece = tuple[int | None, int, int, bytes]
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Fills windows of ``size`` tokens; ``add`` and ``close`` return the finished ones."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Place one document; what fills whole windows by itself is cut off first."""
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            yield [(doc_id, start, total, ids[4 * start : 4 * (start + self.size)])]
            start += self.size
        length = total - start
        if not length:
            return
        before = self.counts[: self.size - length + 1]
        after = self.counts[length:].copy()
        after[-1] = -1  # a full window leaves the stock
        change = 2 * after - 2 * before + 2
        change[0] = 2 * after[0] + 1
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        window = self.open[level].pop() if level else []
        window.append((doc_id, start, total, ids[4 * start :]))
        self.counts[level] -= level > 0
        if level + length == self.size:
            yield window
        else:
            self.counts[level + length] += 1
            self.open[level + length].append(window)

    def close(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with pieces of the emptiest ones.  The
        last window is cut at powers of two, at which no padding is needed."""
        rest = [window for level in sorted(self.open) for window in self.open[level]]
        pieces = [piece for window in rest for piece in window]
        sizes = [sum(len(p[3]) // 4 for p in window) for window in rest]
        first = 0
        while len(rest) - first > 1:
            window, room = rest.pop(), self.size - sizes.pop()
            while room and first < len(rest):
                if not rest[first]:
                    first += 1
                    continue
                doc_id, start, total, ids = rest[first].pop()
                taken, left = ids[: 4 * room], ids[4 * room :]
                window.append((doc_id, start, total, taken))
                room -= len(taken) // 4
                sizes[first] -= len(taken) // 4
                if left:
                    rest[first].append((doc_id, start + len(taken) // 4, total, left))
            if room:
                rest, first, sizes = [window], 0, [self.size - room]
                break
            yield window
        pieces = [piece for window in rest[first:] for piece in window]
        left = sum(len(p[3]) // 4 for p in pieces)
        while left:
            room, window = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc_id, start, total, ids = pieces.pop()
                window.append((doc_id, start, total, ids[: 4 * room]))
                if len(ids) > 4 * room:
                    pieces.append((doc_id, start + room, total, ids[4 * room :]))
                room -= len(window[-1][3]) // 4
            yield window


def pack(documents: DataFrame, vocabulary: str, size: int = 2048) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most ``size`` tokens.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (ids of
    the document with the end id), ``sequence_id`` and ``offset`` in it.  A NULL
    or empty text is packed as its end id alone.  Repeated rows are packed each.
    Only ``doc_id`` and ``text`` are read."""
    encoder = WordEncoder(vocabulary)
    end = END.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(size), TaskContext.get().partitionId() << 36
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            found = []
            for window in windows:
                offset = 0
                for doc_id, start, total, ids in window:
                    found.append((doc_id, start, len(ids) // 4, ids, total, number, offset))
                    offset += len(ids) // 4
                number += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*found, strict=True) if found else [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in slices(batches):
            encoded = encoder.encode(batch["text"])
            yield rows([w for i, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True) for w in packer.add(i, ids + end)])
        yield rows(list(packer.close()))

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with checksums in place of the ids."""
    packed = pack(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
