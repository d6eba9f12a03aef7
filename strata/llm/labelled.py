"""Labelled rows for the trained filters, and what their scores share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept back from training: by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def labelled_texts(documents: DataFrame, labels: DataFrame, flag: str, folds: int, fold: int, limit: int) -> pa.Table:
    """``(text, label)`` of about ``limit`` labelled documents outside the
    held-out fold, drawn evenly by a hash of the id; all, if there are fewer."""
    known = labels.where(F.col(flag).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(folds, fold))
    known = known.select("doc_id", F.col(flag).cast("int").alias("label"))
    share = min(1.0, limit / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return rows.select("text", "label").toArrow()


def rising_rates(value: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of label 1 by value, made to rise with it by pooling neighbours:
    ``(lower ends, rates)``."""
    ends, at = np.unique(value, return_inverse=True)
    pools: list[list[float]] = []
    for end, ones, rows in zip(ends, np.bincount(at, label), np.bincount(at), strict=True):
        pools.append([end, ones, rows])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, ones, rows = pools.pop()
            pools[-1][1] += ones
            pools[-1][2] += rows
    return np.array([p[0] for p in pools]), np.array([(p[1] + 0.5 * label.mean()) / (p[2] + 0.5) for p in pools])


Score = Callable[[pa.RecordBatch], np.ndarray]


def scored(documents: DataFrame, score: Score, folds: int, fold: int) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3 on)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score(batch))], ["doc_id", "score"])

    rows = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    out = F.coalesce(held_out(folds, fold), F.lit(False)).alias("held_out")
    return rows.select("doc_id", out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def passing(documents: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, for which ``keep`` is true; nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(keep(batch), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
