"""Document quality by histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.labelled import Score, labelled_texts, passing, scored
from strata.llm.tables import read
from strata.llm.words import hash_words, mix, slices

FOLDS, FOLD = 5, 0
SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, RATE, RIDGE = 80, 4, 64, 0.1, 5.0

#: Classes of bytes whose shares are statistics.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "line": b"\n",
    "stop": b".,;:",
    "shout": b"!?",
    "symbol": b"#$%&*+-/<=>@[\\]^_`{|}~\"'()",
}


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers for each text; zeros for a text without words."""
    words = hash_words(column)
    kinds = np.full(256, len(CLASSES), dtype=np.uint8)
    for k, members in enumerate(CLASSES.values()):
        kinds[list(members)] = k
    found = kinds[words.data]
    rows = []
    lengths = (words.ends - words.starts).astype(float)
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:]) if len(words.hashes) else words.hashes
    for i in range(len(column)):
        a, b = words.bounds[i : i + 2]
        first, last = words.offsets[i : i + 2]
        if a == b:
            rows.append(np.zeros(len(CLASSES) + 9))
            continue
        shares = np.bincount(found[first:last], minlength=len(CLASSES) + 1) / (last - first)
        _, tally = np.unique(words.hashes[a:b], return_counts=True)
        size = lengths[a:b]
        distinct_pairs = len(np.unique(pairs[a : b - 1])) / max(1, b - a - 1)
        extra = [np.log(b - a), np.log(last - first), size.mean(), size.std(), size.max(),
                 len(tally) / (b - a), tally.max() / (b - a), distinct_pairs]
        rows.append(np.concatenate([shares, extra]))
    return np.array(rows).reshape(len(column), len(CLASSES) + 9)


@dataclass
class Trees:
    """Complete binary trees in flat arrays: node ``k`` has children ``2k + 1`` and ``2k + 2``."""

    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1; all rows go down a tree at once."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, above, leaf in zip(self.feature, self.above, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > above[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _worth(slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    return slope**2 / (bend + RIDGE)


def fit_trees(x: np.ndarray, label: np.ndarray) -> Trees:
    """Boost trees on the logistic loss, with splits found in histograms of binned values."""
    inner, leaves = (1 << DEPTH) - 1, 1 << DEPTH
    trees = Trees(*(np.zeros((TREES, n), dtype=kind) for n, kind in ((inner, int), (inner, float), (leaves, float))), 0.0)
    if not len(label):
        return trees
    mean = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    trees.base = float(np.log(mean / (1 - mean)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.array([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
    total = np.full(len(label), trees.base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = label - p, p * (1 - p)
        node = np.zeros(len(label), dtype=np.int64)
        for depth in range(DEPTH):
            first, width = (1 << depth) - 1, 1 << depth
            best, split = np.full(width, 1e-6), np.full((width, 2), -1)
            for f, column in enumerate(binned):
                at = (node - first) * BINS + column
                g, h = (np.bincount(at, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, bend))
                gain = _worth(g, h) + _worth(g[:, -1:] - g, h[:, -1:] - h) - _worth(g[:, -1:], h[:, -1:])
                k = gain[:, : len(edges[f])].argmax(axis=1) if len(edges[f]) else np.zeros(width, dtype=int)
                better = gain[np.arange(width), k] > best if len(edges[f]) else np.zeros(width, dtype=bool)
                best[better], split[better] = gain[np.arange(width), k][better], np.stack([np.full(width, f), k], axis=1)[better]
            for k, (f, at) in enumerate(split):
                trees.feature[t, first + k] = max(f, 0)
                trees.above[t, first + k] = edges[f][at] if f >= 0 else np.inf
            node = 2 * node + 1 + (x[np.arange(len(x)), trees.feature[t, node]] > trees.above[t, node])
        g, h = (np.bincount(node - inner, w, leaves) for w in (slope, bend))
        trees.leaf[t] = RATE * g / (h + RIDGE)
        total += trees.leaf[t, node - inner]
    return trees


def quality_scorer(documents: DataFrame, labels: DataFrame) -> Score:
    """Learn from about ``SAMPLE_ROWS`` labelled texts at most, outside the held-out fold."""
    sample = labelled_texts(documents, labels, "quality", FOLDS, FOLD, SAMPLE_ROWS)
    parts = [statistics(part["text"]) for part in slices(iter(sample.to_batches()))]
    x = np.concatenate(parts) if parts else np.zeros((0, len(CLASSES) + 9))
    trees = fit_trees(x, sample["label"].to_numpy().astype(float))
    return lambda batch: trees.score(statistics(batch["text"]))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on).

    Nothing but the whole ``text`` decides a score.  A NULL, empty or blank text
    has statistics of zero and is scored like any other; without labels all
    scores are 0.5.  Repeated rows are scored each."""
    return scored(documents, quality_scorer(documents, labels), FOLDS, FOLD)


def without_poor(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score ``least`` or more."""
    score = quality_scorer(documents, labels)
    return passing(documents, lambda batch: score(batch) >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
