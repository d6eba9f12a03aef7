"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark items are cut into passages as long as those of documents, so that a long
item is found as well as a short one.  The passages become TF-IDF vectors, weighted by
how many of all documents have a term.  A randomised singular value decomposition gives the space that
these vectors span.  Every passage of every document is projected into it and
compared with all of these by cosine.  What comes close is read word by word: the
longest common subsequence tells how much of the whole item is there, also if words were
changed or left out, and a weaker overlap counts if the item's last words, its
answer, are there as they stand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.labelled import passing
from strata.llm.tables import read
from strata.llm.words import MARKS, hash_words, slices

RANK, SPARE = 128, 16
#: Half a passage, in words; passages overlap by half.
HALF = 16
COSINE = 0.45
#: A passage also has this share of the weight of the item's passage: one shared rare word is not enough.
WEIGHT = 0.3
OVERLAP, WITH_ANSWER, ANSWER_WORDS = 0.8, 0.6, 6
#: The rarest terms of an item's passage stand for it: half of them, this many at least.
TERMS = 8
#: Passages of items that one pass over the documents compares; bounds what tasks are sent to some 50 MB.
ITEM_PASSAGES = 2000
#: A run of letters and digits, as the separators ``MARKS`` leave it.
ITEM_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
PLACES = 1 << 18


class Vocabulary:
    """Numbers for a set of word hashes, looked up for whole arrays at once."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(positions, term numbers)`` of the hashes that are in the set."""
        if not len(self.hashes):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        there = np.zeros(PLACES, dtype=bool)
        there[self.hashes & np.uint64(PLACES - 1)] = True
        maybe = np.flatnonzero(there[hashes & np.uint64(PLACES - 1)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        right = self.hashes[at] == hashes[maybe]
        return maybe[right], at[right]


def _item_words(items: pa.Table) -> list[np.ndarray]:
    words = hash_words(items["text"].combine_chunks(), MARKS)
    return [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


def _item_passages(length: int) -> list[int]:
    """First words of an item's passages, which overlap by half; the last ends with the item."""
    last = max(0, length - 2 * HALF)
    return [*range(0, last, HALF), last]


def document_frequencies(documents: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """How many of all documents have each term, and how many documents there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(len(vocabulary.hashes), dtype=np.int64), 0
        for batch in slices(batches):
            words = hash_words(batch["text"], MARKS)
            at, term = vocabulary.find(words.hashes)
            owner = np.searchsorted(words.bounds, at, side="right")
            pairs = np.unique(owner * len(counts) + term)
            counts += np.bincount(pairs % max(1, len(counts)), minlength=len(counts))
            rows += batch.num_rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used.tolist()]), pa.array([rows, *counts[used].tolist()])], ["term", "n"])

    found = documents.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(found["term"].to_pylist(), found["n"].to_pylist(), strict=True))
    return np.array([counts.get(k, 0) for k in range(len(vocabulary.hashes))]), counts.get(-1, 0)


def latent_space(vectors: DataFrame, terms: int, rank: int) -> np.ndarray:
    """The leading right singular vectors, ``terms`` by ``rank`` at most, of the sparse
    matrix with rows ``(terms array<int>, weights array<float>)``.

    Randomised: two rounds of multiplying the rows' Gram matrix with a thin block,
    summed up over partitions, then an exact decomposition in the block found."""
    width = min(terms, rank + SPARE)

    def product(block: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(block)
            for batch in batches:
                for at, weight in zip(batch["terms"].to_pylist(), batch["weights"].to_pylist(), strict=True):
                    row = np.array(weight, dtype=np.float32)
                    total[at] += row[:, None] * (row @ block[at])
            for k in np.flatnonzero(total.any(axis=1)).tolist():
                yield pa.RecordBatch.from_pylist([{"term": k, "part": total[k].tobytes()}])

        found = np.zeros_like(block)
        for row in vectors.mapInArrow(run, "term long, part binary").toLocalIterator():
            found[row["term"]] += np.frombuffer(row["part"], dtype=np.float32)
        return found

    block = np.random.default_rng(5).standard_normal((terms, width)).astype(np.float32)
    for _ in range(2):
        block = np.linalg.qr(product(block))[0]
    values, turn = np.linalg.eigh(block.T @ product(block))
    keep = [k for k in np.argsort(-values)[:rank] if values[k] > 1e-6 * values[-1]]
    return np.ascontiguousarray(block @ turn[:, keep])


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with a machine word's bits as a column."""
    masks: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    state = full
    for word in text.tolist():
        hit = state & masks.get(word, 0)
        state = ((state + hit) | (state - hit)) & full
    return len(item) - state.bit_count()


def _has(text: np.ndarray, part: np.ndarray) -> bool:
    return part.astype(np.uint64).tobytes() in text.astype(np.uint64).tobytes()


@dataclass
class Retriever:
    """Finds benchmark items in word hashes of documents."""

    ids: list[int]
    items: list[np.ndarray]
    vocabulary: Vocabulary
    latent: np.ndarray
    #: For each passage of an item, the item's position in ``items``, and the passage's vector.
    item_of: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        self.rare = [self.vocabulary.find(item)[0] for item in self.items]
        parts = [item[k : k + 2 * HALF] for item in self.items for k in _item_passages(len(item))]
        own = [self.latent[self.vocabulary.find(part)[1]].sum(axis=0) @ vector for part, vector in zip(parts, self.vectors, strict=True)]
        self.least = WEIGHT * np.array(own, dtype=np.float32)

    def passages(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(document, first word of a passage, item)`` for passages close to an item."""
        at, term = self.vocabulary.find(words)
        owner = np.searchsorted(bounds, at, side="right") - 1
        # Halves are numbered so that those of two documents never follow each other.
        begins = np.cumsum(np.append(0, -(-np.diff(bounds) // HALF) + 1))
        half = begins[owner] + (at - bounds[owner]) // HALF
        numbers, first = np.unique(half, return_index=True)
        for k in range(0, len(numbers), 1 << 14):
            some = slice(k, min(len(numbers), k + (1 << 14) + 1))
            last = first[some.stop] if some.stop < len(first) else len(term)
            sums = np.add.reduceat(self.latent[term[first[k] : last]], first[some] - first[k], axis=0)
            follows = np.append(np.diff(numbers[some]) == 1, False)
            sums[:-1] += sums[1:] * follows[:-1, None]
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            along = sums[: 1 << 14] @ self.vectors.T
            close = (along > COSINE * length[: 1 << 14]) & (along > self.least)
            for row, part in zip(*np.nonzero(close), strict=True):
                document = int(owner[first[k + row]])
                yield document, int(bounds[document] + (numbers[k + row] - begins[document]) * HALF), int(self.item_of[part])

    def place(self, words: np.ndarray, start: int, number: int) -> int | None:
        """Where the item would begin, by the rare words that it shares with the text around a passage."""
        item, rare = self.items[number], self.rare[number]
        around = min(len(item), 4 * HALF)
        low = max(0, start - around)
        same = np.nonzero(words[low : start + 2 * HALF + around, None] == item[rare])
        if not len(same[0]):
            return None
        shifts, votes = np.unique(same[0] - rare[same[1]], return_counts=True)
        return low + int(shifts[votes.argmax()])

    def confirm(self, words: np.ndarray, begin: int, number: int) -> tuple[float, bool]:
        """Share of the item that is there from about ``begin`` on, and whether its answer is."""
        item = self.items[number]
        slack = len(item) // 8 + 1
        text = words[max(0, begin - slack) : max(0, begin + len(item) + slack)]
        return common_subsequence(item, text) / len(item), _has(text, item[-ANSWER_WORDS:])

    def find(self, batch: pa.RecordBatch) -> dict[tuple[int, int], tuple[float, bool]]:
        """Overlap and answer by row of the batch and item, for what is confirmed."""
        words = hash_words(batch["text"], MARKS)
        best: dict[tuple[int, int], tuple[float, bool]] = {}
        tried: set[tuple[int, int, int]] = set()
        for document, start, item in self.passages(words.hashes, words.bounds):
            known = best.get((document, item), (0.0, False))
            if known[0] < 1:
                a, b = words.bounds[document : document + 2]
                begin = self.place(words.hashes[a:b], start - a, item)
                if begin is None or (document, item, begin) in tried:
                    continue
                tried.add((document, item, begin))
                overlap, answer = self.confirm(words.hashes[a:b], begin, item)
                if overlap >= (WITH_ANSWER if answer else OVERLAP):
                    best[document, item] = max(known, (overlap, answer))
        return best


def _retriever(documents: DataFrame, items: pa.Table) -> Retriever | None:
    spark = documents.sparkSession
    known = [(i, w) for i, w in zip(items["item_id"].to_pylist(), _item_words(items), strict=True) if len(w)]
    if not known:
        return None
    ids, words = map(list, zip(*known, strict=True))
    everything = Vocabulary(np.concatenate(words))
    frequency, rows = document_frequencies(documents, everything)
    weight = np.log((rows + 1) / (frequency + 0.5))
    parts = [(n, item[k : k + 2 * HALF]) for n, item in enumerate(words) for k in _item_passages(len(item))]
    chosen = []
    for _, part in parts:
        terms = np.unique(everything.find(part)[1])
        chosen.append(terms[np.argsort(-weight[terms], kind="stable")][: max(TERMS, len(terms) // 2)])
    kept = np.unique(np.concatenate(chosen))
    vocabulary, weight = Vocabulary(everything.hashes[kept]), weight[kept].astype(np.float32)
    rows_of = []
    for _, part in parts:
        terms, n = np.unique(vocabulary.find(part)[1], return_counts=True)
        vector = weight[terms] * (1 + np.log(n)).astype(np.float32)
        rows_of.append((terms.tolist(), (vector / np.linalg.norm(vector)).tolist()))
    matrix = spark.createDataFrame(rows_of, "terms array<int>, weights array<float>")
    latent = latent_space(matrix, len(kept), RANK)
    vectors = np.array([np.array(w, dtype=np.float32) @ latent[t] for t, w in rows_of])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    item_of = np.array([n for n, _ in parts])
    return Retriever(ids, words, vocabulary, (latent * weight[:, None]).astype(np.float32), item_of, vectors.astype(np.float32))


def _retrievers(documents: DataFrame, benchmark: DataFrame) -> Iterator[Retriever]:
    """One for each pass over the documents."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    passages = F.greatest(F.lit(1), F.ceil(F.regexp_count("text", F.lit(ITEM_WORD)) / HALF) - 1)
    passes = max(1, math.ceil((items.agg(F.sum(passages)).first()[0] or 0) / ITEM_PASSAGES))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        if retriever := _retriever(documents, part):
            yield retriever


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item of which the document holds the text.

    Returns ``doc_id``, ``item_id``, ``overlap`` (share of the item's words found
    in order) and ``answer`` (whether its last words are there as they stand),
    once for each document row and item.  Words are runs of letters and digits,
    whatever their case.  NULL and empty texts on either side match nothing.  Of
    the documents, only ``doc_id`` and ``text`` are read."""
    documents = documents.select("doc_id", "text")
    schema = "doc_id long, item_id long, overlap double, answer boolean"

    def search(retriever: Retriever) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                ids = batch["doc_id"].to_pylist()
                rows = [(ids[d], retriever.ids[i], *kind) for (d, i), kind in retriever.find(batch).items()]
                columns = zip(*rows, strict=True) if rows else [()] * 4
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.bool_()]
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "overlap", "answer"])

        return documents.mapInArrow(run, schema)

    found = [search(retriever) for retriever in _retrievers(documents, benchmark)]
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""

    def clean(retriever: Retriever, batch: pa.RecordBatch) -> np.ndarray:
        keep = np.ones(batch.num_rows, dtype=bool)
        keep[[document for document, _ in retriever.find(batch)]] = False
        return keep

    for retriever in list(_retrievers(documents, benchmark)):
        documents = passing(documents, partial(clean, retriever))
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items that they hold."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
