"""Near-duplicate documents by MinHash with tensored banding.

Every distinct shingle set gets two small collections of half keys, each half
key made of a few minhashes.  Two sets meet in table ``(i, j)`` if they agree in
half key ``i`` of the first collection and half key ``j`` of the second one, so
``m * m`` tables need only ``2 * m`` half keys.  Rows are shuffled once per first
half key and the second halves are compared where they meet.

Work on large groups of copies stays bounded:

* equal shingle sets are folded into one before anything is compared;
* a group reports a spanning forest of its links, never all its pairs;
* a group too large for one task is cut into blocks, and every two blocks meet
  in a task of their own, so that no pair is left out.

Documents that meet and whose signatures agree well enough form families.  Each
family is then solved once on its full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read, settle, whole_groups
from strata.llm.words import hash_words, mix, slices, utf8
from strata.operators.components import connected_components

HALVES, HASHES = 8, 3
_SEEDS = np.random.default_rng(77).integers(1, 1 << 63, 2 * HALVES * HASHES, dtype=np.uint64) | np.uint64(1)
#: A pair goes on to the exact comparison if its signatures agree in this share
#: less than the wanted similarity: four standard deviations of the estimate.
SLACK = 0.21
GROUP_ROWS = 2048
FAMILY_SHINGLES = 1_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; all words as one shingle where
    there are fewer than ``size``; nothing for a text without words."""
    words = hash_words(column)
    h = words.hashes
    rolled = np.zeros(max(0, len(h) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled += h[k : k + len(rolled)] * np.uint64(2 * k * k + 6 * k + 3)
    rolled = mix(rolled)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(rolled[a : b - size + 1])
        elif b > a:
            places = np.arange(5, 5 + 2 * (b - a), 2, dtype=np.uint64)
            yield mix((h[a:b] * places).sum(dtype=np.uint64, keepdims=True))
        else:
            yield h[:0]


def _minhashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 1 << 14):
        part = shingles[k : k + (1 << 14)]
        least = np.minimum(least, [(part * seed).min() for seed in _SEEDS])
    return mix(least.astype(np.uint64))


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """Per document: its set's size and identity, first half keys, and a signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array([3, 5, 7], dtype=np.uint64)
        for batch in slices(batches):
            counts, one, two, keys, marks = [], [], [], [], []
            for found in shingle_sets(batch["text"], size):
                counts.append(len(found))
                one.append(int(found.sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(found + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                if len(found):
                    least = _minhashes(found)
                    half = least[: HALVES * HASHES].reshape(HALVES, HASHES) * weights
                    keys.append(mix(half.sum(axis=1, dtype=np.uint64) + np.arange(HALVES, dtype=np.uint64)).view(np.int64).tolist())
                    marks.append((least >> np.uint64(56)).astype(np.uint8).tobytes())
                else:
                    keys.append(None)
                    marks.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys", "marks"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, marks binary"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def in_blocks(rows: DataFrame, key: str, member: str, weight, most: int) -> DataFrame:
    """Add ``task``: equal for rows of one ``key``, if their weights sum up to
    ``most`` at most.  A heavier group is dealt into blocks, and each row is
    repeated for every pair of blocks that holds its own."""
    heavy = rows.groupBy(key).agg(F.sum(weight).alias("sum")).where(F.col("sum") > most)
    heavy = heavy.select(key, F.ceil(F.col("sum") / most).cast("int").alias("n"))
    block = F.pmod(F.xxhash64(member), F.col("n"))
    other = F.explode(F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("n") - 1)))
    dealt = rows.join(heavy, key, "left").withColumn("other", other)
    pair = F.struct(F.least(block, "other"), F.greatest(block, "other"))
    task = F.when(F.col("n").isNull(), F.xxhash64(key)).otherwise(F.xxhash64(F.col(key), pair))
    return dealt.withColumn("task", task).drop("n", "other")


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the labels of linked rows; a label is the first row of its class."""
    while True:
        one, two = label[a], label[b]
        if (one == two).all():
            return label
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while (label[label] != label).any():
            label = label[label]


def _meeting(table: pa.Table, least_equal: int) -> np.ndarray:
    """Classes of rows that share a task, a second half key and enough of their signature."""
    task = table["task"].to_numpy()
    marks = np.frombuffer(b"".join(table["marks"].to_pylist()), dtype=np.uint8).reshape(len(task), -1)
    label = np.arange(len(task))
    step = 1
    while (i := np.flatnonzero(task[:-step] == task[step:])).size:
        i = i[label[i] != label[i + step]]
        same = marks[i] == marks[i + step]
        met = same[:, HALVES * HASHES :].reshape(len(i), HALVES, HASHES).all(axis=2).any(axis=1)
        i = i[met & (same.sum(axis=1) >= least_equal)]
        label = _join_labels(label, i, i + step)
        step += 1
    return label


def _linked(table: pa.Table, percent: int) -> np.ndarray:
    """Classes of rows whose full sets are similar, from counts over an inverted index."""
    task = table["task"].to_numpy()
    cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
    label = np.arange(len(task))
    column = table["shingles"].combine_chunks() if isinstance(table["shingles"], pa.ChunkedArray) else table["shingles"]
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    bounds, values = column.offsets.to_numpy(), column.values.to_numpy()
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        if last - first < 2:
            continue
        sizes = np.diff(bounds[first : last + 1])
        _, codes = np.unique(values[bounds[first] : bounds[last]], return_inverse=True)
        owner = np.repeat(np.arange(last - first), sizes)[np.argsort(codes, kind="stable")]
        tally = np.bincount(codes)
        begins = np.cumsum(tally) - tally
        at = 0
        for k, n in enumerate(sizes.tolist()):
            mine, at = codes[at : at + n], at + n
            lengths = tally[mine]
            reach = np.repeat(begins[mine] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            shared = np.bincount(owner[reach], minlength=last - first)
            close = np.flatnonzero(100 * shared >= percent * (n + sizes - shared)) + first
            label = _join_labels(label, np.full(len(close), first + k), close)
    return label


def _links(rows: DataFrame, classes: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """(a, b) between each row and the first row of its class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            label, ids = classes(table), table["rep"].to_numpy()
            other = np.flatnonzero(ids[label] != ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[label[other]])], ["a", "b"])

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long").distinct()


BITS = 24


def only_ids(documents: DataFrame, wanted: DataFrame) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A filter that keeps every document of ``wanted(rep)`` and few others.

    It is a bitmap of fixed size (2 MB), whatever the number of ids, so that
    texts nobody asks for are not shuffled; a join drops what slips through."""
    bit = F.expr(f"xxhash64(rep) & {(1 << BITS) - 1}")
    rows = wanted.select((bit / 64).cast("int").alias("at"), (bit % 64).cast("int").alias("bit"))
    held = rows.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITS - 6), dtype=np.int64)
    bitmap[held["at"].to_numpy()] = held["bits"].to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch["slot"].to_numpy()
        return batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))

    return keep


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar.

    Two documents are linked if ``100 * intersection >= percent * union``.
    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest doc_id reachable over links, the document's own included) and
    ``kept`` (whether the document is that one).

    A NULL or empty text, or one of white space, has an empty set and is linked
    with nothing.  Rows with a NULL doc_id are left out, and repeated rows are
    returned once each.  Only ``doc_id`` and ``text`` are read."""
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    signed = settle(signatures(documents, size), "signatures")
    full = signed.where("n_shingles > 0")
    sets = full.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("rep"), F.first("keys").alias("keys"), F.first("marks").alias("marks")
    )
    sets = settle(sets, "sets")
    halves = sets.select("rep", "marks", F.explode("keys").alias("key"))
    agree = int(len(_SEEDS) * (percent / 100 - SLACK))
    met = _links(in_blocks(halves, "key", "rep", F.lit(1), GROUP_ROWS), lambda t: _meeting(t, agree))
    families = settle(connected_components(met).toDF("rep", "family"), "families")

    keep = only_ids(documents, families)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(map(keep, batches)):
            found = [x.view(np.int64) for x in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["rep", "shingles"])

    slot = F.expr(f"xxhash64(doc_id) & {(1 << BITS) - 1}").alias("slot")
    texts = documents.select("doc_id", "text", slot).mapInArrow(shingles, "rep long, shingles array<long>")
    members = settle(texts.join(families, "rep").dropDuplicates(["rep"]), "members")
    dealt = in_blocks(members, "family", "rep", F.size("shingles"), FAMILY_SHINGLES)
    links = _links(dealt.select("rep", "task", "shingles"), lambda t: _linked(t, percent))
    groups = connected_components(links).toDF("rep", "component")

    named = sets.select("set_a", "set_b", "n_shingles", "rep").join(groups, "rep", "left")
    named = named.select("set_a", "set_b", "n_shingles", F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def without_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document, with all its columns, of each near-duplicate group: the one
    with the smallest doc_id.  Of rows that repeat a doc_id, one stays."""
    kept = near_duplicates(documents, size, percent).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 percent."""
    return near_duplicates(read(spark, folder, "documents"), size=3, percent=85)
