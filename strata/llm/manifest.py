"""Merkle manifest of a document table: one root digest vouches for every row.

Rows become leaves, every eight neighbours become the digest of their digests,
and so on up to one root.  While a parent is hashed, it keeps a copy of the hash
state before each child.  To see what a changed row does to the root, each parent
resumes the state before that child, so only the new digest and the siblings to
its right are hashed again.

Spark numbers the leaves of each tree and hands runs of ``NODES`` neighbours to
tasks.  A task holds one run at a time, however large a tree is."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read, settle

FANOUT = 8
#: Levels that one task builds at a time, and the nodes below them.
LEVELS = 3
NODES = FANOUT**LEVELS
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

NODE = "tree string, position long, total long, id long, name string, digest string, changed string"
PROVEN = (
    "tree string, position long, id long, name string, digest string, subroot string, root string, folded string, "
    "slots array<int>, siblings array<string>"
)


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row, in hex: each value as its length in UTF-8 bytes, ``:`` and the
    value; ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """The digest of some children, and the hash states before each of them."""

    def __init__(self, children: list[bytes]) -> None:
        self.children, self.states = children, []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, child: bytes) -> bytes:
        """The digest with another child at ``slot``."""
        state = self.states[slot].copy()
        state.update(child)
        state.update(b"".join(self.children[slot + 1 :]))
        return state.hexdigest().encode()


def _parents(digests: list[bytes], total: int) -> list[list[Parent]]:
    """The levels above a run of neighbours in a tree of ``total`` nodes: ``LEVELS`` of
    them, or as many as lead to the last node of the tree."""
    levels: list[list[Parent]] = []
    while len(digests) > 1 or (total > NODES and len(levels) < LEVELS):
        levels.append([Parent(digests[k : k + FANOUT]) for k in range(0, len(digests), FANOUT)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def _bytes(column: pa.ChunkedArray) -> list[bytes]:
    return column.cast(pa.binary()).to_pylist()


def _top(run: pa.Table) -> pa.Table:
    """The node above a whole run."""
    run = run.sort_by("position")
    total, digests = run["total"][0].as_py(), _bytes(run["digest"])
    levels = _parents(digests, total)
    digest = (levels[-1][0].digest if levels else digests[0]).decode()
    row = {"tree": run["tree"][0].as_py(), "position": run["position"][0].as_py() // NODES, "total": -(-total // NODES),
           "id": None, "name": None, "digest": digest, "changed": digest}
    return pa.Table.from_pylist([row], pa.schema([(n, run.schema.field(n).type) for n in row]))


def _prove(run: pa.Table, above: pa.Table) -> pa.Table:
    """The way of each node of a run to the root, and the root folded from its ``changed``
    digest.  Unchanged nodes are folded too: only that shows that their way leads to the root."""
    run = run.sort_by("position")
    levels = _parents(_bytes(run["digest"]), run["total"][0].as_py())
    outer = above.to_pylist()[0]
    upper = []
    for slot, others in zip(outer["slots"], outer["siblings"], strict=True):
        children = [others[k : k + 64].encode() for k in range(0, len(others), 64)]
        upper.append((slot, Parent([*children[:slot], b"", *children[slot:]])))
    slots, siblings, folded = [], [], []
    for place, digest in enumerate(_bytes(run["changed"])):
        way, others = [], []
        for level in levels:
            place, slot = divmod(place, FANOUT)
            parent = level[place]
            way.append(slot)
            others.append(b"".join([*parent.children[:slot], *parent.children[slot + 1 :]]).decode())
            digest = parent.fold(slot, digest)
        for slot, parent in upper:
            digest = parent.fold(slot, digest)
        slots.append(way + outer["slots"])
        siblings.append(others + outer["siblings"])
        folded.append(digest.decode())
    every = {name: pa.array([outer[name]] * len(run), pa.string()) for name in ("subroot", "root")}
    ways = {"folded": pa.array(folded, pa.string()), "slots": pa.array(slots, pa.list_(pa.int32())), "siblings": pa.array(siblings, pa.list_(pa.string()))}
    return pa.table({name: run[name] for name in ("tree", "position", "id", "name", "digest")} | every | ways)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree in the order of ``place``, ``digest``."""
    order = ["tree", "place", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    placed = settle(placed.withColumn("part", F.shiftright("row", 33)), "manifest-order")
    # One row for each tree in each partition.
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    starts = parts.select("tree", "part", F.sum("n").over(tree).alias("total"), (before - F.col("first")).alias("shift"))
    return placed.join(starts, ["tree", "part"]).select(
        "tree", (F.col("row") + F.col("shift")).alias("position"), "total", "id", "name", "digest", "changed"
    )


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The numbered leaves, the nodes above their runs, and so on up to one node for each tree."""
    stages = [_numbered(leaves)]
    largest = stages[0].agg(F.max("total")).first()[0] or 0
    while largest > 1 or len(stages) == 1:
        run = F.floor(F.col("position") / NODES)
        stages.append(settle(stages[-1].groupBy("tree", run).applyInArrow(_top, NODE), "manifest-nodes"))
        largest = -(-largest // NODES)
    return stages


def _trace(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """Follow the ways from the proven last nodes of the trees down to the leaves."""
    for nodes in reversed(stages):
        run = F.floor(F.col("position") / NODES)
        above = nodes.groupBy("tree", run).cogroup(above.groupBy("tree", "position")).applyInArrow(_prove, PROVEN)
    return above


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and trace each leaf to the root.

    Takes ``tree`` (a name), ``id``, ``digest`` and ``changed`` (the digest to fold in
    place of ``digest``).  Within a tree leaves go by id, NULL first, and equal ids by
    digest; repeated rows are leaves of their own.  The roots of the trees, NULL first,
    then by the bytes of their names, are the leaves of one more tree.

    Returns ``tree``, ``id``, ``digest``, ``subroot``, ``root``, ``folded`` (the root with
    ``changed``) and, for each level from the leaf on, ``slots`` (the place among its
    siblings) and ``siblings`` (their digests, joined).  No leaves give no rows."""
    name = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))
    trees = _grow(leaves.select(name.alias("tree"), F.col("id").alias("place"), "id", F.lit(None).cast("string").alias("name"), "digest", "changed"))
    tops = trees.pop()
    forest = _grow(tops.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "id", F.col("tree").alias("name"), "digest", "changed"))
    ways = [F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("siblings")]
    root = forest.pop().select("tree", "position", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), *ways)
    subroots = _trace(forest, root)
    tops = subroots.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "slots", "siblings")
    tree = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("tree")
    return _trace(trees, tops).select(tree, "id", "digest", "subroot", "root", "folded", "slots", "siblings")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document, one tree for each language, and test the manifest: of a third
    of the documents the text is lower-cased, which the folded root must reveal."""
    documents = read(spark, folder, "documents")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = row_digest([*before, F.col("text")])
    touched = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    changed = F.when(touched, row_digest([*before, F.translate("text", UPPER, LOWER)])).otherwise(F.col("digest"))
    leaves = documents.withColumn("digest", digest).select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), "digest", changed.alias("changed"))
    return prove(settle(leaves, "manifest-leaves")).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
