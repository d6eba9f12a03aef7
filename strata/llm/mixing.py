"""Mixing sources to target weights by seats, as parliaments give them to parties.

Documents are dealt into shards, and within a shard each source's documents are laid
end to end in a seeded order and cut into blocks of equally many words.  Blocks are
given out one by one to the source, then to the source's shard, with the highest quotient
``claim / (2 * blocks held + 1)`` (Sainte-Laguë).  A shard takes all its blocks as often
as its quota holds them, and the rest as one run of blocks from a seeded start, so that at
most two documents of a shard are cut."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read, settle

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = Fraction(3, 2)
MOST = 2
#: Words of a block, and documents and words of a shard over all sources, about.
BLOCK, SHARD_DOCUMENTS, SHARD_WORDS = 16, 4096, 4_000_000


def targets(sizes: Sequence[int], weights: Sequence[int], total: Fraction, most: int) -> list[Fraction]:
    """Share ``total`` by weight.  No share exceeds ``most`` times its size; what is left
    over is shared again among the others."""
    shares = [Fraction(0)] * len(sizes)
    weight = sum(weights)
    for k in sorted(range(len(sizes)), key=lambda k: Fraction(sizes[k], weights[k])):
        shares[k] = min(Fraction(most * sizes[k]), total * weights[k] / weight)
        total, weight = total - shares[k], weight - weights[k]
    return shares


def apportion(claims: Sequence[float], seats: int, room: Sequence[int]) -> list[int]:
    """Give ``seats`` one by one to the highest quotient ``claim / (2 * held + 1)``, ties to
    the first, and none beyond ``room``.  The seats that a common divisor shows to be
    won by everybody are given at once; at most a few for each claim remain."""
    sure = seats - len(claims) / 2
    scale = sure / sum(claims) if sure > 0 and sum(claims) > 0 else 0
    held = [min(int(claim * scale + 0.5), most) for claim, most in zip(claims, room, strict=True)]
    queue = [(-claim / (2 * n + 1), k) for k, (claim, n) in enumerate(zip(claims, held, strict=True)) if n < room[k] and claim]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        if not queue:
            break
        _, k = heapq.heappop(queue)
        held[k] += 1
        if held[k] < room[k]:
            heapq.heappush(queue, (-claims[k] / (2 * held[k] + 1), k))
    return held


def _shard_quotas(most: int):
    """Share the blocks of one source among its shards."""

    def run(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        blocks = shards["blocks"].to_pylist()
        quotas = apportion(blocks, shards["seats"][0].as_py(), [most * n for n in blocks])
        return shards.select(["source", "shard", "words", "blocks", "source_size", "target"]).append_column("quota", pa.array(quotas, pa.int64()))

    return run


def mix(
    documents: DataFrame, weights: Sequence[int] = WEIGHTS, share: Fraction = SHARE, most: int = MOST, seed: int = 0
) -> DataFrame:
    """Choose how much of each document a mix takes.

    Sources in code point order, NULL last, get ``weights`` in turn, again from the first
    after the last.  They share ``share`` times all words, up to ``most`` times their own.
    Only ``doc_id``, ``source`` and ``text`` are read.  The same rows, in any order, give
    the same mix; a NULL or blank text has no words and is never taken.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words to take
    from the source), ``copies`` (how often all of the document is taken) and ``parts``:
    runs of its words, as ``start`` and ``length``, that are taken once more."""
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = settle(documents.select("doc_id", "source", size.alias("size")), "mixing-sizes")
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = 1 + max(rows // SHARD_DOCUMENTS, words // SHARD_WORDS)
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source")
    place = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sized.select("doc_id", named, "size", place.alias("place"), F.pmod(place, F.lit(shards)).alias("shard"))
    cells = dealt.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    cells = settle(cells.withColumn("blocks", F.ceil(F.col("words") / BLOCK)), "mixing-shards")

    # One row for each source: the list that weights are written for.
    sources = cells.groupBy("source").agg(F.sum("words"), F.sum("blocks")).collect()
    sources.sort(key=lambda r: (r[0] == "", r[0]))
    names, sizes, blocks = zip(*sources, strict=True) if sources else ((), (), ())
    shares = targets(sizes, [weights[k % len(weights)] for k in range(len(names))], share * words, most)
    claims = [float(t * n / max(s, 1)) for t, n, s in zip(shares, blocks, sizes, strict=True)]
    seats = apportion(claims, round(sum(claims)), [most * n for n in blocks])
    plan = spark.createDataFrame(
        list(zip(names, sizes, map(float, shares), seats, strict=True)), "source string, source_size long, target double, seats long"
    )
    quotas = cells.join(plan, "source").groupBy("source").applyInArrow(
        _shard_quotas(most), "source string, shard long, words long, blocks long, source_size long, target double, quota long"
    )

    laid = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    taken = dealt.withColumn("start", F.sum("size").over(laid) - F.col("size")).join(quotas, ["source", "shard"])
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.greatest("blocks", F.lit(1)))
    taken = taken.withColumn("first", first).withColumn("last", F.col("first") + F.expr("quota % greatest(blocks, 1)"))
    edge = "least({0}, blocks) * words div greatest(blocks, 1)"
    runs = [(edge.format("first"), edge.format("last")), ("0L", edge.format("greatest(last - blocks, 0)"))]
    part = "named_struct('start', greatest({0}, start) - start, 'length', least({1}, start + size) - greatest({0}, start))"
    parts = F.expr(f"filter(array({', '.join(part.format(*run) for run in runs)}), p -> p.length > 0)")
    source = F.when(F.col("source") != "", F.substring("source", 2, 1 << 30)).alias("source")
    copies = F.expr("quota div greatest(blocks, 1)").alias("copies")
    return taken.select("doc_id", source, "size", "source_size", "target", copies, parts.alias("parts"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes of each."""
    parts = F.expr("aggregate(parts, 0L, (sum, p) -> sum + p.length)")
    taken = (F.col("copies") * F.col("size") + parts).alias("taken")
    return mix(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", taken)
