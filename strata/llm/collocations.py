"""Collocations: word sequences that occur together more often than their parts suggest.

Frequent phrases are found by partitioning (SON).  A phrase that is frequent in all
documents is so in at least one shard, if the support asked of a shard is lowered in
proportion to its words.  So each shard is mined on its own, as large as a task can hold,
and only phrases that were frequent somewhere are counted over all documents.

Candidates travel as a filter of fixed size, one bit for each hash, that every task can
hold.  A crowded filter lets more phrases through to be counted; it never loses one."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read, settle
from strata.llm.words import Words, hash_words, mix, slices

BREAKS = b".,;:!?\n\v\f\r"
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
LONGEST = 4
SUPPORT = 30
#: A longer phrase with this share of a candidate's occurrences, in percent, takes its place.
COVER = 80
UNKNOWN = "und"
#: Words of a shard, about: what one task can mine in some 400 MB.
SHARD_WORDS = 8_000_000
FILTER_BITS = 28
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray, np.ndarray, np.ndarray]]:
    """For each language of a few texts at a time: its words, their hashes, which differ by
    language, the number of the piece of text that each lies in, and a mark of its text."""
    breaks = np.zeros(256, dtype=bool)
    breaks[list(BREAKS)] = True
    for batch in slices(batches, limit=1 << 20):
        languages = batch["lang"].fill_null(UNKNOWN)
        for language in pc.unique(languages).to_pylist():
            words = hash_words(batch["text"].filter(pc.equal(languages, language)), b" \t" + BREAKS)
            if not len(words.hashes):
                continue
            salt = np.frombuffer(hashlib.blake2b(language.encode(), digest_size=8).digest(), np.uint64)
            hashes, sizes = mix(words.hashes ^ salt), np.diff(words.bounds)
            seen = np.concatenate([[0], np.cumsum(breaks[words.data], dtype=np.int32)])
            pieces = seen[words.starts] + np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])[words.bounds]
            marks = np.repeat((np.diff(sums) >> np.uint64(48)).astype(np.uint16), sizes)
            yield language, words, hashes, pieces, marks


def _phrases(words: np.ndarray, pieces: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the hash of the phrase from each word on, and whether it lies within one piece."""
    hashes = words
    for n in range(1, LONGEST + 1):
        count = max(len(words) - n + 1, 0)
        if n > 1:
            hashes = hashes[:count] * _STEP
            hashes += words[n - 1 :][:count]
        yield n, hashes, pieces[:count] == pieces[n - 1 :][:count]


def _parts(hashes: np.ndarray, whole: np.ndarray) -> Iterator[np.ndarray]:
    """Where whole phrases start, a sixteenth of the hashes at a time to save memory."""
    for low in range(0, 1 << 64, 1 << 60):
        yield np.flatnonzero(whole & (hashes >= np.uint64(low)) & (hashes <= np.uint64(low + (1 << 60) - 1)))


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, Iterator]]:
    """Each language of a whole shard: the marks of its words and its phrases of all lengths."""
    held: dict[str, list] = defaultdict(list)
    before = 0
    for language, _, hashes, pieces, marks in _words(batches):
        held[language].append((hashes, pieces + np.int32(before), marks))
        before += int(pieces[-1]) + 1
    for language in list(held):
        hashes, pieces, marks = (np.concatenate(part) for part in zip(*held.pop(language), strict=True))
        yield language, marks, _phrases(hashes, pieces)


def _place(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> np.uint64(64 - bits)


def _known(hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
    place = _place(hashes, (8 * len(found)).bit_length() - 1)
    return (found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Hashes of phrases in texts with a certain mark."""
    return mix(hashes ^ (marks.astype(np.uint64) << np.uint64(40)))


def _filter(blocks: DataFrame, bits: int) -> np.ndarray:
    """Put a filter together from its ``bits`` in blocks of 4096 bytes, numbered by ``k`` from 1."""
    found = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for row in blocks.collect():
        found[4096 * (row["k"] - 1) : 4096 * row["k"]] = np.frombuffer(row["bits"], np.uint8)
    return found


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def frequent_phrases(documents: DataFrame, support: int = SUPPORT) -> tuple[DataFrame, dict[str, int]]:
    """All phrases of up to ``LONGEST`` words that occur at least ``support`` times in their
    language, as ``lang``, ``phrase``, ``words`` and ``n``; and the words of each language.

    Phrases are told apart by 64-bit hashes.  Each is spelt out only from texts with the mark
    of one of those that hold it, so that common phrases aren't sent again and again."""
    bits = FILTER_BITS
    documents = documents.select("lang", "text")
    language = F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")
    counted = documents.groupBy(language).agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("n"))
    totals = {r["lang"]: r["n"] or 0 for r in counted.collect()}
    shards = documents.coalesce(1 + sum(totals.values()) // SHARD_WORDS)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = np.zeros((1 << bits) // 8, dtype=np.uint8)
        for language, marks, phrases in _shard(batches):
            lowered = -(-support * len(marks) // totals[language])
            for _, hashes, whole in phrases:
                for part in _parts(hashes, whole):
                    found, counts = np.unique(hashes[part], return_counts=True)
                    place = _place(found[counts >= lowered], bits)
                    at, first = np.unique(place >> np.uint64(3), return_index=True)
                    if len(at):
                        local[at] |= np.bitwise_or.reduceat(np.uint8(1) << (place & np.uint64(7)).astype(np.uint8), first)
        blocks = local.reshape(-1, 4096)
        for k in range(0, len(blocks), 256):
            used = k + np.flatnonzero(blocks[k : k + 256].any(axis=1))
            yield _batch(k=used + 1, bits=pa.array([blocks[i].tobytes() for i in used], pa.binary()))

    local = shards.mapInArrow(mine, "k long, bits binary")
    candidates = _filter(local.groupBy("k").agg(F.bitmap_or_agg("bits").alias("bits")), bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, marks, phrases in _shard(batches):
            for _, hashes, whole in phrases:
                for part in _parts(hashes, whole):
                    part = part[_known(hashes[part], candidates)]
                    found, first, counts = np.unique(hashes[part], return_index=True, return_counts=True)
                    place = _place(_marked(found, marks[part[first]]), bits)
                    yield _batch(hash=found.view(np.int64), n=counts, place=place.astype(np.int64))

    sums = shards.mapInArrow(count, "hash long, n long, place long").groupBy("hash").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
    sums = settle(sums.where(F.col("n") >= support), "phrase-counts")
    place = F.col("place") + 1
    blocks = sums.groupBy(F.bitmap_bucket_number(place).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    frequent = _filter(blocks, bits)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words, hashes, pieces, marks in _words(batches):
            text = words.data.tobytes().lower()
            for n, phrases, whole in _phrases(hashes, pieces):
                known = np.flatnonzero(whole & _known(_marked(phrases, marks[: len(phrases)]), frequent))
                found, first = np.unique(phrases[known], return_index=True)
                at = known[first]
                spans = [zip(words.starts[at + k].tolist(), words.ends[at + k].tolist(), strict=True) for k in range(n)]
                spelt = [b" ".join([text[a:b] for a, b in spans]).decode() for spans in zip(*spans, strict=True)]
                yield _batch(hash=found.view(np.int64), lang=pa.array([language] * len(spelt), pa.string()), phrase=pa.array(spelt, pa.string()), words=np.full(len(spelt), n, np.int32))

    spelt = documents.mapInArrow(spell, "hash long, lang string, phrase string, words int").dropDuplicates(["hash"])
    return spelt.join(sums, "hash").select("lang", "phrase", "words", "n"), totals


def collocations(documents: DataFrame, support: int = SUPPORT, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words in each language.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases don't run over
    a cut.  A phrase scores by its weakest cut into two parts: twice its count by the sum of
    the parts' counts, in millionths.  A phrase is left out if a longer one around it has
    ``COVER`` percent of its occurrences.  Ties go by count, then by the phrase's bytes.

    Only ``lang`` and ``text`` are read.  NULL and empty texts have no words, a NULL language
    counts as ``und``, repeated rows count again, and no documents give no rows.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of the
    parts), ``n`` (words of the language) and ``score``."""
    found, totals = frequent_phrases(documents, support)
    found = settle(found, "collocations")
    longer = found.where("words > 2").select("lang", "n", "words", F.split("phrase", " ").alias("w"))
    inner = "flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(w, i, k), ' '))))"
    around = longer.select("lang", "n", F.explode(F.expr(inner)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = found.where("words > 1").join(around, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {COVER} * n")

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    part = found.select("lang", "phrase", "n")
    cuts = cuts.withColumn("left", F.expr("array_join(slice(w, 1, k), ' ')")).withColumn("right", F.expr("array_join(slice(w, k + 1, size(w)), ' ')"))
    cuts = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    words = documents.sparkSession.createDataFrame(list(totals.items()), "lang string, n long")
    return top.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(read(spark, folder, "documents"))
