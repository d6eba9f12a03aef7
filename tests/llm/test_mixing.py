"""Source mixing against giving out seats one at a time, and against its targets."""

import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from strata.llm import mixing

SCHEMA = "doc_id long, source string, text string, size long, target double"


def test_apportion_equals_giving_seats_one_by_one():
    draw = np.random.default_rng(2)
    for trial in range(200):
        claims = draw.integers(0, 50, 1 + trial % 9).tolist()
        room = [2 * c for c in claims]
        seats = int(draw.integers(0, 1 + sum(room)))
        held = [0] * len(claims)
        for _ in range(seats):
            open_ = [k for k in range(len(claims)) if held[k] < room[k]]
            held[max(open_, key=lambda k: (Fraction(claims[k], 2 * held[k] + 1), -k))] += 1
        assert mixing.apportion(claims, seats, room) == held


def test_targets_share_what_capped_sources_leave():
    assert mixing.targets([10, 1000, 1000], [5, 2, 1], Fraction(3020), 2) == [20, 2000, 1000]
    assert mixing.targets([0, 100], [5, 2], Fraction(150), 2) == [0, 150]
    assert mixing.targets([], [], Fraction(0), 2) == []


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: a source with most words, tiny ones, blank and missing texts."""
    draw = np.random.default_rng(4)
    rows = [(k, f"s{min(k % 12, 5)}", "w é\tx " * int(draw.integers(1, 90)), 0, 0.0) for k in range(900)]
    return [*rows, (901, None, "one two three", 0, 0.0), (902, "empty", None, 0, 0.0), (903, "empty", " \n", 0, 0.0), (904, "long", "w " * 200_000, 0, 0.0)]


@pytest.mark.parametrize("shard", [4096, 100])
def test_sources_come_near_their_targets(spark, rows, monkeypatch, shard):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", shard)
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    again = mixing.mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))
    texts, taken, sizes, wanted = {r[0]: r[2] for r in rows}, defaultdict(int), defaultdict(int), {}
    for r in found:
        size, parts = r["size"], r["parts"]
        assert size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or ""))
        assert all(0 <= p["start"] and 0 < p["length"] and p["start"] + p["length"] <= size for p in parts)
        words = r["copies"] * size + sum(p["length"] for p in parts)
        assert words <= 2 * size
        taken[r["source"]] += words
        sizes[r["source"]] += size
        wanted[r["source"]] = r["target"], r["source_size"]
    assert len(found) == len(rows)
    assert abs(sum(t for t, _ in wanted.values()) - 1.5 * sum(sizes.values())) < 1e-3
    for source, (target, size) in wanted.items():
        assert size == sizes[source] and target <= 2 * size
        assert abs(taken[source] - target) <= mixing.BLOCK


def test_no_documents_give_no_mix(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
