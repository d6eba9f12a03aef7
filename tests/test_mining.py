"""Basket mining, co-purchase rank and identity clusters against brute force
on small made-up inputs."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.iterate import cut_lineage_in_place
from strata.plans import mining
from strata.plans.identity import connected_labels
from strata.plans.mining import copurchase_rank, frequent_itemsets, market_basket_pairs

# Made-up orders: (order number, product code); repeats and a NULL product included.
ORDERS = [
    ("o1", "a"), ("o1", "b"), ("o1", "c"), ("o1", "a"),
    ("o2", "a"), ("o2", "b"),
    ("o3", "a"), ("o3", "c"),
    ("o4", "b"), ("o4", "c"), ("o4", "d"),
    ("o5", "d"),
    ("o6", "e"), ("o6", None),
    ("o7", "a"), ("o7", "b"), ("o7", "c"), ("o7", "d"),
]


def _sales(spark):
    return spark.createDataFrame(ORDERS, "sls_ord_num string, sls_prd_key string")


def _baskets():
    b = defaultdict(set)
    for o, p in ORDERS:
        b[o]
        if p is not None:
            b[o].add(p)
    return dict(b)


def test_frequent_itemsets_brute_force(spark):
    baskets = _baskets()
    n = len(baskets)
    min_count = max(2, math.ceil(0.0005 * n))
    items = sorted(set().union(*baskets.values()))
    want = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            c = sum(1 for b in baskets.values() if set(combo) <= b)
            if c >= min_count:
                want[combo] = c
    got = {tuple(r["items"]): r["orders"] for r in frequent_itemsets(_sales(spark)).collect()}
    assert got == want


def test_pairs_brute_force(spark):
    baskets = _baskets()
    n = len(baskets)
    count = Counter(p for b in baskets.values() for p in b)
    got = {(r["product_a"], r["product_b"]): r for r in market_basket_pairs(_sales(spark)).collect()}
    for (a, b), r in got.items():
        both = sum(1 for s in baskets.values() if a in s and b in s)
        assert r["orders"] == both
        assert math.isclose(r["support"], both / n)
        assert math.isclose(r["conf_ab"], both / count[a])
        assert math.isclose(r["lift"], (both / n) / ((count[a] / n) * (count[b] / n)))
    pairs_wanted = {
        (a, b) for a, b in itertools.combinations(sorted(count), 2)
        if sum(1 for s in baskets.values() if a in s and b in s) >= 2
    }
    assert set(got) == pairs_wanted


def test_pagerank_brute_force(spark):
    baskets = _baskets()
    nodes = sorted(set().union(*baskets.values()))
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for b in baskets.values():
        for p, q in itertools.permutations(b, 2):
            w[idx[p], idx[q]] += 1
    out_w = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out_w == 0].sum()
        flow = np.zeros(n)
        for q in range(n):
            if out_w[q] > 0:
                flow += r[q] * w[q] / out_w[q]
        r_new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(r_new - r).max() < 1e-15:
            r = r_new
            break
        r = r_new
    got = {row["product_key"]: row for row in copurchase_rank(_sales(spark)).collect()}
    assert set(got) == set(nodes)
    for p in nodes:
        assert math.isclose(got[p]["score"], r[idx[p]], rel_tol=1e-6)
    assert math.isclose(sum(row["score"] for row in got.values()), 1.0, rel_tol=1e-6)
    ordered = sorted(nodes, key=lambda p: -r[idx[p]])
    assert got[ordered[0]]["product_rank"] == 1


def test_copurchase_rank_without_broadcast(spark, monkeypatch):
    expected = {r["product_key"]: r["score"] for r in copurchase_rank(_sales(spark)).collect()}
    monkeypatch.setattr(mining, "BROADCAST_NODES", 0)
    assert {r["product_key"]: r["score"] for r in copurchase_rank(_sales(spark)).collect()} == pytest.approx(expected, rel=1e-9)


def test_checkpointed_pairs_are_not_shuffled_again(spark, capsys):
    pairs = spark.range(100).select((F.col("id") % 30).alias("basket"), "id")
    kept = cut_lineage_in_place(pairs.repartition("basket").sortWithinPartitions("basket"))
    kept.withColumn("n", F.count("id").over(Window.partitionBy("basket"))).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Exchange" not in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_connected_labels_union_find(spark):
    # Made-up records and shared keys: 1-2 via k1, 2-3 via k2, 4 alone, 5-6 via k3.
    edges = [("1", "k1"), ("2", "k1"), ("2", "k2"), ("3", "k2"), ("5", "k3"), ("6", "k3"), ("4", "k4")]
    records = spark.createDataFrame([(c,) for c in ["1", "2", "3", "4", "5", "6", "7"]], "cst_id string")
    e = spark.createDataFrame(edges, "cst_id string, key string")
    got = {r["cst_id"]: r["cluster_id"] for r in connected_labels(records, e).collect()}
    assert got == {"1": "1", "2": "1", "3": "1", "4": "4", "5": "5", "6": "5", "7": "7"}


def test_connected_labels_follow_a_long_chain(spark):
    records = spark.range(1000).select(F.format_string("%04d", "id").alias("cst_id"))
    edges = spark.range(1000).select(
        F.format_string("%04d", "id").alias("cst_id"), F.explode(F.expr("array(string(id), string(id + 1))")).alias("key")
    )
    assert {r["cluster_id"] for r in connected_labels(records, edges).collect()} == {"0000"}
