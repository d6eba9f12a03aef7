"""Typical orders of first purchases, against following every customer."""

import datetime as dt
from itertools import permutations

import numpy as np

from strata.plans import sequences


def test_only_customers_are_stored_however_many_sequences_they_follow(spark, monkeypatch):
    draw = np.random.default_rng(3)
    items = ["Bags", "Gloves", "Hats", "Socks", "Tents"]
    firsts = {c: {i: int(d) for i, d in zip(items, draw.integers(0, 9, 5), strict=True) if d or c % 2} for c in range(60)}
    rows = [(str(c), i, dt.date(2024, 1, 1) + dt.timedelta(d)) for c, days in firsts.items() for i, d in days.items()]
    stored, cut = [], sequences.cut_lineage
    monkeypatch.setattr(sequences, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])

    found = sequences.purchase_sequences(spark.createDataFrame(rows, "customer_id string, item string, day date")).collect()

    expected = {}
    for size in range(2, 6):
        for chain in permutations(items, size):
            owners = [days for days in firsts.values() if set(chain) <= set(days)]
            buyers = sum(all(days[x] < days[y] for x, y in zip(chain, chain[1:], strict=False)) for days in owners)
            if buyers >= 6:
                expected[chain] = (buyers, len(owners), buyers / len(owners))
    assert {tuple(r["subcategories"]): (r["buyers"], r["owners"], r["order_share"]) for r in found} == expected
    assert max(len(chain) for chain in expected) > 2
    assert sum(df.count() for df in stored) <= 60
