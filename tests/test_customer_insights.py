"""Jobs on customers, demand and missing dates against SQL and brute force."""

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from compare import assert_same_rows, duck, rows_of_duck
from strata.jobs import analytics, landing
from strata.plans import demand, sequences

CASES = [
    (analytics.similar_customer_names, analytics.SIMILAR_NAMES_SQL),
    (analytics.time_to_second_order, analytics.TIME_TO_SECOND_ORDER_SQL),
    (landing.snapshot_changes, landing.SNAPSHOT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_audiences_are_close_to_exact_counts(spark, odd):
    exact = {r[:4]: r[4:] for r in rows_of_duck(duck(odd), analytics.CATEGORY_AUDIENCES_SQL)}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in analytics.category_audiences(spark, odd).collect()}
    assert found.keys() == exact.keys()
    for key, (a, b, either, both) in exact.items():
        for got, n, size in zip(found[key], (a, b, either, both), (a, b, either, either), strict=True):
            assert abs(got - n) <= max(1, 0.05 * size)


def earliest_rising_fit(points):
    """The least non-falling fit by trying every date at every number."""
    numbers, days = sorted({n for n, _ in points}), sorted({d for _, d in points})
    cost = [[sum(abs(d - day) for n, d in points if n == number) for day in days] for number in numbers]

    def totals(rows):
        best, result = [0] * len(days), []
        for row in rows:
            best = list(np.minimum.accumulate(best) + row)
            result.append(best)
        return result

    up = totals(cost)
    down = [t[::-1] for t in totals([row[::-1] for row in cost[::-1]])][::-1]
    least = min(up[-1])
    through = [[u + d - c for u, d, c in zip(*rows, strict=True)] for rows in zip(up, down, cost, strict=True)]
    return {n: days[next(k for k, t in enumerate(row) if t == least)] for n, row in zip(numbers, through, strict=True)}


def test_periods_equal_the_best_of_all_splits():
    draw = np.random.default_rng(6)
    for _ in range(40):
        length = 11
        lines = draw.poisson(np.repeat(draw.choice([0, 1, 9], 3), 4)[:length])
        best = None
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, length), k) for k in range(length)):
            ends = [0, *cuts, length]
            sums = [int(lines[a:b].sum()) for a, b in itertools.pairwise(ends)]
            cost = sum(-n * math.log(n / (b - a)) for n, (a, b) in zip(sums, itertools.pairwise(ends), strict=True) if n)
            rank = (round(cost + len(cuts) * math.log(length), 9), len(cuts), cuts)
            best = min(best or rank, rank)
        days = np.flatnonzero(lines)
        if len(days):
            found = demand.best_periods(days, lines[days], length)
            assert tuple(first for first, _, _ in found[1:]) == best[2]
            assert sum(n for _, _, n in found) == lines.sum() and found[-1][1] == length - 1


def test_sequences_equal_a_full_search(spark):
    draw = np.random.default_rng(7)
    rows = [(c, item, dt.date(2020, 1, 1 + int(draw.integers(0, 9)))) for c in range(60) for item in "abcde" if draw.random() < 0.6]
    first = defaultdict(dict)
    for customer, item, day in rows:
        first[customer][item] = day
    expected = {}
    for size in range(2, 6):
        for chain in itertools.permutations("abcde", size):
            owners = [days for days in first.values() if all(i in days for i in chain)]
            buyers = sum(all(d[a] < d[b] for a, b in itertools.pairwise(chain)) for d in owners)
            if buyers >= 0.1 * len(first):
                expected[chain] = (buyers, len(owners), buyers / len(owners))
    found = sequences.purchase_sequences(spark.createDataFrame(rows, "customer_id long, item string, day date")).collect()
    assert {tuple(r[0]): tuple(r)[1:] for r in found} == expected
    assert sequences.purchase_sequences(spark.createDataFrame([], "customer_id long, item string, day date")).count() == 0
