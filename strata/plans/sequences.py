"""The order in which customers take up product subcategories."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.iterate import cut_lineage
from strata.plans.gold import NA

MIN_SHARE = 0.1
RESULT = "subcategories array<string>, buyers long, owners long, order_share double"
ABSENT = np.iinfo(np.int32).min

Chain = tuple[str, ...]


def first_purchases(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """(customer_id, item, day): when each customer first bought in each subcategory."""
    subcategory = dim_prod.groupBy("product_id", "product_key").agg(F.min("subcategory").alias("item"))
    lines = fact.where(F.col("order_date").isNotNull() & (F.col("customer_id") != -1)).join(subcategory, ["product_id", "product_key"])
    return lines.where(F.col("item") != NA).groupBy("customer_id", "item").agg(F.min("order_date").alias("day"))


def _followers(days: dict[str, np.ndarray], chains: Sequence[Chain]) -> Iterator[tuple[int, int]]:
    """For each chain, how many customers took it up in this order, and how many have all of it.

    ``days`` has each item's first day for every customer, or ``ABSENT``."""
    everyone = np.arange(len(next(iter(days.values()))))
    rising = {(item,): everyone[first != ABSENT] for item, first in days.items()}
    owning = {frozenset(chain): customers for chain, customers in rising.items()}

    def follow(chain: Chain) -> np.ndarray:
        if chain not in rising:
            before = follow(chain[:-1])
            rising[chain] = before[days[chain[-1]][before] > days[chain[-2]][before]]
        return rising[chain]

    def own(chain: Chain) -> np.ndarray:
        items = frozenset(chain)
        if items not in owning:
            before = own(chain[:-1])
            owning[items] = before[days[chain[-1]][before] != ABSENT]
        return owning[items]

    for chain in chains:
        yield len(follow(chain)), len(own(tuple(sorted(chain))))


def _counts(customers: DataFrame, chains: Sequence[Chain]) -> list[tuple[Chain, int, int]]:
    """(chain, buyers, owners) over all customers, each given with their items and days."""
    names = sorted({item for chain in chains for item in chain})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(chains), 2), dtype=np.int64)
        for batch in batches:
            held = batch["items"]
            owner = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
            item, day = held.flatten().flatten()
            item, day = item.to_numpy(zero_copy_only=False), day.to_numpy(zero_copy_only=False)
            days = {name: np.full(len(held), ABSENT, dtype=np.int32) for name in names}
            for name in names:
                here = item == name
                days[name][owner[here]] = day[here]
            total += np.array(list(_followers(days, chains)), dtype=np.int64)
        numbers = pa.array(range(len(chains)), pa.int32())
        yield pa.RecordBatch.from_arrays([numbers, pa.array(total[:, 0]), pa.array(total[:, 1])], ["chain", "buyers", "owners"])

    found = customers.mapInArrow(run, "chain int, buyers long, owners long").groupBy("chain")
    return [(chains[r["chain"]], r["buyers"], r["owners"]) for r in found.agg(F.sum("buyers").alias("buyers"), F.sum("owners").alias("owners")).collect()]


def purchase_sequences(purchases: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Sequences of two or more subcategories that at least ``min_share`` of all buyers took up in
    this order, on different days.

    Sequences grow by one item at a time from those that were frequent before; all parts of
    a frequent sequence are frequent.  ``owners`` bought in all of them in any order.  Tasks count
    the sequences among their own customers, so that only counts are exchanged: there are as
    many as subcategories allow, however many customers there are."""
    first = F.struct("item", F.unix_date("day").alias("day"))
    customers = cut_lineage(purchases.groupBy("customer_id").agg(F.collect_list(first).alias("items")).select("items"))
    least = max(1, math.ceil(min_share * customers.count() - 1e-9))
    items = customers.select(F.inline("items")).groupBy("item").count().where(F.col("count") >= least).collect()
    frequent: set[Chain] = {(r["item"],) for r in items}
    found: list[tuple[list[str], int, int, float]] = []
    while True:
        follow: dict[Chain, list[str]] = {}
        for chain in frequent:
            follow.setdefault(chain[:-1], []).append(chain[-1])
        chains = sorted((*chain, item) for chain in frequent for item in follow.get(chain[1:], []) if item not in chain)
        level = [c for c in _counts(customers, chains) if c[1] >= least] if chains else []
        if not level:
            break
        found += [(list(chain), buyers, owners, buyers / owners) for chain, buyers, owners in level]
        frequent = {chain for chain, _, _ in level}
    return purchases.sparkSession.createDataFrame(found, RESULT)
