"""Market-basket mining over sales orders.

A basket is the set of distinct product codes of one order.  Items are
pruned to those frequent enough to matter before baskets are assembled, so a
basket never holds more than the number of frequent items, which is at most
(total basket items) / (minimum count).  Frequent sets are found by Spark's
parallel FP-growth; co-purchase ranks are computed without materialising the
product pairs of any basket.
"""

from __future__ import annotations

import math
import uuid

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from strata.operators.grouping import group_spread
from strata.operators.iterate import cut_lineage, cut_lineage_in_place

#: Up to so many products, their scores (16 bytes each) are sent to every executor.
BROADCAST_NODES = 2_000_000


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (basket, item) pairs: order number and product code."""
    return order_items(sales).where(F.col("item").isNotNull())


def order_items(sales: DataFrame) -> DataFrame:
    """As ``basket_items``, with a NULL item for orders that have lines without
    a product code, so that every order appears."""
    lines = sales.where(F.col("sls_ord_num").isNotNull())
    pairs = lines.select(F.col("sls_ord_num").alias("basket"), F.col("sls_prd_key").alias("item"))
    return group_spread(pairs, "basket", "item").agg(F.count(F.lit(1)).alias("lines")).drop("lines")


def min_basket_count(n_baskets: int, min_share: float) -> int:
    """Smallest basket count a set needs: max(2, ceil(min_share * N))."""
    return max(2, math.ceil(min_share * n_baskets - 1e-9))


def frequent_sets(sales: DataFrame, min_share: float) -> tuple[DataFrame, DataFrame, int]:
    """(frequent itemsets as (items, freq), counts of the frequent items, N).

    The order items are written once to the shared folder and everything else
    is derived from them.  Only items in at least the minimum number of
    baskets enter FP-growth."""
    items = cut_lineage(order_items(sales))
    n = items.select("basket").distinct().count()
    min_count = min_basket_count(n, min_share)
    pairs = items.where(F.col("item").isNotNull())
    frequent = cut_lineage(
        pairs.groupBy("item").agg(F.count(F.lit(1)).alias("n_item")).where(F.col("n_item") >= min_count)
    )
    baskets = cut_lineage(
        pairs.join(frequent.select("item"), "item", "left_semi").groupBy("basket").agg(F.collect_set("item").alias("items"))
    )
    n_tx = baskets.count()
    if n_tx == 0:
        empty = sales.sparkSession.createDataFrame([], "items array<string>, freq bigint")
        return empty, frequent, n
    # FP-growth keeps sets with freq >= ceil(minSupport * n_tx); this support
    # makes that bound exactly min_count.
    support = (min_count - 0.5) / n_tx
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets, frequent, n


def frequent_itemsets(sales: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Every product set contained in at least max(2, ceil(min_share*N))
    baskets: (items sorted, size, orders)."""
    sets, _, _ = frequent_sets(sales, min_share)
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint").alias("orders")
    )


def market_basket_pairs(sales: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Product pairs bought together in at least max(2, ceil(min_share*N))
    baskets, with support, both confidences and lift."""
    sets, item_counts, n = frequent_sets(sales, min_share)
    pairs = sets.where(F.size("items") == 2).select(
        F.array_min("items").alias("product_a"), F.array_max("items").alias("product_b"), F.col("freq").alias("orders")
    )
    ca = item_counts.select(F.col("item").alias("product_a"), F.col("n_item").alias("n_a"))
    cb = item_counts.select(F.col("item").alias("product_b"), F.col("n_item").alias("n_b"))
    j = pairs.join(ca, "product_a").join(cb, "product_b")
    nn = float(n)
    return j.select(
        "product_a", "product_b", F.col("orders").cast("bigint"),
        (F.col("orders") / F.lit(nn)).alias("support"),
        (F.col("orders") / F.col("n_a")).cast("double").alias("conf_ab"),
        (F.col("orders") / F.col("n_b")).cast("double").alias("conf_ba"),
        ((F.col("orders") / F.lit(nn)) / ((F.col("n_a") / F.lit(nn)) * (F.col("n_b") / F.lit(nn)))).alias("lift"),
    )


def copurchase_rank(
    sales: DataFrame, damping: float = 0.85, tol: float = 1e-8
) -> DataFrame:
    """PageRank over the co-purchase graph, edge weight = baskets holding
    both products.

    Uses sum_q r(q) w(q,p)/W(q) = sum over baskets b holding p of
    (S_b - x(p)), with x(q) = r(q)/W(q) and S_b the sum of x over b, so each
    round is one sum per basket and one per product over the distinct
    (basket, item) pairs; no product pair is ever emitted.  Baskets with one
    product add S_b - x(p) = 0 and take no part in the rounds.  The pairs are
    partitioned and sorted by basket once, and a round sends them the scores of
    all products (of up to ``BROADCAST_NODES``), so that they stay where they
    are.  Rounds stop when no score moves by more than ``tol`` relative (the
    remaining error is then below about 6 x ``tol``); each round is checkpointed
    to the shared folder, so a lost executor never replays earlier rounds."""
    spark = sales.sparkSession
    size = Window.partitionBy("basket")
    bi = cut_lineage(basket_items(sales).repartition("basket").withColumn("k", F.count(F.lit(1)).over(size)))
    nodes = cut_lineage(
        bi.groupBy("item")
        .agg(F.count_if(F.col("k") > 1).alias("deg"), F.sum(F.col("k") - 1).alias("w_total"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "product_key string, score double, product_rank int")

    def with_each(pairs: DataFrame, of_nodes: DataFrame, key: str) -> DataFrame:
        return pairs.join(F.broadcast(of_nodes) if n <= BROADCAST_NODES else of_nodes, key)

    shared = with_each(bi.where("k > 1"), nodes.select("item", "node"), "item").select("basket", "node")
    shared = cut_lineage_in_place(shared.repartition("basket").sortWithinPartitions("basket"))
    ranks = nodes.select("node", "item", "deg", "w_total", F.lit(1.0 / n).alias("r"))
    dangling = nodes.where("w_total = 0").count() / n
    x_own = F.when(F.col("w_total") > 0, F.col("r") / F.col("w_total")).otherwise(0.0)
    while True:
        inflow = (
            with_each(shared, ranks.select("node", x_own.alias("x")), "node")
            .withColumn("s", F.sum("x").over(size))
            .groupBy("node")
            .agg(F.sum("s").alias("s_sum"))
        )
        new = ranks.join(inflow, "node", "left").select(
            "node", "item", "deg", "w_total", F.col("r").alias("r_old"),
            (
                F.lit((1 - damping) / n)
                + F.lit(damping) * (F.coalesce(F.col("s_sum"), F.lit(0.0)) - F.col("deg") * x_own + dangling / n)
            ).alias("r"),
        )
        # The round's largest relative change is observed while the round is
        # written, so each round is a single job.
        watch = Observation(f"pagerank_{uuid.uuid4().hex[:6]}")
        moved = F.max(F.abs(F.col("r") - F.col("r_old")) / F.col("r_old")).alias("moved")
        held = F.coalesce(F.sum(F.when(F.col("w_total") == 0, F.col("r"))), F.lit(0.0)).alias("dangling")
        new = cut_lineage(new.observe(watch, moved, held))
        delta, dangling = watch.get["moved"], watch.get["dangling"]
        ranks = new.drop("r_old")
        if delta is not None and delta < tol:
            break
    return _ranked(ranks.select(F.col("item").alias("product_key"), F.col("r").alias("score")))


def _ranked(scores: DataFrame) -> DataFrame:
    """Add ``product_rank``: one more than the number of products with a higher
    score.  Scores that differ by less than a billionth of their size are ties.

    Products are counted per score, then per coarse step of the score; only the
    steps, a few thousand however many products there are, are ordered in one
    task."""
    level = F.round(F.log("score"), 9)
    levels = scores.groupBy(level.alias("level"), F.floor(level * 100).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    above = Window.rowsBetween(Window.unboundedPreceding, -1)
    steps = levels.groupBy("step").agg(F.sum("n").alias("n")).select(
        "step", F.coalesce(F.sum("n").over(above.orderBy(F.col("step").desc())), F.lit(0)).alias("before")
    )
    within = F.coalesce(F.sum("n").over(above.partitionBy("step").orderBy(F.col("level").desc())), F.lit(0))
    starts = levels.select("step", "level", within.alias("within")).join(steps, "step").select(
        "level", (F.col("before") + F.col("within") + 1).cast("int").alias("product_rank")
    )
    return scores.withColumn("level", level).join(starts, "level").select("product_key", "score", "product_rank")
