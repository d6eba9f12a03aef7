"""Approximate aggregates from mergeable sketches.

Sketches are built per partition and merged, so each estimate costs one
pass and a shuffle of small sketch buffers, whatever the skew of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.gold import NA, by_customer_id
from strata.plans.reports import _with_category, month_start

HLL_LG_K = 14  # 2^14 buckets: about 0.8% relative standard error
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000


def approx_distinct_customers_monthly(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buying customers per order month (HLL sketch)."""
    return (
        fact.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("bigint").alias("customers"))
    )


def approx_sales_quantiles_by_category(
    fact: DataFrame, dim_prod: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per
    category; each is an amount that occurs in the category."""
    lines = _with_category(fact, dim_prod).where(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("category").agg(q.alias("q")).select(
        "category",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_hitters(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all sales lines.

    Per-product counts are combined inside each map task before the shuffle,
    so the shuffle carries one row per product per task and the counts are
    exact; the threshold is taken against the total line count, a single
    number computed by its own distributed count."""
    total = sales.count()
    return (
        sales.where(F.col("sls_prd_key").isNotNull())
        .groupBy("sls_prd_key")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= F.lit(min_share * total))
        .select("sls_prd_key", F.col("lines").cast("bigint"))
    )


def category_buyers(fact: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """A sketch of the buyers of each country, category and order month.

    Any mix of them can be answered from these sketches alone."""
    lines = _with_category(fact, dim_prod).where(
        F.col("order_date").isNotNull() & (F.col("customer_id") != -1) & (F.col("category") != NA)
    )
    country = by_customer_id(dim_cust, "country")
    located = lines.join(country, F.col("customer_id").cast("string") == F.col("_cid"), "left")
    return located.groupBy(
        F.coalesce("country", F.lit(NA)).alias("country"), "category", month_start(F.col("order_date")).alias("order_month")
    ).agg(F.hll_sketch_agg("customer_id", lg_k).alias("buyers"))


def category_audiences(buyers: DataFrame) -> DataFrame:
    """Estimated buyers of either and of both of two categories per country and year."""
    yearly = buyers.groupBy("country", F.year("order_month").alias("order_year"), "category").agg(F.hll_union_agg("buyers").alias("s"))
    keys = ["country", "order_year"]
    pairs = yearly.toDF(*keys, "category_a", "a").join(yearly.toDF(*keys, "category_b", "b"), keys).where("category_a < category_b")
    estimate = F.hll_sketch_estimate
    found = pairs.select(
        *keys, "category_a", "category_b", estimate("a").alias("buyers_a"), estimate("b").alias("buyers_b"),
        estimate(F.hll_union("a", "b")).alias("either"),
    )
    both = F.col("buyers_a") + F.col("buyers_b") - F.col("either")
    return found.withColumn("both", F.greatest(both, F.lit(0)))
