"""What cleansing and later corrections do to sales: repairs and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.grouping import group_spread
from strata.operators.history import latest_per_key
from strata.plans.checks import SALES_COLUMNS
from strata.plans.deltas import SALES_KEY, latest_arrival_first
from strata.plans.reports import month_start
from strata.plans.silver import sales_cleansing_exprs


def revenue_by_repair(bronze_sales: DataFrame) -> DataFrame:
    """Raw and cleansed revenue per order month (NULL for lines without a valid
    date), the change each kind of repair makes, and the revenue of surplus
    copies of repeated lines.

    Equal raw lines are counted first, so each distinct line is cleansed once
    and weighted by its copies."""
    cleansed = dict(zip(SALES_COLUMNS, sales_cleansing_exprs()))
    zero = F.lit(0).cast("bigint")
    raw = F.col("sls_sales")
    lines = group_spread(bronze_sales, *SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).select(
        month_start(cleansed["sls_order_dt"]).alias("order_month"),
        F.when(raw.isNull(), "missing").when(raw <= 0, "nonpositive").otherwise("mismatch").alias("repair"),
        F.coalesce(raw.cast("bigint"), zero).alias("raw"),
        F.coalesce(cleansed["sls_sales"].cast("bigint"), zero).alias("clean"),
        "copies",
    )

    def change(repair: str):
        return F.sum(F.when(F.col("repair") == repair, (F.col("clean") - F.col("raw")) * F.col("copies")).otherwise(zero))

    return lines.groupBy("order_month").agg(
        F.sum(F.col("raw") * F.col("copies")).alias("raw_revenue"),
        change("missing").alias("missing_filled"),
        change("nonpositive").alias("nonpositive_replaced"),
        change("mismatch").alias("mismatch_corrected"),
        F.sum(F.col("clean") * F.col("copies")).alias("revenue"),
        F.sum(F.col("clean") * (F.col("copies") - 1)).alias("repeated_revenue"),
    )


def return_rates(sales: DataFrame, delta: DataFrame) -> DataFrame:
    """Per product and order month: sales lines, lines whose last correction in
    ``delta`` leaves a smaller quantity, and their share.  A return that a later
    correction takes back does not count."""
    last = latest_per_key(delta.dropna(subset=SALES_KEY), SALES_KEY, latest_arrival_first()).select(
        *SALES_KEY, F.col("sls_quantity").alias("kept")
    )
    lines = sales.where(F.col("sls_order_dt").isNotNull()).join(last, SALES_KEY, "left")
    return (
        lines.groupBy(F.col("sls_prd_key").alias("product_key"), month_start(F.col("sls_order_dt")).alias("order_month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("kept") < F.col("sls_quantity")).alias("returned_lines"))
        .withColumn("return_rate", F.col("returned_lines").cast("double") / F.col("lines"))
    )
