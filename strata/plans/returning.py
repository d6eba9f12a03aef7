"""How long customers take to come back after their first order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.history import latest_per_key


def time_to_second_order(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Per year of the first order and number of days since: customers who had not come back
    before (``at_risk``), who came back that day (``returned``), and the estimated share that
    still hasn't afterwards.

    Customers who never came back count as at risk up to ``as_of`` (Kaplan-Meier)."""
    orders = sales.where((F.col("sls_order_dt") <= F.lit(as_of)) & (F.col("sls_cust_id") != -1)).select("sls_cust_id", "sls_order_dt").distinct()
    first = orders.groupBy("sls_cust_id").agg(F.min("sls_order_dt").alias("first"))
    later = latest_per_key(
        orders.join(first, "sls_cust_id").where(F.col("sls_order_dt") > F.col("first")), ["sls_cust_id"], [F.col("sls_order_dt")]
    ).select("sls_cust_id", F.col("sls_order_dt").alias("second"))
    days = F.datediff(F.coalesce("second", F.lit(as_of)), "first").alias("days")
    times = first.join(later, "sls_cust_id", "left").groupBy(F.year("first").alias("cohort_year"), days).agg(
        F.count("*").alias("customers"), F.count("second").alias("returned")
    )
    cohort = Window.partitionBy("cohort_year")
    at_risk = F.sum("customers").over(cohort.orderBy(F.desc("days"))).alias("at_risk")
    rows = times.select("cohort_year", "days", at_risk, "returned").where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(cohort.orderBy("days"))
    return rows.withColumn("not_returned", stayed)
