"""Monthly revenue forecast: linear trend plus calendar-month seasonality.

The model is fitted on the monthly revenue series (one row per month), with
ordinary least squares written as aggregates, so it runs as ordinary Spark
aggregations whatever the size of the underlying fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.reports import sales_trends


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def monthly_revenue_forecast(fact: DataFrame, as_of: dt.date, horizon: int = 12) -> DataFrame:
    """Forecast revenue of the ``horizon`` months after the last month with
    sales up to ``as_of``: (forecast_month, trend, seasonal, revenue_forecast).
    Later order dates are typing errors and take no part."""
    monthly = sales_trends(fact.where(F.col("order_date") <= F.lit(as_of))).select(
        "order_month", F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("y")
    ).withColumn("t", _month_index(F.col("order_month")).cast("double"))
    fit = monthly.agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("order_month").alias("last_month"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    coef = fit.select(slope.alias("b"), "n", "st", "sy", "last_month").select(
        "b", ((F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).alias("a"), "last_month"
    ).first()
    spark = fact.sparkSession
    if coef is None or coef["last_month"] is None:
        return spark.createDataFrame([], "forecast_month date, trend double, seasonal double, revenue_forecast double")
    a, b = float(coef["a"]), float(coef["b"])

    def trend_at(month):
        return F.lit(a) + F.lit(b) * _month_index(month).cast("double")

    seasonal = (
        monthly.select(F.month("order_month").alias("cal_month"), (F.col("y") - trend_at(F.col("order_month"))).alias("e"))
        .groupBy("cal_month")
        .agg(F.avg("e").alias("seasonal"))
    )
    future = spark.range(1, horizon + 1).select(
        F.add_months(F.lit(coef["last_month"]), F.col("id").cast("int")).alias("forecast_month")
    )
    out = future.withColumn("trend", trend_at(F.col("forecast_month")))
    # At most twelve calendar months.
    out = out.join(F.broadcast(seasonal), F.month("forecast_month") == seasonal["cal_month"], "left")
    return out.select(
        "forecast_month", "trend", F.coalesce("seasonal", F.lit(0.0)).alias("seasonal"),
        (F.col("trend") + F.coalesce("seasonal", F.lit(0.0))).alias("revenue_forecast"),
    )
