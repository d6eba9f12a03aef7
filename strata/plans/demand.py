"""Days on which a product's demand shifted to another level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = "product_key string, first int, last int, lines long"


def best_periods(days: np.ndarray, lines: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Split ``length`` days into periods of steady demand: (first day, last day, lines).

    ``days`` has the days with sales in order, ``lines`` their lines.  A period of ``n`` lines in
    ``d`` days costs ``-n * ln(n / d)``, and each one after the first ``ln(length)``; the split
    with the smallest total is found from the end.  Of equal ones, that with the fewest periods
    and then the earliest starts counts.  A period can only gain by starting on a day with
    sales or right after one, so no other starts are tried."""
    starts = np.unique(np.concatenate([[0, length], days, days + 1]))
    before = np.concatenate([[0], np.cumsum(lines)])[np.searchsorted(days, starts)].astype(float)
    count = len(starts)
    cost, periods, following = np.zeros(count), np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
    for k in range(count - 2, -1, -1):
        n, d = before[k + 1 :] - before[k], starts[k + 1 :] - starts[k]
        total = -n * np.log(np.maximum(n, 1) / d) * (n > 0) + cost[k + 1 :]
        total[:-1] += np.log(length)
        least = total.min()
        equal = np.flatnonzero(total <= least + 1e-9 * max(1.0, abs(least)))
        best = equal[np.argmin(periods[k + 1 :][equal])]
        cost[k], periods[k], following[k] = total[best], periods[k + 1 + best] + 1, k + 1 + best
    found, k = [], 0
    while k < count - 1:
        end = following[k]
        found.append((int(starts[k]), int(starts[end]) - 1, int(before[end] - before[k])))
        k = end
    return found


def demand_shifts(sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Periods of steady demand, in lines a day, of each product between two days.

    Lines are counted per product and day before a product goes to one task, so a task
    never holds more than one number for each day."""
    length = (last - first).days + 1

    def split(product: pa.Table) -> pa.Table:
        product = product.sort_by("day")
        periods = best_periods(product["day"].to_numpy(), product["lines"].to_numpy(), length)
        columns = [pa.array(c, t) for c, t in zip(zip(*periods, strict=True), (pa.int32(), pa.int32(), pa.int64()), strict=True)]
        return pa.table([pa.array([product["product_key"][0].as_py()] * len(periods)), *columns], ["product_key", "first", "last", "lines"])

    day = F.datediff("sls_order_dt", F.lit(first)).alias("day")
    daily = sales.where(F.col("sls_prd_key").isNotNull() & F.col("sls_order_dt").between(F.lit(first), F.lit(last))).groupBy(
        F.col("sls_prd_key").alias("product_key"), day
    ).agg(F.count("*").alias("lines"))
    start = F.lit(first)
    return daily.groupBy("product_key").applyInArrow(split, PERIODS).select(
        "product_key", F.date_add(start, F.col("first")).alias("start_date"), F.date_add(start, F.col("last")).alias("end_date"),
        "lines", (F.col("lines") / (F.col("last") - F.col("first") + 1)).alias("lines_per_day"),
    )
