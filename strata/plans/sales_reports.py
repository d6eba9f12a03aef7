"""Sales reports that are kept up to date from landed deltas alone.

The reports are sums of stored changes: the first covers the base sales, each later
one what new deliveries did to the orders they touch.  Such a change is the
difference between these orders' figures after and before, so replaced lines are
taken back out, and an order stays counted as long as any of its lines does.

Landed lines go through ``LandingLoader``, which hands out each delivery once.  A
change counts from the moment its entry in ``applied`` is written, so a stopped
update is done again as a whole by the next one."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.grouping import group_spread
from strata.operators.iterate import cut_lineage
from strata.plans.deltas import ARRIVAL, SALES_OUT, merge_sales
from strata.plans.incremental import LandingLoader
from strata.plans.silver import sales_cleansing_exprs
from strata.sources import landing as ld

MEASURES = ["lines", "orders", "units", "revenue"]
CHANGE_SCHEMA = "report string, entry string, lines long, orders long, units long, revenue long, change string"
APPLIED_SCHEMA = "run string, change string"
BASE = "base"


def summarize(sales: DataFrame) -> DataFrame:
    """Lines, distinct orders, units and revenue per order month, product and customer."""
    entries = {
        "month": F.trunc("sls_order_dt", "month").cast("string"),
        "product": F.col("sls_prd_key"),
        "customer": F.col("sls_cust_id").cast("string"),
    }

    def report(name: str, entry: Column) -> DataFrame:
        lines = sales.select(entry.alias("entry"), "sls_ord_num", "sls_quantity", "sls_sales")
        # One row per entry and order first: it spreads a hot entry and makes orders distinct.
        orders = group_spread(lines, "entry", "sls_ord_num").agg(
            F.count("*").alias("lines"), F.sum("sls_quantity").alias("units"), F.sum("sls_sales").alias("revenue")
        )
        return orders.groupBy(F.lit(name).alias("report"), "entry").agg(
            F.sum("lines").alias("lines"), F.count("sls_ord_num").alias("orders"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("units", "revenue")],
        )

    return reduce(DataFrame.unionByName, [report(*item) for item in entries.items()])


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to add to the figures of ``before`` to get those of ``after``."""
    back = before.select("report", "entry", *[(-F.col(m)).alias(m) for m in MEASURES])
    return add_up(after.unionByName(back)).where(reduce(lambda a, b: a | b, [F.col(m) != 0 for m in MEASURES]))


def add_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("report", "entry").agg(*[F.sum(m).alias(m) for m in MEASURES])


class SalesReports:
    """Reports over ``base`` (silver sales) and all deltas applied so far, kept in ``state_dir``.

    ``base`` must stay the same; start a new folder after a full reload."""

    def __init__(self, spark: SparkSession, state_dir: str, base: DataFrame):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.base = base.select(*SALES_OUT)
        self.loader = LandingLoader(spark, f"{self.state_dir}/landing")
        spark.createDataFrame([], APPLIED_SCHEMA).write.mode("ignore").parquet(f"{self.state_dir}/applied/empty")
        spark.createDataFrame([], CHANGE_SCHEMA).drop("change").write.mode("ignore").parquet(f"{self.state_dir}/changes/change=none")

    def _applied(self) -> DataFrame:
        return self.spark.read.schema(APPLIED_SCHEMA).option("recursiveFileLookup", True).parquet(f"{self.state_dir}/applied")

    def _commit(self, runs: DataFrame, change: DataFrame, stop_before_commit: bool) -> None:
        name = uuid.uuid4().hex[:12]
        change.write.parquet(f"{self.state_dir}/changes/change={name}")
        if not stop_before_commit:
            runs.select("run", F.lit(name).alias("change")).coalesce(1).write.parquet(f"{self.state_dir}/applied/{name}")

    def update(self, landing: DataFrame, stop_before_commit: bool = False) -> None:
        """Apply the lines of ``landing`` that no earlier update has applied.

        ``stop_before_commit`` ends the update before its last write, as a crash there would."""
        if not self._applied().where(F.col("run") == BASE).limit(1).count():
            self._commit(self.spark.createDataFrame([(BASE,)], "run string"), summarize(self.base), False)
        self.loader.run(landing)
        done = self._applied().select("run")
        pending = self.loader.ledger().select("run").distinct().join(done, "run", "left_anti")
        if not pending.take(1):
            return
        delta = self.loader.bronze_delta(ld.SALES, keep_run=True).select("run", *ARRIVAL, *sales_cleansing_exprs())
        new, old = (delta.join(runs, "run", "left_semi").drop("run") for runs in (pending, done))
        orders = new.select("sls_ord_num").distinct()
        # Only the lines of these orders are stored, so that the base is read once.
        base, earlier = (cut_lineage(df.join(orders, "sls_ord_num", "left_semi")) for df in (self.base, old))
        before, after = (cut_lineage(merge_sales(base, delta)) for delta in (earlier, earlier.unionByName(new)))
        self._commit(pending, difference(summarize(before), summarize(after)), stop_before_commit)

    def reports(self) -> DataFrame:
        """The reports as of the last update: one row for each entry that has lines."""
        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.state_dir}/changes")
        applied = self._applied().select("change").distinct()
        return add_up(changes.join(applied, "change", "left_semi")).where("lines > 0").drop("lines")
