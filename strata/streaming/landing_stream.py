"""Streaming ingestion of landed delta files.

Landed lines are read as a file stream.  Each micro-batch is handled by
``foreachBatch`` with plain DataFrame operations and written to folders
named by the batch id with overwrite, so a batch replayed after a failure
rewrites the same output instead of adding to it: the sink is exactly-once.
State read by a batch is only what earlier batches committed:

* ``landed``      lines as they came, each once.  A batch stores them first and derives
  all else from the stored lines, so it deals out and compares them only once.
* ``deliveries``  every (file_name, arrived_at) seen, flagged kept when it was
  its file's earliest delivery; redeliveries add nothing.
* ``sales``       good sales lines cleansed by the silver rules.
* ``customers``   the live table: latest profile per id up to each batch.
* ``quarantine``  malformed lines of kept deliveries.
* ``lines``       line numbers handled, as ranges: one row for a delivery that came whole.
* ``daily``       per-batch partial (order_day, lines, revenue, dropped_late)
  with a lateness limit.
* ``watermark``   deliveries with a later order date than all before them, at
  most one for each day; each batch writes them anew.
* ``arrivals``    per-batch partial counts per arrival hour.

The watermark is kept per delivery: lines of a delivery are late when their
order date is more than ``lateness_days`` before the latest order date of all
earlier deliveries, so the result does not depend on how the stream is cut
into batches, even if a batch ends within a delivery.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from strata.operators.history import latest_per_key
from strata.plans.deltas import ARRIVAL, CUSTOMER_OUT, SALES_OUT, landed_customers, landed_sales
from strata.sources import landing as ld

LANDING_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

DELIVERY_SCHEMA = "file_name string, arrived_at timestamp_ntz, kept boolean"
SALES_SCHEMA = (
    "arrived_at timestamp_ntz, file_name string, line_no int, sls_ord_num string, sls_prd_key string, "
    "sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, "
    "sls_quantity int, sls_price int"
)
CUSTOMER_SCHEMA = (
    "arrived_at timestamp_ntz, file_name string, line_no int, cst_id string, cst_key string, "
    "cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
)
QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string"
DAILY_SCHEMA = "order_day date, lines bigint, revenue bigint, dropped_late bigint"
WATERMARK_SCHEMA = "arrived_at timestamp_ntz, file_name string, newest date"
ARRIVALS_SCHEMA = "arrival_hour timestamp_ntz, deliveries bigint, data_lines bigint, bad_lines bigint, redeliveries bigint"

NEWEST_PROFILE = ["cst_create_date", "arrived_at", "file_name", "line_no"]

LINE_KEYS = ["file_name", "arrived_at", "line_no"]

TABLES = {
    "landed": "file_name string, arrived_at timestamp_ntz, line_no int, line string",
    "lines": "file_name string, arrived_at timestamp_ntz, first int, last int",
    "deliveries": DELIVERY_SCHEMA,
    "sales": SALES_SCHEMA,
    "customers": CUSTOMER_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "daily": DAILY_SCHEMA,
    "watermark": WATERMARK_SCHEMA,
    "arrivals": ARRIVALS_SCHEMA,
}


def landing_stream(
    spark: SparkSession, folder: str, pattern: str = "landing_lines*", files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream of landed lines from what matches ``pattern`` in ``folder``, oldest
    files first: Parquet files, or tables stored as folders of part files.

    A batch takes ``files_per_batch`` files or, if ``bytes_per_batch`` is given, as many
    as reach that size, so that many small files don't make as many batches."""
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(LANDING_SCHEMA).option(*limit).parquet(f"{folder}/{pattern}")


def line_ranges(lines: DataFrame) -> DataFrame:
    """Runs of consecutive line numbers of each delivery, as ``first`` and ``last``."""
    place = F.row_number().over(Window.partitionBy("file_name", "arrived_at").orderBy("line_no"))
    runs = lines.select(*LINE_KEYS, (F.col("line_no") - place).alias("run"))
    return runs.groupBy("file_name", "arrived_at", "run").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last")).drop("run")


class LandingStreamSink:
    """``foreachBatch`` handler that maintains the landing outputs."""

    def __init__(self, spark: SparkSession, state_dir: str, lateness_days: int = 7):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.lateness_days = lateness_days
        with ThreadPoolExecutor(len(TABLES)) as pool:
            list(pool.map(self._create, TABLES))

    def _create(self, name: str) -> None:
        empty = self.spark.createDataFrame([], TABLES[name]).coalesce(1)
        empty.write.mode("ignore").parquet(f"{self.state_dir}/{name}/batch=-1")

    # -- committed state -------------------------------------------------------
    def table(self, name: str, before: int | None = None) -> DataFrame:
        df = self.spark.read.schema(TABLES[name] + ", batch long").parquet(f"{self.state_dir}/{name}")
        if before is not None:
            df = df.where(F.col("batch") < before)
        return df.drop("batch")

    def _latest(self, name: str, before: int | None = None) -> DataFrame:
        """A table that each batch writes anew, as the last one (before ``before``) left it."""
        batches = self.spark.read.schema(TABLES[name] + ", batch long").parquet(f"{self.state_dir}/{name}")
        if before is not None:
            batches = batches.where(F.col("batch") < before)
        last = batches.agg(F.max("batch")).first()[0]
        return batches.where(F.col("batch") == F.lit(last)).drop("batch")

    def _write(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's part of a table; return it as written."""
        path = f"{self.state_dir}/{name}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(TABLES[name]).parquet(path)

    # -- one micro-batch ---------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A delivery may be spread over several stream files, so what counts as
        # handled is the line, not its delivery.
        handled = self.table("lines", before=batch_id).alias("h")
        same = F.expr("h.file_name = l.file_name and h.arrived_at = l.arrived_at and l.line_no between h.first and h.last")
        fresh = batch.select(*ld.LINE_COLUMNS).dropDuplicates(LINE_KEYS).alias("l").join(handled, same, "left_anti")
        lines = self._write("landed", fresh, batch_id)
        seen = self.table("deliveries", before=batch_id)
        new = lines.select("file_name", "arrived_at").distinct().join(
            seen.select("file_name", "arrived_at"), ["file_name", "arrived_at"], "left_anti"
        )
        # A new delivery is kept when no earlier delivery of its file exists,
        # neither committed nor earlier in this batch.
        earlier = seen.groupBy("file_name").agg(F.min("arrived_at").alias("seen_first"))
        first_here = new.groupBy("file_name").agg(F.min("arrived_at").alias("batch_first"))
        deliveries = (
            new.join(earlier, "file_name", "left")
            .join(first_here, "file_name")
            .select(
                "file_name", "arrived_at",
                (F.col("seen_first").isNull() & (F.col("arrived_at") == F.col("batch_first"))).alias("kept"),
            )
        )
        deliveries = self._write("deliveries", deliveries, batch_id)

        # Lines of kept deliveries, without copies already handled.
        kept = deliveries.union(seen.select(*deliveries.columns)).where("kept").select("file_name", "arrived_at")
        parsed = ld.classify(lines.join(kept, ["file_name", "arrived_at"], "left_semi"))

        # These tables depend on no other of this batch, so they are written side by side.
        parts = [
            lambda: self._write("lines", line_ranges(lines), batch_id),
            lambda: self._sales(parsed, batch_id),
            lambda: self._customers(parsed, batch_id),
            lambda: self._write("quarantine", ld.malformed_lines(parsed), batch_id),
            lambda: self._arrivals(lines, deliveries, parsed, batch_id),
        ]
        with ThreadPoolExecutor(len(parts)) as pool:
            for part in [pool.submit(write) for write in parts]:
                part.result()

    def _sales(self, parsed: DataFrame, batch_id: int) -> None:
        self._daily(self._write("sales", landed_sales(parsed).select(*ARRIVAL, *SALES_OUT), batch_id), batch_id)

    def _customers(self, parsed: DataFrame, batch_id: int) -> None:
        changes = landed_customers(parsed).select(*ARRIVAL, *CUSTOMER_OUT)
        live = self._latest("customers", before=batch_id).select(*changes.columns).unionByName(changes)
        self._write("customers", latest_per_key(live, ["cst_id"], [F.col(c).desc_nulls_last() for c in NEWEST_PROFILE]), batch_id)

    def _daily(self, sales: DataFrame, batch_id: int) -> None:
        dated = sales.where(F.col("sls_order_dt").isNotNull())
        delivery = ["arrived_at", "file_name"]
        here = dated.groupBy(*delivery).agg(F.max("sls_order_dt").alias("newest"))
        known = self._latest("watermark", before=batch_id).unionByName(here).groupBy(*delivery).agg(F.max("newest").alias("newest"))
        before = F.max("newest").over(Window.orderBy(*delivery).rowsBetween(Window.unboundedPreceding, -1))
        marks = known.withColumn("before", before)
        self._write("watermark", marks.where("before is null or newest > before").drop("before"), batch_id)
        j = dated.join(marks.select(*delivery, F.date_sub("before", self.lateness_days).alias("mark")), delivery)
        late = F.coalesce(F.col("sls_order_dt") < F.col("mark"), F.lit(False))
        daily = j.groupBy(F.col("sls_order_dt").alias("order_day")).agg(
            F.count_if(~late).alias("lines"),
            F.coalesce(F.sum(F.when(~late, F.col("sls_sales"))), F.lit(0)).cast("bigint").alias("revenue"),
            F.count_if(late).alias("dropped_late"),
        )
        self._write("daily", daily, batch_id)

    def _arrivals(self, lines: DataFrame, deliveries: DataFrame, parsed: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", F.col("arrived_at")).cast("timestamp_ntz")
        text = ld.without_trailing_cr(F.col("line"))
        data = lines.where((F.col("line_no") != 1) & (F.trim(text) != "")).groupBy(hour.alias("arrival_hour")).agg(
            F.count(F.lit(1)).alias("data_lines")
        )
        dl = deliveries.groupBy(hour.alias("arrival_hour")).agg(
            F.count(F.lit(1)).alias("deliveries"), F.count_if(~F.col("kept")).alias("redeliveries")
        )
        bad = parsed.where(F.col("status") != "good").groupBy(hour.alias("arrival_hour")).agg(
            F.count(F.lit(1)).alias("bad_lines")
        )
        out = dl.join(data, "arrival_hour", "full").join(bad, "arrival_hour", "full").select(
            "arrival_hour",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("deliveries", "data_lines", "bad_lines", "redeliveries")],
        )
        self._write("arrivals", out, batch_id)

    # -- results -------------------------------------------------------------------
    def silver_sales(self) -> DataFrame:
        return self.table("sales").select("file_name", "line_no", *SALES_OUT)

    def live_customers(self) -> DataFrame:
        return self._latest("customers").select(*CUSTOMER_OUT)

    def daily_revenue(self) -> DataFrame:
        return self.table("daily").groupBy("order_day").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("lines", "revenue", "dropped_late")]
        )

    def arrival_monitor(self) -> DataFrame:
        return self.table("arrivals").groupBy("arrival_hour").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("deliveries", "data_lines", "bad_lines", "redeliveries")]
        )


def run_landing_stream(
    spark: SparkSession, folder: str, state_dir: str, pattern: str = "landing_lines*", files_per_batch: int = 1,
    bytes_per_batch: int | None = None,
) -> LandingStreamSink:
    """Process every landed file available now, then stop; a rerun with the
    same ``state_dir`` resumes from the stream checkpoint."""
    sink = LandingStreamSink(spark, state_dir)
    query = (
        landing_stream(spark, folder, pattern, files_per_batch, bytes_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink
