"""Streaming jobs over landed lines; each runs the stream to the end of the
available files and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_work_dir
from strata.streaming.landing_stream import LandingStreamSink, run_landing_stream

#: Compressed size of the files that a batch takes together.  Every batch costs some
#: seconds however little it holds.
BATCH_BYTES = 128 << 20


def _run(spark: SparkSession, folder: str) -> LandingStreamSink:
    state = new_work_dir(spark, "landing-stream")
    return run_landing_stream(spark, folder, state, pattern="landing_lines*.parquet", bytes_per_batch=BATCH_BYTES)


def stream_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Good landed sales lines, cleansed, appended exactly once."""
    return _run(spark, folder).silver_sales()


def stream_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Live latest profile per customer id from landed customer lines."""
    return _run(spark, folder).live_customers()


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with a 7-day lateness limit, and dropped late lines."""
    return _run(spark, folder).daily_revenue()


def stream_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, data lines, bad lines and redeliveries per arrival hour."""
    return _run(spark, folder).arrival_monitor()
