"""Incremental, restartable loading of landed delta files.

Each run loads only lines it has not seen before, so a delivery that a run
saw in part is completed by later ones.  A run writes the keys of its lines to
``lines/run=<id>``, its good records to ``records/run=<id>``, its typed bronze delta rows to
``sales/run=<id>`` and ``customers/run=<id>``, and then commits by writing
the deliveries it handled to ``ledger/run=<id>``.  Records of runs without a
ledger entry (a run stopped between the two writes) are ignored and their
deliveries are loaded again by the next run, so the committed output holds
every good line exactly once, however the runs were split or interrupted.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import landing as ld

LINE_KEYS = ["file_name", "arrived_at", "line_no"]
LINE_SCHEMA = "file_name string, arrived_at timestamp_ntz, line_no int, run string"
LEDGER_SCHEMA = "file_name string, arrived_at timestamp_ntz, kept boolean, run string"
RECORD_SCHEMA = "kind string, file_name string, line_no int, arrived_at timestamp_ntz, record string, run string"


class LandingLoader:
    """Loads landed lines incrementally into ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        # An empty first entry (written only if missing) lets every later
        # read find the ledger and records folders.
        for sub, schema in (("ledger", LEDGER_SCHEMA), ("lines", LINE_SCHEMA), ("records", RECORD_SCHEMA)):
            empty = spark.createDataFrame([], schema).drop("run")
            empty.write.mode("ignore").parquet(f"{self.state_dir}/{sub}/run=init")
        arrival = "file_name string, line_no int, arrived_at timestamp_ntz, "
        for sub, kind in (("sales", ld.SALES), ("customers", ld.CUSTOMER)):
            cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ld.KIND_SCHEMAS[kind])
            empty = spark.createDataFrame([], arrival + cols)
            empty.write.mode("ignore").parquet(f"{self.state_dir}/{sub}/run=init")

    def _read(self, sub: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.state_dir}/{sub}")

    def ledger(self) -> DataFrame:
        """Deliveries handled by committed runs."""
        return self._read("ledger", LEDGER_SCHEMA)

    def records(self) -> DataFrame:
        """Good records of committed runs: the loaded bronze delta rows."""
        committed = self.ledger().select("run").distinct()
        return (
            self._read("records", RECORD_SCHEMA)
            .join(committed, "run", "left_semi")
            .select("kind", "file_name", "line_no", "arrived_at", "record")
        )

    def bronze_delta(self, kind: str, keep_run: bool = False) -> DataFrame:
        """Typed bronze delta rows of ``kind`` ('sales' or 'customer') loaded
        by committed runs, with their file, line number and arrival time, and the
        run if ``keep_run``."""
        sub = "sales" if kind == ld.SALES else "customers"
        committed = self.ledger().select("run").distinct()
        rows = self.spark.read.parquet(f"{self.state_dir}/{sub}").join(committed, "run", "left_semi")
        return rows if keep_run else rows.drop("run")

    def new_lines(self, landing: DataFrame) -> DataFrame:
        """Lines of ``landing`` that no committed run has handled, copies removed."""
        committed = self.ledger().select("run").distinct()
        handled = self._read("lines", LINE_SCHEMA).join(committed, "run", "left_semi")
        return ld.unique_lines(landing).join(handled.select(*LINE_KEYS), LINE_KEYS, "left_anti")

    def plan_run(self, lines: DataFrame) -> DataFrame:
        """Deliveries of new ``lines`` with a flag: kept (decided by an earlier
        run, or the earliest delivery of a file never loaded before) or skipped
        (a redelivery)."""
        seen = self.ledger().select("file_name", "arrived_at", F.col("kept").alias("was_kept")).distinct()
        deliveries = lines.select("file_name", "arrived_at").distinct()
        loaded_files = seen.where("was_kept").select("file_name").distinct()
        first = (
            deliveries.join(loaded_files, "file_name", "left_anti")
            .groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
            .withColumn("first", F.lit(True))
        )
        keys = ["file_name", "arrived_at"]
        return deliveries.join(seen, keys, "left").join(first, keys, "left").select(
            *keys, F.coalesce("was_kept", "first", F.lit(False)).alias("kept")
        )

    def run(self, landing: DataFrame, stop_before_commit: bool = False) -> str:
        """Load the new lines of ``landing``; return the run id.

        ``stop_before_commit`` ends the run after its records are written and
        before the commit, as a crash at that point would."""
        run = uuid.uuid4().hex[:12]
        new = self.new_lines(landing)
        plan_path = f"{self.state_dir}/plans/run={run}"
        self.plan_run(new).write.mode("overwrite").parquet(plan_path)
        plan = self.spark.read.parquet(plan_path).select("file_name", "arrived_at", "kept")
        new.select(*LINE_KEYS).write.mode("overwrite").parquet(f"{self.state_dir}/lines/run={run}")
        kept = plan.where("kept").select("file_name", "arrived_at")
        lines = new.join(kept, ["file_name", "arrived_at"], "left_semi")
        parsed = ld.classify(lines).persist(StorageLevel.MEMORY_AND_DISK)
        ld.good_records(parsed).write.mode("overwrite").parquet(f"{self.state_dir}/records/run={run}")
        for kind, sub in ((ld.SALES, "sales"), (ld.CUSTOMER, "customers")):
            typed = ld.typed_fields(parsed, kind, keep=["file_name", "line_no", "arrived_at"])
            typed.write.mode("overwrite").parquet(f"{self.state_dir}/{sub}/run={run}")
        parsed.unpersist()
        if stop_before_commit:
            return run
        plan.select("file_name", "arrived_at", "kept").write.mode("overwrite").parquet(
            f"{self.state_dir}/ledger/run={run}"
        )
        return run
