"""Layered warehouse with atomic table replacement and a load log.

Layers (bronze, silver, gold, ops) are catalog databases below one root path.
A table is replaced by writing the new contents to a fresh directory and then
pointing the catalog entry at it (``ALTER TABLE ... SET LOCATION``), so a
reader sees either the complete old or the complete new contents, never a
half-written or empty table.  A failed write leaves the previous version in
place.

Every load step appends a row to ``ops.load_log``: run id, job, layer, table,
status ('ok', 'failed' or 'skipped'), rows written and how many of them hold
text over the limit, start time, seconds, error text, and the run's as-of date
and load time.  A load that stopped part-way can be resumed: it keeps its as-of
date and load time, and tables that still are as it wrote them are skipped.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from strata.operators.quality import widest_text
from strata.schemas import TEXT_WIDTH, text_columns

LAYERS = ("bronze", "silver", "gold", "ops")

LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("n_rows", LongType()),
        StructField("started_at", TimestampNTZType()),
        StructField("seconds", DoubleType()),
        StructField("error", StringType()),
        StructField("job", StringType()),
        StructField("wide_rows", LongType()),
        StructField("as_of", DateType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)
STORE = "store"


class LoadError(RuntimeError):
    """A load step failed; earlier steps stay written, later ones were skipped."""


@dataclass(frozen=True)
class UnfinishedRun:
    """A load that stopped part-way: its tables that need not be written again, and its dates."""

    run_id: str
    written: frozenset[str]
    as_of: dt.date
    loaded_at: dt.datetime


def new_run_id() -> str:
    return dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    """A warehouse rooted at ``root``; ``prefix`` namespaces its databases."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    # -- layers and tables -------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def create_layers(self, reset: bool = False) -> list[str]:
        """Create the layer databases if missing; return their names.

        ``reset=True`` first drops the layer databases and their catalog
        entries.  Spark deletes what lies below a dropped database's location,
        so this removes the tables' files and the load log as well."""
        if reset:
            for layer in LAYERS:
                self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database(layer)}` CASCADE")
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                f"LOCATION '{self.root}/{layer}'"
            )
        return [self.database(layer) for layer in LAYERS]

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def create_empty(self, layer: str, name: str, schema: StructType) -> int:
        """Drop ``layer.name`` if it exists and create it without rows; return the rows it had.

        Only the catalog entry is dropped; the old files stay."""
        before = self.table(layer, name).count() if self.exists(layer, name) else 0
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, name)}")
        self.replace(layer, name, self.spark.createDataFrame([], schema), "empty")
        return before

    def replace(self, layer: str, name: str, df: DataFrame, version: str) -> tuple[int, int]:
        """Atomically replace ``layer.name`` with ``df``; return the rows written and
        how many of them hold text over ``TEXT_WIDTH`` characters.

        Every attempt writes a folder of its own, so a run that is resumed never
        writes over files that the catalog already points to.

        Both counts are observed during the write, so the data is computed
        once."""
        path = f"{self.root}/{layer}/{name}/v={version}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        wide = F.count_if(widest_text(text_columns(df.schema)) > TEXT_WIDTH)
        df.observe(obs, F.count(F.lit(1)).alias("n"), wide.alias("wide")).write.mode("overwrite").parquet(path)
        target = self.qualified(layer, name)
        if self.exists(layer, name):
            self.spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(target)
        else:
            self.spark.catalog.createTable(
                f"{self.database(layer)}.{name}", path=path, source="parquet", schema=df.schema
            )
        return int(obs.get["n"]), int(obs.get["wide"])

    def store(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace ``tables`` as one logged run; return them as written."""
        self.create_layers()
        self.run_steps(layer, [(name, lambda df=df: df) for name, df in tables.items()], new_run_id())
        return {name: self.table(layer, name) for name in tables}

    # -- load log ----------------------------------------------------------
    def _log_path(self) -> str:
        return f"{self.root}/ops/load_log"

    def append_log(self, rows: Sequence[tuple]) -> None:
        if not rows:
            return
        self.spark.createDataFrame(list(rows), LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self._log_path()
        )
        if not self.exists("ops", "load_log"):
            self.spark.catalog.createTable(
                f"{self.database('ops')}.load_log", path=self._log_path(), source="parquet", schema=LOG_SCHEMA
            )
        else:
            self.spark.catalog.refreshTable(self.qualified("ops", "load_log"))

    def load_log(self) -> DataFrame:
        if not self.exists("ops", "load_log"):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.table("ops", "load_log")

    def unfinished_run(self, job: str, layer: str, tables: Sequence[str], source: str) -> UnfinishedRun | None:
        """The latest run of ``job`` if it did not write all of ``tables``, and no load
        of the layer ``source`` came after it began.

        A table that another job has written since is not counted as written.
        Reads only the small log table."""
        log = self.load_log().where(F.col("layer") == layer)
        runs = log.where(F.col("job") == job).groupBy("run_id").agg(
            F.max("started_at").alias("t"), F.min("started_at").alias("began"),
            F.max("as_of").alias("as_of"), F.max("loaded_at").alias("loaded_at"),
        )
        run = runs.orderBy(F.col("t").desc(), F.col("run_id").desc()).first()
        if not run:
            return None
        newer = (F.col("layer") == source) & (F.col("started_at") > F.lit(str(run["began"])).cast("timestamp_ntz"))
        if self.load_log().where(newer).limit(1).count():
            return None
        last = F.max_by("run_id", F.struct("started_at", "run_id")) == run["run_id"]
        written = log.where(F.col("status") == "ok").groupBy("table_name").agg(
            last.alias("kept"), F.bool_or(F.col("run_id") == run["run_id"]).alias("done")
        ).where("done").collect()
        if set(tables) <= {r["table_name"] for r in written}:
            return None
        kept = frozenset(r["table_name"] for r in written if r["kept"])
        return UnfinishedRun(run["run_id"], kept, run["as_of"], run["loaded_at"])

    # -- ordered load steps ------------------------------------------------
    def run_steps(
        self,
        layer: str,
        steps: Sequence[tuple[str, Callable[[], DataFrame]]],
        run_id: str,
        skip: frozenset[str] = frozenset(),
        job: str = STORE,
        as_of: dt.date | None = None,
        loaded_at: dt.datetime | None = None,
    ) -> list[tuple[str, int]]:
        """Replace each table in order; log every step.

        On the first failure the failing table keeps its old contents, the
        remaining steps are logged 'skipped', and ``LoadError`` is raised.
        Tables in ``skip`` (already written by this run) are not rewritten.
        Returns (table_name, n_rows) of the steps written now."""
        written: list[tuple[str, int]] = []
        run = (as_of, loaded_at)
        for i, (name, build) in enumerate(steps):
            if name in skip:
                continue
            started = dt.datetime.now()
            t0 = time.monotonic()
            try:
                n, wide = self.replace(layer, name, build(), run_id)
            except Exception as exc:  # logged, then raised as LoadError
                seconds = time.monotonic() - t0
                rows = [(run_id, layer, name, "failed", None, started, seconds, str(exc), job, None, *run)]
                rows += [
                    (run_id, layer, later, "skipped", None, dt.datetime.now(), 0.0, None, job, None, *run)
                    for later, _ in steps[i + 1:]
                    if later not in skip
                ]
                self.append_log(rows)
                raise LoadError(f"{layer}.{name} failed: {exc}") from exc
            self.append_log([(run_id, layer, name, "ok", n, started, time.monotonic() - t0, None, job, wide, *run)])
            written.append((name, n))
        return written

    def step_counts(self, layer: str, run_id: str) -> DataFrame:
        """(table_name, n_rows) of the tables written by ``run_id`` in ``layer``."""
        return (
            self.load_log()
            .where((F.col("run_id") == run_id) & (F.col("layer") == layer) & (F.col("status") == "ok"))
            .select("table_name", "n_rows")
        )
