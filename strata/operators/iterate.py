"""Support for iterative jobs: reliable lineage cuts between rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import ensure_checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return a frame
    that reads it back, so later rounds neither replay earlier ones nor
    depend on executor-local blocks (a lost executor costs nothing)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage_in_place(df: DataFrame) -> DataFrame:
    """As ``cut_lineage``, and Spark still knows how ``df`` is partitioned and sorted, so
    that later rounds need not shuffle it again.  It forgets that under adaptive execution,
    which is therefore off while ``df`` is written."""
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return cut_lineage(df)
    finally:
        conf.set(name, before)
