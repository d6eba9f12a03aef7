"""Type-2 slowly changing dimension maintained from repeated full extracts.

Each full extract is compared with the current rows of the dimension by
natural key: unchanged rows stay, changed rows are closed (``valid_to`` the
day before the extract date) and a new version opens, rows missing from the
extract are closed, and new keys open a first version.  Surrogate keys are a
64-bit hash of the natural key and the version start, so they are stable
across reruns and need no global numbering in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.iterate import cut_lineage


def _same(cols: Sequence[str], left: str, right: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_merge(
    dim: DataFrame | None,
    extract: DataFrame,
    extract_date: dt.date,
    keys: Sequence[str],
    attrs: Sequence[str],
    sk: str = "surrogate_key",
) -> DataFrame:
    """Apply one full ``extract`` (one row per natural key) to ``dim``."""
    d = F.lit(extract_date)
    snap = extract.select(*keys, *attrs)
    opened = snap.select(
        F.xxhash64(*[F.col(k) for k in keys], d).alias(sk), *keys, *attrs,
        d.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    if dim is None:
        return opened
    history = dim.where(~F.col("is_current"))
    current = dim.where(F.col("is_current")).alias("c")
    s = snap.withColumn("_sent", F.lit(True)).alias("s")
    key_match = _same(keys, "c", "s")
    j = current.join(s, key_match, "left")
    unchanged = F.col("s._sent").isNotNull() & _same(attrs, "c", "s")
    kept = j.where(unchanged).select("c.*")
    closed = j.where(~unchanged).select(
        *[F.col(f"c.{c}") for c in [sk, *keys, *attrs, "valid_from"]],
        F.date_sub(d, 1).alias("valid_to"), F.lit(False).alias("is_current"),
    )
    # Versions to open: keys that are new or whose attributes changed.
    still = j.where(unchanged).select(*[F.col(f"c.{k}").alias(k) for k in keys])
    to_open = _anti(opened, still, keys)
    return history.unionByName(kept).unionByName(closed).unionByName(to_open)


def _anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")


def apply_extracts(
    extracts: Sequence[tuple[dt.date, DataFrame]], keys: Sequence[str], attrs: Sequence[str]
) -> DataFrame:
    """Build the dimension from extracts applied in date order."""
    dim = None
    for day, extract in sorted(extracts, key=lambda p: p[0]):
        # Each merge reads the dimension twice and unions four parts;
        # re-partitioning by key and cutting lineage keeps both the plan and
        # the partition count the size of one merge.
        dim = cut_lineage(scd2_merge(dim, extract, day, keys, attrs).repartition(*keys))
    return dim
