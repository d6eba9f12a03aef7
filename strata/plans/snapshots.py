"""What changed between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.grouping import group_spread


def _balance(values: list[Column]) -> Column:
    """Not zero if the values after and before differ, repeats counted, in any order.

    Rows count with a 64-bit hash, so that a key's rows are summed where they lie and
    never gathered in one place."""
    return F.sum(F.col("side") * F.xxhash64(*values).cast("decimal(20, 0)"))


def snapshot_changes(table_name: str, before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per record (the rows of one key) that differs between two snapshots.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names, for changed
    records, the ``columns`` whose values differ.  NULL equals NULL."""
    both = after.select(*columns, F.lit(1).alias("side")).unionAll(before.select(*columns, F.lit(-1).alias("side")))
    others = [c for c in columns if c not in keys]
    # A NULL must not hash like a missing argument, so each value comes with its NULL flag.
    flagged = {c: [F.col(c), F.col(c).isNull()] for c in others}
    records = group_spread(both, *keys).agg(
        F.count_if(F.col("side") < 0).alias("rows_before"),
        F.count_if(F.col("side") > 0).alias("rows_after"),
        _balance([v for c in others for v in flagged[c]]).alias("all"),
        *[_balance(flagged[c]).alias(f"differs_{c}") for c in others],
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(F.col(f"differs_{c}") != 0, F.lit(c)) for c in others]))
    return records.where((F.col("all") != 0) | (F.col("rows_before") != F.col("rows_after"))).select(
        F.lit(table_name).alias("table_name"),
        F.array(*[F.col(k).cast("string") for k in keys]).alias("record_key"),
        change.alias("change"), "rows_before", "rows_after",
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
