"""Grouping of rows that have almost as many groups as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData


def group_spread(df: DataFrame, *keys: str) -> GroupedData:
    """As ``df.groupBy(*keys)``, for keys that few rows share, such as order lines.

    Spark groups rows before it shuffles them.  With such keys that saves no rows, yet
    each scan task holds a group for nearly every row it reads.  So the rows are dealt
    by key first, to all shuffle partitions, and a task holds the groups of its own
    partition only."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys).groupBy(*keys)
