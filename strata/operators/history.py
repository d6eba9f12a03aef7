"""Version-history operators built on window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() == 1`` lets Catalyst plan a ``WindowGroupLimit`` on both
    sides of the shuffle, so each map task forwards at most one row per key:
    a key holding a large share of all rows is reduced before it is shuffled.
    Give ``order`` a full tiebreak to make the choice deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def next_value_minus_day(
    value: Column, keys: Sequence[str], order: Sequence[Column]
) -> Column:
    """The next row's date (under ``order`` within ``keys``) minus one day;
    NULL for the last row.  Used to close validity periods of versions."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return F.date_sub(F.lead(value).over(w), 1)


def previous_value(value: Column, keys: Sequence[str], order: Sequence[Column]) -> Column:
    w = Window.partitionBy(*keys).orderBy(*order)
    return F.lag(value).over(w)
