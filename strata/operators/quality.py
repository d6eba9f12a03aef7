"""Generic data-quality checks.

A *violation* check returns the offending rows and passes when it returns
none; a *profile* lists values for a person to review.  Each check is a lazy
DataFrame, so a caller may count, show or persist it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import trim_spaces


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (NULL is one group) that are NULL or occur more than once,
    with their row count ``n``.  Partial aggregation runs before the shuffle,
    so a hot key costs one row per map task."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | null_key)
    )


def untrimmed_condition(c: str) -> Column:
    """True when ``c`` has leading or trailing U+0020 spaces (NULL never matches)."""
    return F.coalesce(F.col(c) != trim_spaces(c), F.lit(False))


def untrimmed(df: DataFrame, cols: Sequence[str], select: Sequence[str] | None = None) -> DataFrame:
    """Rows where any of ``cols`` differs from its space-trimmed self."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | untrimmed_condition(c)
    out = df.where(cond)
    return out.select(*(select or cols))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (exact text)."""
    return df.select(*cols).distinct()


def negative_or_null(df: DataFrame, c: str) -> DataFrame:
    return df.where(F.col(c).isNull() | (F.col(c) < 0)).select(c)


def outside_range(df: DataFrame, c: str, lo, hi) -> DataFrame:
    """Distinct non-NULL values below ``lo`` or above ``hi``."""
    x = F.col(c)
    return df.where((x < F.lit(lo)) | (x > F.lit(hi))).select(c).distinct()


def ends_before_start(df: DataFrame, start: str, end: str) -> Column:
    return F.coalesce(F.col(end) < F.col(start), F.lit(False))


def after_any(first: str, *later: str) -> Column:
    """``first`` is later than any of ``later`` (comparisons with NULL do not match)."""
    cond = F.lit(False)
    for c in later:
        cond = cond | F.coalesce(F.col(first) > F.col(c), F.lit(False))
    return cond


def invalid_int_date_condition(c: str, lo: int = 19000101, hi: int = 20500101) -> Column:
    """A yyyyMMdd integer that is not positive, not 8 digits long, or outside
    [lo, hi].  A true NULL is not flagged."""
    x = F.col(c)
    return F.coalesce(
        (x <= 0) | (F.length(x.cast("string")) != 8) | (x > hi) | (x < lo), F.lit(False)
    )


def inconsistent_sales_condition(sales: str, qty: str, price: str) -> Column:
    """Sales differs from quantity x price, or any part is NULL, zero or negative."""
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    return F.coalesce(
        (s.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
        | s.isNull() | q.isNull() | p.isNull()
        | (s <= 0) | (q <= 0) | (p <= 0),
        F.lit(True),
    )


def widest_text(cols: Sequence[str]) -> Column:
    """Characters of the longest text in a row."""
    return F.greatest(F.lit(0), F.lit(0), *[F.coalesce(F.char_length(c), F.lit(0)) for c in cols])


def text_width_violations(df: DataFrame, table_name: str, cols: Sequence[str], width: int) -> DataFrame:
    """One row per text value longer than ``width`` characters:
    (table_name, column_name, text_value, text_len).

    Rows are first filtered on the widest of their text values, so only the
    rare offending rows are unpivoted."""
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, text_value string, text_len int"
        )
    wide_rows = df.select(*cols).where(widest_text(cols) > width)
    long_form = wide_rows.unpivot([], list(cols), "column_name", "text_value")
    return (
        long_form.withColumn("text_len", F.char_length("text_value"))
        .where(F.col("text_len") > width)
        .select(F.lit(table_name).alias("table_name"), "column_name", "text_value", "text_len")
    )
