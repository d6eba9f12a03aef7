"""Column profiles, cardinality estimates, text widths, repair counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from strata.functions.cleanse import normalize_country, null_if_after, strip_prefix, trim_spaces
from strata.operators.history import latest_per_key, next_value_minus_day
from strata.operators.quality import text_width_violations
from strata.plans.checks import SALES_COLUMNS
from strata.plans.silver import customer_order, product_version_order, sales_cleansing_exprs
from strata.schemas import TEXT_WIDTH, text_columns


def _as_text(c, dtype):
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return c.cast("string")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs, exact distinct non-NULL values,
    min and max in the column's own type order (as text) and the longest
    text.

    Per table, one aggregation computes rows, NULLs, min, max and widths of
    every column; distinct values are counted from (column, value-as-text)
    pairs (the text forms are one-to-one with the values), deduplicated
    inside each map task before the shuffle."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema:
            c = F.col(f.name)
            aggs += [F.count(c).alias(f"{f.name}__nn"), F.min(c).alias(f"{f.name}__min"), F.max(c).alias(f"{f.name}__max")]
            if isinstance(f.dataType, StringType):
                aggs.append(F.max(F.char_length(c)).alias(f"{f.name}__len"))
        row = df.agg(*aggs)
        stacked = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                (F.col("__rows") - F.col(f"{f.name}__nn")).alias("n_null"),
                _as_text(F.col(f"{f.name}__min"), f.dataType).alias("min_value"),
                _as_text(F.col(f"{f.name}__max"), f.dataType).alias("max_value"),
                (F.col(f"{f.name}__len") if isinstance(f.dataType, StringType) else F.lit(None))
                .cast("int").alias("max_len"),
            )
            for f in df.schema
        ]
        stats = row.select(F.col("__rows").alias("n_rows"), F.explode(F.array(*stacked)).alias("p")).select(
            "n_rows", "p.*"
        )
        values = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(F.col(f.name), f.dataType).alias("v")) for f in df.schema])
            ).alias("cv")
        ).select("cv.*")
        distinct = (
            values.where(F.col("v").isNotNull()).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
        )
        # ``distinct`` has one row per column of the table.
        parts.append(
            stats.join(F.broadcast(distinct), "column_name", "left").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col("n_null").cast("bigint").alias("n_null"),
                F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
                "min_value",
                "max_value",
                "max_len",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_cardinality(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per (table, column), from one pass
    of mergeable HLL sketches per table (about 1% relative error at
    ``lg_k=14``; small counts are exact because the sketch keeps individual
    hashes until it fills).

    Values are hashed as text with a one-character prefix: the sketch skips
    empty strings, and the prefix keeps '' countable as a value."""

    def token(c, dtype):
        text = c if isinstance(dtype, StringType) else _as_text(c, dtype)
        return F.concat(F.lit("\u0001"), text)

    parts = []
    for name, df in tables.items():
        row = df.agg(
            *[
                F.hll_sketch_estimate(F.hll_sketch_agg(token(F.col(f.name), f.dataType), lg_k)).alias(f.name)
                for f in df.schema
            ]
        )
        parts.append(
            row.unpivot([], [f.name for f in df.schema], "column_name", "n_distinct").select(
                F.lit(name).alias("table_name"), "column_name", F.col("n_distinct").cast("bigint")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_widths(tables: Mapping[str, DataFrame], width: int = TEXT_WIDTH) -> DataFrame:
    """Text values longer than ``width`` characters in any table."""
    parts = [text_width_violations(df, name, text_columns(df.schema), width) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, n) for each table."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("table_name"), "n") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repair_counts(bronze: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """How many rows each cleansing rule dropped or changed.

    For every table but customers, silver rows pair with bronze rows in
    place, so old and new values are compared inside one projection and each
    table is aggregated in a single pass."""

    def changed(new, old):
        return ~new.eqNullSafe(old)

    cust = bronze["crm_cust_info"]
    kept = latest_per_key(cust.where(F.col("cst_id").isNotNull()), ["cst_id"], customer_order())
    c1 = cust.agg(
        F.count_if(F.col("cst_id").isNull()).alias("cust_null_id"),
        F.count_if(F.col("cst_id").isNotNull()).alias("with_id"),
    )
    c2 = kept.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(
            changed(trim_spaces("cst_firstname"), F.col("cst_firstname"))
            | changed(trim_spaces("cst_lastname"), F.col("cst_lastname"))
        ).alias("cust_name_trimmed"),
    )
    superseded = c1.select(F.col("with_id").alias("a")).unionByName(c2.select((-F.col("kept")).alias("a"))).agg(
        F.sum("a").alias("cust_superseded")
    )

    start = F.col("prd_start_dt").cast("date")
    new_end = next_value_minus_day(start, ["prd_key"], product_version_order())
    p2 = (
        bronze["crm_prd_info"]
        .select(
            F.col("prd_cost").isNull().alias("cost_null"),
            changed(new_end, F.col("prd_end_dt").cast("date")).alias("end_changed"),
        )
        .agg(F.count_if("cost_null").alias("prd_cost_defaulted"), F.count_if("end_changed").alias("prd_end_changed"))
    )

    sales = bronze["crm_sales_details"]
    new = dict(zip(SALES_COLUMNS, sales_cleansing_exprs()))
    nulled = F.lit(False)
    for d in ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]:
        nulled = nulled | (F.col(d).isNotNull() & new[d].isNull())
    s2 = sales.agg(
        F.count_if(nulled).alias("sales_date_nulled"),
        F.count_if(changed(new["sls_sales"], F.col("sls_sales"))).alias("sales_amount_repaired"),
        F.count_if(changed(new["sls_price"], F.col("sls_price"))).alias("sales_price_repaired"),
    )

    d2 = bronze["erp_cust_az12"].agg(
        F.count_if(changed(strip_prefix("cid", "NAS"), F.col("cid"))).alias("demo_prefix_stripped"),
        F.count_if(F.col("bdate").isNotNull() & null_if_after("bdate", as_of).isNull()).alias("demo_bdate_nulled"),
    )
    l2 = bronze["erp_loc_a101"].agg(
        F.count_if(changed(normalize_country("cntry"), F.col("cntry"))).alias("loc_country_changed")
    )

    parts = [
        df.select(*rules).unpivot([], rules, "rule_name", "n").select("rule_name", F.col("n").cast("bigint").alias("n"))
        for df, rules in [
            (c1, ["cust_null_id"]), (superseded, ["cust_superseded"]), (c2, ["cust_name_trimmed"]),
            (p2, p2.columns), (s2, s2.columns), (d2, d2.columns), (l2, l2.columns),
        ]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
