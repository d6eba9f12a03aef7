"""Cleansing of each bronze table into its silver table.

Each ``clean_*`` function is a pure ``DataFrame -> DataFrame`` step.  Only
``clean_customers`` changes the row count; only it and ``clean_products``
shuffle (for their window).  The others are single projections that run in
one stage with the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.cleanse import (
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    category_id,
    fill_null,
    int_to_date,
    map_codes,
    normalize_country,
    null_if_after,
    product_suffix,
    remove_chars,
    repair_amount,
    repair_price,
    strip_prefix,
    trim_spaces,
)
from strata.operators.history import latest_per_key, next_value_minus_day
from strata.schemas import AUDIT_COLUMN, SILVER


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Fit ``df`` to a table's declared column order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def with_audit(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Stamp every row with the run's load time (a wall-clock time, so it is
    passed as text and never shifted by the session time zone)."""
    return df.withColumn(AUDIT_COLUMN, F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz"))


def customer_order() -> list:
    """Newest dated profile first; ties break on the other columns, NULLs first."""
    return [
        F.col("cst_create_date").desc_nulls_last(),
        F.col("cst_key").asc_nulls_first(),
        F.col("cst_firstname").asc_nulls_first(),
        F.col("cst_lastname").asc_nulls_first(),
        F.col("cst_marital_status").asc_nulls_first(),
        F.col("cst_gndr").asc_nulls_first(),
    ]


def customer_cleansing_exprs() -> list:
    """Names trimmed, marital status and gender spelled out, the rest as is."""
    return [
        F.col("cst_id"),
        F.col("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        map_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        map_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date"),
    ]


def cleanse_customer_columns(df: DataFrame) -> DataFrame:
    """Cleanse customer columns without deduplicating."""
    return df.select(*customer_cleansing_exprs())


def clean_customers(bronze: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """One latest profile per customer id: rows without an id are dropped,
    the newest dated row wins, ties break on the remaining columns."""
    latest = latest_per_key(bronze.where(F.col("cst_id").isNotNull()), ["cst_id"], customer_order())
    return conform(with_audit(cleanse_customer_columns(latest), loaded_at), SILVER["crm_cust_info"])


def product_version_order() -> list:
    """Versions of a raw product key by start date, then id, then name, NULLs first."""
    return [
        F.col("prd_start_dt").cast("date").asc_nulls_first(),
        F.col("prd_id").asc_nulls_first(),
        F.col("prd_nm").asc_nulls_first(),
    ]


def clean_products(bronze: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Split the product key, default the cost, spell out the line and rebuild
    each version's end date as the day before the next version of the same raw
    key starts (the sent end date is discarded)."""
    start = F.col("prd_start_dt").cast("date")
    out = bronze.select(
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_suffix("prd_key").alias("prd_key"),
        "prd_nm",
        fill_null("prd_cost", 0).alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        start.alias("prd_start_dt"),
        next_value_minus_day(start, ["prd_key"], product_version_order()).alias("prd_end_dt"),
    )
    return conform(with_audit(out, loaded_at), SILVER["crm_prd_info"])


def sales_cleansing_exprs() -> list:
    """The three integer dates parsed; amount and price repaired from each
    other.  Both repairs read the raw values, so they share one projection."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount(s, q, p).alias("sls_sales"),
        F.col(q),
        repair_price(s, q, p).alias("sls_price"),
    ]


def cleanse_sales_columns(df: DataFrame) -> DataFrame:
    return df.select(*sales_cleansing_exprs())


def clean_sales(bronze: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    return conform(with_audit(cleanse_sales_columns(bronze), loaded_at), SILVER["crm_sales_details"])


def clean_demographics(bronze: DataFrame, as_of: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """Strip the NAS prefix, clear birth dates after ``as_of``, unify gender."""
    out = bronze.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_if_after("bdate", as_of).alias("bdate"),
        map_codes("gen", ERP_GENDER).alias("gen"),
    )
    return conform(with_audit(out, loaded_at), SILVER["erp_cust_az12"])


def clean_locations(bronze: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Remove hyphens from the key and normalise country names."""
    out = bronze.select(remove_chars("cid", "-").alias("cid"), normalize_country("cntry").alias("cntry"))
    return conform(with_audit(out, loaded_at), SILVER["erp_loc_a101"])


def clean_categories(bronze: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The category lookup is copied unchanged, padding included."""
    return conform(with_audit(bronze, loaded_at), SILVER["erp_px_cat_g1v2"])


def clean_table(name: str, bronze: DataFrame, as_of: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """Cleanse the bronze table ``name`` into its silver form."""
    if name == "crm_cust_info":
        return clean_customers(bronze, loaded_at)
    if name == "crm_prd_info":
        return clean_products(bronze, loaded_at)
    if name == "crm_sales_details":
        return clean_sales(bronze, loaded_at)
    if name == "erp_cust_az12":
        return clean_demographics(bronze, as_of, loaded_at)
    if name == "erp_loc_a101":
        return clean_locations(bronze, loaded_at)
    if name == "erp_px_cat_g1v2":
        return clean_categories(bronze, loaded_at)
    raise ValueError(f"unknown extract {name!r}")
