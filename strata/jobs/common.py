"""Shared inputs of the jobs: extracts, silver frames and gold frames.

The reporting date of the shipped extracts is 2025-01-01 ("today" for
cleansing), and a run's load time is midnight of that day.  Jobs pin both so
that results are reproducible; library functions take them as arguments.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.plans.warehouse import Warehouse
from strata.session import new_work_dir
from strata.sources.extracts import read_extract_parquet, read_table

RUN_DATE = dt.date(2025, 1, 1)
LOADED_AT = dt.datetime(2025, 1, 1, 0, 0, 0)


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"), prefix=f"w{uuid.uuid4().hex[:10]}_")


def stored(spark: SparkSession, wh: Warehouse | None, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a table of ``wh`` (a new warehouse if None) and read it back."""
    return (wh or new_warehouse(spark)).store(layer, {name: df})[name]


def bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_extract_parquet(spark, folder, name)


def landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def silver_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return silver.clean_table(name, bronze(spark, folder, name), RUN_DATE, LOADED_AT)


def silver_customers(spark, folder):
    return silver_table(spark, folder, "crm_cust_info")


def silver_products(spark, folder):
    return silver_table(spark, folder, "crm_prd_info")


def silver_sales(spark, folder):
    return silver_table(spark, folder, "crm_sales_details")


def silver_demographics(spark, folder):
    return silver_table(spark, folder, "erp_cust_az12")


def silver_locations(spark, folder):
    return silver_table(spark, folder, "erp_loc_a101")


def silver_categories(spark, folder):
    return silver_table(spark, folder, "erp_px_cat_g1v2")


def dim_customers(spark, folder) -> DataFrame:
    return gold.dim_customers(
        silver_customers(spark, folder), silver_demographics(spark, folder), silver_locations(spark, folder)
    )


def dim_products(spark, folder) -> DataFrame:
    return gold.dim_products(silver_products(spark, folder), silver_categories(spark, folder))


def fact_sales(spark, folder) -> DataFrame:
    return gold.fact_sales(silver_sales(spark, folder), dim_customers(spark, folder), dim_products(spark, folder))
