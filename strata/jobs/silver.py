"""Silver cleansing jobs: one cleansed table per extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import common


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Latest CRM profile per customer id, names trimmed, codes spelled out."""
    return common.silver_customers(spark, folder)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """CRM product versions with split key, default cost, spelled-out line and
    rebuilt validity end dates."""
    return common.silver_products(spark, folder)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """CRM order lines with parsed dates and repaired amount and price."""
    return common.silver_sales(spark, folder)


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """ERP demographics without the NAS prefix, future birth dates cleared."""
    return common.silver_demographics(spark, folder)


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """ERP locations with hyphen-free keys and normalised country names."""
    return common.silver_locations(spark, folder)


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """ERP category lookup copied unchanged, with the audit column."""
    return common.silver_categories(spark, folder)


# Reference SQL (DuckDB dialect) stating each silver table over the bronze
# tables registered under their extract names.
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'SINGLE' WHEN 'M' THEN 'MARRIED' ELSE 'N/A' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE' ELSE 'N/A' END AS cst_gndr,
       cst_create_date,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
               cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(CAST(prd_start_dt AS DATE)) OVER (
            PARTITION BY prd_key
            ORDER BY CAST(prd_start_dt AS DATE) ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST)
            - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_prd_info
"""

_INT_DATE = (
    "CASE WHEN {c} <> 0 AND length(CAST({c} AS VARCHAR)) = 8 "
    "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
)

SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_INT_DATE.format(c='sls_order_dt')} AS sls_order_dt,
       {_INT_DATE.format(c='sls_ship_dt')} AS sls_ship_dt,
       {_INT_DATE.format(c='sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)
                 ELSE sls_price END AS INTEGER) AS sls_price,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
            ELSE trim(cntry, ' ') END AS cntry,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_px_cat_g1v2
"""
