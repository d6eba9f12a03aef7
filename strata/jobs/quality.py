"""Data-quality jobs over the silver layer (and the raw due dates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import common
from strata.jobs.silver import (
    SILVER_CATEGORIES_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_DEMOGRAPHICS_SQL,
    SILVER_LOCATIONS_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SALES_SQL,
)
from strata.plans.warehouse import Warehouse
from strata.plans import checks


def dq_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customer ids that are NULL or repeated (none after cleansing)."""
    return checks.customer_key_violations(common.silver_customers(spark, folder))


def dq_customer_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customer keys with leading or trailing spaces."""
    return checks.customer_key_spaces(common.silver_customers(spark, folder))


def dq_marital_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct marital statuses in silver customers."""
    return checks.marital_domain(common.silver_customers(spark, folder))


def dq_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Silver product ids that are NULL or repeated."""
    return checks.product_key_violations(common.silver_products(spark, folder))


def dq_product_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Silver product names with leading or trailing spaces."""
    return checks.product_name_spaces(common.silver_products(spark, folder))


def dq_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Silver product costs that are negative or NULL."""
    return checks.product_cost_violations(common.silver_products(spark, folder))


def dq_product_line_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product lines in silver products."""
    return checks.product_line_domain(common.silver_products(spark, folder))


def dq_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Silver product versions that end before they start."""
    return checks.product_date_order(common.silver_products(spark, folder))


def dq_raw_due_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw due dates that are not valid eight-digit dates in range."""
    return checks.raw_due_date_violations(common.bronze(spark, folder, "crm_sales_details"))


def dq_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales lines ordered after they shipped or fell due."""
    return checks.sales_date_order(common.silver_sales(spark, folder))


def dq_sales_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct inconsistent (sales, quantity, price) triples in silver sales."""
    return checks.sales_consistency(common.silver_sales(spark, folder))


def dq_birthdate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct silver birth dates before 1924-01-01 or after the run date."""
    return checks.birthdate_range(common.silver_demographics(spark, folder), common.RUN_DATE)


def dq_gender_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ERP genders after cleansing."""
    return checks.gender_domain(common.silver_demographics(spark, folder))


def dq_country_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct countries after cleansing, sorted."""
    return checks.country_domain(common.silver_locations(spark, folder))


def dq_category_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Category rows with padded category, subcategory or maintenance."""
    return checks.category_spaces(common.silver_categories(spark, folder))


def dq_maintenance_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct maintenance flags in silver categories."""
    return checks.maintenance_domain(common.silver_categories(spark, folder))


def dq_summary(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Row count and pass flag of each of the eleven violation checks."""
    result = checks.summary(
        common.silver_customers(spark, folder),
        common.silver_products(spark, folder),
        common.bronze(spark, folder, "crm_sales_details"),
        common.silver_sales(spark, folder),
        common.silver_demographics(spark, folder),
        common.silver_categories(spark, folder),
        common.RUN_DATE,
    )
    return common.stored(spark, wh, "ops", "dq_summary", result)


def dq_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines with unknown customer or product; products without category."""
    return checks.orphans(
        common.silver_sales(spark, folder),
        common.silver_customers(spark, folder),
        common.silver_products(spark, folder),
        common.silver_categories(spark, folder),
    )


def dq_gold_summary(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Keys, links and totals of the star schema: violations and pass flag per check."""
    result = checks.gold_summary(
        common.dim_customers(spark, folder), common.dim_products(spark, folder),
        common.fact_sales(spark, folder), common.silver_sales(spark, folder),
    )
    return common.stored(spark, wh, "ops", "dq_gold_summary", result)


# Reference SQL (DuckDB dialect) for the checks, over the bronze tables.
_SILVER_CTES = f"""
WITH s_customers AS ({SILVER_CUSTOMERS_SQL}),
     s_products AS ({SILVER_PRODUCTS_SQL}),
     s_sales AS ({SILVER_SALES_SQL}),
     s_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
     s_locations AS ({SILVER_LOCATIONS_SQL}),
     s_categories AS ({SILVER_CATEGORIES_SQL})
"""

CUSTOMER_KEY_VIOLATIONS_SQL = _SILVER_CTES + """
SELECT cst_id, count(*) AS n FROM s_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""
CUSTOMER_KEY_SPACES_SQL = _SILVER_CTES + "SELECT cst_key FROM s_customers WHERE cst_key <> trim(cst_key, ' ')"
MARITAL_DOMAIN_SQL = _SILVER_CTES + "SELECT DISTINCT cst_marital_status FROM s_customers"
PRODUCT_KEY_VIOLATIONS_SQL = _SILVER_CTES + """
SELECT prd_id, count(*) AS n FROM s_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""
PRODUCT_NAME_SPACES_SQL = _SILVER_CTES + "SELECT prd_nm FROM s_products WHERE prd_nm <> trim(prd_nm, ' ')"
PRODUCT_COST_SQL = _SILVER_CTES + "SELECT prd_cost FROM s_products WHERE prd_cost < 0 OR prd_cost IS NULL"
PRODUCT_LINE_DOMAIN_SQL = _SILVER_CTES + "SELECT DISTINCT prd_line FROM s_products"
PRODUCT_DATE_ORDER_SQL = _SILVER_CTES + """
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM s_products WHERE prd_end_dt < prd_start_dt
"""
RAW_DUE_DATE_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
"""
SALES_DATE_ORDER_SQL = _SILVER_CTES + """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM s_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""
SALES_CONSISTENCY_SQL = _SILVER_CTES + """
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM s_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
"""
BIRTHDATE_RANGE_SQL = _SILVER_CTES + """
SELECT DISTINCT bdate FROM s_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
"""
GENDER_DOMAIN_SQL = _SILVER_CTES + "SELECT DISTINCT gen FROM s_demographics"
COUNTRY_DOMAIN_SQL = _SILVER_CTES + "SELECT DISTINCT cntry FROM s_locations ORDER BY cntry"
CATEGORY_SPACES_SQL = _SILVER_CTES + """
SELECT id, cat, subcat, maintenance FROM s_categories
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')
"""
MAINTENANCE_DOMAIN_SQL = _SILVER_CTES + "SELECT DISTINCT maintenance FROM s_categories"

ORPHANS_SQL = _SILVER_CTES + """
SELECT 'sales_customer' AS kind, CAST(sls_cust_id AS VARCHAR) AS ref, sls_ord_num AS source_id
FROM s_sales WHERE NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.cst_id = CAST(s_sales.sls_cust_id AS VARCHAR))
UNION ALL
SELECT 'sales_product', sls_prd_key, sls_ord_num
FROM s_sales WHERE NOT EXISTS (SELECT 1 FROM s_products p WHERE p.prd_key = s_sales.sls_prd_key)
UNION ALL
SELECT 'product_category', cat_id, CAST(prd_id AS VARCHAR)
FROM s_products WHERE NOT EXISTS (SELECT 1 FROM s_categories c WHERE c.id = s_products.cat_id)
"""

DQ_SUMMARY_SQL = _SILVER_CTES + """
, counts AS (
  SELECT 'dq_customer_key' AS check_name, 'crm_cust_info' AS table_name,
         (SELECT count(*) FROM (SELECT cst_id FROM s_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL)) AS n
  UNION ALL SELECT 'dq_customer_spaces', 'crm_cust_info', (SELECT count(*) FROM s_customers WHERE cst_key <> trim(cst_key, ' '))
  UNION ALL SELECT 'dq_product_key', 'crm_prd_info',
         (SELECT count(*) FROM (SELECT prd_id FROM s_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL))
  UNION ALL SELECT 'dq_product_spaces', 'crm_prd_info', (SELECT count(*) FROM s_products WHERE prd_nm <> trim(prd_nm, ' '))
  UNION ALL SELECT 'dq_product_cost', 'crm_prd_info', (SELECT count(*) FROM s_products WHERE prd_cost < 0 OR prd_cost IS NULL)
  UNION ALL SELECT 'dq_product_date_order', 'crm_prd_info', (SELECT count(*) FROM s_products WHERE prd_end_dt < prd_start_dt)
  UNION ALL SELECT 'dq_raw_due_date', 'crm_sales_details', (SELECT count(*) FROM crm_sales_details
         WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101)
  UNION ALL SELECT 'dq_sales_date_order', 'crm_sales_details', (SELECT count(*) FROM s_sales
         WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt)
  UNION ALL SELECT 'dq_sales_consistency', 'crm_sales_details', (SELECT count(*) FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM s_sales
         WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
            OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price))
  UNION ALL SELECT 'dq_birthdate_range', 'erp_cust_az12', (SELECT count(DISTINCT bdate) FROM s_demographics
         WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01')
  UNION ALL SELECT 'dq_category_spaces', 'erp_px_cat_g1v2', (SELECT count(*) FROM s_categories
         WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' '))
)
SELECT check_name, table_name, CAST(n AS BIGINT) AS n, n = 0 AS passed FROM counts
"""
