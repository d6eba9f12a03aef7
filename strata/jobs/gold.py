"""Gold star schema and report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import common
from strata.jobs.landing import _LANDED
from strata.jobs.quality import _SILVER_CTES
from strata.jobs.silver import SILVER_SALES_SQL
from strata.plans import deltas, reconciliation, reports
from strata.sources.extracts import read_table
from strata.sources.landing import parsed_lines


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: CRM customers with ERP birth date, gender, country."""
    return common.dim_customers(spark, folder)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: current product versions with category attributes."""
    return common.dim_products(spark, folder)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: one row per cleansed sales line with dimension keys."""
    return common.fact_sales(spark, folder)


def customer_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, units, revenue, first/last order, recency."""
    return reports.customer_behavior(common.fact_sales(spark, folder), common.RUN_DATE)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: units, revenue, buyers, margin and rank in category."""
    return reports.product_performance(common.fact_sales(spark, folder), common.dim_products(spark, folder))


def sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month: orders, units, revenue, running revenue, change."""
    return reports.sales_trends(common.fact_sales(spark, folder))


def product_cost_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line with the product cost valid on its order date."""
    return reports.product_cost_at_sale(common.silver_sales(spark, folder), common.silver_products(spark, folder))


def sales_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and buyers per customer country and order year."""
    return reports.sales_by_country_year(common.fact_sales(spark, folder), common.dim_customers(spark, folder))


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's revenue and share of total revenue."""
    return reports.category_revenue_share(common.fact_sales(spark, folder), common.dim_products(spark, folder))


def product_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and year: revenue against the previous year."""
    return reports.product_yoy_change(common.fact_sales(spark, folder))


def age_band_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue per age band at the run date."""
    return reports.age_band_revenue(
        common.fact_sales(spark, folder), common.dim_customers(spark, folder), common.RUN_DATE
    )


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: first-time and returning buyers."""
    return reports.new_vs_returning_monthly(common.fact_sales(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention by first-order month cohort and months since."""
    return reports.cohort_retention(common.fact_sales(spark, folder))


def fulfillment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping lead-time statistics per order month."""
    return reports.fulfillment_times(common.silver_sales(spark, folder))


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by number of lines and order value band."""
    return reports.order_size_distribution(common.silver_sales(spark, folder))


def product_cost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each product version's cost change against its predecessor."""
    return reports.product_cost_changes(common.silver_products(spark, folder))


def gender_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose CRM and ERP genders disagree."""
    return reports.gender_source_conflicts(common.silver_customers(spark, folder), common.silver_demographics(spark, folder))


def customer_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which of CRM and the two ERP extracts hold each customer key."""
    return reports.customer_source_coverage(
        common.silver_customers(spark, folder),
        common.silver_demographics(spark, folder),
        common.silver_locations(spark, folder),
    )


def hot_product_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales of the product with most lines, with its line share."""
    return reports.hot_product_daily(common.silver_sales(spark, folder))


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """One reporting row per known customer, buyers or not."""
    return reports.customer_report(common.dim_customers(spark, folder), common.fact_sales(spark, folder), common.RUN_DATE)


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """One reporting row per current product."""
    return reports.product_report(common.dim_products(spark, folder), common.fact_sales(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue to expect from each known buyer over the next year."""
    return reports.customer_lifetime_value(
        common.fact_sales(spark, folder), common.dim_customers(spark, folder), common.RUN_DATE
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw against reported revenue per order month, by kind of repair."""
    return reconciliation.revenue_by_repair(common.bronze(spark, folder, "crm_sales_details"))


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sales lines later corrected to a lower quantity, per product and month."""
    landed = common.landing(spark, folder).unionByName(read_table(spark, folder, "landing_returns"))
    return reconciliation.return_rates(common.silver_sales(spark, folder), deltas.landed_sales(parsed_lines(landed)))


# Reference SQL (DuckDB dialect) for the gold tables and reports.
_GOLD_CTES = _SILVER_CTES + """
, demo1 AS (
  SELECT cid, bdate, gen FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY bdate ASC NULLS LAST, gen ASC NULLS LAST) AS rn
    FROM s_demographics WHERE cid IS NOT NULL) WHERE rn = 1)
, loc1 AS (
  SELECT cid, cntry FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY cntry ASC NULLS LAST) AS rn
    FROM s_locations WHERE cid IS NOT NULL) WHERE rn = 1)
, dim_customers AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_key, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr = 'FEMALE' THEN 'Female' WHEN c.cst_gndr = 'MALE' THEN 'Male'
              ELSE coalesce(d.gen, 'N/A') END AS gender,
         d.bdate AS birthdate, coalesce(l.cntry, 'N/A') AS country, c.cst_create_date AS create_date
  FROM s_customers c
  LEFT JOIN demo1 d ON d.cid = trim(c.cst_key, ' ')
  LEFT JOIN loc1 l ON l.cid = trim(c.cst_key, ' '))
, dim_products AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_key, p.prd_nm AS product_name, p.cat_id AS category_id,
         CASE WHEN k.id IS NULL THEN 'N/A' ELSE k.cat END AS category,
         CASE WHEN k.id IS NULL THEN 'N/A' ELSE k.subcat END AS subcategory,
         CASE WHEN k.id IS NULL THEN 'N/A' ELSE k.maintenance END AS maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM s_products p LEFT JOIN s_categories k ON k.id = p.cat_id
  WHERE p.prd_end_dt IS NULL)
, fact_sales AS (
  SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_key,
         (SELECT min(dp.product_id) FROM dim_products dp WHERE dp.product_key = s.sls_prd_key) AS product_id,
         s.sls_cust_id AS customer_id,
         (SELECT dc.customer_key FROM dim_customers dc WHERE dc.customer_id = CAST(s.sls_cust_id AS VARCHAR)) AS customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s)
"""

DIM_CUSTOMERS_SQL = _GOLD_CTES + "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = _GOLD_CTES + "SELECT * FROM dim_products"
FACT_SALES_SQL = _GOLD_CTES + "SELECT * FROM fact_sales"

CUSTOMER_BEHAVIOR_SQL = _GOLD_CTES + """
SELECT customer_id, count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS days_since_last_order
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

_PRODUCT_ATTRS = """
, attrs AS (
  SELECT product_id, product_key, category, cost FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, product_key ORDER BY category ASC NULLS LAST, cost ASC NULLS LAST) AS rn
    FROM dim_products WHERE product_id IS NOT NULL) WHERE rn = 1)
"""

PRODUCT_PERFORMANCE_SQL = _GOLD_CTES + _PRODUCT_ATTRS + """
, per AS (
  SELECT product_key, min(product_id) AS product_id, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(sales_amount) AS BIGINT) AS revenue, count(DISTINCT customer_id) AS customers
  FROM fact_sales GROUP BY product_key)
, j AS (
  SELECT per.product_key, CASE WHEN a.product_id IS NULL THEN 'N/A' ELSE a.category END AS category,
         per.units, per.revenue, per.customers, a.cost
  FROM per LEFT JOIN attrs a ON a.product_id = per.product_id AND a.product_key = per.product_key)
SELECT product_key, category, units, revenue, customers, cost,
       CAST(revenue - units * cost AS BIGINT) AS margin,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS category_rank
FROM j
"""

SALES_TRENDS_SQL = _GOLD_CTES + """
, m AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_number) AS orders,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS revenue
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_month, orders, units, revenue,
       CAST(sum(revenue) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY order_month) AS BIGINT) AS revenue_change
FROM m
"""

PRODUCT_COST_AT_SALE_SQL = _SILVER_CTES + """
, lines AS (SELECT row_number() OVER () AS line_id, * FROM s_sales)
, m AS (
  SELECT l.line_id, p.prd_cost,
         row_number() OVER (PARTITION BY l.line_id ORDER BY p.prd_start_dt DESC, p.prd_id DESC) AS rn
  FROM lines l JOIN s_products p
    ON p.prd_key = l.sls_prd_key AND p.prd_start_dt <= l.sls_order_dt
   AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= l.sls_order_dt))
SELECT l.sls_ord_num, l.sls_prd_key, l.sls_order_dt, l.sls_sales, l.sls_quantity,
       m.prd_cost AS unit_cost,
       CAST(l.sls_sales AS BIGINT) - CAST(l.sls_quantity AS BIGINT) * m.prd_cost AS margin
FROM lines l LEFT JOIN m ON m.line_id = l.line_id AND m.rn = 1
"""

SALES_BY_COUNTRY_YEAR_SQL = _GOLD_CTES + """
SELECT coalesce(d.country, 'N/A') AS country, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       count(DISTINCT f.customer_id) AS customers
FROM fact_sales f LEFT JOIN dim_customers d ON d.customer_id = CAST(f.customer_id AS VARCHAR)
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_REVENUE_SHARE_SQL = _GOLD_CTES + _PRODUCT_ATTRS + """
, c AS (
  SELECT CASE WHEN a.product_id IS NULL THEN 'N/A' ELSE a.category END AS category,
         CAST(sum(f.sales_amount) AS BIGINT) AS revenue
  FROM fact_sales f LEFT JOIN attrs a ON a.product_id = f.product_id AND a.product_key = f.product_key
  GROUP BY 1)
SELECT category, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share FROM c
"""

PRODUCT_YOY_CHANGE_SQL = _GOLD_CTES + """
, y AS (
  SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS revenue
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.product_key, y.order_year, y.revenue, p.revenue AS prev_revenue,
       y.revenue - p.revenue AS revenue_change,
       avg(y.revenue) OVER (PARTITION BY y.product_key) AS avg_revenue
FROM y LEFT JOIN y p ON p.product_key IS NOT DISTINCT FROM y.product_key AND p.order_year = y.order_year - 1
"""

_AGE = """(year(DATE '2025-01-01') - year({b}) -
   CASE WHEN month(DATE '2025-01-01') < month({b})
          OR (month(DATE '2025-01-01') = month({b}) AND day(DATE '2025-01-01') < day({b})) THEN 1 ELSE 0 END)"""

_BAND = """CASE WHEN {a} IS NULL THEN 'unknown' WHEN {a} < 20 THEN 'under 20' WHEN {a} < 30 THEN '20-29'
     WHEN {a} < 40 THEN '30-39' WHEN {a} < 50 THEN '40-49' WHEN {a} < 60 THEN '50-59' ELSE '60+' END"""

AGE_BAND_REVENUE_SQL = _GOLD_CTES + f"""
, banded AS (SELECT customer_id, {_BAND.format(a=_AGE.format(b='birthdate'))} AS band FROM dim_customers)
, cust AS (SELECT band, count(*) AS customers FROM banded GROUP BY band)
, rev AS (
  SELECT coalesce(b.band, 'unknown') AS band, sum(f.sales_amount) AS revenue
  FROM fact_sales f LEFT JOIN banded b ON b.customer_id = CAST(f.customer_id AS VARCHAR) GROUP BY 1)
SELECT coalesce(cust.band, rev.band) AS band, CAST(coalesce(customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM cust FULL OUTER JOIN rev ON cust.band = rev.band
"""

_BUYER_MONTHS = """
, cm AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month FROM fact_sales
  WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> -1)
, bm AS (SELECT cm.*, min(order_month) OVER (PARTITION BY customer_id) AS cohort FROM cm)
"""

NEW_VS_RETURNING_MONTHLY_SQL = _GOLD_CTES + _BUYER_MONTHS + """
SELECT order_month, count(*) FILTER (WHERE order_month = cohort) AS new_customers,
       count(*) FILTER (WHERE order_month > cohort) AS returning_customers
FROM bm GROUP BY order_month
"""

COHORT_RETENTION_SQL = _GOLD_CTES + _BUYER_MONTHS + """
, a AS (
  SELECT cohort, CAST((year(order_month) * 12 + month(order_month)) - (year(cohort) * 12 + month(cohort)) AS INTEGER) AS month_offset,
         count(*) AS active FROM bm GROUP BY 1, 2)
, s AS (SELECT cohort, count(*) AS cohort_size FROM bm WHERE order_month = cohort GROUP BY 1)
SELECT a.cohort, a.month_offset, a.active, s.cohort_size, CAST(a.active AS DOUBLE) / s.cohort_size AS rate
FROM a JOIN s ON s.cohort = a.cohort
"""

FULFILLMENT_TIMES_SQL = _SILVER_CTES + """
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_days, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS shipped_before_order,
       count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_due_dt < sls_ship_dt) AS late_lines
FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
"""

ORDER_SIZE_DISTRIBUTION_SQL = _SILVER_CTES + """
, o AS (SELECT sls_ord_num, count(*) AS n_lines, coalesce(sum(sls_sales), 0) AS value FROM s_sales GROUP BY sls_ord_num)
SELECT n_lines,
       CASE WHEN value < 50 THEN 'under 50' WHEN value < 200 THEN '50-199' WHEN value < 1000 THEN '200-999' ELSE '1000+' END AS band,
       count(*) AS orders, CAST(sum(value) AS BIGINT) AS order_value
FROM o GROUP BY 1, 2
"""

PRODUCT_COST_CHANGES_SQL = _SILVER_CTES + """
, v AS (
  SELECT cat_id, prd_key, prd_id, prd_start_dt, prd_cost AS cost,
         lag(prd_cost) OVER w AS prev_cost, lag(1) OVER w AS has_prev
  FROM s_products
  WINDOW w AS (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST))
SELECT cat_id, prd_key, prd_id, prd_start_dt, prev_cost, cost, CAST(cost - prev_cost AS INTEGER) AS cost_change,
       CASE WHEN prev_cost <> 0 THEN CAST(cost - prev_cost AS DOUBLE) / prev_cost END AS pct
FROM v WHERE has_prev IS NOT NULL
"""

GENDER_SOURCE_CONFLICTS_SQL = _SILVER_CTES + """
SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM s_customers c JOIN s_demographics d ON d.cid = trim(c.cst_key, ' ')
WHERE c.cst_gndr IN ('FEMALE', 'MALE') AND d.gen IN ('Female', 'Male') AND upper(d.gen) <> c.cst_gndr
"""

CUSTOMER_SOURCE_COVERAGE_SQL = _SILVER_CTES + """
, k AS (
  SELECT trim(cst_key, ' ') AS customer_key, 1 AS c, 0 AS d, 0 AS l FROM s_customers
  UNION ALL SELECT cid, 0, 1, 0 FROM s_demographics
  UNION ALL SELECT cid, 0, 0, 1 FROM s_locations)
SELECT customer_key, sum(c) > 0 AS in_crm, sum(d) > 0 AS in_demographics, sum(l) > 0 AS in_locations,
       CAST(sum(d) AS BIGINT) AS n_demographics, CAST(sum(l) AS BIGINT) AS n_locations
FROM k WHERE customer_key IS NOT NULL GROUP BY customer_key
"""

HOT_PRODUCT_DAILY_SQL = _SILVER_CTES + """
, d AS (SELECT * FROM s_sales WHERE sls_order_dt IS NOT NULL)
, top AS (SELECT sls_prd_key FROM d WHERE sls_prd_key IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, sls_prd_key ASC LIMIT 1)
, day AS (
  SELECT sls_order_dt AS order_day,
         count(*) FILTER (WHERE sls_prd_key = (SELECT sls_prd_key FROM top)) AS top_lines, count(*) AS all_lines,
         CAST(sum(sls_quantity) FILTER (WHERE sls_prd_key = (SELECT sls_prd_key FROM top)) AS BIGINT) AS units,
         CAST(sum(sls_sales) FILTER (WHERE sls_prd_key = (SELECT sls_prd_key FROM top)) AS BIGINT) AS revenue
  FROM d GROUP BY 1)
SELECT (SELECT sls_prd_key FROM top) AS product_key, order_day, units, revenue,
       CAST(top_lines AS DOUBLE) / all_lines AS share
FROM day WHERE top_lines > 0
"""

CUSTOMER_REPORT_SQL = _GOLD_CTES + f"""
, per AS (
  SELECT customer_key, count(DISTINCT order_number) AS orders, sum(quantity) AS units, sum(sales_amount) AS revenue,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT d.customer_id, d.customer_key, d.first_name || ' ' || d.last_name AS full_name, d.country, d.gender,
       CAST({_AGE.format(b='d.birthdate')} AS INTEGER) AS age,
       CAST(coalesce(p.orders, 0) AS BIGINT) AS orders, CAST(coalesce(p.units, 0) AS BIGINT) AS units,
       CAST(coalesce(p.revenue, 0) AS BIGINT) AS revenue, p.first_order_date, p.last_order_date,
       CAST(DATE '2025-01-01' - p.last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN coalesce(p.orders, 0) > 0 THEN CAST(coalesce(p.revenue, 0) AS DOUBLE) / p.orders END AS avg_order_value
FROM dim_customers d LEFT JOIN per p ON p.customer_key = d.customer_key
"""

PRODUCT_REPORT_SQL = _GOLD_CTES + """
, per AS (
  SELECT product_id, count(DISTINCT order_number) AS orders, sum(quantity) AS units, sum(sales_amount) AS revenue,
         count(DISTINCT CASE WHEN customer_id <> -1 THEN customer_id END) AS customers,
         min(order_date) AS first_sale_date, max(order_date) AS last_sale_date
  FROM fact_sales WHERE product_id IS NOT NULL GROUP BY 1)
SELECT d.product_id, d.product_key, d.product_name, d.category, d.subcategory, d.cost,
       CAST(coalesce(p.orders, 0) AS BIGINT) AS orders, CAST(coalesce(p.units, 0) AS BIGINT) AS units,
       CAST(coalesce(p.revenue, 0) AS BIGINT) AS revenue, CAST(coalesce(p.customers, 0) AS BIGINT) AS customers,
       p.first_sale_date, p.last_sale_date,
       CASE WHEN coalesce(p.units, 0) <> 0 THEN CAST(coalesce(p.revenue, 0) AS DOUBLE) / p.units END AS avg_selling_price
FROM dim_products d LEFT JOIN per p ON p.product_id = d.product_id
"""


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and order month: orders, units, revenue and share of the month."""
    return reports.category_monthly_revenue(common.fact_sales(spark, folder), common.dim_products(spark, folder))


CATEGORY_MONTHLY_REVENUE_SQL = _GOLD_CTES + _PRODUCT_ATTRS + """
, l AS (
  SELECT CASE WHEN a.product_id IS NULL THEN 'N/A' ELSE a.category END AS category,
         date_trunc('month', f.order_date)::DATE AS order_month, f.order_number, f.quantity, f.sales_amount
  FROM fact_sales f LEFT JOIN attrs a ON a.product_id = f.product_id AND a.product_key = f.product_key
  WHERE f.order_date IS NOT NULL)
, m AS (
  SELECT category, order_month, count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(sales_amount) AS BIGINT) AS revenue
  FROM l GROUP BY 1, 2)
SELECT category, order_month, orders, units, revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY order_month) AS DOUBLE) AS share
FROM m
"""

CUSTOMER_LIFETIME_VALUE_SQL = _GOLD_CTES + """
, c AS (
  SELECT d.customer_id, count(DISTINCT f.order_number) AS orders, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
         greatest(DATE '2025-01-01' - min(f.order_date), 365) AS days
  FROM fact_sales f JOIN dim_customers d ON d.customer_id = CAST(f.customer_id AS VARCHAR)
  WHERE f.order_number IS NOT NULL AND f.order_date <= DATE '2025-01-01' GROUP BY 1)
SELECT customer_id, orders, revenue, revenue / orders AS avg_order_value, 365.0::DOUBLE * orders / days AS orders_per_year,
       (365.0::DOUBLE * orders / days) * (revenue / orders) AS expected_revenue
FROM c
"""

GOLD_SUMMARY_SQL = _GOLD_CTES + """
, k AS (
  SELECT 'customer_id' AS check_name, CAST(customer_id AS VARCHAR) AS v FROM dim_customers
  UNION ALL SELECT 'customer_key', customer_key FROM dim_customers
  UNION ALL SELECT 'product_id', CAST(product_id AS VARCHAR) FROM dim_products
  UNION ALL SELECT 'product_key', product_key FROM dim_products)
, g AS (SELECT check_name, v, count(*) AS rows_with FROM k GROUP BY 1, 2)
, n AS (
  SELECT check_name, count(*) FILTER (WHERE v IS NULL OR rows_with > 1) AS n FROM g GROUP BY 1
  UNION ALL SELECT 'sales_without_customer', count(*) FROM fact_sales f WHERE NOT EXISTS (
    SELECT 1 FROM dim_customers d WHERE d.customer_id = CAST(f.customer_id AS VARCHAR))
  UNION ALL SELECT 'sales_without_product', count(*) FROM fact_sales f WHERE NOT EXISTS (
    SELECT 1 FROM dim_products d WHERE d.product_key = f.product_key)
  UNION ALL SELECT 'row_difference', abs((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM s_sales))
  UNION ALL SELECT 'revenue_difference', abs((SELECT coalesce(sum(sales_amount), 0) FROM fact_sales)
                                             - (SELECT coalesce(sum(sls_sales), 0) FROM s_sales)))
SELECT check_name, CAST(n AS BIGINT) AS n, n = 0 AS passed FROM n
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH raw AS (
  SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
                               sls_sales, sls_quantity, sls_price) AS copy
  FROM crm_sales_details)
, s AS ({SILVER_SALES_SQL.replace("TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date", "sls_sales AS raw_sales, copy")
         .replace("FROM crm_sales_details", "FROM raw")})
, d AS (SELECT *, coalesce(sls_sales, 0) - coalesce(raw_sales, 0) AS diff FROM s)
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       CAST(coalesce(sum(raw_sales), 0) AS BIGINT) AS raw_revenue,
       CAST(coalesce(sum(diff) FILTER (WHERE raw_sales IS NULL), 0) AS BIGINT) AS missing_filled,
       CAST(coalesce(sum(diff) FILTER (WHERE raw_sales <= 0), 0) AS BIGINT) AS nonpositive_replaced,
       CAST(coalesce(sum(diff) FILTER (WHERE raw_sales > 0), 0) AS BIGINT) AS mismatch_corrected,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(sls_sales) FILTER (WHERE copy > 1), 0) AS BIGINT) AS repeated_revenue
FROM d GROUP BY 1
"""

PRODUCT_RETURN_RATES_SQL = _LANDED.replace(
    "landing_lines", "(SELECT * FROM landing_lines UNION ALL BY NAME SELECT * FROM landing_returns)"
) + f"""
, s_sales AS ({SILVER_SALES_SQL})
, last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
    FROM landed_sales) WHERE rn = 1)
SELECT s.sls_prd_key AS product_key, date_trunc('month', s.sls_order_dt)::DATE AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE l.sls_quantity < s.sls_quantity) AS returned_lines,
       count(*) FILTER (WHERE l.sls_quantity < s.sls_quantity) / count(*) AS return_rate
FROM s_sales s LEFT JOIN last l ON l.sls_ord_num = s.sls_ord_num AND l.sls_prd_key = s.sls_prd_key
WHERE s.sls_order_dt IS NOT NULL GROUP BY 1, 2
"""
