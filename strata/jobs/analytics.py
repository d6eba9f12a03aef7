"""Approximate aggregates, basket mining, graph and model jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import common
from strata.jobs.gold import _GOLD_CTES, _PRODUCT_ATTRS
from strata.plans import demand, forecast, identity, mining, names, order_dates, returning, segments, sequences, sketches
from strata.plans.warehouse import Warehouse


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per order month."""
    return sketches.approx_distinct_customers_monthly(common.fact_sales(spark, folder))


def approx_sales_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of line amounts per category."""
    return sketches.approx_sales_quantiles_by_category(common.fact_sales(spark, folder), common.dim_products(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1% of all sales lines."""
    return sketches.heavy_hitters(common.silver_sales(spark, folder))


def market_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs in at least 0.1% of orders, with support, confidence, lift."""
    return mining.market_basket_pairs(common.silver_sales(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets of any size in at least 0.05% of orders."""
    return mining.frequent_itemsets(common.silver_sales(spark, folder))


def copurchase_product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of products in the co-purchase graph."""
    return mining.copurchase_rank(common.silver_sales(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records grouped into likely-same-person clusters."""
    return identity.identity_clusters(common.silver_customers(spark, folder), common.dim_customers(spark, folder))


def customer_golden_records(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Write one record per real person, with their combined purchases."""
    result = identity.golden_customers(
        customer_identity_clusters(spark, folder), common.dim_customers(spark, folder), common.fact_sales(spark, folder)
    )
    return common.stored(spark, wh, "gold", "golden_customers", result)


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names one typing error apart, with shared birth dates."""
    return names.similar_names(common.dim_customers(spark, folder))


def estimate_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with undated lines, dated by their other lines or by neighbouring orders."""
    return order_dates.estimate_order_dates(common.silver_sales(spark, folder))


def demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady demand of each product from 2019 to 2024."""
    return demand.demand_shifts(common.silver_sales(spark, folder), dt.date(2019, 1, 1), dt.date(2024, 12, 31))


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each cohort that still hasn't come back so many days after the first order."""
    return returning.time_to_second_order(common.silver_sales(spark, folder), common.RUN_DATE)


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Typical orders in which customers take up subcategories."""
    return sequences.purchase_sequences(sequences.first_purchases(common.fact_sales(spark, folder), common.dim_products(spark, folder)))


def category_audiences(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Store sketches of the buyers per country, category and month; buyers of two categories."""
    buyers = sketches.category_buyers(*[part(spark, folder) for part in (common.fact_sales, common.dim_products, common.dim_customers)])
    return sketches.category_audiences(common.stored(spark, wh, "gold", "category_buyers", buyers))


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """K-means segments of buyers by recency, frequency and monetary value."""
    return segments.kmeans_segments(common.fact_sales(spark, folder), common.RUN_DATE)


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast for the twelve months after the last month with sales."""
    return forecast.monthly_revenue_forecast(common.fact_sales(spark, folder), common.RUN_DATE)


# Reference SQL (DuckDB dialect) for the product pairs, by explicit self-join.
MARKET_BASKET_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS item FROM crm_sales_details
           WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
n AS (SELECT count(DISTINCT sls_ord_num) AS n FROM crm_sales_details WHERE sls_ord_num IS NOT NULL),
c AS (SELECT item, count(*) AS k FROM s GROUP BY item),
p AS (SELECT a.item AS product_a, b.item AS product_b, count(*) AS orders
      FROM s a JOIN s b ON a.basket = b.basket AND a.item < b.item GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.orders, p.orders / n.n AS support,
       p.orders / ca.k AS conf_ab, p.orders / cb.k AS conf_ba,
       (p.orders / n.n) / ((ca.k / n.n) * (cb.k / n.n)) AS lift
FROM p, n, c ca, c cb
WHERE ca.item = p.product_a AND cb.item = p.product_b
  AND p.orders >= greatest(2, ceil(0.001 * n.n))
"""

# Products with at least 1% of all lines, with exact line counts (the job's
# counts are exact, so this states its result precisely).
APPROX_TOP_PRODUCTS_SQL = """
SELECT sls_prd_key, count(*) AS lines FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL GROUP BY sls_prd_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details)
"""

SIMILAR_NAMES_SQL = _GOLD_CTES + """
, people AS (
  SELECT upper(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) AS name, birthdate FROM dim_customers
  WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '')
, n AS (SELECT name, count(*) AS customers FROM people GROUP BY name)
SELECT a.name AS name_a, b.name AS name_b, a.customers AS customers_a, b.customers AS customers_b,
       (SELECT count(*) FROM people x JOIN people y ON x.birthdate = y.birthdate WHERE x.name = a.name AND y.name = b.name) AS same_birthdate
FROM n a JOIN n b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE EXISTS (SELECT 1 FROM range(1, length(a.name) + 2) t(i) WHERE left(a.name, i - 1) = left(b.name, i - 1) AND (
  substr(a.name, i + 1) = substr(b.name, i + 1) OR substr(a.name, i) = substr(b.name, i + 1) OR substr(a.name, i + 1) = substr(b.name, i)
  OR (substr(a.name, i, 1) = substr(b.name, i + 1, 1) AND substr(a.name, i + 1, 1) = substr(b.name, i, 1)
      AND substr(a.name, i + 2) = substr(b.name, i + 2))))
"""

TIME_TO_SECOND_ORDER_SQL = _GOLD_CTES + """
, o AS (SELECT DISTINCT sls_cust_id AS c, sls_order_dt AS d FROM s_sales WHERE sls_order_dt <= DATE '2025-01-01' AND sls_cust_id <> -1)
, f AS (SELECT c, min(d) AS first FROM o GROUP BY c)
, t AS (SELECT f.c, year(first) AS cohort_year, min(o.d) - first AS back, coalesce(min(o.d), DATE '2025-01-01') - first AS days
        FROM f LEFT JOIN o ON o.c = f.c AND o.d > f.first GROUP BY f.c, first)
, r AS (SELECT cohort_year, back AS days, count(*) AS returned,
               (SELECT count(*) FROM t u WHERE u.cohort_year = t.cohort_year AND u.days >= t.back) AS at_risk
        FROM t WHERE back IS NOT NULL GROUP BY cohort_year, back)
SELECT CAST(cohort_year AS INTEGER) AS cohort_year, CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY cohort_year ORDER BY days) AS not_returned
FROM r
"""

# Exact numbers of the buyers that the job estimates.
CATEGORY_AUDIENCES_SQL = _GOLD_CTES + _PRODUCT_ATTRS + """
, b AS (
  SELECT DISTINCT coalesce(d.country, 'N/A') AS country, CAST(year(f.order_date) AS INTEGER) AS order_year, a.category, f.customer_id
  FROM fact_sales f JOIN attrs a ON a.product_id = f.product_id AND a.product_key = f.product_key
  LEFT JOIN dim_customers d ON d.customer_id = CAST(f.customer_id AS VARCHAR)
  WHERE f.order_date IS NOT NULL AND f.customer_id <> -1 AND a.category <> 'N/A')
, n AS (SELECT country, order_year, category, count(*) AS buyers FROM b GROUP BY ALL)
, shared AS (
  SELECT x.country, x.order_year, x.category AS category_a, y.category AS category_b, count(*) AS n_both
  FROM b x JOIN b y USING (country, order_year, customer_id) WHERE x.category < y.category GROUP BY ALL)
SELECT x.country, x.order_year, x.category AS category_a, y.category AS category_b, x.buyers AS buyers_a, y.buyers AS buyers_b,
       x.buyers + y.buyers - coalesce(n_both, 0) AS either, coalesce(n_both, 0) AS "both"
FROM n x JOIN n y ON x.country = y.country AND x.order_year = y.order_year AND x.category < y.category
LEFT JOIN shared s ON s.country = x.country AND s.order_year = x.order_year AND category_a = x.category AND category_b = y.category
"""
