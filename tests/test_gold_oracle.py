"""Gold tables and reports agree with their SQL statements."""

import pytest

from compare import assert_same_rows, duck
from strata.jobs import gold, quality

CASES = [
    (gold.dim_customers, gold.DIM_CUSTOMERS_SQL),
    (gold.dim_products, gold.DIM_PRODUCTS_SQL),
    (gold.fact_sales, gold.FACT_SALES_SQL),
    (gold.customer_behavior, gold.CUSTOMER_BEHAVIOR_SQL),
    (gold.product_performance, gold.PRODUCT_PERFORMANCE_SQL),
    (gold.sales_trends, gold.SALES_TRENDS_SQL),
    (gold.product_cost_at_sale, gold.PRODUCT_COST_AT_SALE_SQL),
    (gold.sales_by_country_year, gold.SALES_BY_COUNTRY_YEAR_SQL),
    (gold.category_revenue_share, gold.CATEGORY_REVENUE_SHARE_SQL),
    (gold.product_yoy_change, gold.PRODUCT_YOY_CHANGE_SQL),
    (gold.age_band_revenue, gold.AGE_BAND_REVENUE_SQL),
    (gold.new_vs_returning_monthly, gold.NEW_VS_RETURNING_MONTHLY_SQL),
    (gold.cohort_retention, gold.COHORT_RETENTION_SQL),
    (gold.fulfillment_times, gold.FULFILLMENT_TIMES_SQL),
    (gold.order_size_distribution, gold.ORDER_SIZE_DISTRIBUTION_SQL),
    (gold.product_cost_changes, gold.PRODUCT_COST_CHANGES_SQL),
    (gold.gender_source_conflicts, gold.GENDER_SOURCE_CONFLICTS_SQL),
    (gold.customer_source_coverage, gold.CUSTOMER_SOURCE_COVERAGE_SQL),
    (gold.hot_product_daily, gold.HOT_PRODUCT_DAILY_SQL),
    (gold.customer_report, gold.CUSTOMER_REPORT_SQL),
    (gold.product_report, gold.PRODUCT_REPORT_SQL),
    (gold.category_monthly_revenue, gold.CATEGORY_MONTHLY_REVENUE_SQL),
    (gold.customer_lifetime_value, gold.CUSTOMER_LIFETIME_VALUE_SQL),
    (gold.product_return_rates, gold.PRODUCT_RETURN_RATES_SQL),
    (gold.revenue_reconciliation, gold.REVENUE_RECONCILIATION_SQL),
    (quality.dq_gold_summary, gold.GOLD_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck(folder), sql)
