"""Silver tables and quality checks agree with their SQL statements."""

import pytest

from compare import assert_same_rows, duck
from strata.jobs import quality, silver

CASES = [
    (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    (silver.silver_sales, silver.SILVER_SALES_SQL),
    (silver.silver_demographics, silver.SILVER_DEMOGRAPHICS_SQL),
    (silver.silver_locations, silver.SILVER_LOCATIONS_SQL),
    (silver.silver_categories, silver.SILVER_CATEGORIES_SQL),
    (quality.dq_customer_key, quality.CUSTOMER_KEY_VIOLATIONS_SQL),
    (quality.dq_customer_spaces, quality.CUSTOMER_KEY_SPACES_SQL),
    (quality.dq_marital_domain, quality.MARITAL_DOMAIN_SQL),
    (quality.dq_product_key, quality.PRODUCT_KEY_VIOLATIONS_SQL),
    (quality.dq_product_spaces, quality.PRODUCT_NAME_SPACES_SQL),
    (quality.dq_product_cost, quality.PRODUCT_COST_SQL),
    (quality.dq_product_line_domain, quality.PRODUCT_LINE_DOMAIN_SQL),
    (quality.dq_product_date_order, quality.PRODUCT_DATE_ORDER_SQL),
    (quality.dq_raw_due_date, quality.RAW_DUE_DATE_SQL),
    (quality.dq_sales_date_order, quality.SALES_DATE_ORDER_SQL),
    (quality.dq_sales_consistency, quality.SALES_CONSISTENCY_SQL),
    (quality.dq_birthdate_range, quality.BIRTHDATE_RANGE_SQL),
    (quality.dq_gender_domain, quality.GENDER_DOMAIN_SQL),
    (quality.dq_country_domain, quality.COUNTRY_DOMAIN_SQL),
    (quality.dq_category_spaces, quality.CATEGORY_SPACES_SQL),
    (quality.dq_maintenance_domain, quality.MAINTENANCE_DOMAIN_SQL),
    (quality.dq_summary, quality.DQ_SUMMARY_SQL),
    (quality.dq_orphans, quality.ORPHANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck(folder), sql)
