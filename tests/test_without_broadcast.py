"""The shuffle-join paths give the same answers as the broadcast paths."""

import pytest

from compare import assert_same_rows, duck
from strata.jobs import gold, quality

CASES = [
    (gold.dim_customers, gold.DIM_CUSTOMERS_SQL),
    (gold.fact_sales, gold.FACT_SALES_SQL),
    (gold.product_cost_at_sale, gold.PRODUCT_COST_AT_SALE_SQL),
    (gold.product_performance, gold.PRODUCT_PERFORMANCE_SQL),
    (gold.sales_by_country_year, gold.SALES_BY_COUNTRY_YEAR_SQL),
    (quality.dq_orphans, quality.ORPHANS_SQL),
]


@pytest.fixture
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_shuffle_joins_match_sql(spark, odd, no_broadcast, job, sql):
    df = job(spark, odd)
    assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(df, duck(odd), sql)
