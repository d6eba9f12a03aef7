"""Lines are dealt by key before they are grouped by keys that few of them share."""

import datetime as dt

import pytest

from strata.plans import mining, reconciliation, reports, sales_reports, snapshots
from strata.plans.deltas import SALES_KEY, SALES_OUT
from strata.schemas import BRONZE, SILVER

FACT = "order_number string, product_id int, customer_id int, order_date date, sales_amount int, quantity int"
CUSTOMERS = "customer_id string, customer_key string"


def plans(spark):
    raw, sales = (spark.createDataFrame([], s["crm_sales_details"]) for s in (BRONZE, SILVER))
    fact, customers = spark.createDataFrame([], FACT), spark.createDataFrame([], CUSTOMERS)
    return {
        "reports": sales_reports.summarize(sales),
        "repairs": reconciliation.revenue_by_repair(raw),
        "orders": reports.per_order(fact, "product_id"),
        "value": reports.customer_lifetime_value(fact, customers, dt.date(2025, 1, 1)),
        "baskets": mining.order_items(sales),
        "changes": snapshots.snapshot_changes("sales", sales, sales, SALES_KEY, SALES_OUT),
    }


@pytest.mark.parametrize("name", ["reports", "repairs", "orders", "value", "baskets", "changes"])
def test_lines_are_dealt_before_they_are_grouped(spark, name):
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
    try:
        plan = plans(spark)[name]._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    assert "REPARTITION_BY_NUM" in plan
