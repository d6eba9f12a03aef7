"""Cases in which loads and reports once went wrong."""

import pytest
from pyspark.sql import functions as F

from strata.plans import reports
from strata.plans.checks import split_usable_sales
from strata.plans.warehouse import LoadError, Warehouse
from strata.sources.landing import without_trailing_cr


def test_only_one_trailing_cr_is_removed(spark):
    line = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "line string").select(without_trailing_cr(F.col("line")))
    assert [r[0] for r in line.collect()] == ["a\r", "b", "c"]


def test_share_of_a_zero_total_is_null(spark, monkeypatch):
    rows = spark.createDataFrame([("A", 5), ("B", -5)], "category string, sales_amount int")
    monkeypatch.setattr(reports, "_with_category", lambda fact, dim: fact)
    assert [r["share"] for r in reports.category_revenue_share(rows, None).collect()] == [None, None]


def test_failed_retry_of_a_run_keeps_the_table_and_the_whole_error(spark, tmp_path):
    house = Warehouse(spark, str(tmp_path / "house"), prefix="retry_")
    house.create_layers()
    house.replace("silver", "t", spark.range(10), "run1")
    text = "x" * 5000
    broken = spark.range(3).select(F.raise_error(F.lit(text)).cast("long").alias("id"))
    with pytest.raises(LoadError):
        house.run_steps("silver", [("t", lambda: broken)], "run1")
    assert house.table("silver", "t").count() == 10
    assert text in house.load_log().where("status = 'failed'").first()["error"]


def test_an_amount_beyond_int_sets_its_line_aside(spark):
    columns = "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    rows = [(order, "P", 1, 20240102, 20240103, 20240104, 10, n, 10) for order, n in [("A", 1), ("B", 2_000_000_000)]]
    usable, aside = split_usable_sales(spark.createDataFrame(rows, columns))
    assert [r["sls_ord_num"] for r in usable.collect()] == ["A"]
    assert [(r["sls_ord_num"], r["sls_sales"], r["reasons"]) for r in aside.collect()] == [("B", None, ["sales"])]
