"""Sales reports kept up to date in several runs against SQL over all deltas at once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from strata.jobs import common, landing
from strata.plans.sales_reports import SalesReports
from strata.sources.extracts import read_table


def test_split_stopped_and_repeated_updates_give_the_same_reports(spark, odd):
    lines = common.landing(spark, odd).unionByName(read_table(spark, odd, "landing_returns"))
    kept = SalesReports(spark, tempfile.mkdtemp(prefix="strata-reports-"), common.silver_sales(spark, odd))
    early = lines.where(F.col("arrived_at") < F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"))
    kept.update(early, stop_before_commit=True)
    kept.update(early)
    kept.update(lines)
    kept.update(lines)
    assert_same_rows(kept.reports(), duck(odd), landing.SALES_REPORTS_SQL)


def test_reports_take_replaced_lines_back_out(spark):
    columns = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
    base = [("SO1", "a", 1, 20, 2), ("SO1", "a", 1, 20, 2), ("SO1", "b", 1, 5, 1), (None, "a", 2, 7, 1)]
    frame = spark.createDataFrame([(o, p, c, None, None, None, s, q, None) for o, p, c, s, q in base], columns)
    # Made-up deltas: all of product b goes back, a customer changes, and a line has no order.
    text = ["header", "SO1,b,1,0,0,0,0,0,5", "SO1,a,3,0,0,0,30,3,10", ",a,2,0,0,0,4,1,4"]
    lines = [("sales_details_20240101_0000001.csv", i + 1, line) for i, line in enumerate(text)]
    landed = spark.createDataFrame(lines, "file_name string, line_no int, line string").withColumn("arrived_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    kept = SalesReports(spark, tempfile.mkdtemp(prefix="strata-reports-"), frame)
    kept.update(landed)
    got = {(r["report"], r["entry"]): (r["orders"], r["units"], r["revenue"]) for r in kept.reports().collect()}
    assert got == {
        ("month", None): (1, 5, 41), ("product", "a"): (1, 5, 41), ("product", "b"): (1, 0, 0),
        ("customer", "1"): (1, 0, 0), ("customer", "2"): (0, 2, 11), ("customer", "3"): (1, 3, 30),
    }


@pytest.mark.parametrize("job,sql", [
    (landing.incremental_sales_reports, landing.SALES_REPORTS_SQL), (landing.merge_sales_delta, landing.MERGE_SALES_DELTA_SQL),
])
def test_matches_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), duck(sf0001), sql)
