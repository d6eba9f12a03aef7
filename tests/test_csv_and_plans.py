"""CSV extracts, display order of sorted checks, and physical plan shape."""

import datetime as dt
import os
import tempfile

import pytest

from strata.plans import checks, silver
from strata.schemas import BRONZE
from strata.sources.extracts import read_extract_csv, read_extract_csv_with_rejects, write_extract_csv

SALES = BRONZE["crm_sales_details"]


def _write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="strata-csv-")
    path = os.path.join(d, "sales_details.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_csv_binds_by_position_and_keeps_text(spark):
    # Made-up extract: upper-case header, CRLF line ends, padding, quotes, an empty field.
    path = _write(
        "SLS_ORD_NUM,SLS_PRD_KEY,SLS_CUST_ID,A,B,C,D,E,F\r\n"
        "SO1, PK-1 ,7,20240101,20240105,20240110,100,2,50\r\n"
        'SO2,"PK-2",,20240101,20240105,20240110,100,2,50\r\n'
    )
    rows = read_extract_csv(spark, path, SALES).orderBy("sls_ord_num").collect()
    assert rows[0]["sls_prd_key"] == " PK-1 "
    assert rows[0]["sls_price"] == 50
    assert rows[1]["sls_prd_key"] == '"PK-2"'
    assert rows[1]["sls_cust_id"] is None


def test_csv_rejects_malformed_lines(spark):
    path = _write(
        "h1,h2,h3,h4,h5,h6,h7,h8,h9\r\n"
        "SO1,PK-1,7,20240101,20240105,20240110,100,two,50\r\n"
        "SO2,PK-2,7,20240101\r\n"
        "SO3,PK-3,7,20240101,20240105,20240110,100,2,50\r\n"
    )
    good, rejects = read_extract_csv_with_rejects(spark, path, SALES)
    assert [r["sls_ord_num"] for r in good.collect()] == ["SO3"]
    assert rejects.count() == 2
    # Without an error allowance the first malformed line fails the read.
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_extract_csv(spark, path, SALES).collect()


def test_csv_round_trip_keeps_padding(spark, sf0001):
    from strata.sources.extracts import read_extract_parquet

    df = read_extract_parquet(spark, sf0001, "crm_cust_info")
    d = tempfile.mkdtemp(prefix="strata-csv-")
    write_extract_csv(df, os.path.join(d, "cust_info"))
    back = read_extract_csv(spark, os.path.join(d, "cust_info"), BRONZE["crm_cust_info"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_sorted_checks_display_order(spark, sf001):
    from strata.jobs import quality

    rows = [tuple(r) for r in quality.dq_sales_consistency(spark, sf001).collect()]
    key = [tuple((v is not None, v) for v in r) for r in rows]
    assert key == sorted(key)
    countries = [r[0] for r in quality.dq_country_domain(spark, sf001).collect()]
    assert countries == sorted(countries, key=lambda c: (c is not None, c))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_shuffle_only_where_needed(spark, sf001):
    from strata.jobs import common

    loaded = dt.datetime(2025, 1, 1)
    frames = {
        name: silver.clean_table(name, common.bronze(spark, sf001, name), dt.date(2025, 1, 1), loaded)
        for name in BRONZE
    }
    for name, df in frames.items():
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, name
        exchanges = plan.count("Exchange")
        assert exchanges == (1 if name in ("crm_cust_info", "crm_prd_info") else 0), (name, plan)
    assert "WindowGroupLimit" in _plan(frames["crm_cust_info"])


def test_fact_keeps_rows_and_revenue(spark, sf001):
    from pyspark.sql import functions as F

    from strata.jobs import common

    sales = common.silver_sales(spark, sf001)
    fact = common.fact_sales(spark, sf001)
    s = sales.agg(F.count(F.lit(1)), F.sum("sls_sales")).first()
    f = fact.agg(F.count(F.lit(1)), F.sum("sales_amount")).first()
    assert tuple(s) == tuple(f)
    assert "BroadcastHashJoin" in _plan(fact)


def test_quality_summary_checks_pass_and_fail(spark):
    # Made-up silver customers: a repeated id fails the key check.
    cust = spark.createDataFrame(
        [("1", "CU1"), ("1", "CU1 "), ("2", "CU2")], "cst_id string, cst_key string"
    )
    assert {r["cst_id"]: r["n"] for r in checks.customer_key_violations(cust).collect()} == {"1": 2}
    assert [r["cst_key"] for r in checks.customer_key_spaces(cust).collect()] == ["CU1 "]
    clean = cust.dropDuplicates(["cst_id"]).where("cst_key = trim(cst_key)")
    assert checks.customer_key_violations(clean).count() == 0


def test_compressed_extract_reads_the_same(spark, tmp_path):
    schema = BRONZE["erp_loc_a101"]
    rows = [("CU-00000000001", " US"), ("CU-00000000002", None), ("CU-00000000001", " US")]
    write_extract_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/loc", "gzip")
    assert list(tmp_path.glob("loc/*.csv.gz"))
    assert sorted(map(tuple, read_extract_csv(spark, f"{tmp_path}/loc", schema).collect()), key=str) == sorted(rows, key=str)
