"""Loads that come in parts or again, records of persons, and what reports read."""

import datetime as dt
import os
import tempfile
import uuid
from collections import Counter

import pytest

from compare import rows_of_spark
from strata.jobs import common, gold, landing
from strata.plans import identity
from strata.plans.incremental import LandingLoader
from strata.plans.scd2 import apply_extracts
from strata.plans.warehouse import Warehouse
from strata.schemas import BRONZE
from strata.sources import landing as ld
from strata.sources.extracts import read_extract_csv


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"), prefix=f"t{uuid.uuid4().hex[:8]}_")


def test_a_delivery_seen_in_parts_is_loaded_whole(spark, odd):
    lines = common.landing(spark, odd)
    loader = LandingLoader(spark, tempfile.mkdtemp(prefix="strata-incr-"))
    loader.run(lines.where("line_no % 2 = 0"))
    loader.run(lines.where("line_no % 2 = 1"))
    want = Counter(rows_of_spark(ld.good_records(ld.parsed_lines(lines))))
    assert Counter(rows_of_spark(loader.records())) == want


def test_reports_read_only_the_tables_they_use(spark, sf0001):
    def tables(df):
        return {os.path.basename(f) for f in df.inputFiles()}

    assert tables(gold.sales_trends(spark, sf0001)) == {"crm_sales_details.parquet"}
    assert tables(gold.customer_behavior(spark, sf0001)) == {"crm_sales_details.parquet"}
    assert "crm_cust_info.parquet" not in tables(gold.product_performance(spark, sf0001))
    assert "erp_loc_a101.parquet" not in tables(gold.fact_sales(spark, sf0001))


def test_a_malformed_field_fails_every_use_of_a_csv_extract(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-csv-"), "prices.csv")
    with open(path, "w") as f:
        # Made-up line with text in an integer field.
        f.write("a,b,c,d,e,f,g,h,i\nSO1,PK-1,7,20240101,20240105,20240110,100,two,50\n")
    df = read_extract_csv(spark, path, BRONZE["crm_sales_details"])
    for use in (df.count, df.select("sls_ord_num").collect):
        with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
            use()


def test_product_history_keeps_unchanged_rows_and_closes_changed_ones(spark):
    def extract(*rows):
        return spark.createDataFrame(list(rows), "k string, cost int")

    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    dim = apply_extracts(
        list(zip(days, [extract((None, 1), ("a", 1), ("b", 1)), extract((None, 1), ("a", 2)), extract((None, 1), ("a", 2))])),
        ["k"], ["cost"],
    )
    got = {(r["k"], r["cost"], r["valid_from"], r["valid_to"], r["is_current"]) for r in dim.collect()}
    assert dim.count() == 4
    assert got == {
        (None, 1, days[0], None, True),
        ("a", 1, days[0], dt.date(2024, 1, 31), False),
        ("a", 2, days[1], None, True),
        ("b", 1, days[0], dt.date(2024, 1, 31), False),
    }


def test_golden_record_takes_each_value_from_the_newest_profile_that_knows_it(spark):
    # Made-up customers: 1 and 2 are one person, 3 never bought.
    dim = spark.createDataFrame(
        [
            ("1", "Ann", "Old", "SINGLE", "Female", None, "N/A", dt.date(2020, 1, 1)),
            ("2", "", "New", "N/A", "N/A", dt.date(1990, 5, 5), "N/A", dt.date(2021, 1, 1)),
            ("3", None, None, "N/A", "N/A", None, "Spain", None),
        ],
        "customer_id string, first_name string, last_name string, marital_status string, gender string, "
        "birthdate date, country string, create_date date",
    )
    clusters = spark.createDataFrame([("1", "1"), ("2", "1"), ("3", "3")], "cst_id string, cluster_id string")
    fact = spark.createDataFrame(
        [(1, "A", 10), (2, "A", 5), (2, "B", None), (2, None, 1), (9, "C", 99)],
        "customer_id bigint, order_number string, sales_amount int",
    )
    assert {tuple(r) for r in identity.golden_customers(clusters, dim, fact).collect()} == {
        ("1", 2, "Ann", "New", "SINGLE", "Female", dt.date(1990, 5, 5), "N/A", 2, 16),
        ("3", 1, None, None, "N/A", "N/A", None, "Spain", 0, 0),
    }
