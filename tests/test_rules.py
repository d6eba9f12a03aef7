"""Cleansing rules on hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.cleanse import (
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    category_id,
    int_to_date,
    map_codes,
    normalize_country,
    null_if_after,
    product_suffix,
    remove_chars,
    repair_amount,
    repair_price,
    strip_prefix,
)
from strata.operators.quality import inconsistent_sales_condition, invalid_int_date_condition
from strata.plans.silver import clean_customers, clean_products

# (sales, qty, price) -> (sales out, price out, still inconsistent)
REPAIRS = [
    ((100, 2, 50), (100, 50, False)),
    ((None, 2, 50), (100, 50, False)),
    ((0, 2, 50), (100, 50, False)),
    ((-100, 2, 50), (100, 50, False)),
    ((99, 2, 50), (100, 50, False)),
    ((100, 2, None), (100, 50, False)),
    ((100, 2, -50), (100, 50, False)),
    ((101, 2, None), (101, 50, True)),
    ((100, 2, 0), (0, 50, True)),
    ((None, 2, -50), (100, None, True)),
    ((80, 2, -50), (100, 40, True)),
    ((100, 0, None), (100, None, True)),
    ((-7, 2, None), (None, -3, True)),
    ((100, None, 50), (100, 50, True)),
    ((100, -2, 50), (-100, 50, True)),
    ((None, 2, None), (None, None, True)),
    ((100, 2_000_000_000, 2), (None, 2, True)),
    ((-(2**31), -1, None), (None, None, True)),
]


def test_sales_and_price_repairs(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "s int, q int, p int")
    out = df.select(
        repair_amount("s", "q", "p").alias("s2"), F.col("q"), repair_price("s", "q", "p").alias("p2")
    ).select("s2", "p2", inconsistent_sales_condition("s2", "q", "p2").alias("bad"))
    got = [tuple(r) for r in out.collect()]
    assert got == [r[1] for r in REPAIRS]


@pytest.mark.parametrize(
    "value,expected",
    [
        (20101229, dt.date(2010, 12, 29)), (20600101, dt.date(2060, 1, 1)), (18991231, dt.date(1899, 12, 31)),
        (0, None), (None, None), (5489, None), (201012290, None), (20230230, None), (-1234567, None),
        (20240229, dt.date(2024, 2, 29)),
    ],
)
def test_int_to_date(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v int")
    assert df.select(int_to_date("v")).first()[0] == expected


def test_code_maps(spark):
    df = spark.createDataFrame([(" s",), ("m ",), ("Single",), (None,), (" f",), ("Female",), ("R ",), ("Z",)], "c string")
    got = df.select(
        map_codes("c", MARITAL_STATUS).alias("m"), map_codes("c", CRM_GENDER).alias("g"),
        map_codes("c", PRODUCT_LINE).alias("l"), map_codes("c", ERP_GENDER).alias("e"),
    ).collect()
    assert [r["m"] for r in got] == ["SINGLE", "MARRIED", "N/A", "N/A", "N/A", "N/A", "N/A", "N/A"]
    assert [r["g"] for r in got] == ["N/A", "MALE", "N/A", "N/A", "FEMALE", "N/A", "N/A", "N/A"]
    assert [r["l"] for r in got] == ["Other Sales", "Mountain", "N/A", "N/A", "N/A", "N/A", "Road", "N/A"]
    assert [r["e"] for r in got] == ["N/A", "Male", "N/A", "N/A", "Female", "Female", "N/A", "N/A"]


def test_erp_gender_synonyms(spark):
    df = spark.createDataFrame([("F",), ("female",), (" male ",), (" ",), ("U",), (None,), ("Mâle",)], "c string")
    assert [r[0] for r in df.select(map_codes("c", ERP_GENDER)).collect()] == [
        "Female", "Female", "Male", "N/A", "N/A", "N/A", "N/A",
    ]


def test_keys_and_prefixes(spark):
    df = spark.createDataFrame([("EC-02-PK-000007",), ("EC-02",), (None,)], "k string")
    got = df.select(category_id("k"), product_suffix("k")).collect()
    assert [tuple(r) for r in got] == [("EC_02", "PK-000007"), ("EC_02", ""), (None, None)]
    ids = spark.createDataFrame([("NASCU01",), ("nasCU01",), ("CU01",), (" NASCU01",), ("NASNAS1",), ("NAS",), (None,)], "c string")
    assert [r[0] for r in ids.select(strip_prefix("c", "NAS")).collect()] == [
        "CU01", "CU01", "CU01", " NASCU01", "NAS1", "", None,
    ]
    hy = spark.createDataFrame([("CU-00-1",), (None,)], "c string")
    assert [r[0] for r in hy.select(remove_chars("c", "-")).collect()] == ["CU001", None]


def test_countries(spark):
    df = spark.createDataFrame([("DE",), ("de",), (" US",), ("USA",), (" ",), (None,), (" France ",), ("UK",)], "c string")
    assert [r[0] for r in df.select(normalize_country("c")).collect()] == [
        "Germany", "Germany", "United States", "United States", "N/A", "N/A", "France", "UK",
    ]


def test_future_birth_dates(spark):
    as_of = dt.date(2025, 1, 1)
    df = spark.createDataFrame([(as_of,), (dt.date(1916, 2, 10),), (dt.date(2025, 1, 2),)], "d date")
    assert [r[0] for r in df.select(null_if_after("d", as_of)).collect()] == [as_of, dt.date(1916, 2, 10), None]


def test_latest_customer_profile(spark):
    rows = [
        ("1", "CU1", "A", "X", "S", "F", dt.date(2020, 1, 1)),
        ("1", "CU1", "B", "X", "S", "F", dt.date(2020, 2, 1)),
        ("1", "CU1", "C", "X", "S", "F", None),
        ("2", "CU2", "D", "Y", "M", "M", None),
        (None, "CU3", "E", "Z", "M", "M", dt.date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "cst_id string, cst_key string, cst_firstname string, cst_lastname string, "
                                     "cst_marital_status string, cst_gndr string, cst_create_date date")
    out = {r["cst_id"]: r["cst_firstname"] for r in clean_customers(df, dt.datetime(2025, 1, 1)).collect()}
    assert out == {"1": "B", "2": "D"}


def test_validity_end_dates(spark):
    rows = [
        (1, "AB-CD-P1", None), (2, "AB-CD-P1", (2011, 7, 1)), (3, "AB-CD-P1", (2012, 7, 1)), (4, "AB-CD-P1", (2012, 7, 1)),
    ]
    df = spark.createDataFrame(
        [(i, k, "n", 1, "M", dt.datetime(*d) if d else None, None) for i, k, d in rows],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    out = {r["prd_id"]: r["prd_end_dt"] for r in clean_products(df, dt.datetime(2025, 1, 1)).collect()}
    assert out == {1: dt.date(2011, 6, 30), 2: dt.date(2012, 6, 30), 3: dt.date(2012, 6, 30), 4: None}


def test_raw_due_date_check(spark):
    df = spark.createDataFrame([(v,) for v in [19000101, 20500101, 20230230, None, 20500102, 5489, 0]], "v int")
    flagged = [r[0] for r in df.where(invalid_int_date_condition("v")).collect()]
    assert flagged == [20500102, 5489, 0]
