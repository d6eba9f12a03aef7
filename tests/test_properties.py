"""Properties of the cleansing steps on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import silver

LOADED = dt.datetime(2025, 1, 1)
AS_OF = dt.date(2025, 1, 1)

texts = st.one_of(st.none(), st.sampled_from(["", " ", "a", " a", "b ", "M", "s", "F", "AB-CD-X1", "AB-CD-X2", "NASCU1", "CU-1"]))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 1, 1)))
customers = st.lists(
    st.tuples(st.sampled_from(["1", "2", "3", None]), texts, texts, texts, texts, texts, dates), max_size=12
)
products = st.lists(
    st.tuples(
        st.integers(0, 5), st.sampled_from(["AB-CD-X1", "AB-CD-X2", "EF-GH-Y"]), texts,
        st.one_of(st.none(), st.integers(-5, 5)), texts,
        st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2001, 1, 1)),
    ),
    max_size=12,
)
CUST_SCHEMA = ("cst_id string, cst_key string, cst_firstname string, cst_lastname string, "
               "cst_marital_status string, cst_gndr string, cst_create_date date")
PRD_SCHEMA = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
              "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(customers)
def test_latest_profile_ignores_input_order(spark, rows):
    a = silver.clean_customers(spark.createDataFrame(rows, CUST_SCHEMA), LOADED).collect()
    b = silver.clean_customers(spark.createDataFrame(list(reversed(rows)), CUST_SCHEMA), LOADED).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert len(a) == len({r[0] for r in rows if r[0] is not None})


@SETTINGS
@given(products)
def test_products_keep_rows_and_leave_one_open_version(spark, rows):
    data = [(i, k, n, c, ln, dt.datetime.combine(d, dt.time()), None) for i, k, n, c, ln, d in rows]
    out = silver.clean_products(spark.createDataFrame(data, PRD_SCHEMA), LOADED).collect()
    assert len(out) == len(rows)
    open_per_key = {}
    for r in out:
        if r["prd_end_dt"] is None:
            open_per_key[(r["cat_id"], r["prd_key"])] = open_per_key.get((r["cat_id"], r["prd_key"]), 0) + 1
    assert all(v == 1 for v in open_per_key.values())
    assert len(open_per_key) == len({k for _, k, *_ in rows})


@SETTINGS
@given(st.lists(st.tuples(texts, dates, texts), max_size=12))
def test_erp_steps_keep_rows(spark, rows):
    demo = spark.createDataFrame(rows, "cid string, bdate date, gen string")
    assert silver.clean_demographics(demo, AS_OF, LOADED).count() == len(rows)
    loc = spark.createDataFrame([(a, c) for a, _, c in rows], "cid string, cntry string")
    assert silver.clean_locations(loc, LOADED).count() == len(rows)
