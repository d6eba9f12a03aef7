"""Approximate aggregates within their tolerances, identity clusters against
union-find, and the shape of model outputs, on the sf0.01 tables."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from strata.jobs import analytics, common


def test_distinct_customers_within_five_percent(spark, sf001):
    fact = common.fact_sales(spark, sf001).where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    exact = {
        r[0]: r[1]
        for r in fact.groupBy(F.trunc("order_date", "month")).agg(F.count_distinct("customer_id")).collect()
    }
    got = {r["order_month"]: r["customers"] for r in analytics.approx_distinct_customers_monthly(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, odd):
    got = {r["category"]: r for r in analytics.approx_sales_quantiles_by_category(spark, odd).collect()}
    from strata.plans.reports import _with_category

    lines = _with_category(common.fact_sales(spark, odd), common.dim_products(spark, odd))
    amounts = defaultdict(list)
    for r in lines.where(F.col("sales_amount").isNotNull()).select("category", "sales_amount").collect():
        amounts[r[0]].append(r[1])
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            v = got[cat][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, col)


def test_top_products_threshold(spark, odd):
    sales = common.silver_sales(spark, odd)
    total = sales.count()
    counts = {r[0]: r[1] for r in sales.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").count().collect()}
    got = {r["sls_prd_key"]: r["lines"] for r in analytics.approx_top_products(spark, odd).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.009 * total for k in got)


def test_identity_clusters_union_find(spark, odd):
    cust = common.silver_customers(spark, odd).collect()
    bdate = {r["customer_id"]: r["birthdate"] for r in common.dim_customers(spark, odd).collect()}
    parent = {r["cst_id"]: r["cst_id"] for r in cust}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in cust:
        f, last, b = r["cst_firstname"], r["cst_lastname"], bdate.get(r["cst_id"])
        if f is not None and last is not None and b is not None:
            groups[("n", f.strip(" ").upper(), last.strip(" ").upper(), b)].append(r["cst_id"])
        if r["cst_key"] is not None:
            groups[("k", r["cst_key"].strip(" "))].append(r["cst_id"])
    for ids in groups.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    want = {x: min(ms) for ms in members.values() for x in ms}
    got = {r["cst_id"]: r["cluster_id"] for r in analytics.customer_identity_clusters(spark, odd).collect()}
    assert got == want


def test_forecast_and_segments_shape(spark, sf001):
    fc = analytics.monthly_revenue_forecast(spark, sf001).orderBy("forecast_month").collect()
    assert len(fc) == 12
    last = common.fact_sales(spark, sf001).agg(F.max(F.trunc("order_date", "month"))).first()[0]
    assert fc[0]["forecast_month"] > last
    seg = analytics.customer_kmeans_segments(spark, sf001)
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= set(range(4))
    assert seg.count() == seg.select("customer_id").distinct().count()
