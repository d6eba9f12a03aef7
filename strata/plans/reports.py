"""Reports over the gold star schema and the silver tables.

Aggregations group on business keys and rely on Spark's partial (map-side)
aggregation, so a customer or product holding a large share of all lines is
reduced inside each map task before the shuffle.  Distinct counts are planned
by Spark as a two-level aggregation keyed by (group, value), which spreads a
hot group over many tasks.  Windows run only over already-aggregated rows
(months, years, categories), never over raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import trim_spaces
from strata.operators.grouping import group_spread
from strata.operators.history import latest_per_key, previous_value
from strata.plans.gold import by_customer_id

NA = "N/A"


def _sum0(c: str) -> Column:
    """Sum that skips NULLs and is 0 for no lines."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def completed_years(birthdate: Column, as_of: dt.date) -> Column:
    """Age in completed years on ``as_of``."""
    d = F.lit(as_of)
    before_birthday = (F.month(d) < F.month(birthdate)) | (
        (F.month(d) == F.month(birthdate)) & (F.dayofmonth(d) < F.dayofmonth(birthdate))
    )
    return (F.year(d) - F.year(birthdate) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


# -- per customer ----------------------------------------------------------
def per_order(fact: DataFrame, key: str) -> DataFrame:
    """Lines rolled up to (key, order): units, revenue, first and last date.

    Distinct orders per key are then a plain count, so no distinct-aggregate
    expansion is needed, and a key with many lines is spread over tasks by
    order number in this first aggregation."""
    return group_spread(fact, key, "order_number").agg(
        F.sum("quantity").alias("units"),
        F.sum("sales_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def _order_rollup(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(
        F.count("order_number").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def customer_behavior(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer id: distinct orders, units, revenue, first and last order
    date, and days from the last order to ``as_of``."""
    orders = per_order(fact.where(F.col("customer_id").isNotNull()), "customer_id")
    return _order_rollup(orders, "customer_id").withColumn(
        "days_since_last_order", F.datediff(F.lit(as_of), F.col("last_order_date"))
    )


def customer_report(dim_cust: DataFrame, fact: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer of the dimension, buyers or not, with profile,
    age and purchase metrics.  Lines belong to customers by customer key."""
    per_key = _order_rollup(
        per_order(fact.where(F.col("customer_key").isNotNull()), "customer_key"), "customer_key"
    ).withColumnRenamed("customer_key", "_key")
    j = dim_cust.join(per_key, dim_cust["customer_key"] == per_key["_key"], "left")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint")
    return j.select(
        "customer_id",
        "customer_key",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "country",
        "gender",
        completed_years(F.col("birthdate"), as_of).alias("age"),
        orders.alias("orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        revenue.alias("revenue"),
        "first_order_date",
        "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("days_since_last_order"),
        F.when(orders > 0, revenue.cast("double") / orders).alias("avg_order_value"),
    )


AGE_BANDS = [(20, "under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"), (60, "50-59")]
OLDEST_BAND = "60+"
UNKNOWN_BAND = "unknown"


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit(UNKNOWN_BAND))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def age_band_revenue(fact: DataFrame, dim_cust: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers and revenue per age band on ``as_of``.  A line belongs to the
    band of its customer id; lines are summed per customer before they meet
    the dimension, so a heavy buyer is one row in the join."""
    banded = dim_cust.withColumn("band", age_band(completed_years(F.col("birthdate"), as_of)))
    customers = banded.groupBy("band").agg(F.count(F.lit(1)).alias("customers"))
    per_customer = fact.groupBy(F.col("customer_id").cast("string").alias("_cid")).agg(
        F.sum("sales_amount").alias("revenue")
    )
    revenue = (
        per_customer.join(by_customer_id(banded, "band"), "_cid", "left")
        .groupBy(F.coalesce("band", F.lit(UNKNOWN_BAND)).alias("band"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    return customers.join(revenue, "band", "full").select(
        "band",
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
    )


def sales_by_country_year(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Revenue, units and distinct buyers per customer country and order year.

    Lines are summed per (customer, year) before they meet the dimension, so
    distinct buyers are a plain count and a heavy buyer is one row a year."""
    per_buyer = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.col("customer_id").cast("string").alias("_cid"), F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("revenue"), F.sum("quantity").alias("units"))
    )
    return (
        per_buyer.join(by_customer_id(dim_cust, "country"), "_cid", "left")
        .groupBy(F.coalesce("country", F.lit(NA)).alias("country"), "order_year")
        .agg(
            F.sum("revenue").cast("bigint").alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            F.count("_cid").alias("customers"),
        )
    )


def customer_lifetime_value(fact: DataFrame, dim_cust: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue to expect from each known buyer in the year after ``as_of``:
    orders a year since the first order (counted over at least one year) times
    the average order value."""
    known = by_customer_id(dim_cust, "customer_key").select(F.col("_cid").alias("customer_id"))
    lines = fact.where(F.col("order_number").isNotNull() & (F.col("order_date") <= F.lit(as_of))).select(
        F.col("customer_id").cast("string").alias("customer_id"), "order_number", "sales_amount", "order_date"
    )
    orders = group_spread(lines, "customer_id", "order_number").agg(
        _sum0("sales_amount").alias("revenue"), F.min("order_date").alias("first_date")
    )
    per_customer = (
        orders.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").cast("bigint").alias("revenue"),
            F.greatest(F.datediff(F.lit(as_of), F.min("first_date")), F.lit(365)).alias("days"),
        )
        # Not a semi join: Spark would move that below the sums, onto all lines.
        .join(known, "customer_id")
    )
    value = F.col("revenue").cast("double") / F.col("orders")
    rate = 365.0 * F.col("orders") / F.col("days")
    return per_customer.select(
        "customer_id", "orders", "revenue", value.alias("avg_order_value"),
        rate.alias("orders_per_year"), (rate * value).alias("expected_revenue"),
    )


# -- per product -------------------------------------------------------------
def product_attributes(dim_prod: DataFrame) -> DataFrame:
    """One dimension row per (product id, product key): the pair a fact line
    was matched on."""
    return latest_per_key(
        dim_prod.where(F.col("product_id").isNotNull()),
        ["product_id", "product_key"],
        [F.col("category").asc_nulls_last(), F.col("cost").asc_nulls_last()],
    ).select(
        F.col("product_id").alias("_pid"), F.col("product_key").alias("_pkey"), "category", "subcategory", "cost"
    )


def _with_category(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    attrs = product_attributes(dim_prod)
    j = fact.join(
        attrs, (fact["product_id"] == attrs["_pid"]) & (fact["product_key"] == attrs["_pkey"]), "left"
    )
    return j.withColumn("category", F.when(F.col("_pid").isNull(), F.lit(NA)).otherwise(F.col("category")))


def product_performance(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Per product key: units, revenue, distinct buyers, margin at current cost
    and revenue rank within its category."""
    per_product = fact.groupBy("product_key").agg(
        F.min("product_id").alias("product_id"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
    attrs = product_attributes(dim_prod)
    j = per_product.join(
        attrs, (per_product["product_id"] == attrs["_pid"]) & (per_product["product_key"] == attrs["_pkey"]), "left"
    )
    category = F.when(F.col("_pid").isNull(), F.lit(NA)).otherwise(F.col("category"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last())
    return (
        j.select(
            "product_key",
            category.alias("category"),
            "units",
            "revenue",
            "customers",
            F.col("cost"),
        )
        .withColumn("margin", (F.col("revenue") - F.col("units") * F.col("cost")).cast("bigint"))
        .withColumn("category_rank", F.rank().over(w).cast("int"))
    )


def category_revenue_share(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Each category's revenue and share of total revenue."""
    per_cat = (
        _with_category(fact, dim_prod)
        .groupBy("category")
        .agg(F.sum("sales_amount").cast("bigint").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per_cat.withColumn("share", F.try_divide(F.col("revenue").cast("double"), total.cast("double")))


def product_report(dim_prod: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per current product with volume, buyers and average price.
    Lines belong to products by product id.

    Orders and buyers are counted from one rollup each, so no line is copied
    for a second distinct count."""
    lines = fact.where(F.col("product_id").isNotNull())
    volume = _order_rollup(per_order(lines, "product_id"), "product_id")
    buyers = (
        group_spread(lines.where(F.col("customer_id") != -1), "product_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    per_id = volume.join(buyers, "product_id", "left").select(
        F.col("product_id").alias("_pid"), "orders", "units", "revenue", "customers",
        F.col("first_order_date").alias("first_sale_date"), F.col("last_order_date").alias("last_sale_date"),
    )
    j = dim_prod.join(per_id, dim_prod["product_id"] == per_id["_pid"], "left")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint")
    return j.select(
        "product_id",
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        units.alias("units"),
        revenue.alias("revenue"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        "first_sale_date",
        "last_sale_date",
        F.when(units != 0, revenue.cast("double") / units).alias("avg_selling_price"),
    )


def product_yoy_change(fact: DataFrame) -> DataFrame:
    """Per product and order year: revenue, the previous calendar year's
    revenue, the change, and the product's mean yearly revenue."""
    yearly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("product_key", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").cast("bigint").alias("revenue"))
    )
    by_year = Window.partitionBy("product_key").orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    prev_rev = F.when(prev_year == F.col("order_year") - 1, F.lag("revenue").over(by_year))
    return (
        yearly.withColumn("prev_revenue", prev_rev.cast("bigint"))
        .withColumn("revenue_change", (F.col("revenue") - F.col("prev_revenue")).cast("bigint"))
        .withColumn("avg_revenue", F.avg("revenue").over(Window.partitionBy("product_key")).cast("double"))
    )


def product_cost_at_sale(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the cost of the product version valid on its order
    date (latest start, then largest id, then cost, among matching versions)
    and margin.

    The versions of a product code travel as one array, and the valid one is
    picked per line with array functions: a line meets its product once,
    however many versions there are."""
    versions = (
        products.where(F.col("prd_key").isNotNull())
        .groupBy(F.col("prd_key").alias("_vkey"))
        .agg(
            F.collect_set(
                F.struct(
                    F.col("prd_start_dt").alias("start"), F.col("prd_id").alias("id"),
                    F.col("prd_end_dt").alias("end"), F.col("prd_cost").alias("cost"),
                )
            ).alias("versions")
        )
    )
    d = F.col("sls_order_dt")
    j = sales.join(versions, sales["sls_prd_key"] == versions["_vkey"], "left")
    valid = F.filter("versions", lambda v: (v["start"] <= d) & (v["end"].isNull() | (v["end"] >= d)))
    # Structs compare field by field: latest start, then largest id.
    unit_cost = F.array_max(valid)["cost"]
    picked = j.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity", unit_cost.alias("unit_cost"))
    return picked.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity",
        F.col("unit_cost").cast("int").alias("unit_cost"),
        (F.col("sls_sales").cast("bigint") - F.col("sls_quantity").cast("bigint") * F.col("unit_cost")).alias("margin"),
    )


def product_cost_changes(products: DataFrame) -> DataFrame:
    """Each product version's cost against the version before it, for
    versions of the same raw key (category id and product key together)."""
    order = [
        F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first(), F.col("prd_nm").asc_nulls_first()
    ]
    keys = ["cat_id", "prd_key"]
    prev_cost = previous_value(F.col("prd_cost"), keys, order)
    has_prev = previous_value(F.lit(1), keys, order)
    out = products.select(
        "cat_id", "prd_key", "prd_id", "prd_start_dt",
        prev_cost.alias("prev_cost"), F.col("prd_cost").alias("cost"), has_prev.alias("_has_prev"),
    ).where(F.col("_has_prev").isNotNull())
    change = (F.col("cost") - F.col("prev_cost")).cast("int")
    return out.select(
        "cat_id", "prd_key", "prd_id", "prd_start_dt", "prev_cost", "cost",
        change.alias("cost_change"),
        F.when(F.col("prev_cost") != 0, change.cast("double") / F.col("prev_cost")).alias("pct"),
    )


# -- per month -----------------------------------------------------------------
def sales_trends(fact: DataFrame) -> DataFrame:
    """Per order month: orders, units, revenue, running revenue and change
    from the previous month with sales."""
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("sales_amount").cast("bigint").alias("revenue"),
        )
    )
    by_month = Window.orderBy("order_month")
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_revenue", F.sum("revenue").over(running).cast("bigint")).withColumn(
        "revenue_change", (F.col("revenue") - F.lag("revenue").over(by_month)).cast("bigint")
    )


def _buyer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, order month) of identified buyers, with the month
    of each customer's first order."""
    cm = (
        fact.where(
            F.col("order_date").isNotNull() & F.col("customer_id").isNotNull() & (F.col("customer_id") != -1)
        )
        .select("customer_id", month_start(F.col("order_date")).alias("order_month"))
        .distinct()
    )
    first = cm.groupBy("customer_id").agg(F.min("order_month").alias("cohort"))
    return cm.join(first, "customer_id")


def new_vs_returning_monthly(fact: DataFrame) -> DataFrame:
    """Per month: first-time buyers and returning buyers."""
    return (
        _buyer_months(fact)
        .groupBy("order_month")
        .agg(
            F.count_if(F.col("order_month") == F.col("cohort")).alias("new_customers"),
            F.count_if(F.col("order_month") > F.col("cohort")).alias("returning_customers"),
        )
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active buyers per first-order cohort and months since the first order."""
    bm = _buyer_months(fact)
    offset = (
        (F.year("order_month") * 12 + F.month("order_month")) - (F.year("cohort") * 12 + F.month("cohort"))
    ).cast("int")
    active = bm.groupBy("cohort", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("active"))
    sizes = bm.where(F.col("order_month") == F.col("cohort")).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return active.join(sizes, "cohort").withColumn(
        "rate", F.col("active").cast("double") / F.col("cohort_size")
    )


def fulfillment_times(sales: DataFrame) -> DataFrame:
    """Shipping lead times per order month."""
    s = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return s.groupBy(month_start(F.col("sls_order_dt")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("shipped_before_order"),
        F.count_if(F.col("sls_due_dt").isNotNull() & (F.col("sls_due_dt") < F.col("sls_ship_dt"))).alias("late_lines"),
    )


ORDER_VALUE_BANDS = [(50, "under 50"), (200, "50-199"), (1000, "200-999")]
TOP_VALUE_BAND = "1000+"


def order_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders by number of lines and order value band."""
    orders = sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("n_lines"), _sum0("sls_sales").alias("value")
    )
    band = None
    for upper, label in ORDER_VALUE_BANDS:
        cond = F.col("value") < upper
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    band = band.otherwise(F.lit(TOP_VALUE_BAND))
    return orders.groupBy("n_lines", band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").cast("bigint").alias("order_value")
    )


def hot_product_daily(sales: DataFrame) -> DataFrame:
    """Daily units, revenue and line share of the product with most lines."""
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    top = (
        dated.where(F.col("sls_prd_key").isNotNull())
        .groupBy("sls_prd_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("sls_prd_key").asc())
        .limit(1)
        .collect()
    )
    if not top:
        return dated.sparkSession.createDataFrame(
            [], "product_key string, order_day date, units bigint, revenue bigint, share double"
        )
    key = top[0]["sls_prd_key"]
    is_top = F.col("sls_prd_key") == F.lit(key)
    daily = dated.groupBy(F.col("sls_order_dt").alias("order_day")).agg(
        F.count_if(is_top).alias("top_lines"),
        F.count(F.lit(1)).alias("all_lines"),
        F.sum(F.when(is_top, F.col("sls_quantity"))).cast("bigint").alias("units"),
        F.sum(F.when(is_top, F.col("sls_sales"))).cast("bigint").alias("revenue"),
    )
    return daily.where(F.col("top_lines") > 0).select(
        F.lit(key).alias("product_key"),
        "order_day",
        "units",
        "revenue",
        (F.col("top_lines") / F.col("all_lines")).cast("double").alias("share"),
    )


# -- cross-source reconciliation ---------------------------------------------------
def gender_source_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers whose CRM gender (FEMALE/MALE) disagrees with a matched ERP
    gender (Female/Male); repeated ERP rows repeat."""
    c = customers.where(F.col("cst_gndr").isin("FEMALE", "MALE")).select(
        "cst_id", "cst_key", trim_spaces("cst_key").alias("_key"), F.col("cst_gndr").alias("crm_gender")
    )
    d = demographics.where(F.col("gen").isin("Female", "Male")).select(
        F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender")
    )
    j = c.join(d, c["_key"] == d["_cid"])
    return j.where(F.upper("erp_gender") != F.col("crm_gender")).select("cst_id", "cst_key", "crm_gender", "erp_gender")


def customer_source_coverage(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Per customer key found in any source: which sources hold it and how
    many ERP rows match.  One shuffle over the union of keys."""
    crm = customers.select(trim_spaces("cst_key").alias("customer_key"), F.lit(1).alias("c"), F.lit(0).alias("d"), F.lit(0).alias("l"))
    demo = demographics.select(F.col("cid").alias("customer_key"), F.lit(0).alias("c"), F.lit(1).alias("d"), F.lit(0).alias("l"))
    loc = locations.select(F.col("cid").alias("customer_key"), F.lit(0).alias("c"), F.lit(0).alias("d"), F.lit(1).alias("l"))
    keys = crm.unionByName(demo).unionByName(loc).where(F.col("customer_key").isNotNull())
    agg = keys.groupBy("customer_key").agg(
        F.sum("c").alias("n_crm"), F.sum("d").cast("bigint").alias("n_demographics"),
        F.sum("l").cast("bigint").alias("n_locations"),
    )
    return agg.select(
        "customer_key",
        (F.col("n_crm") > 0).alias("in_crm"),
        (F.col("n_demographics") > 0).alias("in_demographics"),
        (F.col("n_locations") > 0).alias("in_locations"),
        "n_demographics",
        "n_locations",
    )


def category_monthly_revenue(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Per category and order month: distinct orders, units and revenue, and
    the category's share of that month's revenue.  Lines without an order
    date are left out."""
    lines = _with_category(fact, dim_prod).where(F.col("order_date").isNotNull())
    monthly = (
        lines.groupBy("category", month_start(F.col("order_date")).alias("order_month"), "order_number")
        .agg(F.sum("quantity").alias("units"), F.sum("sales_amount").alias("revenue"))
        .groupBy("category", "order_month")
        .agg(
            F.count("order_number").alias("orders"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").cast("bigint").alias("revenue"),
        )
    )
    month_total = F.sum("revenue").over(Window.partitionBy("order_month"))
    return monthly.withColumn("share", F.try_divide(F.col("revenue").cast("double"), month_total.cast("double")))
