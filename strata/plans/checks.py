"""Data-quality checks of the silver layer, and their one-table summary.

Violation checks pass when they return no rows; profile checks list values.
``summary`` fuses the row-level checks of each table into one aggregate, so
checks do not add scans; a repeated-key check adds one for its grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import quality as q

OLDEST_BIRTHDATE = dt.date(1924, 1, 1)

PRODUCT_COLUMNS = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]
SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
]


# -- customers -----------------------------------------------------------
def customer_key_violations(customers: DataFrame) -> DataFrame:
    return q.key_violations(customers, ["cst_id"]).select("cst_id", "n")


def customer_key_spaces(customers: DataFrame) -> DataFrame:
    return customers.where(q.untrimmed_condition("cst_key")).select("cst_key")


def marital_domain(customers: DataFrame) -> DataFrame:
    return q.distinct_values(customers, ["cst_marital_status"])


# -- products ------------------------------------------------------------
def product_key_violations(products: DataFrame) -> DataFrame:
    return q.key_violations(products, ["prd_id"]).select("prd_id", "n")


def product_name_spaces(products: DataFrame) -> DataFrame:
    return products.where(q.untrimmed_condition("prd_nm")).select("prd_nm")


def product_cost_violations(products: DataFrame) -> DataFrame:
    return q.negative_or_null(products, "prd_cost")


def product_line_domain(products: DataFrame) -> DataFrame:
    return q.distinct_values(products, ["prd_line"])


def product_date_order(products: DataFrame) -> DataFrame:
    return products.where(q.ends_before_start(products, "prd_start_dt", "prd_end_dt")).select(*PRODUCT_COLUMNS)


# -- sales ---------------------------------------------------------------
def raw_due_date_violations(bronze_sales: DataFrame) -> DataFrame:
    """Bronze due dates that are not valid 8-digit dates in range; 0 shows as NULL."""
    return bronze_sales.where(q.invalid_int_date_condition("sls_due_dt")).select(
        F.nullif(F.col("sls_due_dt"), F.lit(0)).alias("sls_due_dt")
    )


def sales_date_order(sales: DataFrame) -> DataFrame:
    return sales.where(q.after_any("sls_order_dt", "sls_ship_dt", "sls_due_dt")).select(*SALES_COLUMNS)


def sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct inconsistent (sales, quantity, price) triples, sorted NULLs first."""
    cols = ["sls_sales", "sls_quantity", "sls_price"]
    return (
        sales.where(q.inconsistent_sales_condition(*cols))
        .select(*cols)
        .distinct()
        .orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    )


# -- ERP -----------------------------------------------------------------
def birthdate_range(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    return q.outside_range(demographics, "bdate", OLDEST_BIRTHDATE, as_of)


def gender_domain(demographics: DataFrame) -> DataFrame:
    return q.distinct_values(demographics, ["gen"])


def country_domain(locations: DataFrame) -> DataFrame:
    return q.distinct_values(locations, ["cntry"]).orderBy(F.col("cntry").asc_nulls_first())


def category_spaces(categories: DataFrame) -> DataFrame:
    return q.untrimmed(categories, ["cat", "subcat", "maintenance"], ["id", "cat", "subcat", "maintenance"])


def maintenance_domain(categories: DataFrame) -> DataFrame:
    return q.distinct_values(categories, ["maintenance"])


# -- summary ---------------------------------------------------------------
def _row_checks(df: DataFrame, table: str, checks: dict[str, object]) -> DataFrame:
    """Count the rows matching each condition in one pass over ``df``."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    return agg.unpivot([], list(checks), "check_name", "n").select(
        "check_name", F.lit(table).alias("table_name"), F.col("n").cast("bigint").alias("n")
    )


def _count_check(df: DataFrame, name: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), F.col("n").cast("bigint")
    )


def _sales_checks(sales: DataFrame) -> DataFrame:
    """Both silver sales checks in one pass: lines are grouped by their
    inconsistent triple (one group for all consistent lines)."""
    triple = ["sls_sales", "sls_quantity", "sls_price"]
    per_triple = sales.groupBy(F.when(q.inconsistent_sales_condition(*triple), F.struct(*triple)).alias("triple")).agg(
        F.count_if(q.after_any("sls_order_dt", "sls_ship_dt", "sls_due_dt")).alias("late")
    )
    totals = per_triple.agg(
        F.coalesce(F.sum("late"), F.lit(0)).alias("dq_sales_date_order"), F.count("triple").alias("dq_sales_consistency")
    )
    return totals.unpivot([], totals.columns, "check_name", "n").select(
        "check_name", F.lit("crm_sales_details").alias("table_name"), "n"
    )


CHECK_ORDER = [
    "dq_customer_key", "dq_customer_spaces", "dq_product_key", "dq_product_spaces",
    "dq_product_cost", "dq_product_date_order", "dq_raw_due_date", "dq_sales_date_order",
    "dq_sales_consistency", "dq_birthdate_range", "dq_category_spaces",
]


def summary(
    customers: DataFrame,
    products: DataFrame,
    bronze_sales: DataFrame,
    sales: DataFrame,
    demographics: DataFrame,
    categories: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """(check_name, table_name, n, passed) for the eleven violation checks."""
    parts = [
        _count_check(customer_key_violations(customers), "dq_customer_key", "crm_cust_info"),
        _row_checks(customers, "crm_cust_info", {"dq_customer_spaces": q.untrimmed_condition("cst_key")}),
        _count_check(product_key_violations(products), "dq_product_key", "crm_prd_info"),
        _row_checks(
            products,
            "crm_prd_info",
            {
                "dq_product_spaces": q.untrimmed_condition("prd_nm"),
                "dq_product_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
                "dq_product_date_order": q.ends_before_start(products, "prd_start_dt", "prd_end_dt"),
            },
        ),
        _row_checks(bronze_sales, "crm_sales_details", {"dq_raw_due_date": q.invalid_int_date_condition("sls_due_dt")}),
        _sales_checks(sales),
        _count_check(birthdate_range(demographics, as_of), "dq_birthdate_range", "erp_cust_az12"),
        _row_checks(categories, "erp_px_cat_g1v2", {
            "dq_category_spaces": q.untrimmed_condition("cat") | q.untrimmed_condition("subcat")
            | q.untrimmed_condition("maintenance"),
        }),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("n") == 0)


# -- referential checks ----------------------------------------------------
def orphans(sales: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales lines with an unknown customer or product, and products with an
    unknown category: (kind, ref, source_id).  Each lookup is one row per key."""
    cust_ids = customers.select(F.col("cst_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    prd_keys = products.select(F.col("prd_key").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    cat_ids = categories.select(F.col("id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    s = sales.select(
        F.col("sls_cust_id").cast("string").alias("cust_ref"), "sls_prd_key", "sls_ord_num"
    )
    by_customer = s.join(cust_ids, s["cust_ref"] == cust_ids["_k"], "left_anti").select(
        F.lit("sales_customer").alias("kind"), F.col("cust_ref").alias("ref"), F.col("sls_ord_num").alias("source_id")
    )
    by_product = s.join(prd_keys, s["sls_prd_key"] == prd_keys["_k"], "left_anti").select(
        F.lit("sales_product").alias("kind"), F.col("sls_prd_key").alias("ref"), F.col("sls_ord_num").alias("source_id")
    )
    p = products.select("cat_id", "prd_id")
    by_category = p.join(cat_ids, p["cat_id"] == cat_ids["_k"], "left_anti").select(
        F.lit("product_category").alias("kind"), F.col("cat_id").alias("ref"),
        F.col("prd_id").cast("string").alias("source_id"),
    )
    return by_customer.unionByName(by_product).unionByName(by_category)


# -- usable and set-aside sales lines ----------------------------------------
def sales_with_reasons(bronze_sales: DataFrame) -> DataFrame:
    """Silver-cleansed sales lines with a sorted array of reasons to set the
    line aside (empty when usable): customer, order_date, price, quantity,
    sales."""
    from strata.plans.silver import cleanse_sales_columns

    clean = cleanse_sales_columns(bronze_sales)

    def not_positive(c: str):
        return F.col(c).isNull() | (F.col(c) <= 0)

    codes = [
        ("customer", F.col("sls_cust_id").isNull() | (F.col("sls_cust_id") == -1)),
        ("order_date", F.col("sls_order_dt").isNull()),
        ("price", not_positive("sls_price")),
        ("quantity", not_positive("sls_quantity")),
        ("sales", not_positive("sls_sales")),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in codes]))
    return clean.withColumn("reasons", reasons)


def split_usable_sales(bronze_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable lines, set-aside lines with reasons)."""
    tagged = sales_with_reasons(bronze_sales)
    usable = tagged.where(F.size("reasons") == 0).drop("reasons")
    aside = tagged.where(F.size("reasons") > 0)
    return usable, aside


# -- gold -----------------------------------------------------------------------
def gold_summary(dim_cust: DataFrame, dim_prod: DataFrame, fact: DataFrame, sales: DataFrame) -> DataFrame:
    """(check_name, n, passed) for the star schema: NULL and repeated dimension
    keys, sales without a dimension row, and rows or revenue that the fact has
    lost or gained against silver sales."""
    keys = [(dim_cust, "customer_id"), (dim_cust, "customer_key"), (dim_prod, "product_id"), (dim_prod, "product_key")]
    parts = [_count_check(q.key_violations(dim, [key]), key, "").select("check_name", "n") for dim, key in keys]

    # Lines are counted per key first, so a hot key is one row in the join.
    for name, key, dim, ref in [
        ("sales_without_customer", F.col("customer_id").cast("string"), dim_cust, "customer_id"),
        ("sales_without_product", F.col("product_key"), dim_prod, "product_key"),
    ]:
        lines = fact.groupBy(key.alias("_ref")).agg(F.count(F.lit(1)).alias("n"))
        unlinked = lines.join(dim.select(F.col(ref).alias("_ref")), "_ref", "left_anti")
        parts.append(unlinked.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(F.lit(name).alias("check_name"), "n"))

    def totals(df: DataFrame, amount: str, sign: int) -> DataFrame:
        return df.agg(
            (sign * F.count(F.lit(1))).alias("row_difference"),
            (sign * F.coalesce(F.sum(amount), F.lit(0))).alias("revenue_difference"),
        )

    both = totals(fact, "sales_amount", 1).unionByName(totals(sales, "sls_sales", -1))
    names = both.columns
    parts.append(both.agg(*[F.abs(F.sum(c)).alias(c) for c in names]).unpivot([], names, "check_name", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("n").cast("bigint").alias("n"), (F.col("n") == 0).alias("passed"))
