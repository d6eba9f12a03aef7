"""Gold star schema: customer and product dimensions and the sales fact.

Joins use natural keys (no global row numbering, which would run in a single
task).  Lookups are grouped to one row per join key first, so no join can
multiply fact rows, and Spark, which then knows the keys to be unique, drops
the join from every report that reads none of the lookup's columns.  Spark
broadcasts lookups by their size in bytes; otherwise the join shuffles and
adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import trim_spaces

NA = "N/A"


def _least(*columns: str):
    """The smallest of a group's rows by ``columns``, NULLs last."""
    return F.min(F.struct(*[c for name in columns for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]))


def one_demographic_per_key(demographics: DataFrame) -> DataFrame:
    """One demographic row per cleansed cid: smallest birth date, then gender."""
    keyed = demographics.where(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("demo_cid"))
    return keyed.agg(_least("bdate", "gen").alias("r")).select("demo_cid", "r.bdate", "r.gen")


def one_location_per_key(locations: DataFrame) -> DataFrame:
    """One location row per cleansed cid: smallest country."""
    keyed = locations.where(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("loc_cid"))
    return keyed.agg(F.min("cntry").alias("cntry"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per silver customer, enriched with ERP birth date, gender and
    country matched on the space-trimmed customer key.  CRM gender wins
    unless it is unknown; missing country is 'N/A'."""
    demo = one_demographic_per_key(demographics)
    loc = one_location_per_key(locations)
    c = customers.withColumn("_key", trim_spaces("cst_key"))
    j = c.join(demo, c["_key"] == demo["demo_cid"], "left").join(loc, c["_key"] == loc["loc_cid"], "left")
    gender = (
        F.when(F.col("cst_gndr") == "FEMALE", F.lit("Female"))
        .when(F.col("cst_gndr") == "MALE", F.lit("Male"))
        .otherwise(F.coalesce(F.col("gen"), F.lit(NA)))
    )
    return j.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_key"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.coalesce(F.col("cntry"), F.lit(NA)).alias("country"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open end date) with category attributes;
    an unknown category id gives 'N/A'."""
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    cur = products.where(F.col("prd_end_dt").isNull())
    j = cur.join(cats, cur["cat_id"] == cats["_cat_id"], "left")
    matched = F.col("_cat_id").isNotNull()
    return j.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_key"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.when(matched, F.col("cat")).otherwise(F.lit(NA)).alias("category"),
        F.when(matched, F.col("subcat")).otherwise(F.lit(NA)).alias("subcategory"),
        F.when(matched, F.col("maintenance")).otherwise(F.lit(NA)).alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def product_ids_by_key(dim_prod: DataFrame) -> DataFrame:
    """Smallest product id per product key (one row per key)."""
    return (
        dim_prod.where(F.col("product_key").isNotNull())
        .groupBy(F.col("product_key").alias("_pkey"))
        .agg(F.min("product_id").alias("product_id"))
    )


def by_customer_id(dim_cust: DataFrame, column: str) -> DataFrame:
    """``column`` of the customer dimension per customer id (as ``_cid``)."""
    keyed = dim_cust.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("_cid"))
    return keyed.agg(F.min(column).alias(column))


def fact_sales(sales: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """One row per silver sales line with its product id and customer key.

    Both lookups have one row per key, so the fact keeps silver's row count
    and revenue exactly; unmatched lines get NULL dimension keys."""
    prod = product_ids_by_key(dim_prod)
    cust = by_customer_id(dim_cust, "customer_key")
    s = sales.withColumn("_cust_text", F.col("sls_cust_id").cast("string"))
    j = s.join(prod, s["sls_prd_key"] == prod["_pkey"], "left").join(
        cust, s["_cust_text"] == cust["_cid"], "left"
    )
    return j.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_key"),
        F.col("product_id"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
