"""Applying landed delta files to the silver layer.

Landed lines are parsed by ``sources.landing``.  Sales deltas carry new lines
and corrections keyed by (order number, product code); customer deltas carry
new customers and profile changes keyed by customer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.history import latest_per_key
from strata.plans.silver import customer_cleansing_exprs, sales_cleansing_exprs
from strata.sources import landing as ld

SALES_KEY = ["sls_ord_num", "sls_prd_key"]
SALES_OUT = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
]
CUSTOMER_OUT = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
]
ARRIVAL = ["arrived_at", "file_name", "line_no"]


def latest_arrival_first() -> list[Column]:
    return [F.col("arrived_at").desc_nulls_last(), F.col("file_name").desc_nulls_last(), F.col("line_no").desc_nulls_last()]


def landed_sales(parsed: DataFrame) -> DataFrame:
    """Good landed sales lines cleansed by the silver sales rules, with their
    arrival columns."""
    typed = ld.typed_fields(parsed, ld.SALES, keep=ARRIVAL)
    return typed.select(*ARRIVAL, *sales_cleansing_exprs())


def landed_customers(parsed: DataFrame) -> DataFrame:
    """Good landed customer lines with an id, cleansed by the silver customer
    rules, with their arrival columns."""
    typed = ld.typed_fields(parsed, ld.CUSTOMER, keep=ARRIVAL).where(F.col("cst_id").isNotNull())
    return typed.select(*ARRIVAL, *customer_cleansing_exprs())


def merge_sales(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert delta sales lines into ``base`` by (order number, product code).

    Every base row of a key present in the delta is replaced by the delta's
    latest line for that key (latest arrival, then file name, then line
    number); other base rows stay, repeats included.  A line without an order
    number or product code has no key: it replaces nothing and is added."""
    keyed = F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()
    latest = latest_per_key(delta.where(keyed), SALES_KEY, latest_arrival_first()).select(*SALES_OUT)
    kept = base.select(*SALES_OUT).join(latest.select(*SALES_KEY), SALES_KEY, "left_anti")
    return kept.unionByName(latest).unionByName(delta.where(~keyed).select(*SALES_OUT))


def upsert_customers(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Newest profile per customer id among the base row and landed lines.

    Latest create date wins (NULL last); on a tie a landed line beats the
    base row, and among landed lines the later arrival, then larger file name
    and line number win."""
    b = base.select(*CUSTOMER_OUT).select(
        "*", F.lit(0).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
    )
    d = delta.select(*CUSTOMER_OUT, F.lit(1).alias("_src"), *ARRIVAL)
    order = [F.col("cst_create_date").desc_nulls_last(), F.col("_src").desc(), *latest_arrival_first()]
    return latest_per_key(b.unionByName(d), ["cst_id"], order).select(*CUSTOMER_OUT)


def customer_history(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Type-2 history of customer profiles.

    The base row is the first version (when present), then landed lines in
    arrival order; a line opens a new version only when a name, marital
    status or gender differs from the version before it.  ``valid_to`` is the
    next version's ``valid_from``; the last version is current."""
    attrs = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    b = base.select("cst_id", *attrs, "cst_create_date").select(
        "*", F.lit(0).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
    )
    d = delta.where(F.col("cst_id").isNotNull()).select("cst_id", *attrs, "cst_create_date", F.lit(1).alias("_src"), *ARRIVAL)
    seq = Window.partitionBy("cst_id").orderBy(
        F.col("_src").asc(), F.col("arrived_at").asc_nulls_first(), F.col("file_name").asc_nulls_first(),
        F.col("line_no").asc_nulls_first(),
    )
    rows = b.unionByName(d)
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(seq))
    first = F.lag("cst_id").over(seq).isNull()
    versions = rows.withColumn("_new", first | changed).where(F.col("_new"))
    vseq = Window.partitionBy("cst_id").orderBy(
        F.col("_src").asc(), F.col("arrived_at").asc_nulls_first(), F.col("file_name").asc_nulls_first(),
        F.col("line_no").asc_nulls_first(),
    )
    return versions.select(
        "cst_id", *attrs,
        F.col("cst_create_date").alias("valid_from"),
        F.lead("cst_create_date").over(vseq).alias("valid_to"),
        F.lead(F.lit(1)).over(vseq).isNull().alias("is_current"),
    )


def late_arrivals(parsed: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per kept sales delivery with good lines: lines, late lines (order date
    more than ``late_after_days`` before the arrival date) and the largest lag."""
    sales = landed_sales(parsed)
    lag_days = F.datediff(F.to_date("arrived_at"), F.col("sls_order_dt"))
    return sales.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag_days > late_after_days).alias("late_lines"),
        F.max(lag_days).cast("int").alias("max_lag_days"),
    )


def redelivered_files(landing: DataFrame) -> DataFrame:
    """Files delivered at two or more distinct times, and whether every
    delivery holds the same set of (line_no, line) pairs.

    The comparison is exact: each delivery's pairs are joined to the first
    delivery's pairs on (file, line_no, line), never gathered per file."""
    pairs = landing.select(*ld.LINE_COLUMNS).distinct()
    per_delivery = pairs.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("n_pairs"))
    files = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    ).where(F.col("deliveries") >= 2)
    multi = files.select("file_name", "first_arrived_at")
    p = pairs.join(multi, "file_name")
    first_pairs = p.where(F.col("arrived_at") == F.col("first_arrived_at")).select(
        "file_name", "line_no", "line"
    )
    matched = (
        p.join(first_pairs, ["file_name", "line_no", "line"])
        .groupBy("file_name", "arrived_at")
        .agg(F.count(F.lit(1)).alias("n_match"))
    )
    first_n = per_delivery.join(
        multi.withColumnRenamed("first_arrived_at", "arrived_at"), ["file_name", "arrived_at"]
    ).select("file_name", F.col("n_pairs").alias("n_first"))
    check = (
        per_delivery.join(multi.select("file_name"), "file_name")
        .join(matched, ["file_name", "arrived_at"], "left")
        .join(first_n, "file_name")
        .withColumn(
            "same",
            (F.col("n_pairs") == F.col("n_first")) & (F.coalesce(F.col("n_match"), F.lit(0)) == F.col("n_first")),
        )
        .groupBy("file_name")
        .agg(F.bool_and("same").alias("identical"))
    )
    return files.join(check, "file_name").select(
        "file_name", F.col("deliveries").cast("bigint"), "first_arrived_at", "last_arrived_at", "identical"
    )
