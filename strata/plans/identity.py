"""Grouping customer records that are likely the same person.

Records link through shared keys (same upper-cased, trimmed names and birth
date; or same trimmed customer key).  Instead of emitting every pair of
records that share a key, the graph is bipartite: record -> key.  Connected
components are found by min-label propagation between records and keys, so
each round is two aggregations over at most two edges per record, and a key
shared by many records costs one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import trim_spaces
from strata.operators.components import connected_components
from strata.plans.gold import NA


def identity_edges(customers: DataFrame, birthdates: DataFrame) -> DataFrame:
    """(cst_id, key) edges: the name-and-birth-date key and the customer key."""
    c = customers.join(birthdates, "cst_id", "left")
    first, last = F.upper(trim_spaces("cst_firstname")), F.upper(trim_spaces("cst_lastname"))
    name_key = F.when(
        first.isNotNull() & last.isNotNull() & F.col("birthdate").isNotNull(),
        F.concat_ws("\u0001", F.lit("n"), first, last, F.col("birthdate").cast("string")),
    )
    cst_key = F.when(trim_spaces("cst_key").isNotNull(), F.concat_ws("\u0001", F.lit("k"), trim_spaces("cst_key")))
    edges = c.select("cst_id", F.explode(F.array(name_key, cst_key)).alias("key"))
    return edges.where(F.col("key").isNotNull())


def connected_labels(records: DataFrame, edges: DataFrame) -> DataFrame:
    """(cst_id, cluster_id): the smallest id in each connected group.

    The records of a key are linked to its smallest one, so a key shared by
    many records gives as many links, not all their pairs."""
    edges = edges.where(F.col("cst_id").isNotNull())
    least = edges.groupBy("key").agg(F.min("cst_id").alias("least"))
    links = edges.join(least, "key").select(F.col("cst_id").alias("a"), F.col("least").alias("b"))
    groups = connected_components(links).toDF("cst_id", "group")
    return records.join(groups, "cst_id", "left").select("cst_id", F.coalesce("group", "cst_id").alias("cluster_id"))


def identity_clusters(customers: DataFrame, dim_cust: DataFrame) -> DataFrame:
    birthdates = dim_cust.select(F.col("customer_id").alias("cst_id"), "birthdate")
    return connected_labels(customers.select("cst_id"), identity_edges(customers, birthdates))


def golden_customers(clusters: DataFrame, dim_cust: DataFrame, fact: DataFrame) -> DataFrame:
    """One record per person: every attribute from the newest profile that knows
    it (ties: smallest customer id), and the purchases of all their records."""
    members = dim_cust.join(clusters.withColumnRenamed("cst_id", "customer_id"), "customer_id")
    newest_first = F.struct(F.col("create_date").isNull(), -F.unix_date("create_date"), F.col("customer_id"))

    def best(column: str):
        known = F.col(column).isNotNull() & ~F.col(column).cast("string").isin("", NA)
        return F.min_by(column, F.when(known, newest_first))

    names = ["first_name", "last_name"]
    codes = ["marital_status", "gender"]
    people = members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("members"),
        *[best(c).alias(c) for c in names],
        *[F.coalesce(best(c), F.lit(NA)).alias(c) for c in codes],
        best("birthdate").alias("birthdate"),
        F.coalesce(best("country"), F.lit(NA)).alias("country"),
    )
    # Lines are summed per customer and order first, then per person and order.
    bought = (
        fact.groupBy(F.col("customer_id").cast("string").alias("customer_id"), "order_number")
        .agg(F.sum("sales_amount").alias("revenue"))
        .join(members.select("customer_id", "cluster_id"), "customer_id")
        .groupBy("cluster_id", "order_number")
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("cluster_id")
        .agg(F.count("order_number").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    zero = F.lit(0).cast("bigint")
    return people.join(bought, "cluster_id", "left").select(
        *people.columns, F.coalesce("orders", zero).alias("orders"), F.coalesce("revenue", zero).alias("revenue")
    )
