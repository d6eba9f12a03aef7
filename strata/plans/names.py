"""Customer names that differ by one typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import trim_spaces


def full_names(dim_cust: DataFrame) -> DataFrame:
    """Upper-case first and last name and the birth date of customers that have both names."""
    first, last = trim_spaces("first_name"), trim_spaces("last_name")
    return dim_cust.where((first != "") & (last != "")).select(F.upper(F.concat_ws(" ", first, last)).alias("name"), "birthdate")


def one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs of different names (``name_a`` before ``name_b``) that are one added, removed,
    replaced or swapped character apart.

    Each name is cut by one character in every place.  Two names with the same rest are a
    replacement if the cut was in the same place, and a swap if the same character was cut one
    place further on; a rest that is a name itself lacks one character.  So all three
    are plain joins on equal keys that match only true pairs, however common a rest is."""
    place = F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("place")
    cut = names.select("name", place).select(
        "name", "place", F.expr("substring(name, place, 1)").alias("gone"),
        F.expr("concat(substring(name, 1, place - 1), substring(name, place + 1))").alias("rest"),
    )
    a, b = cut.alias("a"), cut.alias("b")
    replaced = a.join(b, F.expr("a.rest = b.rest and a.place = b.place and a.name < b.name"))
    swapped = a.join(b, F.expr("a.rest = b.rest and a.gone = b.gone and a.place + 1 = b.place and a.name != b.name"))
    removed = a.join(names.alias("b"), F.expr("a.rest = b.name"))
    pairs = [found.select(F.col("a.name").alias("x"), F.col("b.name").alias("y")) for found in (replaced, swapped, removed)]
    pairs = pairs[0].unionByName(pairs[1]).unionByName(pairs[2])
    return pairs.select(F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b")).distinct()


def similar_names(dim_cust: DataFrame) -> DataFrame:
    """Similar customer names with their customers, and how many pairs of one customer of
    each name were born on the same day."""
    people = full_names(dim_cust)
    counts = people.groupBy("name").agg(F.count("*").alias("n"))
    pairs = one_edit_apart(counts.select("name"))
    born = people.where(F.col("birthdate").isNotNull()).groupBy("name", "birthdate").agg(F.count("*").alias("n"))
    same = (
        pairs.join(born.toDF("name_a", "birthdate", "a"), "name_a")
        .join(born.toDF("name_b", "birthdate", "b"), ["name_b", "birthdate"])
        .groupBy("name_a", "name_b").agg(F.sum(F.col("a") * F.col("b")).alias("same_birthdate"))
    )
    return (
        pairs.join(counts.toDF("name_a", "customers_a"), "name_a").join(counts.toDF("name_b", "customers_b"), "name_b")
        .join(same, ["name_a", "name_b"], "left")
        .select("name_a", "name_b", "customers_a", "customers_b", F.coalesce("same_birthdate", F.lit(0)).alias("same_birthdate"))
    )
