"""Parsing landed delta files.

Delta CSV files land as raw lines in a table ``(file_name, arrived_at,
line_no, line)``.  A *delivery* is one ``(file_name, arrived_at)``; a file
delivered again later is a redelivery and only its earliest delivery counts.
Copies of a line inside one delivery count once.  Line 1 is the header; blank
lines are skipped; one trailing CR is removed; fields split on commas with no
quoting, quotes stay as data and empty fields are NULL.

A data line is *good* when it has exactly the extract's number of fields and
every non-empty integer field parses as a base-10 integer of its column type
and every non-empty date field as an existing ``yyyy-MM-dd`` day.  Otherwise
it is quarantined with reason ``field_count`` or ``type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, LongType, StringType

from strata.schemas import BRONZE

SALES = "sales"
CUSTOMER = "customer"

# File name prefix of each delta kind, and the extract whose schema its lines follow.
KIND_PREFIXES = {SALES: "sales_details", CUSTOMER: "cust_info"}
KIND_SCHEMAS = {SALES: BRONZE["crm_sales_details"], CUSTOMER: BRONZE["crm_cust_info"]}

LINE_COLUMNS = ["file_name", "arrived_at", "line_no", "line"]


def kind_of(file_name: Column) -> Column:
    expr = None
    for kind, prefix in KIND_PREFIXES.items():
        cond = file_name.startswith(prefix)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def without_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def unique_lines(landing: DataFrame) -> DataFrame:
    """One row per (file_name, arrived_at, line_no): rows equal on those are copies."""
    return landing.select(*LINE_COLUMNS).dropDuplicates(["file_name", "arrived_at", "line_no"])


def first_deliveries(landing: DataFrame) -> DataFrame:
    """(file_name, arrived_at) of the earliest delivery of each file."""
    return landing.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))


def kept_lines(landing: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery, copies removed."""
    first = first_deliveries(landing)
    return unique_lines(landing.join(first, ["file_name", "arrived_at"], "left_semi"))


def _field_ok(field: Column, dtype) -> Column:
    if isinstance(dtype, (IntegerType, LongType)):
        return field.isNull() | field.try_cast(dtype).isNotNull()
    if isinstance(dtype, DateType):
        return field.isNull() | (
            field.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
            & F.try_to_date(field, "yyyy-MM-dd").isNotNull()
        )
    return F.lit(True)


def _all_ok(fields: Column, dtype) -> Column:
    return F.forall(fields, lambda field: _field_ok(F.nullif(field, F.lit("")), dtype))


def _types_ok(fields: Column, kind: str) -> Column:
    """One test for all fields of a type: a test for each makes code too long for the JVM to compile."""
    places: dict[DataType, list[Column]] = {}
    for i, f in enumerate(KIND_SCHEMAS[kind]):
        if not isinstance(f.dataType, StringType):
            places.setdefault(f.dataType, []).append(F.try_element_at(fields, F.lit(i + 1)))
    ok = F.lit(True)
    for dtype, values in places.items():
        ok = ok & _all_ok(F.array(*values), dtype)
    return ok


def classify(lines: DataFrame) -> DataFrame:
    """Classify data lines (header and blank lines removed).

    Adds ``kind``, ``text`` (the line without its trailing CR), ``fields``
    (split on commas) and ``status``: 'good', 'field_count' or 'type'.
    Lines of files with an unknown name prefix are dropped."""
    text = without_trailing_cr(F.col("line"))
    # As a generated row, text and fields are made once a line.  Plain columns would be
    # made again for every check and every field that is read from them.
    once = F.inline(F.array(F.struct(text.alias("text"), F.split(text, ",", -1).alias("fields"))))
    out = (
        lines.withColumn("kind", kind_of(F.col("file_name")))
        .where((F.col("line_no") != 1) & F.col("kind").isNotNull())
        .select("*", once)
        .where(F.trim("text") != "")
    )
    n_fields = F.when(F.col("kind") == SALES, F.lit(len(KIND_SCHEMAS[SALES]))).otherwise(
        F.lit(len(KIND_SCHEMAS[CUSTOMER]))
    )
    types_ok = F.when(F.col("kind") == SALES, _types_ok(F.col("fields"), SALES)).otherwise(
        _types_ok(F.col("fields"), CUSTOMER)
    )
    status = (
        F.when(F.size("fields") != n_fields, F.lit("field_count"))
        .when(~types_ok, F.lit("type"))
        .otherwise(F.lit("good"))
    )
    return out.withColumn("status", status)


def parsed_lines(landing: DataFrame) -> DataFrame:
    """Classified data lines of the kept deliveries."""
    return classify(kept_lines(landing))


def record() -> Column:
    """The fields of a parsed line joined by '|', NULL shown empty."""
    return F.array_join(F.col("fields"), "|")


def good_records(parsed: DataFrame) -> DataFrame:
    """Good lines as (kind, file_name, line_no, arrived_at, record); ``record``
    is the fields joined by '|' with NULL shown empty."""
    return parsed.where(F.col("status") == "good").select(
        "kind", "file_name", "line_no", "arrived_at",
        record().alias("record"),
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Bad lines as (file_name, line_no, line, reason)."""
    return parsed.where(F.col("status") != "good").select(
        "file_name", "line_no", F.col("text").alias("line"), F.col("status").alias("reason")
    )


def typed_fields(parsed: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Good lines of ``kind`` with their fields typed as the extract's columns."""
    schema = KIND_SCHEMAS[kind]
    cols = []
    for i, f in enumerate(schema):
        raw = F.nullif(F.try_element_at(F.col("fields"), F.lit(i + 1)), F.lit(""))
        if isinstance(f.dataType, DateType):
            value = F.try_to_date(raw, "yyyy-MM-dd")
        elif isinstance(f.dataType, StringType):
            value = raw
        else:
            value = raw.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    good = parsed.where((F.col("status") == "good") & (F.col("kind") == kind))
    return good.select(*(keep or []), F.inline(F.array(F.struct(*cols))))
