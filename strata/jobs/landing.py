"""Jobs over landed delta lines: parsing, quarantine, redeliveries, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import common
from strata.jobs.silver import _INT_DATE
from strata.plans.warehouse import Warehouse
from strata.plans import deltas, snapshots
from strata.plans.incremental import LandingLoader
from strata.plans.sales_reports import SalesReports
from strata.session import new_work_dir
from strata.sources import landing as ld
from strata.sources.extracts import read_table


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return ld.parsed_lines(common.landing(spark, folder))


def ingest_landing_extracts(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Write landed lines as typed bronze delta tables, malformed lines apart;
    the good lines as (kind, file_name, line_no, arrived_at, record)."""
    parsed = _parsed(spark, folder).withColumn("record", ld.record())
    keep = ["file_name", "line_no", "arrived_at", "record"]
    wh = wh or common.new_warehouse(spark)
    kinds = {"landed_sales": ld.SALES, "landed_customers": ld.CUSTOMER}
    tables = wh.store("bronze", {name: ld.typed_fields(parsed, kind, keep) for name, kind in kinds.items()})
    wh.store("ops", {"malformed_lines": ld.malformed_lines(parsed)})
    good = [tables[name].select(F.lit(kind).alias("kind"), *keep) for name, kind in kinds.items()]
    return good[0].unionByName(good[1])


def quarantine_malformed_lines(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Landed lines that do not parse, with the reason."""
    result = ld.malformed_lines(_parsed(spark, folder))
    return common.stored(spark, wh, "ops", "malformed_lines", result)


def dedupe_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed more than once, and whether the copies are identical."""
    return deltas.redelivered_files(common.landing(spark, folder))


def read_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales files read as CSV extracts with the declared sales schema."""
    return ld.typed_fields(_parsed(spark, folder), ld.SALES)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed sales file: good lines, late lines and the largest lag."""
    return deltas.late_arrivals(_parsed(spark, folder))


def merge_sales_delta(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Silver sales with landed corrections and new lines merged in."""
    result = deltas.merge_sales(common.silver_sales(spark, folder), deltas.landed_sales(_parsed(spark, folder)))
    return common.stored(spark, wh, "silver", "merged_sales", result)


def incremental_sales_reports(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Monthly, product and customer sales, brought up to date from the landed sales and
    returns that earlier runs on ``state_dir`` (a new folder if None) have not applied."""
    kept = SalesReports(spark, state_dir or new_work_dir(spark, "sales-reports"), common.silver_sales(spark, folder))
    kept.update(common.landing(spark, folder).unionByName(read_table(spark, folder, "landing_returns")))
    return kept.reports()


def upsert_customer_delta(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Silver customers with landed profile changes merged in."""
    result = deltas.upsert_customers(common.silver_customers(spark, folder), deltas.landed_customers(_parsed(spark, folder)))
    return common.stored(spark, wh, "silver", "merged_customers", result)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and sales that the landed deltas add, remove or change."""
    parsed = _parsed(spark, folder)
    customers, sales = common.silver_customers(spark, folder), common.silver_sales(spark, folder)
    upserted = deltas.upsert_customers(customers, deltas.landed_customers(parsed))
    merged = deltas.merge_sales(sales, deltas.landed_sales(parsed))
    return snapshots.snapshot_changes("customers", customers, upserted, ["cst_id"], deltas.CUSTOMER_OUT).unionByName(
        snapshots.snapshot_changes("sales", sales, merged, deltas.SALES_KEY, deltas.SALES_OUT)
    )


def customer_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of customer profiles from the extract and landed changes."""
    return deltas.customer_history(common.silver_customers(spark, folder), deltas.landed_customers(_parsed(spark, folder)))


def incremental_landing_load(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Load what earlier runs on ``state_dir`` (a new folder if None) have not
    loaded yet; all rows loaded so far."""
    loader = LandingLoader(spark, state_dir or new_work_dir(spark, "landing-load"))
    loader.run(common.landing(spark, folder))
    return loader.records()


# Reference SQL (DuckDB dialect) for the landing parser.
_KEPT_LINES = """
WITH first AS (SELECT file_name, min(arrived_at) AS arrived_at FROM landing_lines GROUP BY file_name),
u AS (
  SELECT DISTINCT ON (l.file_name, l.arrived_at, l.line_no) l.file_name, l.arrived_at, l.line_no, l.line
  FROM landing_lines l JOIN first f ON f.file_name = l.file_name AND f.arrived_at = l.arrived_at),
t AS (
  SELECT *, regexp_replace(line, '\\r$', '') AS text,
         CASE WHEN starts_with(file_name, 'sales_details') THEN 'sales'
              WHEN starts_with(file_name, 'cust_info') THEN 'customer' END AS kind
  FROM u),
d AS (
  SELECT *, string_split(text, ',') AS f FROM t
  WHERE line_no <> 1 AND trim(text, ' ') <> '' AND kind IS NOT NULL),
c AS (
  SELECT *,
    CASE WHEN len(f) <> (CASE kind WHEN 'sales' THEN 9 ELSE 7 END) THEN 'field_count'
         WHEN kind = 'sales' AND NOT (
              (nullif(f[3], '') IS NULL OR TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
          AND (nullif(f[4], '') IS NULL OR TRY_CAST(f[4] AS INTEGER) IS NOT NULL)
          AND (nullif(f[5], '') IS NULL OR TRY_CAST(f[5] AS INTEGER) IS NOT NULL)
          AND (nullif(f[6], '') IS NULL OR TRY_CAST(f[6] AS INTEGER) IS NOT NULL)
          AND (nullif(f[7], '') IS NULL OR TRY_CAST(f[7] AS INTEGER) IS NOT NULL)
          AND (nullif(f[8], '') IS NULL OR TRY_CAST(f[8] AS INTEGER) IS NOT NULL)
          AND (nullif(f[9], '') IS NULL OR TRY_CAST(f[9] AS INTEGER) IS NOT NULL)) THEN 'type'
         WHEN kind = 'customer' AND NOT (
              nullif(f[7], '') IS NULL
           OR (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[7], '%Y-%m-%d') IS NOT NULL)) THEN 'type'
         ELSE 'good' END AS status
  FROM d)
"""

INGEST_LANDING_SQL = _KEPT_LINES + """
SELECT kind, file_name, line_no, arrived_at, array_to_string(f, '|') AS record FROM c WHERE status = 'good'
"""

QUARANTINE_SQL = _KEPT_LINES + """
SELECT file_name, line_no, text AS line, status AS reason FROM c WHERE status <> 'good'
"""

REDELIVERED_FILES_SQL = """
WITH pairs AS (SELECT DISTINCT file_name, arrived_at, line_no, line FROM landing_lines),
sets AS (SELECT file_name, arrived_at, list_sort(list(struct_pack(n := line_no, l := line))) AS s
         FROM pairs GROUP BY file_name, arrived_at)
SELECT file_name, count(*) AS deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(DISTINCT s) = 1 AS identical
FROM sets GROUP BY file_name HAVING count(*) >= 2
"""

_INT_FIELD = "TRY_CAST(nullif(f[{i}], '') AS {t})"
_LANDED = _KEPT_LINES + f"""
, raw_sales AS (
  SELECT file_name, line_no, arrived_at,
         nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key,
         {_INT_FIELD.format(i=3, t='BIGINT')} AS sls_cust_id,
         {_INT_FIELD.format(i=4, t='INTEGER')} AS sls_order_dt,
         {_INT_FIELD.format(i=5, t='INTEGER')} AS sls_ship_dt,
         {_INT_FIELD.format(i=6, t='INTEGER')} AS sls_due_dt,
         {_INT_FIELD.format(i=7, t='INTEGER')} AS sls_sales,
         {_INT_FIELD.format(i=8, t='INTEGER')} AS sls_quantity,
         {_INT_FIELD.format(i=9, t='INTEGER')} AS sls_price
  FROM c WHERE status = 'good' AND kind = 'sales')
, landed_sales AS (
  SELECT file_name, line_no, arrived_at, sls_ord_num, sls_prd_key, sls_cust_id,
         {_INT_DATE.format(c='sls_order_dt')} AS sls_order_dt,
         {_INT_DATE.format(c='sls_ship_dt')} AS sls_ship_dt,
         {_INT_DATE.format(c='sls_due_dt')} AS sls_due_dt,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS sls_sales,
         sls_quantity,
         CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                   THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)
                   ELSE sls_price END AS INTEGER) AS sls_price
  FROM raw_sales)
, landed_customers AS (
  SELECT file_name, line_no, arrived_at, nullif(f[1], '') AS cst_id, nullif(f[2], '') AS cst_key,
         trim(nullif(f[3], ''), ' ') AS cst_firstname, trim(nullif(f[4], ''), ' ') AS cst_lastname,
         CASE upper(trim(nullif(f[5], ''), ' ')) WHEN 'S' THEN 'SINGLE' WHEN 'M' THEN 'MARRIED' ELSE 'N/A' END AS cst_marital_status,
         CASE upper(trim(nullif(f[6], ''), ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE' ELSE 'N/A' END AS cst_gndr,
         CAST(try_strptime(nullif(f[7], ''), '%Y-%m-%d') AS DATE) AS cst_create_date
  FROM c WHERE status = 'good' AND kind = 'customer' AND nullif(f[1], '') IS NOT NULL)
"""

READ_EXTRACT_CSV_SQL = _LANDED + """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM raw_sales
"""

STREAM_SALES_INGEST_SQL = _LANDED + """
SELECT file_name, line_no, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price
FROM landed_sales
"""

STREAM_CUSTOMER_UPSERT_SQL = _LANDED + """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
         arrived_at DESC, file_name DESC, line_no DESC) AS rn
  FROM landed_customers) WHERE rn = 1
"""

LATE_ARRIVAL_SQL = _LANDED + """
SELECT file_name, arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE CAST(arrived_at AS DATE) - sls_order_dt > 30) AS late_lines,
       CAST(max(CAST(arrived_at AS DATE) - sls_order_dt) AS INTEGER) AS max_lag_days
FROM landed_sales GROUP BY file_name, arrived_at
"""

STREAM_DAILY_REVENUE_SQL = _LANDED + """
, dated AS (SELECT * FROM landed_sales WHERE sls_order_dt IS NOT NULL)
, dmax AS (SELECT arrived_at, file_name, max(sls_order_dt) AS m FROM dated GROUP BY 1, 2)
, marks AS (
  SELECT arrived_at, file_name,
         max(m) OVER (ORDER BY arrived_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS mark
  FROM dmax)
, tagged AS (
  SELECT d.sls_order_dt, d.sls_sales, coalesce(d.sls_order_dt < CAST(mk.mark AS DATE), false) AS late
  FROM dated d JOIN marks mk ON mk.arrived_at = d.arrived_at AND mk.file_name = d.file_name)
SELECT sls_order_dt AS order_day, count(*) FILTER (WHERE NOT late) AS lines,
       CAST(coalesce(sum(sls_sales) FILTER (WHERE NOT late), 0) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE late) AS dropped_late
FROM tagged GROUP BY 1
"""

STREAM_ARRIVAL_MONITOR_SQL = _KEPT_LINES + """
, deliveries AS (
  SELECT file_name, arrived_at, arrived_at > min(arrived_at) OVER (PARTITION BY file_name) AS redelivery
  FROM (SELECT DISTINCT file_name, arrived_at FROM landing_lines))
, all_lines AS (
  SELECT DISTINCT file_name, arrived_at, line_no, line FROM landing_lines)
, data AS (
  SELECT date_trunc('hour', arrived_at) AS h, count(*) AS n FROM (
    SELECT DISTINCT ON (file_name, arrived_at, line_no) * FROM all_lines) x
  WHERE line_no <> 1 AND trim(regexp_replace(line, '\\r$', ''), ' ') <> '' GROUP BY 1)
, bad AS (SELECT date_trunc('hour', arrived_at) AS h, count(*) AS n FROM c WHERE status <> 'good' GROUP BY 1)
, dl AS (SELECT date_trunc('hour', arrived_at) AS h, count(*) AS n, count(*) FILTER (WHERE redelivery) AS r FROM deliveries GROUP BY 1)
SELECT dl.h AS arrival_hour, dl.n AS deliveries, coalesce(data.n, 0) AS data_lines, coalesce(bad.n, 0) AS bad_lines,
       dl.r AS redeliveries
FROM dl LEFT JOIN data ON data.h = dl.h LEFT JOIN bad ON bad.h = dl.h
"""

_WITH_SILVER = """
, s_sales AS (""" + "{sales}" + """)
, s_customers AS (""" + "{customers}" + """)
"""


def _with_silver() -> str:
    from strata.jobs.silver import SILVER_CUSTOMERS_SQL, SILVER_SALES_SQL

    return _LANDED + _WITH_SILVER.format(sales=SILVER_SALES_SQL, customers=SILVER_CUSTOMERS_SQL)


_MERGED_SALES = """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
    FROM landed_sales) WHERE rn = 1 OR sls_ord_num IS NULL OR sls_prd_key IS NULL)
, merged_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
  FROM s_sales b
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.sls_ord_num = b.sls_ord_num AND l.sls_prd_key = b.sls_prd_key)
  UNION ALL
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
  FROM latest)
"""

MERGE_SALES_DELTA_SQL = _with_silver() + _MERGED_SALES + "SELECT * FROM merged_sales"

SALES_REPORTS_SQL = (_with_silver() + _MERGED_SALES).replace(
    "FROM landing_lines", "FROM (SELECT * FROM landing_lines UNION ALL SELECT * FROM landing_returns)"
) + """
, entries AS (
  SELECT 'month' AS report, strftime(date_trunc('month', sls_order_dt), '%Y-%m-%d') AS entry, * FROM merged_sales
  UNION ALL SELECT 'product', sls_prd_key, * FROM merged_sales
  UNION ALL SELECT 'customer', CAST(sls_cust_id AS VARCHAR), * FROM merged_sales)
SELECT report, entry, count(DISTINCT sls_ord_num) AS orders, CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
FROM entries GROUP BY report, entry
"""

UPSERT_CUSTOMER_DELTA_SQL = _with_silver() + """
, candidates AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
         0 AS src, NULL::TIMESTAMP AS arrived_at, NULL::VARCHAR AS file_name, NULL::INTEGER AS line_no
  FROM s_customers
  UNION ALL
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
         1, arrived_at, file_name, line_no
  FROM landed_customers)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, src DESC,
         arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC NULLS LAST) AS rn
  FROM candidates) WHERE rn = 1
"""

CUSTOMER_CHANGE_HISTORY_SQL = _with_silver() + """
, seq AS (
  SELECT cst_id, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
         0 AS src, NULL::TIMESTAMP AS arrived_at, NULL::VARCHAR AS file_name, NULL::INTEGER AS line_no
  FROM s_customers
  UNION ALL
  SELECT cst_id, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, 1, arrived_at, file_name, line_no
  FROM landed_customers)
, marked AS (
  SELECT *, lag(cst_id) OVER w IS NULL
            OR cst_firstname IS DISTINCT FROM lag(cst_firstname) OVER w
            OR cst_lastname IS DISTINCT FROM lag(cst_lastname) OVER w
            OR cst_marital_status IS DISTINCT FROM lag(cst_marital_status) OVER w
            OR cst_gndr IS DISTINCT FROM lag(cst_gndr) OVER w AS is_new
  FROM seq
  WINDOW w AS (PARTITION BY cst_id ORDER BY src, arrived_at NULLS FIRST, file_name NULLS FIRST, line_no NULLS FIRST))
SELECT cst_id, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date AS valid_from,
       lead(cst_create_date) OVER v AS valid_to, lead(1) OVER v IS NULL AS is_current
FROM marked WHERE is_new
WINDOW v AS (PARTITION BY cst_id ORDER BY src, arrived_at NULLS FIRST, file_name NULLS FIRST, line_no NULLS FIRST)
"""


def _changes_sql(table: str, before: str, after: str, keys: list[str], columns: list[str]) -> str:
    """Records that differ between two statements' rows, by comparing sorted lists of values."""
    others = [c for c in columns if c not in keys]
    lists = ", ".join(f"list_sort(list(struct_pack(v := {c}))) AS {c}" for c in others)
    rows = ", ".join(f"{c} := {c}" for c in others)
    side = f"SELECT {', '.join(keys)}, count(*) AS n, {lists}, list_sort(list(struct_pack({rows}))) AS all_rows FROM ({{}}) GROUP BY ALL"
    changed = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in others)
    return f"""
SELECT '{table}' AS table_name, [{', '.join(f'coalesce(a.{k}, b.{k})' for k in keys)}] AS record_key,
       CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       CASE WHEN b.n IS NULL OR a.n IS NULL THEN [] ELSE list_filter([{changed}], lambda c: c IS NOT NULL) END AS changed_columns
FROM ({side.format(before)}) b FULL JOIN ({side.format(after)}) a ON {' AND '.join(f'a.{k} IS NOT DISTINCT FROM b.{k}' for k in keys)}
WHERE a.all_rows IS DISTINCT FROM b.all_rows"""


SNAPSHOT_CHANGES_SQL = _changes_sql(
    "customers", _with_silver() + "SELECT * FROM s_customers", UPSERT_CUSTOMER_DELTA_SQL, ["cst_id"], deltas.CUSTOMER_OUT
) + " UNION ALL " + _changes_sql("sales", _with_silver() + "SELECT * FROM s_sales", MERGE_SALES_DELTA_SQL, deltas.SALES_KEY, deltas.SALES_OUT)
