"""Landing parser jobs agree with their SQL statements."""

import pytest

from compare import assert_same_rows, duck
from strata.jobs import landing, streams

CASES = [
    (landing.ingest_landing_extracts, landing.INGEST_LANDING_SQL),
    (landing.quarantine_malformed_lines, landing.QUARANTINE_SQL),
    (landing.dedupe_redelivered_files, landing.REDELIVERED_FILES_SQL),
    (landing.incremental_landing_load, landing.INGEST_LANDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck(folder), sql)


MORE = [
    (landing.read_extract_csv, landing.READ_EXTRACT_CSV_SQL),
    (landing.late_arrival_report, landing.LATE_ARRIVAL_SQL),
    (streams.stream_sales_ingest, landing.STREAM_SALES_INGEST_SQL),
    (streams.stream_customer_upsert, landing.STREAM_CUSTOMER_UPSERT_SQL),
    (streams.stream_daily_revenue, landing.STREAM_DAILY_REVENUE_SQL),
    (streams.stream_arrival_monitor, landing.STREAM_ARRIVAL_MONITOR_SQL),
    (landing.merge_sales_delta, landing.MERGE_SALES_DELTA_SQL),
    (landing.upsert_customer_delta, landing.UPSERT_CUSTOMER_DELTA_SQL),
    (landing.customer_change_history, landing.CUSTOMER_CHANGE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_more_match_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck(folder), sql)
