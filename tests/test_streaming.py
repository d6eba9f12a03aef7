"""The landing stream gives the batch answer however the input is cut."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from strata.jobs import common, streams
from strata.plans import deltas
from strata.sources import landing as ld
from strata.streaming.landing_stream import LANDING_SCHEMA, LandingStreamSink, run_landing_stream


def _split_landing(spark, folder, parts=4):
    """Write the landing table as several files cut by arrival time."""
    out = tempfile.mkdtemp(prefix="strata-landing-")
    lines = common.landing(spark, folder)
    cuts = lines.select("arrived_at").distinct().orderBy("arrived_at").collect()
    bounds = [cuts[int(len(cuts) * i / parts)]["arrived_at"] for i in range(1, parts)]
    edges = [None, *bounds, None]
    for i in range(parts):
        part = lines
        if edges[i] is not None:
            part = part.where(F.col("arrived_at") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("arrived_at") < F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(out, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(out, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, f"part{i}", src), os.path.join(out, f"landing_lines_{i}.parquet"))
    return out


def _batch_daily(spark, folder, lateness=7):
    """Daily revenue computed delivery by delivery on the driver (reference)."""
    sales = deltas.landed_sales(ld.parsed_lines(common.landing(spark, folder))).where(F.col("sls_order_dt").isNotNull())
    rows = sales.select("arrived_at", "file_name", "sls_order_dt", "sls_sales").collect()
    by_delivery = {}
    for r in rows:
        by_delivery.setdefault((r["arrived_at"], r["file_name"]), []).append(r)
    mark_src = None
    daily = {}
    for key in sorted(by_delivery):
        mark = mark_src - dt.timedelta(days=lateness) if mark_src else None
        for r in by_delivery[key]:
            d = daily.setdefault(r["sls_order_dt"], [0, 0, 0])
            if mark is not None and r["sls_order_dt"] < mark:
                d[2] += 1
            else:
                d[0] += 1
                d[1] += r["sls_sales"] or 0
        m = max(r["sls_order_dt"] for r in by_delivery[key])
        mark_src = m if mark_src is None else max(mark_src, m)
    return sorted((k, *v) for k, v in daily.items())


def test_stream_matches_batch(spark, sf001):
    split = _split_landing(spark, sf001)
    sink = run_landing_stream(spark, split, tempfile.mkdtemp(prefix="strata-stream-"), pattern="landing_lines_*.parquet")
    parsed = ld.parsed_lines(common.landing(spark, sf001))
    want_sales = sorted(rows_of_spark(deltas.landed_sales(parsed).select("file_name", "line_no", *deltas.SALES_OUT)), key=repr)
    assert sorted(rows_of_spark(sink.silver_sales()), key=repr) == want_sales
    got_daily = sorted(rows_of_spark(sink.daily_revenue()))
    assert got_daily == _batch_daily(spark, sf001)
    want_live = sorted(rows_of_spark(deltas.upsert_customers(
        spark.createDataFrame([], ", ".join(f"{c} string" for c in deltas.CUSTOMER_OUT[:-1]) + ", cst_create_date date"),
        deltas.landed_customers(parsed),
    )), key=repr)
    assert sorted(rows_of_spark(sink.live_customers()), key=repr) == want_live


def test_stream_restart_adds_nothing(spark, sf001):
    split = _split_landing(spark, sf001, parts=2)
    state = tempfile.mkdtemp(prefix="strata-stream-")
    first = sorted(rows_of_spark(run_landing_stream(spark, split, state, pattern="landing_lines_*.parquet").silver_sales()), key=repr)
    again = sorted(rows_of_spark(run_landing_stream(spark, split, state, pattern="landing_lines_*.parquet").silver_sales()), key=repr)
    assert first == again


def test_table_of_part_files_with_split_deliveries(spark, sf0001, tmp_path):
    """Part files cut deliveries at any line; nothing is lost or doubled."""
    lines = spark.read.parquet(f"{sf0001}/landing_lines.parquet")
    lines.repartition(3, "line_no").write.parquet(str(tmp_path / "parts" / "landing_lines.parquet"))
    whole = run_landing_stream(spark, sf0001, str(tmp_path / "a"), pattern="landing_lines*.parquet")
    parts = run_landing_stream(spark, str(tmp_path / "parts"), str(tmp_path / "b"), pattern="landing_lines*.parquet")
    expected = sorted(rows_of_spark(whole.silver_sales()), key=repr)
    assert expected and sorted(rows_of_spark(parts.silver_sales()), key=repr) == expected


def test_a_delivery_cut_by_a_batch_is_not_late_to_itself(spark, tmp_path):
    # Made-up delivery: a batch ends after its newest order, the next one brings an old order.
    text = ["header", "SO1,a,1,20240130,0,0,5,1,5", "SO2,a,1,20240101,0,0,7,1,7"]
    rows = [("sales_details_20240201_0000001.csv", dt.datetime(2024, 2, 1), k + 1, line) for k, line in enumerate(text)]
    rows.append(("sales_details_20240202_0000002.csv", dt.datetime(2024, 2, 2), 2, text[2]))
    lines = spark.createDataFrame(rows, LANDING_SCHEMA)
    sink = LandingStreamSink(spark, str(tmp_path))
    sink(lines.where("line_no < 3 and file_name not like '%2.csv'"), 0)
    sink(lines.where("line_no = 3"), 1)
    sink(lines, 2)
    assert sorted(map(tuple, sink.daily_revenue().collect())) == [(dt.date(2024, 1, 1), 1, 7, 1), (dt.date(2024, 1, 30), 1, 5, 0)]


# Made-up deliveries: two sales files, one customer file, and the first sales file once more.
DELIVERIES = {
    ("sales_details_20240201_0000001.csv", dt.datetime(2024, 2, 1, 10)): ["header", "SO1,a,1,20240130,0,0,5,1,5", "SO2,a,1,20240110,0,0,7,1,7"],
    ("sales_details_20240202_0000002.csv", dt.datetime(2024, 2, 2, 10)): ["header", "SO3,b,2,20240101,0,0,9,1,9", "SO4,b"],
    ("cust_info_20240202_0000003.csv", dt.datetime(2024, 2, 2, 10)): ["header", "7,CU7, Ann ,Lee,M,F,2024-02-01"],
    ("sales_details_20240201_0000001.csv", dt.datetime(2024, 2, 3, 10)): ["header", "SO1,a,1,20240130,0,0,5,1,5", "SO2,a,1,20240110,0,0,7,1,7"],
}
RESULTS = {
    "stream_arrival_monitor": [
        (dt.datetime(2024, 2, 1, 10), 1, 2, 0, 0), (dt.datetime(2024, 2, 2, 10), 2, 3, 1, 0), (dt.datetime(2024, 2, 3, 10), 1, 2, 0, 1),
    ],
    "stream_customer_upsert": [("7", "CU7", "Ann", "Lee", "MARRIED", "FEMALE", dt.date(2024, 2, 1))],
    "stream_sales_ingest": [
        ("sales_details_20240201_0000001.csv", 2, "SO1", "a", 1, dt.date(2024, 1, 30), None, None, 5, 1, 5),
        ("sales_details_20240201_0000001.csv", 3, "SO2", "a", 1, dt.date(2024, 1, 10), None, None, 7, 1, 7),
        ("sales_details_20240202_0000002.csv", 2, "SO3", "b", 2, dt.date(2024, 1, 1), None, None, 9, 1, 9),
    ],
    "stream_daily_revenue": [(dt.date(2024, 1, 1), 0, 0, 1), (dt.date(2024, 1, 10), 1, 7, 0), (dt.date(2024, 1, 30), 1, 5, 0)],
}


@pytest.mark.parametrize("job", RESULTS)
def test_small_files_share_a_batch(spark, tmp_path, monkeypatch, job):
    for (name, arrived), lines in DELIVERIES.items():
        rows = [(name, arrived, k + 1, line) for k, line in enumerate(lines)]
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "landing_lines.parquet"))
    monkeypatch.setattr(streams, "new_work_dir", lambda *_: str(tmp_path / "state"))
    assert sorted(map(tuple, getattr(streams, job)(spark, str(tmp_path / "in")).collect())) == RESULTS[job]
    assert {f.name for f in (tmp_path / "state" / "lines").iterdir()} == {"batch=-1", "batch=0"}


def test_a_batch_reads_its_files_once(spark, tmp_path):
    # Made-up delivery; the counter sees every line that Spark takes from the batch.
    rows = [("sales_details_20240201_0000001.csv", dt.datetime(2024, 2, 1), k + 1, f"SO{k},a,1,20240130,0,0,5,1,5") for k in range(50)]
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    sink = LandingStreamSink(spark, str(tmp_path))
    sink(spark.createDataFrame(rows, LANDING_SCHEMA).mapInArrow(count, LANDING_SCHEMA), 0)
    assert (reads.value, sink.silver_sales().count()) == (50, 49)
