"""The incremental landing loader ends with the one-shot answer however the
runs are split or stopped."""

import tempfile

from pyspark.sql import functions as F

from compare import rows_of_spark
from strata.jobs import common
from strata.plans.incremental import LandingLoader
from strata.sources import landing as ld


def test_growing_runs_with_a_stop_equal_one_full_load(spark, odd):
    landing = common.landing(spark, odd)
    times = [r[0] for r in landing.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]
    loader = LandingLoader(spark, tempfile.mkdtemp(prefix="strata-incr-"))
    loader.run(landing.where(F.col("arrived_at") < F.lit(cut1)))
    grown = landing.where(F.col("arrived_at") < F.lit(cut2))
    loader.run(grown, stop_before_commit=True)
    loader.run(grown)
    loader.run(landing)
    loader.run(landing)
    want = sorted(rows_of_spark(ld.good_records(ld.parsed_lines(landing))), key=repr)
    assert sorted(rows_of_spark(loader.records()), key=repr) == want
    typed = ld.typed_fields(ld.parsed_lines(landing), ld.SALES, keep=["file_name", "line_no", "arrived_at"])
    assert sorted(rows_of_spark(loader.bronze_delta(ld.SALES)), key=repr) == sorted(rows_of_spark(typed), key=repr)
