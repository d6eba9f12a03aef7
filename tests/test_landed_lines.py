"""Landed lines are split and their fields read without doing it again for every use."""

from strata.sources import landing as ld
from strata.streaming.landing_stream import LANDING_SCHEMA


def test_a_line_is_split_once(spark):
    parsed = ld.classify(spark.createDataFrame([], LANDING_SCHEMA))
    for kind in (ld.SALES, ld.CUSTOMER):
        plan = ld.typed_fields(parsed, kind)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1
