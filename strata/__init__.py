"""strata: a PySpark medallion warehouse for CRM and ERP extracts.

Raw extracts land in a bronze layer, are cleansed into a silver layer, checked
by data-quality rules, and shaped into a gold star schema with reports.  Every
step is a DataFrame transformation built from Spark SQL built-ins, so the same
code runs on a laptop or a cluster.

Sub-packages:

* ``functions``  Column-level cleansing rules (``Column -> Column``).
* ``operators``  Reusable DataFrame operators: history windows, quality checks,
  profiles, sketches, graph iterations.
* ``sources``    Readers for extracts (Parquet or CSV) and landed delta lines.
* ``plans``      The warehouse model: silver and gold tables, reports, merges,
  mining, and the layer loads with atomic table replacement.
* ``streaming``  Structured Streaming jobs over landed delta lines.
* ``jobs``       Ready-to-run jobs, each ``(spark, folder) -> DataFrame``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
