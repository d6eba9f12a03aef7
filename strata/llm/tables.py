"""Small helpers that the operators share: inputs, work tables, whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strata.session import new_work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 4096) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` into tables of about ``rows``
    rows that never cut a group."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows or held[0][key][0] == batch[key][-1]:
            continue
        table = pa.Table.from_batches(held)
        last = pc.index(pc.equal(table[key], table[key][-1]), True).as_py()
        if last:
            yield table.slice(0, last).combine_chunks()
        rest = table.slice(last).combine_chunks()
        held, count = rest.to_batches(), rest.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
