"""Exact top-k search by inner product over Voronoi cells.

Vectors are divided among the cells of a few pivots.  Each cell is summed up by
its largest distance from the pivot and its nearest few.  From these summaries
alone every query gets a score that its result surely reaches, and from that the
distance at which a vector of any cell can first matter to it.  Vectors are sent
only to the groups of queries for which they can matter, in slices of bounded
size; each slice is solved by itself and the best of all slices are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read, settle, whole_groups

PIVOTS = 128
GROUP_QUERIES = 2000
SLICE = 20_000
SCALE = 1024


def whole_components(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: every component x as ``floor(1024 * x)``.  Left out are
    vectors that are NULL or empty or hold a NULL, infinite or NaN component."""
    usable = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))"
    scaled = F.expr(f"transform(embedding, x -> cast(floor({SCALE} * double(x)) as long))")
    return vectors.where(usable).select("vec_id", scaled.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(column), width)
    rows = np.zeros((len(column), width), dtype=np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, by floating point only where that is exact."""
    reach = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if reach < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def top_matches(vectors: DataFrame, queries: str, k: int = 10) -> DataFrame:
    """For each row of ``vectors(vec_id, vector array<long>)`` that meets the SQL
    condition ``queries``, the ``k`` other rows with the highest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller vec_id, and a query has fewer rows if there are fewer vectors.  A
    shorter vector counts as filled up with zeros.  Rows that repeat a vec_id
    count once."""
    spark = vectors.sparkSession
    vectors = vectors.dropDuplicates(["vec_id"])
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = "query_id long, rank int, vec_id long, score long"
    if not width:
        return spark.createDataFrame([], schema)
    pivots = _matrix(drawn["vector"].combine_chunks(), width).astype(np.float64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"], width).astype(np.float64)
            near = ((pivots**2).sum(axis=1) - 2 * x @ pivots.T).argmin(axis=1)
            away = np.linalg.norm(x - pivots[near], axis=1)
            columns = [batch["vec_id"], batch["vector"], pa.array(near), pa.array(away), batch["asks"]]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cell", "away", "asks"])

    marked = vectors.withColumn("asks", F.expr(f"coalesce({queries}, false)"))
    placed = settle(marked.mapInArrow(assign, "vec_id long, vector array<long>, cell long, away double, asks boolean"), "cells")

    # One row for each cell; the nearest k + 1, as one of them may be the query itself.
    by_distance = Window.partitionBy("cell").orderBy("away", "vec_id")
    near = placed.select("cell", "away", "vec_id").withColumn("n", F.row_number().over(by_distance)).where(F.col("n") <= k + 1)
    nearest = near.groupBy("cell").agg(F.array_sort(F.collect_list("away")).alias("nearest"))
    cells = placed.groupBy("cell").agg(F.max("away").alias("farthest"), F.count_if("asks").alias("asked"))
    summary = cells.join(nearest, "cell").toPandas().set_index("cell")

    # Cells in the order of their pivots along the main direction, cut into groups of queries.
    line = (pivots - pivots.mean(axis=0)) @ np.linalg.svd(pivots - pivots.mean(axis=0), full_matrices=False)[2][0]
    asked = summary["asked"].reindex(range(len(pivots)), fill_value=0).to_numpy()
    order = np.argsort(line, kind="stable")
    group = np.zeros(len(pivots), dtype=np.int64)
    group[order] = (np.cumsum(asked[order]) - asked[order]) // GROUP_QUERIES
    groups = int(group.max()) + 1
    close = [(cell, away) for cell, row in summary["nearest"].items() for away in row]
    cell_of, away_of = np.array([c for c, _ in close], dtype=np.int64), np.array([a for _, a in close])

    def reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full((groups, len(pivots)), np.inf)
        for batch in batches:
            q = _matrix(batch["vector"], width).astype(np.float64)
            length = np.maximum(np.linalg.norm(q, axis=1, keepdims=True), 1e-9)
            middle = q @ pivots.T
            sure = np.sort(middle[:, cell_of] - length * away_of, axis=1)
            floor = sure[:, -(k + 1)] if sure.shape[1] > k else np.full(len(q), -np.inf)
            np.minimum.at(least, group[batch["cell"].to_numpy()], (floor[:, None] - middle) / length)
        g, c = np.nonzero(least < np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(g), pa.array(c), pa.array(least[g, c])], ["g", "cell", "reach"])

    asks = placed.where("asks")
    found = asks.mapInArrow(reaches, "g long, cell long, reach double").groupBy("g", "cell").agg(F.min("reach").alias("reach")).toPandas()
    reach = np.full((groups, len(pivots)), np.inf)
    reach[found["g"], found["cell"]] = found["reach"] - 1e-6 * (1 + found["reach"].abs())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, g = np.nonzero(batch["away"].to_numpy()[:, None] >= reach.T[batch["cell"].to_numpy()])
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(row)), batch["vector"].take(pa.array(row)), pa.array(g)], ["vec_id", "vector", "g"])

    sent = settle(placed.mapInArrow(send, "vec_id long, vector array<long>, g long"), "sent")
    slices = {r["g"]: -(-r["n"] // SLICE) for r in sent.groupBy("g").agg(F.count("*").alias("n")).collect()}
    parts = F.create_map(*[F.lit(x) for pair in slices.items() for x in pair]) if slices else F.create_map(F.lit(0), F.lit(1))
    groups_of = F.element_at(F.array(*[F.lit(int(g)) for g in group]), (F.col("cell") + 1).cast("int"))
    data = sent.select("vec_id", "vector", F.lit(False).alias("asks"), "g", F.pmod(F.xxhash64("vec_id"), parts[F.col("g")]).alias("s"))
    asks = asks.select("vec_id", "vector", "asks", groups_of.cast("long").alias("g"))
    asks = asks.withColumn("s", F.explode(F.sequence(F.lit(0).cast("long"), parts[F.col("g")].cast("long") - 1)))
    tasks = data.union(asks).withColumn("task", F.col("g") * (1 << 32) + F.col("s"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 1):
            x, ids = _matrix(table["vector"].combine_chunks(), width), table["vec_id"].to_numpy()
            task, ask = table["task"].to_numpy(), table["asks"].to_numpy()
            out = []
            for t in np.unique(task):
                q, d = np.flatnonzero((task == t) & ask), np.flatnonzero((task == t) & ~ask)
                d = d[np.argsort(ids[d])]
                for some in np.array_split(q, max(1, len(q) // 256)):
                    scores = _products(x[some], x[d])
                    scores[ids[some][:, None] == ids[d]] = np.iinfo(np.int64).min
                    for row, one in zip(scores, ids[some].tolist(), strict=True):
                        least = np.partition(row, -k)[-k] if len(row) > k else np.iinfo(np.int64).min
                        best = np.flatnonzero((row >= least) & (row > np.iinfo(np.int64).min))
                        best = best[np.argsort(-row[best], kind="stable")][:k]
                        out.extend((one, int(ids[d[b]]), int(row[b])) for b in best)
            columns = zip(*out, strict=True) if out else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    solved = tasks.select("vec_id", "vector", "asks", "task").repartition("task").sortWithinPartitions("task")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = solved.mapInArrow(solve, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_matches(whole_components(read(spark, folder, "embeddings")), "vec_id % 100 = 0")
