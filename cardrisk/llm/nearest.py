"""Exact top-k inner-product search as a Voronoi join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.vectors import matrix
from cardrisk.llm.words import prepare
from cardrisk.sources.sinks import materialized

#: Rows of data and of queries that meet in one task.
DATA_BLOCK, QUERY_BLOCK = 20_000, 5_000
EXACT = 2.0**53


def scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond 64 bits stop at the greatest and least number."""
    if np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1] < EXACT:
        return (queries @ data.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(data).T, -(2**63), 2**63 - 1).astype(np.int64)


def _answers(queries: DataFrame, data: DataFrame, sizes: dict[int, int], k: int) -> DataFrame:
    """The best ``k`` data rows of each block for every query that visits the block's cell."""
    visits = {r["cell"]: r["count"] for r in queries.groupBy("cell").count().collect()}  # a row per cell
    blocks = lambda counts, size: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, -(-n // size))]), F.col("cell")), F.lit(1)) if counts else F.lit(1)
    data_blocks, query_blocks = blocks(sizes, DATA_BLOCK), blocks(visits, QUERY_BLOCK)
    dealt = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    queries = queries.withColumn("query_block", dealt(query_blocks)).withColumn("block", every(data_blocks))
    data = data.where(F.col("cell").isin(list(visits))).withColumn("block", dealt(data_blocks)).withColumn("query_block", every(query_blocks))
    key = ["cell", "block", "query_block"]

    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            held = held.sort_values("id", kind="stable")
            ids, rows = held["id"].to_numpy(), matrix(held["v"])
            width = max(rows.shape[1], asked["v"].map(len).max())
            rows, wanted = matrix(held["v"], width), matrix(asked["v"], width)
            for low in range(0, len(asked), 256):
                found = scores(wanted[low : low + 256], rows)
                for query, score in zip(asked["id"].iloc[low : low + 256], found):
                    others = np.flatnonzero(ids != query)
                    own = score[others]
                    if len(own) > k:
                        near = np.flatnonzero(own >= np.partition(own, len(own) - k)[len(own) - k])
                        others, own = others[near], own[near]
                    best = np.argsort(-own, kind="stable")[:k]  # rows are in order of id, so ties are too
                    out.append(pd.DataFrame({"query_id": query, "id": ids[others[best]], "score": own[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    return queries.select("id", "v", *key).groupBy(*key).cogroup(data.select("id", "v", *key).groupBy(*key)).applyInPandas(run, "query_id long, id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, max_pivots: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ``id`` and ``v`` (array of whole numbers as doubles); ``is_query`` picks the
    queries by ``id``.  Every row goes to the cell of its nearest pivot; pivots are at
    most ``max_pivots`` rows chosen by hash and decide only where work is done.  A query
    is first answered in its own cell.  A cell with pivot p and radius r holds no inner
    product above ``q.p + |q| r``, so the query then visits only cells whose bound reaches its k-th
    score so far.  Large cells are split into blocks.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller id.  Rows that
    share the query's id are never its answers, and a repeated query row asks once; an empty table gives no rows.
    """
    prepare(vectors.sparkSession)
    n = vectors.count()
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(max(1, min(max_pivots, n // 4096))).select("v").toPandas()
    if not len(chosen):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    pivots = matrix(chosen["v"])

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = matrix(rows["v"], pivots.shape[1])
            p = np.pad(pivots, ((0, 0), (0, x.shape[1] - pivots.shape[1])))
            cell = np.argmin((p**2).sum(axis=1) - 2 * x @ p.T, axis=1)
            yield rows.assign(cell=cell.astype(np.int32), away=np.sqrt(((x - p[cell]) ** 2).sum(axis=1)))

    placed = materialized(vectors.select("id", "v").mapInPandas(near, "id long, v array<double>, cell int, away double"), "vector-cells")
    summary = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).toPandas()
    sizes = dict(zip(summary["cell"].tolist(), summary["n"].tolist()))
    queries = placed.where(is_query).dropDuplicates(["id", "v"])  # a repeated row would give each answer again
    first = materialized(_answers(queries, placed, sizes, k), "own-cell-answers")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    least = first.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    cells, radius = summary["cell"].to_numpy(), summary["radius"].to_numpy()

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = matrix(rows["v"], pivots.shape[1])
            p = np.pad(pivots, ((0, 0), (0, x.shape[1] - pivots.shape[1])))[cells]
            size = np.sqrt((x**2).sum(axis=1))[:, None]
            bound = x @ p.T + size * radius
            slack = 1e-9 * size * (radius + np.sqrt((p**2).sum(axis=1))) + 1e-6
            query, cell = np.nonzero((bound + slack >= rows["least"].fillna(-np.inf).to_numpy()[:, None]) & (cells != rows["cell"].to_numpy()[:, None]))
            yield pd.DataFrame({"id": rows["id"].to_numpy()[query], "v": rows["v"].to_numpy()[query], "cell": cells[cell]})

    further = queries.join(least, "id", "left").select("id", "v", "cell", F.col("least").cast("double").alias("least"))
    further = materialized(further.mapInPandas(visit, "id long, v array<double>, cell int"), "further-visits")
    answers = first.union(_answers(further, placed, sizes, k)).withColumn("rank", F.row_number().over(ranked))
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
