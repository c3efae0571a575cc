"""Exact search for the vectors with the highest inner products.

Queries and data are indexed alike. The upper levels of one cover tree, built from a bounded sample, divide all
vectors into cells. A query is sent only to cells whose ball could hold a score as high as the ``k``-th best of the
sample. There, a task builds a tree over the cell and one over the queries that reached it and walks both together.

Every vector is indexed and the answer is exact. Of equal vectors only the smallest ids can ever be among the best, so
each vector is kept ``k + 1`` times at most, and equal queries are looked up once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.common import discard, stored
from llm.cover_tree import CoverTree, best_products, highest_product

SCALE = 1024
BEST = 10
#: Vectors from which the upper levels of the tree and the first bounds are taken.
SAMPLE = 4096
#: Vectors that one task indexes, and queries that it answers, at a time.
CELL_ROWS = 16_384
QUERY_ROWS = 65_536


def scaled(rows: DataFrame, size: int) -> DataFrame:
    """(vec_id, vector): components times 1024, rounded down, as the bytes of ``size`` doubles.

    Shorter vectors are filled up with zeros. Vectors that are null or hold a null or non-finite component are left out.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            n = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            with np.errstate(over="ignore", invalid="ignore"):
                value = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)) + 0.0
            row = np.repeat(np.arange(len(n)), n)
            table = np.zeros((len(n), size))
            table[row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)] = value
            sound = np.isfinite(table).all(axis=1) & lists.is_valid().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(sound)), _as_bytes(table[sound])],
                                             names=["vec_id", "vector"])

    return rows.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(work, "vec_id long, vector binary")


def _as_bytes(table: np.ndarray) -> pa.Array:
    at = pa.array(np.arange(len(table) + 1) * table.shape[1] * 8, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(table), [None, at.buffers()[1], pa.py_buffer(table.tobytes())])


def _as_table(vectors, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(-1, size)


def top_products(rows: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows, a query's own left out, with the highest inner products.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Ranks start at 1; of equal scores the
    smaller id comes first. A query has fewer results only if there are fewer vectors, and none without any. A repeated
    query row is answered once, and repeated rows count as one vector. Scores are exact as long as two vectors'
    lengths, times 1024 each, multiply to less than 2**53.
    """
    spark = rows.sparkSession
    size = max([r[0] or 1 for t in (rows, queries) for r in t.agg(F.max(F.size("embedding"))).collect()] + [1])
    same = Window.partitionBy("vector").orderBy("vec_id")
    points = stored(scaled(rows, size).distinct().withColumn("copy", F.row_number().over(same))
                    .where(F.col("copy") <= k + 1).drop("copy"))
    total = points.count()
    step = max(1, round(total / SAMPLE))
    sample = _as_table([bytes(r[0]) for r in points.where(F.pmod(F.xxhash64("vec_id"), F.lit(step)) == 0)
                        .select("vector").collect()], size)
    top = CoverTree(sample, leaf=max(1, round(len(sample) * CELL_ROWS / max(total, 1))))
    leaves = np.flatnonzero(top.is_leaf)
    centres = top.centre[leaves]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = (centres ** 2).sum(axis=1) / 2
        for batch in batches:
            table = _as_table(batch.column(1).to_pylist(), size)
            cell = (half - table @ centres.T).argmin(axis=1)
            away = np.linalg.norm(table - centres[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)],
                                             names=["vec_id", "vector", "cell", "away"])

    placed = stored(points.mapInArrow(place, "vec_id long, vector binary, cell long, away double"))
    found = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("away"))
             .collect()}   # no more rows than the sample has
    cells = np.array(sorted(found), dtype=np.int64)
    radii = np.array([found[c]["away"] for c in cells])
    parts = np.array([-(-found[c]["n"] // CELL_ROWS) for c in cells], dtype=np.int64)
    balls, lengths = centres[cells], np.linalg.norm(centres[cells], axis=1)

    asked = stored(scaled(queries, size).distinct())
    single = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                table = _as_table(part.column(0).to_pylist(), size)
                low = np.full(len(table), -np.inf)
                if len(sample) > k:
                    low = np.partition(table @ sample.T, len(sample) - k - 1, axis=1)[:, len(sample) - k - 1]
                length = np.linalg.norm(table, axis=1)
                reach = [cells[highest_product(table[i], length[i], 0.0, balls, lengths, radii) >= low[i]]
                         for i in range(len(table))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(low), pa.array(reach, pa.list_(pa.int64()))],
                                                 names=["vector", "query", "low", "cells"])

    sizes = spark.createDataFrame([(int(c), int(p)) for c, p in zip(cells, parts)], "cell long, parts long")
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")
    sent = (single.mapInArrow(send, "vector binary, query long, low double, cells array<long>")
            .select("query", "vector", "low", block, F.explode("cells").alias("cell")).join(F.broadcast(sizes), "cell")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"))
    dealt = (placed.join(F.broadcast(sizes), "cell")
             .select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")))

    def answer(data: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        query, ids, score = best_products(_as_table(asking["vector"], size), asking["low"].to_numpy(),
                                          _as_table(data["vector"], size), data["vec_id"].to_numpy(), k + 1)
        return pd.DataFrame({"query": asking["query"].to_numpy()[query], "vec_id": ids, "score": score.astype(np.int64)})

    where = ["cell", "part", "block"]
    near = dealt.groupBy(*where).cogroup(sent.groupBy(*where)).applyInPandas(answer, "query long, vec_id long, score long")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = (near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).groupBy("query")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))).alias("found")))
    owners = asked.join(single, "vector").select(F.col("vec_id").alias("query_id"), "query")
    own = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    result = stored(owners.join(lists, "query").select("query_id", F.posexplode(own).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"),
        (-F.col("hit.less")).alias("score")))
    discard(points, placed, asked)
    return result


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every vector whose id is divisible by 100, among all other vectors."""
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return top_products(rows, rows.where(F.col("vec_id") % 100 == 0))
