"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, and each half is assigned to the nearest of its
own centroids; a cell of the index is a pair of centroids. A query visits cells in
the order of their summed distance, which a heap yields without ranking all of
them, until it has met enough entries, and those are reranked by exact cosine.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.sources.tables import read_table

BLOCK = 2048


def centroids(points: np.ndarray, count: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """k-means centroids of ``points``; a centroid without points moves to a random one."""
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        own = squared_distances(points, centres).argmin(1)
        sizes = np.bincount(own, minlength=len(centres))
        for axis in range(points.shape[1]):
            centres[:, axis] = np.bincount(own, points[:, axis], len(centres)) / np.maximum(sizes, 1)
        lost = np.flatnonzero(sizes == 0)
        centres[lost] = points[rng.integers(0, len(points), len(lost))]
    return centres


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Non-empty cells in order of ``first[i] + second[j]`` until they hold
    ``wanted`` entries, or all of them."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, met = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and met < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if sizes[cell]:
            cells.append(cell)
            met += int(sizes[cell])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding", share: float = 0.6, least: int = 5000, sample: int = 20_000,
                    cell_entries: int = 20) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``count`` vectors of largest cosine for
    each query, nearest first, ties to the smaller id.

    ``queries`` are rows of ``vectors``; a row is never its own neighbour. Rows whose
    id is NULL or whose vector is NULL, zero, or holds NULL or non-finite components
    take no part, nor do vectors of another length than the most common one. Equal
    vectors are one entry that keeps its ``count + 1`` smallest ids, all that a result
    can name. Centroids are fitted on ``sample`` entries and all entries are indexed.
    A query looks at this ``share`` of them, and at ``least`` this many; vectors with less structure need a larger
    one for the same recall, and at 1 the search is exact. Blocks of ``BLOCK`` entries
    and queries are compared at a time, however full a cell is.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], f"query_id {vectors.schema[id_column].dataType.simpleString()}, rank int, "
                                      f"{id_column} {vectors.schema[id_column].dataType.simpleString()}, score double")

    def usable(rows: DataFrame) -> DataFrame:
        fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & fit & F.exists("vector", lambda x: x != 0)).distinct()

    rows = usable(vectors)
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return empty
    rows = rows.where(F.size("vector") == width["width"])
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = stage(rows.withColumn("n", smallest).where(F.col("n") <= count + 1).groupBy("vector")
                    .agg(F.sort_array(F.collect_list("id")).alias("ids")), "entries")
    total, half = entries.count(), width["width"] // 2
    seen = entries.orderBy(F.xxhash64("vector")).limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    points = unit(matrix(seen))
    number = max(1, min(1024, len(points), round(math.sqrt(total / cell_entries))))
    books = centroids(points[:, :half], number), centroids(points[:, half:], number)

    def assign(batches):
        for batch in batches:
            if len(batch):
                points = unit(matrix(batch["vector"]))
                a, b = (squared_distances(p, c).argmin(1) for p, c in zip((points[:, :half], points[:, half:]), books))
                yield batch.append_column("cell", pa.array(a * number + b, pa.int32()))

    ids = entries.schema["ids"].dataType.simpleString()
    entries = stage(entries.mapInArrow(assign, f"vector array<double>, ids {ids}, cell int"), "index")
    sizes = np.zeros(number * number, np.int64)
    for row in entries.groupBy("cell").count().toLocalIterator():
        sizes[row["cell"]] = row["count"]

    def visit(batches):
        for batch in batches:
            if len(batch):
                points = unit(matrix(batch["vector"]))
                near = [squared_distances(p, c) for p, c in zip((points[:, :half], points[:, half:]), books)]
                lines = []
                for first, second in zip(*near):
                    cells = np.sort(visited_cells(first, second, sizes, max(least, math.ceil(share * total))))
                    line, at = np.unique(cells // number, return_index=True)
                    lines.append([{"line": i, "cells": c} for i, c in zip(line.tolist(), np.split(cells, at[1:]))])
                yield batch.append_column("lines", pa.array(lines, pa.list_(pa.struct(
                    [("line", pa.int32()), ("cells", pa.list_(pa.int32()))]))))

    asked = usable(queries).where(F.size("vector") == width["width"])
    visits = asked.select("vector").distinct().mapInArrow(
        visit, "vector array<double>, lines array<struct<line int, cells array<int>>>")
    visits = stage(visits.select("vector", F.xxhash64("vector").alias("query"), F.inline("lines")), "visits")
    entries = entries.withColumn("line", F.expr(f"cell div {number}").cast("int"))
    met = visits.groupBy("line").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("q"))
    parts = entries.groupBy("line").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("e")).join(met, "line")

    def block(key, parts: str):
        return F.pmod(key, parts).cast("int")

    def every(parts: str):
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    left = entries.join(parts, "line").select("line", "vector", "ids", "cell", every("q").alias("j"),
                                              block(F.xxhash64("vector"), "e").alias("i"))
    right = visits.join(parts, "line").select("line", "vector", "query", "cells", every("e").alias("i"),
                                              block(F.col("query"), "q").alias("j"))

    def rerank(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query": [], "id": [], "score": []}
        if len(held) and len(asked):
            score = unit(matrix(asked["vector"].combine_chunks())) @ unit(matrix(held["vector"].combine_chunks())).T
            cell, cells = held["cell"].to_numpy(), asked["cells"].to_pylist()
            ids = held["ids"].to_pylist()
            low = np.array([x[0] for x in ids])
            for query, row, own in zip(asked["query"].to_pylist(), score, cells):
                met = np.flatnonzero(np.isin(cell, own))
                if len(met) > count:
                    met = met[row[met] >= np.partition(row[met], -count - 1)[-count - 1]]
                for at in met[np.lexsort((low[met], -row[met]))][:count + 1]:
                    for one in ids[at]:
                        found["query"].append(query)
                        found["id"].append(one)
                        found["score"].append(row[at])
        return pa.table(found, schema=pa.schema([("query", pa.int64()), ("id", held["ids"].type.value_type),
                                                 ("score", pa.float64())]))

    kind = vectors.schema[id_column].dataType.simpleString()
    found = left.groupBy("line", "i", "j").cogroup(right.groupBy("line", "i", "j")).applyInArrow(
        rerank, f"query long, id {kind}, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = stage(found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= count + 1).drop("n"), "neighbours")
    mine = asked.select(F.col("id").alias("query_id"), F.xxhash64("vector").alias("query"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (mine.join(found, "query").where("id <> query_id").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_column), "score"))


def run_nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
