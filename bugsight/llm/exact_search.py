"""Exact top-k search by inner product over a vector-approximation file.

Vectors lie in blocks.  The file holds each block twice, in columns of their
own: as cells, one byte per component, and exactly.  A search has two steps:

1. Every block of queries meets the cells of every block of vectors.  Cells
   bound each score from both sides.  Of a meeting, each query keeps its k best
   lower bounds and the highest upper bound.  Over all blocks, the k-th best
   lower bound is a score that the query's results reach for certain.
2. Only blocks whose upper bound reaches that score are read exactly, and of
   them only the vectors whose own bound does, highest first, until no other
   can be among the k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsight.llm.components import stored

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1_024
#: Queries whose bounds a task holds at once.
STEP = 64

_BLOCK = "width int, ids binary, vectors binary, least long, shift int, cells binary"


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """For each query its k best vectors: query_id, rank (from 1), vec_id, score and exact_reads.

    Components count as floor(scale * x); the score is the inner product.  Equal
    scores go by the smaller id.  A row is never found for its own id.  Rows
    with a null id or vector, or with a null or non-finite component, take no
    part; vectors of different lengths don't meet.  Of several queries with one
    id, one counts; several vectors with one id are all candidates.  Products of
    components and their sums must fit 64-bit integers.  exact_reads is the
    number of vectors that were read exactly for the query.
    """
    vector = vectors[f"`{vector_col}`"].cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(vectors[f"`{id_col}`"].cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & whole & (F.size("vector") > 0))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))))
    asked = stored(rows.where("asks").dropDuplicates(["id"]).select("id", "vector"), "queries")
    file = stored(_in_blocks(rows.select("id", "vector"), BLOCK_VECTORS), "vectors")
    queries = stored(_in_blocks(asked, BLOCK_QUERIES), "query-blocks").select(
        F.col("block").alias("q_block"), F.col("width").alias("q_width"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    # Widths are compared inside the tasks: as a join condition, they would send all blocks of the usual width to one task.
    bounds = stored(file.drop("vectors").crossJoin(queries).mapInArrow(
        lambda b: _scanned(b, k), "block long, q_block long, query_id long, highest double, lowest array<double>"), "bounds")
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("low"))
    certain = (bounds.select("query_id", F.explode("lowest").alias("low")).withColumn("nth", F.row_number().over(by_bound))
               .where(F.col("nth") <= k).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("low")).alias("certain")))
    to_read = (bounds.drop("lowest").join(certain, "query_id").where("certain is null or highest >= certain")
               .join(asked.withColumnRenamed("id", "query_id"), "query_id")
               .groupBy("block", "q_block").agg(F.collect_list(F.struct("query_id", "certain", "vector")).alias("asking")))
    best = file.join(to_read, "block").select(*file.columns, "asking").mapInArrow(
        lambda b: _read(b, k), "query_id long, vec_id long, score long, reads long")
    query = Window.partitionBy("query_id")
    return (best.withColumn("exact_reads", F.sum("reads").over(query))
            .withColumn("rank", F.row_number().over(query.orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score", "exact_reads"))


def _in_blocks(rows: DataFrame, size: int) -> DataFrame:
    return rows.mapInArrow(lambda b: _blocks(b, size), _BLOCK).withColumn("block", F.monotonically_increasing_id())


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Ids, exact vectors and cells, packed by width into blocks of at most this size."""
    held: dict[int, tuple[list, list]] = {}

    def packed(width: int) -> pa.RecordBatch:
        ids, rows = held.pop(width)
        vectors = np.array(rows, np.int64)
        least, shift, cells = in_cells(vectors)
        return pa.RecordBatch.from_pydict({
            "width": pa.array([width], pa.int32()), "ids": [np.array(ids, np.int64).tobytes()], "vectors": [vectors.tobytes()],
            "least": pa.array([least], pa.int64()), "shift": pa.array([shift], pa.int32()), "cells": [cells.tobytes()]})

    for batch in batches:
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            row = vector.values.to_numpy(zero_copy_only=False)
            ids, rows = held.setdefault(len(row), ([], []))
            ids.append(i)
            rows.append(row)
            if len(ids) == size:
                yield packed(len(row))
    for width in list(held):
        yield packed(width)


def in_cells(vectors: np.ndarray) -> tuple[int, int, np.ndarray]:
    """The least component, the bits left out and each component's cell: component = least + (cell << shift) + what is left out."""
    least = int(vectors.min())
    shift = max(0, (int(vectors.max()) - least).bit_length() - 8)
    return least, shift, ((vectors - least) >> shift).astype(np.uint8)


def score_bounds(cells: np.ndarray, least: int, shift: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and the highest score that each query can have with each vector, by the vectors' cells."""
    queries = queries.astype(np.float64)
    corner = (queries @ cells.T) * float(1 << shift) + queries.sum(axis=1, keepdims=True) * least
    left_out = float((1 << shift) - 1)
    rounding = 1e-9 * np.abs(queries).sum(axis=1, keepdims=True) * (abs(least) + float(256 << shift)) + 1e-6
    return (corner + np.minimum(queries, 0).sum(axis=1, keepdims=True) * left_out - rounding,
            corner + np.maximum(queries, 0).sum(axis=1, keepdims=True) * left_out + rounding)


def _scanned(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """For each query of a meeting the highest upper bound and the k best lower bounds."""
    names = ["block", "q_block", "query_id", "highest", "lowest"]
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            if row["width"] != row["q_width"]:
                continue
            ids, asking, queries = (np.frombuffer(row[c], np.int64) for c in ("ids", "q_ids", "q_vectors"))
            cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, row["width"]).astype(np.float64)
            queries = queries.reshape(-1, row["width"])
            for start in range(0, len(queries), STEP):
                asked = asking[start : start + STEP]
                low, high = score_bounds(cells, row["least"], row["shift"], queries[start : start + STEP])
                own = asked[:, None] == ids
                low[own] = high[own] = -np.inf
                best = np.partition(low, -k, axis=1)[:, -k:] if len(ids) > k else low
                found = np.isfinite(high.max(axis=1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(found.sum(), row["block"])), pa.array(np.full(found.sum(), row["q_block"])), pa.array(asked[found]),
                    pa.array(high.max(axis=1)[found]), pa.array([b[np.isfinite(b)] for b in best[found]], pa.list_(pa.float64()))], names=names)


def _read(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            ids, vectors = (np.frombuffer(row[c], np.int64) for c in ("ids", "vectors"))
            cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, row["width"]).astype(np.float64)
            vectors = vectors.reshape(-1, row["width"])
            for start in range(0, len(row["asking"]), STEP):
                asking = [a for a in row["asking"][start : start + STEP] if len(a["vector"]) == row["width"]]
                queries = np.array([a["vector"] for a in asking], np.int64).reshape(-1, row["width"])
                _, high = score_bounds(cells, row["least"], row["shift"], queries)
                for asked, query, bound in zip(asking, queries, high, strict=True):
                    bound[ids == asked["query_id"]] = -np.inf
                    certain = -np.inf if asked["certain"] is None else asked["certain"]
                    best, scores, reads = best_by_bound(ids, vectors, query, bound, certain, k)
                    yield pa.RecordBatch.from_pydict({
                        "query_id": np.full(len(best), asked["query_id"]), "vec_id": best, "score": scores,
                        "reads": np.where(np.arange(len(best)) == 0, reads, 0)})


def best_by_bound(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, bound: np.ndarray, certain: float, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the k best vectors whose upper bound reaches a score that is certain, and how many were read."""
    near = np.flatnonzero((bound >= certain) & np.isfinite(bound))
    near = near[np.argsort(-bound[near], kind="stable")]
    scores = np.empty(0, np.int64)
    while len(scores) < len(near):
        if len(scores) >= k and bound[near[len(scores)]] < np.partition(scores, -k)[-k]:
            break
        scores = np.concatenate([scores, vectors[near[len(scores) : len(scores) + k]] @ query])
    near = near[: len(scores)]
    top = np.lexsort((ids[near], -scores))[:k]
    return ids[near[top]], scores[top], len(scores)
