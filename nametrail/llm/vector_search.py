"""Exact top-k search by inner product over a vector-approximation file.

Every vector is turned into integers and kept twice: as exact components and
as cells, the components divided by ``CELL``.  A search scans the small cells
first: they bound each score from both sides.  Only vectors whose upper bound
reaches the k-th best score found so far are read exactly, best bound first,
until no remaining bound can reach it.  The result is exact.

Queries run in blocks of ``block_queries``, so what a task holds does not
grow with the number of queries, nor does what the driver holds; each task keeps
k candidates per query and Spark merges those.

Rows without an id and vectors that are null or hold a null or non-finite
component take no part.
Vectors of unequal length are compared over the shorter one.  A repeated id
counts once per row.  Extra columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nametrail.llm.storage import materialize

CELL = 16
SCAN_ROWS = 4096
READ_ROWS = 32
HITS = "query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``vec_id``, the exact components ``floor(scale * x)`` and their cells, for usable vectors."""
    exact = F.transform(F.col(vector_column), lambda x: F.floor(scale * x.cast("double")).cast("long"))
    finite = F.forall(
        F.col(vector_column),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")),
    )
    return (
        vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & F.coalesce(finite, F.lit(False)))
        .select(F.col(id_column).cast("long").alias("vec_id"), exact.alias("exact"))
        .withColumn("cells", F.transform("exact", lambda x: F.floor(x / F.lit(CELL)).cast("int")))
    )


def top_k(index: DataFrame, queries: DataFrame, k: int = 10, block_queries: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of each query with the other rows of ``index``.

    Both inputs come from `quantized`.  Ties go to the smaller ``vec_id``.  A
    query with fewer than ``k`` partners returns them all; without queries the
    result is empty.
    """
    blocks = -(-queries.count() // block_queries)
    dealt = queries.select("vec_id", "exact", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))).alias("block"))
    # Each block's hits are written before the next block is fetched, so the driver holds one block.
    found = [materialize(_search(index, dealt.where(F.col("block") == n).toPandas(), k), "vector-hits") for n in range(blocks)]
    if not found:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.unionAll, found)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(index: DataFrame, block, k: int) -> DataFrame:
    ids = block["vec_id"].to_numpy(np.int64)
    vectors = _matrix(block["exact"].tolist())

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
        for batch in batches:
            for start in range(0, batch.num_rows, SCAN_ROWS):
                best = _scan_cells(batch.slice(start, SCAN_ROWS), ids, vectors, best, k)
        counts = [len(found) for found, _ in best]
        yield pa.record_batch(
            [
                pa.array(np.repeat(ids, counts)),
                pa.array(np.concatenate([found for found, _ in best] or [ids])),
                pa.array(np.concatenate([score for _, score in best] or [ids])),
            ],
            names=["query_id", "vec_id", "score"],
        )

    return index.mapInArrow(scan, HITS)


def _matrix(rows: list) -> np.ndarray:
    """Integer vectors as rows of one matrix, short ones filled with zeros."""
    width = max((len(row) for row in rows), default=0)
    out = np.zeros((len(rows), width), np.int64)
    for at, row in enumerate(rows):
        out[at, : len(row)] = row
    return out


def _column(values: pa.ListArray) -> np.ndarray:
    sizes = np.diff(values.offsets.to_numpy())
    flat = values.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == sizes[0]).all():
        return flat.reshape(len(sizes), sizes[0])
    return _matrix(np.split(flat, np.cumsum(sizes)[:-1]))


def _scan_cells(batch, ids, vectors, best, k):
    """Bounds from the cells, then exact scores in bound order for what can still enter the top k.

    ``exact`` is a view of the batch: only rows that the bounds ask for are touched.
    """
    found = batch.column(0).to_numpy()
    exact, cells = _column(batch.column(1)), _column(batch.column(2))
    width = min(exact.shape[1], vectors.shape[1])
    exact, cells, wanted = exact[:, :width], cells[:, :width], vectors[:, :width]
    wide = float(np.abs(wanted).max(initial=0)) * CELL * (float(np.abs(cells).max(initial=0)) + 2) * max(width, 1) < 2.0**52
    # Scores below 2**52 are exact in floating point, where matrix products are fast.
    kind = np.float64 if wide else object
    floor = CELL * (wanted.astype(kind) @ cells.T.astype(kind))
    reach = (CELL - 1) * np.maximum(wanted, 0).sum(axis=1)
    drop = (CELL - 1) * np.minimum(wanted, 0).sum(axis=1)
    out = []
    for query, row, up, down, wish, (top_ids, top_scores) in zip(ids, floor, reach, drop, wanted, best, strict=True):
        others = np.flatnonzero(found != query)
        lower, upper = row[others] + down, row[others] + up
        if len(others) > k:
            keep = upper >= np.partition(lower, len(others) - k)[len(others) - k]
            others, upper = others[keep], upper[keep]
        order = np.argsort(-upper, kind="stable")
        others, upper = others[order], upper[order]
        for at in range(0, len(others), READ_ROWS):
            if len(top_ids) == k and upper[at] < top_scores[-1]:
                break
            read = others[at : at + READ_ROWS]
            top_ids = np.concatenate([top_ids, found[read]])
            top_scores = np.concatenate([top_scores, exact[read] @ wish])
            first = np.lexsort((top_ids, -top_scores))[:k]
            top_ids, top_scores = top_ids[first], top_scores[first]
        out.append((top_ids, top_scores))
    return out


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth vector of ``embeddings``, against all rows."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    index = materialize(quantized(vectors, "vec_id", "embedding", 1024), "vector-index")
    return top_k(index, index.where(F.col("vec_id") % 100 == 0))
