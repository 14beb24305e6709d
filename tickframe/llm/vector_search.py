"""Exact nearest vectors by inner product, with vector-approximation files.

Vectors are stored twice in a block: exactly, and as 4-bit cells per dimension.  A query
first scans the small cells, which bound every score from both sides, then reads exact
vectors from the highest upper bound on.  It stops when the next bound is below its kth
best score, so the result is exact and few exact vectors are read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.session import ship_package

CELLS = 16
#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096
#: Exact vectors that a query reads at a time.
READ_VECTORS = 32

_SCORES = "query_id long, vec_id long, score long"


class ApproximationFile:
    """A block of integer vectors and their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = self.vectors.min(axis=0)
        self.width = (self.vectors.max(axis=0) - self.low) // CELLS + 1
        self.cells = ((self.vectors - self.low) // self.width).astype(np.uint8)

    def upper_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query and vector the highest possible score, and per query how far the lowest is below it."""
        base = queries @ self.low + np.maximum(queries, 0) @ (self.width - 1)
        slack = np.abs(queries) @ (self.width - 1)
        return (queries * self.width) @ self.cells.T.astype(queries.dtype) + base[:, None], slack

    def nearest(self, query_id: int, query: np.ndarray, upper: np.ndarray, slack: float, k: int) -> list[tuple[float, int]]:
        """The k best (score, id), ties to smaller ids; the query's own row takes no part."""
        others = np.flatnonzero(self.ids != query_id)
        if len(others) > k:
            least = np.partition(upper[others], len(others) - k)[len(others) - k] - slack
            others = others[upper[others] >= least]
        others = others[np.argsort(-upper[others], kind="stable")]
        best: list[tuple[float, int]] = []
        for at in range(0, len(others), READ_VECTORS):
            read = others[at : at + READ_VECTORS]
            if len(best) == k and upper[read[0]] < best[-1][0]:
                break
            scores = self.vectors[read] @ query
            best = sorted([*best, *zip(scores.tolist(), self.ids[read].tolist(), strict=True)], key=lambda x: (-x[0], x[1]))[:k]
        return best


def _matrix(rows: pa.Table, exact_in_floats: bool) -> np.ndarray:
    values = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(rows), -1).astype(np.float64 if exact_in_floats else np.int64)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both sides have ``vec_id`` and ``vector``, an array of integers.  A vector is compared
    with queries of its own length; the row with the query's id is left out.  Null or
    empty vectors and vectors with a null component take no part.  Equal scores go to
    the smaller ``vec_id``, and fewer than ``k`` other vectors are all returned.

    Queries and vectors are dealt into blocks by hash, and every pair of blocks is one
    bounded task, so neither side has to fit into memory anywhere.
    """
    ship_package(queries.sparkSession)

    def usable(df, name):
        whole = F.expr("vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
        return df.where(whole).select(F.col("vec_id").alias(name), "vector", F.size("vector").alias("length"))

    asked, stored = usable(queries, "query_id"), usable(vectors, "vec_id")
    n_asked, n_stored = (max(1, math.ceil(df.count() / size)) for df, size in ((asked, BLOCK_QUERIES), (stored, BLOCK_VECTORS)))

    def dealt(df, key, own, own_blocks, other, other_blocks):
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return df.withColumns({own: F.pmod(F.xxhash64(key), F.lit(own_blocks)).cast("int"), other: every})

    asked = dealt(asked, "query_id", "query_block", n_asked, "vector_block", n_stored)
    stored = dealt(stored, "vec_id", "vector_block", n_stored, "query_block", n_asked)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            largest = [max(abs(int(m.min())), abs(int(m.max()))) for m in (_matrix(left, False), _matrix(right, False))]
            floats = 4 * largest[0] * (largest[1] + 1) * left["length"][0].as_py() < 2**53
            block = ApproximationFile(right["vec_id"].to_numpy(), _matrix(right, floats))
            ids, asked = left["query_id"].to_numpy(), _matrix(left, floats)
            for at in range(0, len(ids), 256):
                upper, slack = block.upper_bounds(asked[at : at + 256])
                for i, query_id in enumerate(ids[at : at + 256].tolist()):
                    best = block.nearest(query_id, asked[at + i], upper[i], slack[i], k)
                    found += [(query_id, vec_id, int(score)) for score, vec_id in best]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    keys = ["length", "query_block", "vector_block"]
    scores = asked.groupBy(keys).cogroup(stored.groupBy(keys)).applyInArrow(search, _SCORES)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vector: str) -> Column:
    """Components x as floor(256 * x); null if the vector is null or holds a null or non-finite component."""
    finite = F.expr(f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    return F.when(finite, F.expr(f"transform({vector}, x -> floor(256 * double(x)))"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, the five others with the highest integer inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", scaled("embedding").alias("vector"))
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors, 5)
