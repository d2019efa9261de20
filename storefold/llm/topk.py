"""Exact top-k search by inner product with a pivot-distance index.

Every vector belongs to its nearest pivot and is filed by its distance to it, in
rings of nearly equal distance. By the triangle inequality a query at distance
d from the pivot is at least ``d - outer`` or ``inner - d`` away from everything in
a ring, which bounds the inner product of the ring's vectors. The pivots are
vectors themselves and give each query a score to beat; only rings whose bound
reaches it are searched, so the answer is exact.

Rings are stored as blocks of packed vectors. Blocks, not vectors, meet the
queries, a block of queries at a time, and each meeting returns at most k rows a
query. A vector that is repeated without end fills many blocks and so is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.session import checkpoint_dir

# Pivots are this many vectors, the first in hash order.
PIVOTS = 256
BLOCK_VECTORS = 4_096
BLOCK_QUERIES = 512


def quantized(vector: Column, scale: int = 1024) -> Column:
    """Whole numbers ``floor(scale * x)``; null where the vector or a component is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return F.when(~F.coalesce(odd, F.lit(True)), F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def _matrix(packed: bytes, width: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.int64).reshape(-1, width)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; by floating point only where every partial sum is a whole number below 2**53."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if top < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of one block for each query, ties to the smaller id, a query's own id left out."""
    scores = _scores(queries, vectors)
    out = []
    for q, row in zip(query_ids, scores):
        other = ids != q
        if not other.all():
            row, own = row[other], ids[other]
        else:
            own = ids
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            near = np.flatnonzero(row >= least)
            row, own = row[near], own[near]
        order = np.lexsort((own, -row))[:k]
        out.append(pd.DataFrame({"query_id": q, "vec_id": own[order], "score": row[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distance of every row of ``x`` to every centre."""
    square = (x**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return np.sqrt(np.maximum(0, square - 2 * x @ centres.T))


def _rings(vectors: DataFrame, centres: np.ndarray, parts: int) -> DataFrame:
    """Blocks of vectors that share a pivot and lie in one ring around it."""

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in filter(len, frames):
            x = np.stack(frame["v"].to_numpy()).astype(np.int64)
            far = _distances(x.astype(np.float64), centres)
            near = far.argmin(axis=1)
            yield pd.DataFrame({"id": frame["id"], "v": [r.tobytes() for r in x],
                                "pivot": near, "far": far[np.arange(len(x)), near]})

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pivot, part in frame.groupby("pivot"):
                for at in range(0, len(part), BLOCK_VECTORS):
                    b = part.iloc[at : at + BLOCK_VECTORS]
                    yield pd.DataFrame({"pivot": [pivot], "inner": [b["far"].min()], "outer": [b["far"].max()],
                                        "ids": [b["id"].to_numpy(np.int64).tobytes()], "vectors": [b"".join(b["v"])]})

    # Range partitions go on splitting by id where many vectors lie at one distance.
    return (
        vectors.mapInPandas(assign, "id long, v binary, pivot int, far double")
        .repartitionByRange(parts, "pivot", "far", "id").sortWithinPartitions("pivot", "far", "id")
        .mapInPandas(pack, "pivot int, inner double, outer double, ids binary, vectors binary")
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k best other vectors by inner product.

    Both frames have ``id`` (long) and ``v`` (array of longs, see
    :func:`quantized`). Rows with a null id or vector take no part; shorter
    vectors count as ending in zeros. Repeated rows are vectors of their own, but
    a query never meets its own id and a repeated query is asked once. Equal
    scores go to the smaller id. Queries with fewer than k others get them all.
    """
    checkpoint_dir(vectors.sparkSession)
    known = "id is not null and v is not null"
    vectors, queries = vectors.filter(known), queries.filter(known).dropDuplicates(["id"])
    width, total = vectors.select("v").union(queries.select("v")).agg(F.max(F.size("v")), F.count(F.lit(1))).first()
    width = width or 1
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))).alias("v")
    vectors, queries = vectors.select("id", padded), queries.select("id", padded)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    sample_ids = np.array([r.id for r in sample], dtype=np.int64)
    sample_vectors = np.array([r.v for r in sample], dtype=np.int64).reshape(-1, width)
    centres = sample_vectors.astype(np.float64)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pack queries, each with the k-th best score it gets among the pivots: the score to beat."""
        for frame in frames:
            for at in range(0, len(frame), BLOCK_QUERIES):
                part = frame.iloc[at : at + BLOCK_QUERIES]
                x, own = np.stack(part["v"].to_numpy()).astype(np.int64), part["id"].to_numpy(np.int64)
                scores = _scores(x, sample_vectors).astype(np.float64)
                scores[own[:, None] == sample_ids] = -np.inf
                beat = np.sort(scores, axis=1)[:, -k] if len(sample_ids) > k else np.full(len(x), -np.inf)
                yield pd.DataFrame({"query_ids": [own.tobytes()], "queries": [x.tobytes()], "beat": [beat.tobytes()]})

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                q, own = _matrix(r.queries, width), np.frombuffer(r.query_ids, dtype=np.int64)
                x, ids = _matrix(r.vectors, width), np.frombuffer(r.ids, dtype=np.int64)
                exact = q.astype(np.float64)
                far = _distances(exact, centres[[r.pivot]])[:, 0]
                gap = np.maximum(0, np.maximum(far - r.outer, r.inner - far))
                longest = (x.astype(np.float64) ** 2).sum(axis=1).max()
                # As |q - x| >= gap, q.x is at most (|q|^2 + |x|^2 - gap^2) / 2; the margin covers rounding.
                bound = ((exact**2).sum(axis=1) + longest - gap**2) / 2
                reach = bound + np.abs(bound) * 1e-9 + 1 >= np.frombuffer(r.beat)
                if reach.any():
                    yield _best(q[reach], own[reach], x, ids, k)

    blocks = _rings(vectors, centres, 1 + total // BLOCK_VECTORS).checkpoint()
    n = queries.count()
    asked = queries.repartition(1 + n // BLOCK_QUERIES, "id").mapInPandas(
        ask, "query_ids binary, queries binary, beat binary").checkpoint().coalesce(1 + n // (32 * BLOCK_QUERIES))
    found = blocks.crossJoin(asked).mapInPandas(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
