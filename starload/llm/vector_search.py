"""Exact top-k search by inner product with segment statistics.

A vector is cut into equal segments, each summed up by its mean and deviation.
For two vectors the inner product of a segment is at most

    length * (mean * mean' + deviation * deviation')

so the statistics alone bound the score from above, which bounds the distance
from below. A coarse bound with few segments comes first, a finer one follows
for what survives, and exact products are computed only for candidates whose
bound still reaches the query's k-th best score so far.

Vectors travel as blocks: Spark brings blocks of queries and blocks of
candidates together, each pair is one bounded piece of matrix work that returns at most
k candidates per query, and a ranking merges these.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tables import written

_BLOCK_SCHEMA = "block_no long, width int, ids binary, vectors binary"
#: Query blocks that meet a candidate block in one task at a time.
CELL_QUERY_BLOCKS = 16


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each segment, so that the product of two
    rows bounds the inner product of their vectors from above."""
    parts = np.array_split(vectors.astype(float), min(segments, vectors.shape[1]), axis=1)
    length = np.sqrt([p.shape[1] for p in parts])
    mean = np.stack([p.mean(axis=1) for p in parts], axis=1)
    deviation = np.stack([p.std(axis=1) for p in parts], axis=1)
    return np.concatenate([mean * length, deviation * length], axis=1)


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as integers. Floating-point products are exact below 2**53."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, resolutions: Sequence[int], chunk: int = 1024
) -> pd.DataFrame:
    """The k best candidates of each query among ``vectors``: ``query_id, vec_id, score``."""
    order = np.argsort(ids, kind="stable")  # equal scores: the smaller id comes first
    ids, vectors = ids[order], vectors[order]
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in resolutions]
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    owner = np.full((len(queries), k), -1)
    for start in range(0, len(ids), chunk):
        part = slice(start, start + chunk)
        threshold = best[:, -1].astype(float)
        alive = np.ones(len(ids[part]), dtype=bool)
        for query_side, vector_side in levels:
            bound = query_side @ vector_side[part][alive].T
            slack = 1e-6 * (1 + np.abs(bound))
            alive[alive] = (bound + slack >= threshold[:, None]).any(axis=0)
            if not alive.any():
                break
        at = start + np.flatnonzero(alive)
        if not len(at):
            continue
        scores = _exact_products(queries, vectors[at])
        scores[ids[at][None, :] == query_ids[:, None]] = np.iinfo(np.int64).min
        together = np.concatenate([best, scores], axis=1)
        owners = np.concatenate([owner, np.broadcast_to(at, scores.shape)], axis=1)
        reach = np.partition(together, -k, axis=1)[:, -k]
        row, column = np.nonzero(together >= reach[:, None])
        ranked = np.lexsort((column, ~together[row, column], row))
        row, column = row[ranked], column[ranked]
        keep = column[np.arange(len(row)) - np.searchsorted(row, row) < k].reshape(-1, k)
        best, owner = np.take_along_axis(together, keep, 1), np.take_along_axis(owners, keep, 1)
    found = best > np.iinfo(np.int64).min
    return pd.DataFrame({"query_id": np.broadcast_to(query_ids[:, None], found.shape)[found], "vec_id": ids[owner[found]], "score": best[found]})


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    vectors = np.array(group["vector"].tolist(), dtype=np.int64)
    return pd.DataFrame({"block_no": [int(group["block_no"].iloc[0])], "width": [vectors.shape[1]], "ids": [group["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()]})


def _blocks(vectors: DataFrame, block_rows: int, label: str) -> tuple[int, DataFrame]:
    blocks = max(1, -(-vectors.count() // block_rows))
    dealt = vectors.withColumn("block_no", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return blocks, written(dealt.groupBy("block_no", "width").applyInPandas(_pack, _BLOCK_SCHEMA), label)


def top_k_by_inner_product(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    resolutions: Sequence[int] = (4, 16),
    query_rows: int = 1024,
    candidate_rows: int = 8192,
) -> DataFrame:
    """The ``k`` best other rows of each query: ``query_id, rank, vec_id, score``.

    Components become ``floor(scale * x)``; the score is their integer inner
    product, ties go to the smaller ``vec_id``. Queries are the rows that meet
    ``is_query``. Rows with a null id, a null or empty vector, or a null or
    non-finite component take no part; of rows that share an id one does. Vectors of different lengths are never compared. A query with
    fewer than ``k`` others returns all. Scores are exact while they fit 64 bits.
    """
    x = F.col("embedding")
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = written(
        embeddings.where(F.col("vec_id").isNotNull() & usable).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
            F.size(x).alias("width"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        ).dropDuplicates(["vec_id"]),
        "integer-vectors",
    )
    query_blocks, queries = _blocks(vectors.where("is_query"), query_rows, "query-blocks")
    blocks, candidates = _blocks(vectors, candidate_rows, "candidate-blocks")

    def search(offered: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})]
        for block in offered.itertuples():
            unpack = lambda row: (np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors, np.int64).reshape(-1, block.width))
            found += [best_in_block(*unpack(row), *unpack(block), k, resolutions) for row in asked.itertuples()]
        return pd.concat(found)

    # Every query block meets every candidate block of its width. They meet in cells of one candidate
    # block and a few query blocks, which Spark shuffles, so no process ever holds more than some cells.
    groups = -(-query_blocks // CELL_QUERY_BLOCKS)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.select("width", each(blocks).alias("block_no"), F.pmod("block_no", F.lit(groups)).alias("query_group"), "ids", "vectors")
    offered = candidates.select("width", "block_no", each(groups).alias("query_group"), "ids", "vectors")
    cell = ["width", "block_no", "query_group"]
    found = offered.groupBy(cell).cogroup(asked.groupBy(cell)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
