"""Vectors as matrices: which rows take part, and the best of one tile of scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HITS_SCHEMA = "query_id long, vec_id long, score double"


def finite_vectors(table: DataFrame, drop_zero: bool) -> DataFrame:
    """vec_id and the vector as doubles, of rows whose vector is whole and finite."""
    vectors = table.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    ).filter("vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    return vectors.filter("exists(vector, x -> x != 0)") if drop_zero else vectors


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def best_of_tile(
    query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int
) -> pd.DataFrame:
    """Each query's k largest inner products with the vectors other than its own; ties to smaller ids.

    One matrix product finds the k-th largest score, and all that come near it are summed again,
    row by row, so that equal vectors have equal scores wherever they stand.
    """
    parts = []
    for at in range(0, len(query_ids), 64):
        ids, block = query_ids[at : at + 64], queries[at : at + 64]
        scores = block @ vectors.T
        scores[ids[:, None] == vec_ids[None, :]] = -np.inf
        if len(vec_ids) > k:
            edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
            near = np.abs(block).max(axis=1) * np.abs(vectors).max() * block.shape[1] * 1e-13
            rows, cols = np.nonzero((scores >= (edge - near)[:, None]) & (scores > -np.inf))
        else:
            rows, cols = np.nonzero(scores > -np.inf)
        exact = (block[rows] * vectors[cols]).sum(axis=1)
        order = np.lexsort((vec_ids[cols], -exact, rows))
        rows, cols, exact = rows[order], cols[order], exact[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        keep = rank < k
        parts.append(pd.DataFrame({"query_id": ids[rows[keep]], "vec_id": vec_ids[cols[keep]], "score": exact[keep]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def best_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Merge the tiles' lists; Spark cuts each task's lists to k before the shuffle."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
