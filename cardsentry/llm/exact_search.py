"""Exact top-k search: tiled matrix products of query blocks and vector shards.

Vectors are packed into shards of at most ``TILE`` rows where they lie, without a shuffle.  Every
query block meets every shard once; a tile keeps each query's k best, a task merges its tiles'
lists, and one shuffle merges the tasks'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import read_table, staged
from cardsentry.llm.vectors import HITS_SCHEMA, best_of_tile, best_per_query, finite_vectors, matrix

TILE = 4096
SHARDS_PER_GROUP = 32
BLOCK_SCHEMA = "dim int, ids binary, data binary"


def blocks(vectors: DataFrame) -> DataFrame:
    """Rows of up to TILE vectors of one length: their ids and one matrix, as bytes."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for dim, same in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(same), TILE):
                    part = same.iloc[at : at + TILE]
                    rows.append((dim, part["vec_id"].to_numpy(np.int64).tobytes(), matrix(part["vector"]).tobytes()))
            yield pd.DataFrame(rows, columns=["dim", "ids", "data"])

    return vectors.mapInPandas(pack, BLOCK_SCHEMA)


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k largest inner products of each query with all vectors of its length but its own.

    Both inputs have vec_id and vector (array<double>).  Products are exact in double precision
    for whole numbers below 2**53.  Equal scores rank by vec_id; a query without candidates has
    no rows.
    """
    shards = staged(blocks(vectors), "search-shards")
    groups = max(1, -(-shards.count() // SHARDS_PER_GROUP))
    shards = shards.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = blocks(queries).select(
        F.col("dim"), F.col("ids").alias("query_ids"), F.col("data").alias("query_data"),
        F.expr(f"explode(sequence(0L, {groups - 1}L))").alias("part"),
    )

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                yield best_of_tile(
                    np.frombuffer(row.query_ids, np.int64),
                    np.frombuffer(row.query_data).reshape(-1, row.dim),
                    np.frombuffer(row.ids, np.int64),
                    np.frombuffer(row.data).reshape(-1, row.dim),
                    k,
                )

    return best_per_query(shards.join(asked, ["part", "dim"]).mapInPandas(score, HITS_SCHEMA), k)


def quantized_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches, by whole-number inner product, of every 50th vector."""
    table = finite_vectors(read_table(spark, folder, "embeddings"), drop_zero=False)
    steps = table.withColumn("vector", F.expr("transform(vector, x -> double(floor(256 * x)))"))
    found = top_k(steps.filter("vec_id % 50 = 0"), steps, k=5)
    return found.withColumn("score", F.col("score").cast("long"))
