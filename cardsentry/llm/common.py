"""Helpers shared by the operators: table access, staged tables, words and word caches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.session import new_run_dir

#: Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: A name that no column of the documents has.
ROW_KEY = "__row_key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    Cuts the lineage, so that a lost executor costs a re-read and not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a key of its own for each row in ROW_KEY, stored so that every later read agrees."""
    return staged(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")


def in_one_task(rows: DataFrame, work: Callable[[pd.DataFrame], Any]) -> Any:
    """The result of ``work`` on a table of bounded size, computed on an executor.

    Spark gives each task its own share of threads for linear algebra, which the driver lacks.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(frames)
        if held:
            yield pd.DataFrame({"result": [pickle.dumps(work(pd.concat(held, ignore_index=True)))]})

    found = rows.repartition(1).mapInPandas(run, "result binary").collect()
    return pickle.loads(found[0][0]) if found else work(pd.DataFrame(columns=rows.columns))


def raw_text(docs: DataFrame, as_string: bool = False) -> DataFrame:
    """doc_id and the text as UTF-8 bytes (null: empty).

    Bytes make lower-casing and splitting ASCII-only, which is how words are defined here.  With
    ``as_string``, doc_id is text: pandas would turn the ids of a batch with a null among them into
    inexact floats.  ``with_long_id`` turns it back.
    """
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        (doc_id.cast("string") if as_string else doc_id).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("raw"),
    )


def with_long_id(df: DataFrame) -> DataFrame:
    return df.withColumn("doc_id", F.col("doc_id").cast("long"))


def in_slices(frames: Iterator[pd.DataFrame], size: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """The frames' rows in slices of about ``size`` bytes of column ``raw``, or one row if it is longer.

    Bounds what a task holds as Python objects; a batch of texts may have many times as many bytes.
    """
    for frame in frames:
        parts = frame["raw"].str.len().to_numpy(dtype="int64").cumsum() // size
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(frame)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield frame.iloc[start:end]


def map_texts(rows: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, size: int = 4 << 20) -> DataFrame:
    """``rows.mapInPandas(work, schema)`` with frames of about ``size`` bytes of column ``raw``, or one row if it is longer.

    A batch stays in Arrow's memory and only a slice of it becomes Python objects.  What Arrow keeps for later
    batches goes back to the system at the end, as Spark's workers live on between tasks.
    """
    columns = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = pc.binary_length(batch.column("raw")).to_numpy(zero_copy_only=False).cumsum(dtype="int64") // size
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
            for start, end in zip(edges, edges[1:]):
                if end > start:
                    yield batch.slice(start, end - start).to_pandas()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in work(sliced(batches)):
            yield pa.RecordBatch.from_pandas(frame, schema=columns, preserve_index=False)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def words(raw: bytes) -> list[bytes]:
    """The text's words, A-Z lower-cased."""
    return raw.lower().split()


def coded_words(texts: Iterable[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Where each text's words begin, all words as numbers, and the distinct words that the numbers stand for.

    ``lower`` lower-cases A-Z.  The words are strings by type only: they keep bytes that are not valid UTF-8.
    """
    held = pa.array(texts, "binary").view("string")
    split = pc.ascii_split_whitespace(pc.ascii_lower(held) if lower else held)
    coded = split.values.dictionary_encode()
    # White space at an end of a text leaves an empty word there.
    full = coded.indices.to_numpy() != pc.index(coded.dictionary, "").as_py()
    edges = np.concatenate([[0], np.cumsum(full)])[split.offsets.to_numpy()]
    return edges, coded.indices.to_numpy()[full], coded.dictionary


class WordCache(dict):
    """word -> value, filled by ``compute`` for a whole list of missing words at a time.

    Holds at most about ``limit`` entries plus one call's words; it starts afresh beyond that.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def look_up(self, wanted: list) -> list:
        missing = list(filterfalse(self.__contains__, set(wanted)))
        if missing:
            if len(self) > self.limit:
                self.clear()
                missing = list(set(wanted))
            self.update(zip(missing, self.compute(missing)))
        return list(map(self.__getitem__, wanted))
