"""Store token ids of documents, compressed with Re-Pair and open to random access.

Documents lie in the order of doc_id in shards.  In each shard, frequent pairs of neighbouring ids are
replaced by new symbols, again and again, until none is frequent.  A shard is one row of a
Parquet table:

* ``symbols``: what is left of the ids; ``width`` is the number of bytes of a symbol (little-endian)
* ``rules``: the two symbols that each new symbol stands for; new symbols count up from ``first_rule``
* ``lengths``: the number of ids behind each new symbol, 4 bytes each
* ``documents``: doc_id (as text) and number of ids of each document

The lengths tell where in ``symbols`` any id lies, so a single document is decoded alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import in_slices, read_table
from cardsentry.llm.packing import TOKENIZER_FILE, tokenizer_at
from cardsentry.session import new_run_dir

END_ID = 2
#: Ids in a shard; a longer document is a shard of its own.
SHARD_IDS = 1 << 20
#: A pair is replaced while it occurs this often.
LEAST_PAIRS = 8
HASH_BITS = 18
#: Bytes of text whose words are encoded together.
BATCH_BYTES = 32 << 20

SHARDS = (
    "part int, shard int, ids long, width int, first_rule long, symbols binary, rules binary, lengths binary,"
    " documents array<struct<doc_id: string, n_tokens: long>>"
)


def frequent_pairs(code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent codes, down to a sixteenth of the first one's count: places, which code, the codes.

    Counts by a short hash rule most places out before the rest is sorted.
    """
    short = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    sums = np.bincount(short, minlength=1 << HASH_BITS)
    least = LEAST_PAIRS
    while True:
        # No code is more frequent than its hash; the bound falls until a code reaches it.
        bound = max(least, int(sums.max()) // 16)
        at = np.flatnonzero((sums >= bound)[short])
        found = code[at]
        codes, counts = np.unique(found, return_counts=True)
        codes = codes[counts >= bound]
        if len(codes):
            which = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
            keep = codes[which] == found
            return at[keep], which[keep], codes
        if bound == least:
            return at[:0], at[:0], codes
        sums[sums >= bound] = bound - 1


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, rules (two symbols each) and the first rule's symbol; see the module's text."""
    first = int(ids.max(initial=0)) + 1
    symbols, rules, known = ids.astype(np.uint64), [], first
    while len(symbols) > 1:
        at, which, codes = frequent_pairs(symbols[:-1] << np.uint64(32) | symbols[1:])
        if not len(at):
            break
        # Pairs that overlap: every second one of a row of them is replaced.
        place = np.arange(len(at))
        start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        free = (place - start) % 2 == 0
        symbols[at[free]] = (known + which[free]).astype(np.uint64)
        symbols = np.delete(symbols, at[free] + 1)
        rules.append(np.column_stack([codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)]))
        known += len(codes)
    return symbols, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint64), first


class Shard:
    """Decodes any part of a shard."""

    def __init__(self, width: int, first_rule: int, symbols: bytes, rules: bytes, lengths: bytes):
        self.symbols = np.frombuffer(symbols, f"<u{width}")
        pairs = np.frombuffer(rules, f"<u{width}").reshape(-1, 2).tolist()
        self.first = first_rule
        behind: list[np.ndarray] = []
        ids_of = lambda symbol: behind[symbol - first_rule] if symbol >= first_rule else np.array([symbol], dtype="<u4")
        for left, right in pairs:
            behind.append(np.concatenate([ids_of(left), ids_of(right)]))
        self.lengths = np.frombuffer(lengths, "<u4").astype(np.int64)
        self.flat = np.concatenate(behind) if behind else np.zeros(0, "<u4")
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ends = np.cumsum(self._sizes(self.symbols))

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        sizes = np.ones(len(symbols), dtype=np.int64)
        new = symbols >= self.first
        sizes[new] = self.lengths[symbols[new].astype(np.int64) - self.first]
        return sizes

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` to before ``stop``; only the symbols that hold them are read."""
        low, high = np.searchsorted(self.ends, start, side="right"), np.searchsorted(self.ends, stop, side="left") + 1
        symbols = self.symbols[low:high].astype(np.int64)
        sizes = self._sizes(symbols)
        offset = np.cumsum(sizes) - sizes
        found = np.repeat(symbols, sizes)
        new = found >= self.first
        within = np.arange(len(found)) - np.repeat(offset, sizes)
        found[new] = self.flat[self.starts[found[new] - self.first] + within[new]]
        before = int(self.ends[low] - sizes[0]) if len(sizes) else 0
        return found[start - before : stop - before].astype("<u4")


def pack_shard(part: int, shard: int, documents: list[tuple[str | None, int]], ids: bytes) -> dict:
    """One row of the table (columns SHARDS)."""
    symbols, rules, first = compress(np.frombuffer(ids, "<u4"))
    lengths = np.ones(len(rules), dtype=np.int64)
    for i, pair in enumerate(rules.tolist()):
        lengths[i] = sum(1 if s < first else lengths[s - first] for s in pair)
    width = 2 if first + len(rules) <= 1 << 16 else 4
    return {
        "part": part, "shard": shard, "ids": len(ids) // 4, "width": width, "first_rule": first,
        "symbols": symbols.astype(f"<u{width}").tobytes(), "rules": rules.astype(f"<u{width}").tobytes(),
        "lengths": lengths.astype("<u4").tobytes(), "documents": [{"doc_id": d, "n_tokens": n} for d, n in documents],
    }


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Tokenize every document, add ``end_id`` and write all in the order of doc_id (null first).

    Null and empty texts have the end id alone.  Rows of a repeated doc_id follow one another.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, shard, documents, parts, size, part = tokenizer_at(tokenizer_path), 0, [], [], 0, None
        for frame in in_slices(frames, BATCH_BYTES):
            for part, doc_id, ids in zip(frame["part"], frame["doc_id"], encode.texts(frame["raw"], end_id)):
                if documents and size + len(ids) > 4 * SHARD_IDS:
                    yield pd.DataFrame([pack_shard(part, shard, documents, b"".join(parts))])
                    shard, documents, parts, size = shard + 1, [], [], 0
                documents.append((doc_id, len(ids) // 4))
                parts.append(ids)
                size += len(ids)
        if documents:
            yield pd.DataFrame([pack_shard(part, shard, documents, b"".join(parts))])

    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("raw"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "raw")
        # As text, a null among the ids does not turn the others into inexact floats.
        .select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("string").alias("doc_id"), "raw")
    )
    rows.mapInPandas(write, SHARDS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ids_crc32 is of the ids as little-endian unsigned 32-bit integers.  ``with_ids`` leaves the ids out.
    """
    shards = spark.read.schema(SHARDS).parquet(path)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                shard, at, rows = Shard(row.width, row.first_rule, row.symbols, row.rules, row.lengths), 0, []
                whole = shard.ids(0, row.ids)
                for document in row.documents:
                    ids = whole[at : at + document["n_tokens"]]
                    rows.append((row.part, row.shard, document["doc_id"], at, len(ids), zlib.crc32(ids.tobytes()), ids if with_ids else None))
                    at += len(ids)
                yield pd.DataFrame(rows, columns=["_part", "_shard", "doc_id", "at", "n_tokens", "ids_crc32", "ids"])

    found = shards.mapInPandas(read, "_part int, _shard int, doc_id string, at long, n_tokens long, ids_crc32 long, ids array<long>")
    # Shards are summed up within the sorted parts, and the parts by themselves.
    earlier = lambda window: F.coalesce(F.sum("ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = shards.groupBy("part").agg(F.sum("ids").alias("ids")).select("part", earlier(Window.orderBy("part")).alias("before"))
    starts = shards.select("part", "shard", earlier(Window.partitionBy("part").orderBy("shard")).alias("within")).join(parts, "part")
    placed = found.join(starts, (F.col("_part") == F.col("part")) & (F.col("_shard") == F.col("shard")))
    columns = [F.col("doc_id").cast("long").alias("doc_id"), (F.col("before") + F.col("within") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"]
    return placed.select(*columns, *(["ids"] if with_ids else []))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of the folder's documents and read them back; the tokenizer is in TOKENIZER_DIR."""
    path = new_run_dir(spark, "token-store")
    write_tokens(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_tokens(spark, path, with_ids=False)
