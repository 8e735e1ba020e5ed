"""Pack tokenized documents into fixed-length training sequences by cutting-stock column generation.

A document longer than a sequence is cut into full sequences and a rest.  All pieces are counted
by length class (``grain`` tokens wide, so the histogram has a fixed number of rows).  A linear
program over packing patterns covers the histogram; a knapsack dynamic program prices new
patterns until none improves it.  Patterns are used a whole number of times, what is left is
filled by bounded subset sums, and pieces take their places by their rank within their class.

Only the histogram is brought together in one place.  Ranks are counted per class and hash bucket, so a length
that a third of all documents share is still spread over the cluster.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import coded_words, in_one_task, map_texts, raw_text, read_table, staged

SEQUENCE_TOKENS = 2048
GRAIN = 8
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Bytes of text whose words are encoded together.
BATCH_BYTES = 8 << 20
#: Latin letters, then ASCII marks.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"

PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def gathered(flat: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted runs of ``flat`` one after another, and where each begins; run i lies between starts i and i + 1."""
    first = starts[wanted]
    edges = np.zeros(len(wanted) + 1, dtype=np.int64)
    np.cumsum(starts[wanted + 1] - first, out=edges[1:])
    return flat[np.arange(edges[-1]) + np.repeat(first - edges[:-1], np.diff(edges))], edges


class DocumentTokenizer:
    """Token ids of whole texts as little-endian uint32 bytes, each distinct word of a batch encoded once.

    The tokenizer drops white space and never joins across it, so words encode independently.  Of Latin letters with
    marks behind them or none, its normalizer changes only the case, and it splits them into the letters and the
    marks; such letters go to its model directly, many at a time, and once for all cases and marks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.whole.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.whole.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(self.whole.model.end_of_word_suffix)]] = True

    def _ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's begin."""
        parts = pc.extract_regex(words, PLAIN_WORD)
        plain = parts.is_valid().to_numpy(zero_copy_only=False)
        letters = pc.utf8_lower(parts.field("letters").filter(parts.is_valid())).dictionary_encode()
        marks = parts.field("marks").filter(parts.is_valid()).dictionary_encode()
        known = letters.dictionary.to_pylist()
        found = self.letters.encode_batch_fast([" ".join(known[i : i + 500]) for i in range(0, len(known), 500)], add_special_tokens=False)
        others = words.filter(parts.is_null()).cast("binary").to_pylist()
        rest = [*marks.dictionary.to_pylist(), *(w.decode("utf-8", "replace") for w in others)]
        rest = [e.ids for e in self.whole.encode_batch_fast(["", *rest], add_special_tokens=False)]
        ids = np.fromiter(chain(*(e.ids for e in found)), dtype="<u4")
        ends = np.concatenate([[0], np.flatnonzero(self.closes[ids]) + 1, len(ids) + np.cumsum([len(r) for r in rest])])
        # Each word is a pair: letters and marks, or all of it and nothing.
        nothing, pairs = len(known), np.empty((len(words), 2), dtype=np.int64)
        pairs[plain, 0], pairs[plain, 1] = letters.indices, nothing + 1 + marks.indices.to_numpy()
        pairs[~plain, 0], pairs[~plain, 1] = nothing + 1 + len(marks.dictionary) + np.arange(len(others)), nothing
        flat, edges = gathered(np.concatenate([ids, np.fromiter(chain(*rest), dtype="<u4")]), ends, pairs.ravel())
        return flat, edges[::2]

    def texts(self, raw: Iterable[bytes], end_id: int = END_ID) -> Iterator[bytes]:
        """The ids of each text and ``end_id``."""
        end = end_id.to_bytes(4, "little")
        edges, which, words = coded_words(raw)
        ids, starts = self._ids(words)
        for start, stop in zip(edges, edges[1:]):
            yield gathered(ids, starts, which[start:stop])[0].tobytes() + end

    def __call__(self, raw: bytes, end_id: int = END_ID) -> bytes:
        return next(self.texts([raw], end_id))


@cache
def tokenizer_at(path: str) -> DocumentTokenizer:
    """The process's tokenizer, which is read once for all tasks."""
    return DocumentTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document: full ones, then the rest.

    A null or empty text has one id, the end id.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer_at(tokenizer_path)
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"], encode.texts(frame["raw"])):
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), total))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    # pandas would turn the ids of a batch with a null among them into inexact floats.
    named = raw_text(docs).withColumn("doc_id", F.col("doc_id").cast("string"))
    pieces = map_texts(named, cut, PIECES_SCHEMA.replace("doc_id long", "doc_id string"), BATCH_BYTES)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """Unbounded knapsack: how often to take each size so that the values' sum is largest."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        best[space] = best[space - 1]
        fits = np.searchsorted(sizes, space, side="right")
        if fits:
            reached = best[space - sizes[:fits]] + values[:fits]
            item = int(reached.argmax())
            if reached[item] > best[space] + 1e-12:
                best[space], taken[space] = reached[item], item
    pattern, space = np.zeros(len(sizes), dtype=np.int64), room
    while space > 0:
        if taken[space] < 0:
            space -= 1
        else:
            pattern[taken[space]] += 1
            space -= sizes[taken[space]]
    return pattern


def covering_patterns(sizes: np.ndarray, counts: np.ndarray, room: int, gap: float = 2e-3) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, so that they cover the counts in the fewest sequences.

    Revised simplex on the covering program; stops when no pattern improves it, or when the dual
    bound or the sizes' sum shows that it is within ``gap`` of the optimum.  Slightly different counts keep it from
    cycling where many are equal; the plan built from the patterns uses the true ones.

    The first patterns each hold the largest size left and fill the rest as well as they can, and
    are used until one size runs out; that gives one pattern for each size to run out.
    """
    n = len(sizes)
    counts = counts + np.linspace(0.0, 0.01, n)
    basis, left, open_ = np.zeros((n, n)), counts.copy(), np.ones(n, dtype=bool)
    for column in range(n):
        items = np.flatnonzero(open_)
        pattern = np.zeros(n)
        pattern[items] = best_pattern(sizes[items].astype(float), sizes[items], room - int(sizes[items[-1]]))
        pattern[items[-1]] += 1
        held = np.flatnonzero(pattern)
        times = left[held] / pattern[held]
        left -= pattern * times.min()
        open_[held[times.argmin()]] = False
        basis[:, column] = pattern
    inverse = np.linalg.inv(basis)
    use = inverse @ counts
    for step in range(1, 4 * n + 100):
        duals = inverse.sum(axis=0)
        pattern = best_pattern(np.maximum(duals, 0), sizes, room)
        worth = float(duals @ pattern)
        fewest = max(duals @ counts / worth, sizes @ counts / room)
        if worth <= 1 + 1e-9 or use.sum() - fewest <= gap * use.sum():
            break
        direction = inverse @ pattern
        rising = direction > 1e-10
        ratios = np.full(n, np.inf)
        ratios[rising] = np.maximum(use[rising], 0) / direction[rising]
        out = int(ratios.argmin())
        basis[:, out] = pattern
        if step % 200 == 0:
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[out] / direction[out]
            inverse -= np.outer(direction, row)
            inverse[out] = row
        use = inverse @ counts
    return [(basis[:, i].astype(np.int64), float(use[i])) for i in range(n)]


def fullest_bin(sizes: np.ndarray, left: np.ndarray, room: int) -> np.ndarray:
    """The largest size left and, beside it, the subset of the others that fills the room best."""
    pattern = np.zeros(len(sizes), dtype=np.int64)
    first = int(np.flatnonzero(left)[-1])
    pattern[first] = 1
    room -= int(sizes[first])
    reached, added = {0: None}, [0]
    for item in np.flatnonzero(left)[::-1]:
        size = int(sizes[item])
        if room in reached:
            break
        fresh = added
        for _ in range(min(int(left[item] - pattern[item]), room // size)):
            fresh = [s + size for s in fresh if s + size <= room and s + size not in reached]
            if not fresh:
                break
            reached.update((s, int(item)) for s in fresh)
        added = list(reached)
    total = max(reached)
    while total:
        pattern[reached[total]] += 1
        total -= int(sizes[reached[total]])
    return pattern


def packing_plan(counts: dict[int, int], room: int) -> pd.DataFrame:
    """For each length class, which ranks go to which sequences.

    Rows (cls, first, times, sequence): from rank ``first`` on, ``times`` pieces go to each of
    the sequences from ``sequence`` on.
    """
    if not counts:
        return pd.DataFrame({k: np.array([], dtype=np.int64) for k in ("cls", "first", "times", "sequence")})
    sizes = np.array(sorted(counts), dtype=np.int64)
    total = np.array([counts[int(s)] for s in sizes], dtype=np.int64)
    given, sequence, rows = np.zeros_like(total), 0, []

    def use(pattern: np.ndarray, copies: int) -> None:
        nonlocal sequence
        for i in np.flatnonzero(pattern):
            rows.append((int(sizes[i]), int(given[i]), int(pattern[i]), sequence))
        given[:] += pattern * copies
        sequence += copies

    for pattern, times in sorted(covering_patterns(sizes, total, room), key=lambda p: -p[1]):
        taken = np.flatnonzero(pattern)
        copies = min(int(times + 1e-6), *((total - given)[taken] // pattern[taken]))
        if copies > 0:
            use(pattern, copies)
    while (given < total).any():
        pattern = fullest_bin(sizes, total - given, room)
        taken = np.flatnonzero(pattern)
        use(pattern, int(((total - given)[taken] // pattern[taken]).min()))
    return pd.DataFrame(rows, columns=["cls", "first", "times", "sequence"]).sort_values(["cls", "first"])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, grain: int = GRAIN) -> DataFrame:
    """Add sequence_id and offset to pieces of (doc_id, start, length, ...).

    Pieces of one sequence lie side by side from offset 0.  An empty input gives no rows.
    ``pieces`` is read three times, so stage it first when it is dear.
    """
    pieces = pieces.withColumn("_cls", F.ceil(F.col("length") / grain).cast("long"))
    # Each bucket holds few enough pieces of a class for one sort; their number follows the input.
    buckets = max(64, pieces.count() // 100_000)
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    tallies = staged(pieces.groupBy("_cls", "_bucket").count(), "packing-tallies")
    room = capacity // grain
    plan = in_one_task(
        tallies.groupBy("_cls").agg(F.sum("count").alias("n")),
        lambda counts: packing_plan(dict(zip(counts["_cls"].tolist(), counts["n"].tolist())), room),
    )
    runs = {int(c): tuple(g[k].to_numpy() for k in ("first", "times", "sequence")) for c, g in plan.groupby("cls")}

    @F.pandas_udf("long")
    def place(cls: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.empty(len(cls), dtype=np.int64)
        classes, ranks = cls.to_numpy(), rank.to_numpy()
        for c in np.unique(classes):
            first, times, sequence = runs[int(c)]
            at = np.flatnonzero(classes == c)
            run = np.searchsorted(first, ranks[at], side="right") - 1
            out[at] = sequence[run] + (ranks[at] - first[run]) // times[run]
        return pd.Series(out)

    before = Window.partitionBy("_cls").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = tallies.select("_cls", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("_cls", "_bucket").orderBy("doc_id", "start")
    ranked = pieces.withColumn("_own", F.row_number().over(own) - 1).join(starts, ["_cls", "_bucket"])
    placed = ranked.withColumn("sequence_id", place("_cls", F.col("_own") + F.col("_before")))
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    return placed.withColumn(
        "offset", F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    ).drop("_cls", "_bucket", "_own", "_before")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies: one row per piece.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.  Equal rows of a
    repeated doc_id are packed like different documents.
    """
    return pack(staged(token_pieces(docs, tokenizer_path, capacity), "packing-pieces"), capacity)


def sequence_tokens(docs: DataFrame, placement: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: sequence_id and its token ids (unpadded).

    ``placement`` is the result of pack_documents for the same documents with distinct doc_ids.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer_at(tokenizer_path)
        for frame in frames:
            rows = []
            for doc_id, found in zip(frame["doc_id"], encode.texts(frame["raw"])):
                ids = np.frombuffer(found, dtype="<u4").astype(np.int32)
                rows += [(doc_id, s, ids[s : s + capacity]) for s in range(0, len(ids), capacity)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    parts = map_texts(raw_text(docs), cut, "doc_id long, start long, ids array<int>", BATCH_BYTES)
    return (
        parts.join(placement.select("doc_id", "start", "sequence_id", "offset"), ["doc_id", "start"])
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
        .select("sequence_id", F.flatten("parts.ids").alias("ids"))
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the folder; the tokenizer's folder is in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, folder, "documents"), path)
