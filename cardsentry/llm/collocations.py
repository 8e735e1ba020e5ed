"""Find phrases whose words stand together more often than chance, per language.

Every prefix of up to two words keys a stripe: an associative counter of the words that follow it.
Tasks count stripes for their own texts, and stripes of one prefix are merged entry by entry.
Everything comes from them: an entry is the count of the phrase that it makes with its prefix, in turn
the prefix of a longer one, and the largest entry tells whether a longer phrase stands for the prefix.

A common word's stripe holds a large part of all words, so stripes are stored and merged as rows of
one entry each and never lie in one place.  A phrase is only counted where the two phrases that are
shorter by a word are frequent, which a filter of fixed size tells.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import read_table, staged

LEAST_TIMES = 10
#: A phrase goes when a longer one has this share of its occurrences.
SUBSUMED = 50
BEST = 2000
#: Words that a task counts before it hands on their stripes, and distinct words it remembers.
COUNTED_WORDS = 2_000_000
KNOWN_WORDS = 300_000
#: Entries that a task hands on at a time.
ROWS = 200_000
FILTER_BITS = 26
NAMES = ("first", "second", "third")
MARK = b"\xff"
#: A-Z lower-cased, a mark at each end of a piece, and only spaces between words.
PIECES = bytes.maketrans(
    string.ascii_uppercase.encode() + b".,;:!?\n\x0b\x0c\r\t", string.ascii_lowercase.encode() + MARK * 10 + b" "
)
STEP = 1 << 20


class WordNumbers(dict):
    """word -> a number of its own; the mark is 0."""

    def __init__(self):
        super().__init__({MARK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, raw: bytes) -> list[np.ndarray]:
        """The text's words and marks as numbers, the last one a mark; read in steps of bounded size."""
        raw, parts, at = raw.translate(PIECES), [], 0
        while at < len(raw):
            end = raw.find(b" ", at + STEP)
            end = len(raw) if end < 0 else end
            found = raw[at:end].replace(MARK, b" \xff ").split()
            parts.append(np.fromiter(map(self.__getitem__, found), dtype=np.int32, count=len(found)))
            at = end
        return [*parts, np.zeros(1, dtype=np.int32)]

    def texts(self) -> pa.Array:
        """The words by number, the mark as null."""
        return pa.array([None, *list(self)[1:]], pa.binary()).cast(pa.string())


def distinct_runs(words: list[np.ndarray], bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct runs of numbers below 2 ** bits, word by word, and how often each occurs."""
    if bits * len(words) > 63:  # one text may hold more different words than fit
        found, n = np.unique(np.stack(words), axis=1, return_counts=True)
        return list(found), n
    code = words[0].astype(np.int64)
    for word in words[1:]:
        code = code << bits | word
    code, n = np.unique(code, return_counts=True)
    return [code >> bits * i & (1 << bits) - 1 for i in range(len(words))][::-1], n


def place(hashes: list, shift):
    """Where the filter keeps a run, from its words' 64-bit hashes."""
    spot = hashes[0]
    for other in hashes[1:]:
        spot = shift(spot, 17) ^ other
    return spot & ((1 << FILTER_BITS) - 1)


def run_filter(runs: DataFrame, names: tuple[str, ...]) -> np.ndarray:
    """One bit for each place that a run has, in a table of fixed size."""
    spot = F.xxhash64(names[0])
    for name in names[1:]:
        spot = F.shiftrightunsigned(spot, 17).bitwiseXOR(F.xxhash64(name))
    bit = F.expr("shiftleft(1L, CAST(spot & 63 AS INT))")
    found = (
        runs.select(spot.bitwiseAND((1 << FILTER_BITS) - 1).alias("spot"))
        .groupBy(F.shiftright("spot", 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    )
    cells = np.zeros(1 << FILTER_BITS - 6, dtype=np.int64)
    cells[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return cells


def stripes(docs: DataFrame, prefix: int, frequent: DataFrame | None = None) -> DataFrame:
    """The merged stripes of all prefixes of ``prefix`` words, one entry a row: lang, the run's words and n.

    ``frequent`` holds the runs shorter by one word; only entries made up of two of them are counted.
    """
    names = NAMES[: prefix + 1]
    shared = None if frequent is None else docs.sparkSession.sparkContext.broadcast(run_filter(frequent, names[:-1]))

    def tables(lang: str, numbers: WordNumbers, parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        run = np.concatenate(parts)
        held = [run[i : len(run) - prefix + i] for i in range(prefix + 1)]
        keep = np.logical_and.reduce([h > 0 for h in held])
        if shared is not None:
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed=42) for w in numbers), dtype=np.uint64, count=len(numbers))
            spots = place([hashes[run[i : len(run) - prefix + 1 + i]] for i in range(prefix)], lambda h, by: h >> np.uint64(by)).astype(np.int64)
            often = shared.value[spots >> 6] >> (spots & 63) & 1 == 1
            keep &= often[:-1] & often[1:]
        found, n = distinct_runs([h[keep] for h in held], len(numbers).bit_length())
        texts = numbers.texts()
        for at in range(0, len(n), ROWS):
            columns = [texts.take(pa.array(numbered[at : at + ROWS])) for numbered in found]
            counts = pa.array(n[at : at + ROWS])
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang), len(counts)), *columns, counts], ["lang", *names, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = WordNumbers(), {}, 0
        for batch in batches:
            for lang, raw in zip(batch["lang"], batch["raw"]):
                found = numbers.of(raw.as_py())
                held.setdefault(lang.as_py(), []).extend(found)
                size += sum(map(len, found))
                if size > COUNTED_WORDS or len(numbers) > KNOWN_WORDS:
                    for known, parts in held.items():
                        yield from tables(known, numbers, parts)
                    numbers, held, size = WordNumbers(), {}, 0
        for known, parts in held.items():
            yield from tables(known, numbers, parts)

    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("raw"),
    )
    parts = texts.mapInArrow(count, ", ".join(f"{c} string" for c in ("lang", *names)) + ", n long")
    return parts.groupBy("lang", *names).agg(F.sum("n").alias("n"))


def score(a: str, left: str, right: str) -> Column:
    """1,000,000 * a * a / (left * right), rounded down; exact beyond 64 bits."""
    wide = lambda column: f"CAST({column} AS DECIMAL(19, 0))"
    return F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * ({wide(a)} * {wide(a)})) div ({wide(left)} * {wide(right)})")


def phrases(docs: DataFrame, least: int = LEAST_TIMES, subsumed: int = SUBSUMED) -> DataFrame:
    """All phrases of two or three words seen ``least`` times that no longer phrase stands for.

    Columns: lang (null: ``und``), phrase, a (its occurrences), l and r (those of its parts at the cut with
    the lowest score), n (the language's words) and score.  Pieces end at ``.,;:!?`` and line ends, and
    no phrase crosses one; A-Z is lower-cased.  Null and empty texts have no words.
    """
    often = F.col("n") >= least
    every = staged(stripes(docs, 0), "words")
    total = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = every.filter(often)
    pairs = staged(stripes(docs, 1, words).filter(often), "word-pairs")
    triples = staged(stripes(docs, 2, pairs).filter(often), "word-triples")

    word = lambda name, count: words.select("lang", F.col("first").alias(name), F.col("n").alias(count))
    pair = lambda a, b, count: pairs.select("lang", F.col("first").alias(a), F.col("second").alias(b), F.col("n").alias(count))
    longest = (
        triples.select("lang", "first", "second", "n").unionByName(triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "n"))
        .groupBy("lang", "first", "second").agg(F.max("n").alias("longer"))
    )
    short = (
        pair("first", "second", "a").join(word("first", "l"), ["lang", "first"]).join(word("second", "r"), ["lang", "second"])
        .join(longest, ["lang", "first", "second"], "left").filter(f"longer IS NULL OR 100 * longer < {int(subsumed)} * a")
        .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", score("a", "l", "r").alias("score"))
    )
    cuts = (
        triples.withColumnRenamed("n", "a")
        .join(word("first", "l1"), ["lang", "first"]).join(pair("second", "third", "r1"), ["lang", "second", "third"])
        .join(pair("first", "second", "l2"), ["lang", "first", "second"]).join(word("third", "r2"), ["lang", "third"])
        .withColumn("s1", score("a", "l1", "r1")).withColumn("s2", score("a", "l2", "r2"))
    )
    lower = lambda one, two: F.when(F.col("s1") <= F.col("s2"), F.col(one)).otherwise(F.col(two))
    long = cuts.select(
        "lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a",
        lower("l1", "l2").alias("l"), lower("r1", "r2").alias("r"), lower("s1", "s2").alias("score"),
    )
    return short.unionByName(long).join(total, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_phrases(found: DataFrame, most: int = BEST) -> DataFrame:
    """Each language's ``most`` first phrases by score, then occurrences, then text, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the folder's documents."""
    return best_phrases(phrases(read_table(spark, folder, "documents")))
