"""Score texts with a probabilistic suffix tree learned from the corpus.

Symbols are words and the text's end.  A context of up to LONGEST words is kept if some next symbol
follows it far more often than it follows the context's own suffix; a divergence test on the counts
decides.  Distributions are smoothed towards the suffix's, which also stands in for all symbols
that passed no test.  A symbol is scored in the state of the longest kept suffix of what precedes it.

The tree's root gives every word its share of the training words, and all unseen words together
the share of words that training saw once.  That share is split among as many unseen words as the numbers
of words seen once and twice let expect, at least as many as were seen once.

Every run of words seen LEAST_TIMES is tested, whatever its share of the corpus, so the tree grows
with the corpus.  Runs go by 64-bit hashes.  Each run has a weight, and a text's score is the sum over
the runs in it.  The most frequent words and runs, a bounded number, are sent to the tasks; the
others are joined, so no word or run brings many rows together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import coded_words, in_slices, raw_text, read_table, staged, with_long_id, words

FREQUENT_WORDS = 500_000
FREQUENT_RUNS = 500_000
#: Words in the longest contexts.
LONGEST = 3
#: Nats of log-likelihood that a symbol must gain in a context, and the times it must be seen there.
LEAST_GAIN = 12.0
LEAST_TIMES = 5
SMOOTHING = 2.0
#: A filter of runs has two to this power bits.
FILTER_BITS = 28
END = b"\n"


def held_out(doc_id: Column) -> Column:
    """Documents that the model does not learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def word_counts(docs: DataFrame) -> DataFrame:
    """word (binary) and n, its number in the texts; each text has one END."""

    def table(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for raw in frame["raw"]:
                counts.update(words(raw))
            counts[END] += len(frame)
            if len(counts) > 250_000:
                yield table(counts)
                counts = Counter()
        if counts:
            yield table(counts)

    return raw_text(docs).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> Column:
    """Whether a row's n is above the count that at most ``most`` rows exceed."""
    levels = counts.groupBy("n").count().toArrow().to_pandas().sort_values("n", ascending=False)
    fits = levels[levels["count"].cumsum() <= most]["n"]
    return F.col("n") >= (int(fits.min()) if len(fits) else 1 << 62)


def word_ids(words: Iterable[bytes]) -> np.ndarray:
    """64 bits of each word's digest."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=np.int64)


def joined_runs(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The run made of two that overlap in all but the first's first and the second's last word."""
    mixed = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def numbered_words(raw: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Each text's number of words with its END, all of them as numbers, and the distinct words that the numbers stand for."""
    edges, which, distinct = coded_words(raw, lower=True)
    return np.diff(edges) + 1, np.insert(which, edges[1:], len(distinct)), [*distinct.cast("binary").to_numpy(zero_copy_only=False), END]


def text_runs(sizes: np.ndarray, which: np.ndarray, distinct: list[bytes], longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each word's place in its text, and by length the run that ends there, of what numbered_words returns.

    A run is meaningless where the place is too small for its length.
    """
    place = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    runs = [word_ids(distinct)[which]]
    while len(runs) < longest:
        runs.append(joined_runs(np.roll(runs[-1], 1), runs[-1]))
    return place, runs


@dataclass
class RunFilter:
    """Tells runs that are surely not in a table; a few others pass, too."""

    cells: np.ndarray

    @classmethod
    def of(cls, runs: DataFrame) -> RunFilter:
        slot = F.col("run").bitwiseAND((1 << FILTER_BITS) - 1)
        bit = F.expr("shiftleft(1L, CAST(run & 63 AS INT))")
        found = runs.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
        cells = np.zeros(1 << FILTER_BITS - 6, dtype=np.int64)
        cells[found["cell"].to_numpy()] = found["bits"].to_numpy()
        return cls(cells)

    def passes(self, runs: np.ndarray) -> np.ndarray:
        return self.cells[(runs & (1 << FILTER_BITS) - 1) >> 6] >> (runs & 63) & 1 == 1


def run_counts(docs: DataFrame, length: int, shorter: DataFrame) -> DataFrame:
    """run, context (all but its last word), suffix (all but its first) and n, if seen LEAST_TIMES.

    ``shorter`` holds the runs one word shorter that were seen as often; no others can be part of one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(RunFilter.of(shorter))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_slices(frames):
            place, runs = text_runs(*numbered_words(frame["raw"]), length - 1)
            passed = shared.value.passes(runs[-1])
            at = np.flatnonzero((place >= length - 1) & passed & np.roll(passed, 1))
            context, suffix = runs[-1][at - 1], runs[-1][at]
            _, first, n = np.unique(joined_runs(context, suffix), return_index=True, return_counts=True)
            yield pd.DataFrame({"context": context[first], "suffix": suffix[first], "n": n})

    def name(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(run=joined_runs(frame["context"].to_numpy(), frame["suffix"].to_numpy()))

    # Most runs are seen once, so they are named only after the count, which shuffles them all.
    found = raw_text(docs).mapInPandas(count, "context long, suffix long, n long").groupBy("context", "suffix").agg(F.sum("n").alias("n"))
    return found.filter(F.col("n") >= LEAST_TIMES).mapInPandas(name, "context long, suffix long, n long, run long")


def tested(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """``counts`` with total (the context's n), below (the last word's chance after the suffix's
    context, by the tree), chance (its share after the context) and told: whether it passes the test."""
    gain = F.col("n") * F.log(F.col("n") / F.col("total") / F.col("expected"))
    return (
        counts.join(shorter.select(F.col("run").alias("context"), F.col("n").alias("total")), "context")
        .join(shorter.select(F.col("run").alias("suffix"), F.col("chance").alias("expected"), F.col("model").alias("below")), "suffix")
        .select("run", "context", "n", "total", "below", (F.col("n") / F.col("total")).alias("chance"), (gain >= LEAST_GAIN).alias("told"))
    )


def grown(level: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Smooth the told runs' shares and spread what they leave over the others by the suffix.

    Returns the runs with model (the last word's chance by the tree) and weight, and the kept
    contexts as runs with the weight they give to whatever follows.  Weights are log10 ratios to the
    suffix's model, so those of all runs that end in a word add up to its ratio to the root's.
    """
    share = (F.col("n") + SMOOTHING * F.col("below")) / (F.col("total") + SMOOTHING)
    left = lambda column: F.greatest(F.lit(1e-9), 1 - F.sum(column))
    contexts = (
        level.filter("told").groupBy("context")
        .agg(F.max("total").alias("n"), F.log10(left(share) / left(F.col("below"))).alias("weight"))
    )
    rest = F.coalesce("rest", F.lit(0.0))
    runs = level.join(contexts.select("context", F.col("weight").alias("rest")), "context", "left").select(
        "run",
        "n",
        "chance",
        F.when(F.col("told"), share).otherwise(F.col("below") * F.pow(F.lit(10.0), rest)).alias("model"),
        F.when(F.col("told"), F.log10(share / F.col("below")) - rest).otherwise(0.0).alias("weight"),
    )
    return runs, contexts.select(F.col("context").alias("run"), "n", "weight")


def run_weights(docs: DataFrame, counts: DataFrame, tokens: int, once: int) -> DataFrame:
    """run, n and weight of all runs that were seen LEAST_TIMES in the texts and have a weight other than 0."""

    def name(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"run": word_ids(frame["word"]), "n": frame["n"]})

    named = counts.filter(F.col("n") >= LEAST_TIMES).mapInPandas(name, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    runs = staged(
        named.select("run", "n", (F.col("n") / tokens).alias("chance"), (F.col("n") / (tokens + once)).alias("model"), F.lit(0.0).alias("weight")),
        "runs-1",
    )
    parts = []
    for length in range(2, LONGEST + 2):
        level = staged(tested(run_counts(docs, length, runs), runs), f"tested-runs-{length}")
        runs, contexts = grown(level)
        runs = staged(runs, f"runs-{length}")
        parts += [runs, contexts]
    every = reduce(DataFrame.unionByName, [part.filter("weight <> 0").select("run", "n", "weight") for part in parts])
    return staged(every.groupBy("run").agg(F.max("n").alias("n"), F.sum("weight").alias("weight")), "run-weights")


def among(wanted: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted id stands in the ordered ``ids``, and whether it is there."""
    near = np.minimum(np.searchsorted(ids, wanted), max(0, len(ids) - 1))
    return near, ids[near] == wanted if len(ids) else np.zeros(len(wanted), dtype=bool)


def by_text(text: np.ndarray, values: np.ndarray, texts: int) -> list[np.ndarray]:
    """The values of each text; ``text`` holds the number of the text of each value."""
    order = np.argsort(text, kind="stable")
    return np.split(values[order], np.searchsorted(text[order], np.arange(1, texts)))


@dataclass
class RunWeights:
    """The weights of the most frequent runs, in order of the run, and a filter for those of all others."""

    runs: np.ndarray
    weights: np.ndarray
    others: RunFilter

    @classmethod
    def of(cls, weights: DataFrame) -> RunWeights:
        top = weights.filter(most_frequent(weights, FREQUENT_RUNS)).select("run", "weight").toArrow().to_pandas().sort_values("run")
        return cls(top["run"].to_numpy(), top["weight"].to_numpy(), RunFilter.of(weights))

    def look_up(self, place: np.ndarray, lengths: list[np.ndarray], texts: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """What the frequent runs add to each text's score, and its runs that may have a weight elsewhere."""
        text = np.cumsum(place == 0) - 1
        found = [np.flatnonzero((place >= i) & self.others.passes(runs)) for i, runs in enumerate(lengths)]
        at, runs = np.concatenate(found), np.concatenate([r[f] for r, f in zip(lengths, found)])
        near, here = among(runs, self.runs)
        return np.bincount(text[at[here]], self.weights[near[here]], texts), by_text(text[at[~here]], runs[~here], texts)


@dataclass
class WordScores:
    """The most frequent words by their id, in order, with what each adds to the two scores."""

    ids: np.ndarray
    base: np.ndarray
    score: np.ndarray

    @classmethod
    def of(cls, top: pd.DataFrame) -> WordScores:
        ids = word_ids(top["word"])
        order, n = np.argsort(ids), top["n"].to_numpy(np.float64)
        return cls(ids[order], np.log10(n[order] + 1), np.log10(np.maximum(n[order], 1)))

    def look_up(self, place: np.ndarray, words: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Each text's number of frequent words, what they add to its scores, and the places of its other words."""
        text = np.cumsum(place == 0) - 1
        near, here = among(words, self.ids)
        sums = [np.bincount(text[here], column[near[here]], texts) for column in (self.base, self.score)]
        return np.bincount(text[here], minlength=texts), *sums, by_text(text[~here], place[~here], texts)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text, learning from those not held out.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (each token by its own smoothed frequency) and score (log10, by the
    tree).  Null and blank texts consist of their end alone.  Without training documents nothing is
    known and every score is 0.
    """
    taught = docs.filter(~held_out(F.col("doc_id")))
    counts = staged(word_counts(taught), "word-counts")
    seen = lambda times: F.coalesce(F.sum((F.col("n") == times).cast("long")), F.lit(0))
    tokens, distinct, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), seen(1), seen(2)).first()
    once = max(1, once)
    unseen = max(once + 1, once * (once - 1) / (2 * (twice + 1)))
    top = counts.filter(most_frequent(counts, FREQUENT_WORDS) | (F.col("word") == F.lit(END))).toArrow().to_pandas()
    weights = run_weights(taught, counts, tokens, once)
    shared = docs.sparkSession.sparkContext.broadcast((RunWeights.of(weights), WordScores.of(top)))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run_weights, word_scores = shared.value
        for frame in in_slices(frames):
            sizes, which, distinct = numbered_words(frame["raw"])
            place, lengths = text_runs(sizes, which, distinct, LONGEST + 1)
            seen, base, score, rare = word_scores.look_up(place, lengths[0], len(sizes))
            gain, runs = run_weights.look_up(place, lengths, len(sizes))
            # Without training texts, the end itself is not among the words.
            starts = np.cumsum(sizes) - sizes
            counts = [Counter(which[start + at[at < size - 1]].tolist()) for start, size, at in zip(starts, sizes, rare)]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"].to_numpy(),
                    "n_tokens": sizes,
                    "seen": seen,
                    "base": base,
                    "score": score + gain,
                    "rare": [[{"word": distinct[w], "times": n} for w, n in found.items()] for found in counts],
                    "runs": runs,
                }
            )

    schema = (
        "doc_id string, n_tokens long, seen long, base double, score double,"
        " rare array<struct<word: binary, times: long>>, runs array<long>"
    )
    parts = staged(with_long_id(raw_text(docs, as_string=True).mapInPandas(read, schema)).withColumn("row", F.monotonically_increasing_id()), "text-parts")
    n = F.coalesce("n", F.lit(0))
    rare_words = parts.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "word", "left").select(
        "row",
        F.when(n > 0, F.col("times")).otherwise(0).alias("seen"),
        (F.col("times") * F.log10(n + 1.0)).alias("base"),
        (F.col("times") * F.log10(F.when(n > 0, n).otherwise(F.lit(once / unseen)))).alias("score"),
    )
    rare_runs = parts.select("row", F.explode("runs").alias("run")).join(weights, "run").select(
        "row", F.lit(0).cast("long").alias("seen"), F.lit(0.0).alias("base"), F.col("weight").alias("score")
    )
    rare = rare_words.unionByName(rare_runs).groupBy("row").agg(*(F.sum(c).alias(f"rare_{c}") for c in ("seen", "base", "score")))
    of = lambda column: F.col(column) + F.coalesce(f"rare_{column}", F.lit(0))
    return parts.drop("rare", "runs").join(rare, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        of("seen").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (of("base") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1.0))).alias("base_score"),
        (of("score") - F.col("n_tokens") * float(np.log10(tokens + once))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents of the folder."""
    return score_texts(read_table(spark, folder, "documents"))
