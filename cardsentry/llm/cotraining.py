"""Classify document quality by co-training a text view and a metadata view.

One classifier sees the text's make-up, the other only language, source and length.  Both start
from labelled documents.  In each round, each labels the unlabelled documents that it is surest of,
and the other learns from them.  At the end, both views are calibrated together on labelled
documents that neither has seen, and score all documents.

Both classifiers are fitted on samples of bounded size, chosen by a hash of doc_id.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import read_table

FIT_LABELLED = 20_000
FIT_UNLABELLED = 20_000
ROUNDS = 5
#: Each round hands over this share of the unlabelled documents, the surest ones of either class.
HANDED_OVER = 0.05
SURE = 0.9
SOURCE_SLOTS = 32
LANGUAGE_SLOTS = 8
MARKS = str.maketrans("", "", "#$%&*|<>{}[]=\\^~_@/")
DIGITS = str.maketrans("", "", "0123456789")


def text_features(text: str) -> list[float]:
    """What the text is made of: lengths, repetition, marks, digits and capitals as shares."""
    found = text.split()
    size, n = max(1, len(text)), max(1, len(found))
    lines = [line for line in text.split("\n") if line]
    counts = Counter(found)
    letters = sum(map(len, found))
    return [
        1.0,
        np.log1p(n),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))),
        letters / n / 10,
        (size - len(text.translate(MARKS))) / size,
        (size - len(text.translate(DIGITS))) / size,
        sum(map(str.isupper, found)) / n,
        (text.count("!") + text.count("?")) / n,
        (text.count(".") + text.count(",")) / n,
        float(not found),
    ]


def page_features(lang: str | None, source: str | None, n_chars: float | None) -> list[float]:
    """Language and source as slots of a hash, the recorded length, and what is missing."""
    out = [0.0] * (4 + LANGUAGE_SLOTS + SOURCE_SLOTS)
    known = n_chars is not None and n_chars == n_chars and n_chars >= 0
    length = float(np.log1p(n_chars)) / 10 if known else 0.0
    out[:4] = [1.0, length, length**2, float(not known)]
    out[4 + zlib.crc32((lang or "").encode()) % LANGUAGE_SLOTS] = 1.0
    out[4 + LANGUAGE_SLOTS + zlib.crc32((source or "").encode()) % SOURCE_SLOTS] = 1.0
    return out


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (chance * (1 - chance) + 1e-9)[:, None]).T @ features + ridge * np.eye(len(weights))
        change = np.linalg.solve(curve, features.T @ (labels - chance) - ridge * weights)
        weights += change
        if np.abs(change).max() < 1e-6:
            break
    return weights


@dataclass
class View:
    """A classifier on features brought to one scale; the first feature is constant."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> View:
        mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        mean[0], scale[0] = 0.0, 1.0
        return cls(mean, scale, logistic((features - mean) / scale, labels))

    def margin(self, features: np.ndarray) -> np.ndarray:
        return np.clip(((features - self.mean) / self.scale) @ self.weights, -30, 30)


@dataclass
class QualityModel:
    text: View
    page: View
    blend: np.ndarray

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        both = np.column_stack([np.ones(len(text)), self.text.margin(text), self.page.margin(page)])
        return 1 / (1 + np.exp(-np.clip(both @ self.blend, -30, 30)))


def surest(margin: np.ndarray, open_: np.ndarray, most: int) -> np.ndarray:
    """Of the open documents, the ``most`` of which the view is surest, if it is sure at all."""
    order = open_[np.argsort(-np.abs(margin[open_]), kind="stable")][:most]
    return order[np.abs(margin[order]) >= np.log(SURE / (1 - SURE))]


def cotrain(views: list[np.ndarray], labels: np.ndarray, pool: list[np.ndarray], rounds: int = ROUNDS) -> QualityModel | None:
    """Co-train on labelled rows of both views and an unlabelled pool; None without both classes."""
    held = np.arange(len(labels)) % 4 == 0
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        return None
    taught = [(view[~held], labels[~held]) for view in views]
    fitted = [View.fit(*t) for t in taught]
    open_ = [np.arange(len(pool[0]))] * 2
    most = max(1, int(HANDED_OVER * len(pool[0])))
    for _ in range(rounds if len(pool[0]) else 0):
        margins = [view.margin(rows) for view, rows in zip(fitted, pool)]
        for teacher, learner in ((0, 1), (1, 0)):
            chosen = surest(margins[teacher], open_[learner], most)
            open_[learner] = np.setdiff1d(open_[learner], chosen)
            rows, known = taught[learner]
            given = (margins[teacher][chosen] > 0).astype(float)
            taught[learner] = (np.concatenate([rows, pool[learner][chosen]]), np.concatenate([known, given]))
        fitted = [View.fit(*t) for t in taught]
    both = np.column_stack([np.ones(held.sum()), *(view.margin(rows[held]) for view, rows in zip(fitted, views))])
    return QualityModel(*fitted, logistic(both, labels[held], ridge=0.1))


def features_of(frame: pd.DataFrame) -> list[np.ndarray]:
    text = [text_features(t) for t in frame["text"]]
    page = [page_features(*row) for row in zip(frame["lang"], frame["source"], frame["n_chars"])]
    return [np.array(text).reshape(len(frame), -1), np.array(page).reshape(len(frame), -1)]


def inputs(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")),
        F.coalesce(F.col("n_chars").cast("double"), F.lit(-1.0)).alias("n_chars"),
    )


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 3


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on bounded samples of labelled and unlabelled documents."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text, page = features_of(frame)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "text": list(text), "page": list(page)})

    known = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    marked = inputs(docs).join(known, "doc_id", "left").filter(F.col("label").isNull() | ~held_out(F.col("doc_id")))

    def sample(rows: DataFrame, most: int) -> pd.DataFrame:
        share = min(1.0, most / max(1, rows.count()))
        chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
        return chosen.mapInPandas(measure, "doc_id long, label double, text array<double>, page array<double>").toPandas()

    taught = sample(marked.filter("label IS NOT NULL"), FIT_LABELLED).sort_values("doc_id")
    pool = sample(marked.filter("label IS NULL"), FIT_UNLABELLED).sort_values("doc_id")
    if taught.empty:
        return None
    stacked = lambda frame: [np.array(frame[v].tolist()).reshape(len(frame), -1) for v in ("text", "page")]
    return cotrain(stacked(taught), taught["label"].to_numpy(), stacked(pool))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: better) and good (score of a half or more).

    Nulls count as empty or missing.  Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = shared.value.score(*features_of(frame)) if shared.value else 0.5
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": scores})

    return inputs(docs).mapInPandas(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).alias("good")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of the folder, learned from its labels."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_on_labels(docs, read_table(spark, folder, "labels")))
