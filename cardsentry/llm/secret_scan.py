"""Find secrets in texts: fixed patterns, and a small character network for what they miss.

Every long run of key-like characters is a candidate.  A convolutional network in numpy reads its
head and end with the text on both sides.  It is trained on findings of the patterns against other
candidates.  So that it learns what keys look like, and not only the forms and places that the patterns
know, random keys over several alphabets also take the findings' place, and both also stand in the places
of other candidates.  Its scores are calibrated on findings it has not seen, and its threshold keeps the
wanted recall on those.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import in_one_task, raw_text, read_table, staged, with_long_id

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
HEX = re.compile(r"[0-9a-f]{32,}")

FIT_DOCUMENTS = 30_000
#: Most findings, and most other candidates, that the network is trained on.
FIT_CANDIDATES = 3_000
#: Windows read in training at least, over and over if there are few.
FIT_WINDOWS = 100_000
RECALL = 0.95
#: Characters read before a candidate, of its head, of its end, and after it.
BEFORE, HEAD, TAIL, AFTER = 24, 40, 12, 12
WIDTH = BEFORE + HEAD + TAIL + AFTER
FILTERS, SPAN, DEPTH = 24, 5, 8
SYMBOLS = " \n\"'`=:;,.()[]{}<>/+-_@#$%&*|~!?\\0123456789abcdefghijklmnopqrstuvwxyz"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of the findings of the three fixed patterns."""
    spans = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    for run in RUN.finditer(text):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, run.start(), run.end())]
    return sorted(spans)


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 16 and more key-like characters."""
    return [m.span() for m in RUN.finditer(text)]


CODES = {char: code for code, char in enumerate(SYMBOLS, 1)}
CODES |= {char.upper(): len(SYMBOLS) + 1 + i for i, char in enumerate("abcdefghijklmnopqrstuvwxyz")}
OTHER = len(SYMBOLS) + 27


def surroundings(text: str, start: int, end: int) -> tuple[str, str, str]:
    """What stands before a candidate, the candidate without what lies between its head and end, what follows."""
    run = text[start:end] if end - start <= HEAD + TAIL else text[start : start + HEAD] + text[end - TAIL : end]
    return text[max(0, start - BEFORE) : start], run, text[end : end + AFTER]


def window(before: str, run: str, after: str) -> list[int]:
    """Character codes of a candidate's ``surroundings``, each part at a fixed place; 0 where it is short."""
    codes = lambda part: [CODES.get(c, OTHER) for c in part]
    pad = lambda part, size: codes(part) + [0] * (size - len(part))
    return [0] * (BEFORE - len(before)) + codes(before) + pad(run[:HEAD], HEAD) + pad(run[-TAIL:], TAIL) + pad(after, AFTER)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, largest response of each filter, logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    #: Slope and offset that turn the output into a calibrated chance.
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    @classmethod
    def new(cls, rng: np.random.Generator) -> CharacterNetwork:
        return cls(
            rng.normal(0, 0.5, (OTHER + 1, DEPTH)),
            rng.normal(0, (2 / (SPAN * DEPTH)) ** 0.5, (SPAN * DEPTH, FILTERS)),
            np.zeros(FILTERS),
            np.zeros(FILTERS + 1),
        )

    def _forward(self, codes: np.ndarray):
        letters = self.embedding[codes]
        views = np.concatenate([letters[:, i : WIDTH - SPAN + 1 + i] for i in range(SPAN)], axis=2)
        responses = views @ self.filters
        best = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + self.bias, 0)
        score = pooled @ self.output[:-1] + self.output[-1]
        return views, best, pooled, sigmoid(score)

    def chance(self, codes: np.ndarray) -> np.ndarray:
        """The calibrated chance that each window holds a secret."""
        parts = [self._forward(codes[i : i + 512])[3] for i in range(0, len(codes), 512)]
        return sigmoid(self.scale[0] * logit(np.concatenate(parts)) + self.scale[1]) if parts else np.empty(0)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit the scale by Newton steps, then set the threshold.

        Of the thresholds that keep ``recall``, those that let the fewest others pass are as good as each
        other; the one in their middle leaves room on both sides.
        """
        x = np.column_stack([logit(self.chance(codes)), np.ones(len(codes))])
        target = np.where(labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
        fitted = np.array([1.0, 0.0])
        for _ in range(20):
            p = sigmoid(x @ fitted)
            fitted -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (fitted - [1, 0]))
        self.scale = (float(fitted[0]), float(fitted[1]))
        outputs = logit(self.chance(codes))
        keeps = np.quantile(outputs[labels], 1 - recall, method="lower")
        below = outputs[~labels & (outputs < keeps)]
        self.threshold = float(sigmoid((keeps + below.max()) / 2 if len(below) else keeps))

    def train(self, codes: np.ndarray, labels: np.ndarray, rng: np.random.Generator, epochs: int = 12) -> None:
        """Adam on the cross-entropy, both classes with the same total weight."""
        weight = np.where(labels, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        parts = [self.embedding, self.filters, self.bias, self.output]
        mean, square, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 64)):
                views, best, pooled, chance = self._forward(codes[at])
                error = (chance - labels[at]) * weight[at] / len(at)
                back = error[:, None] * self.output[:-1] * (pooled > 0)
                seen = views[np.arange(len(at))[:, None], best]
                into = (back[:, :, None] * self.filters.T[None]).reshape(len(at), FILTERS, SPAN, DEPTH)
                letters = np.zeros_like(self.embedding)
                places = codes[at][np.arange(len(at))[:, None, None], best[:, :, None] + np.arange(SPAN)]
                np.add.at(letters, places, into)
                slopes = [
                    letters,
                    np.einsum("nfd,nf->df", seen, back),
                    back.sum(axis=0),
                    np.append(error @ pooled, error.sum()),
                ]
                step += 1
                for part, slope, m, s in zip(parts, slopes, mean, square):
                    m += 0.1 * (slope - m)
                    s += 0.001 * (slope**2 - s)
                    part -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def random_key(rng: np.random.Generator) -> str:
    """A key such as services hand out: random characters of one alphabet, some after a short name."""
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = (digits + lower, digits + lower.upper(), digits + lower + lower.upper(), digits + "abcdef")
    name = "".join(rng.choice(list(lower), rng.integers(2, 5))) + rng.choice(["_", "-"]) if rng.random() < 0.4 else ""
    return name + "".join(rng.choice(list(alphabets[rng.integers(4)]), rng.integers(20, HEAD + TAIL - 5)))


def examples(found: pd.DataFrame, others: pd.DataFrame, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Windows and labels: the findings, random keys in their place, both in other candidates' places, the others."""
    parts = ["before", "run", "after"]
    rows = [tuple(r) for r in found[parts].to_numpy()]
    places = others[parts].to_numpy()
    for before, run, after in rows[:]:
        other = places[rng.integers(len(places), size=3)]
        rows += [(before, random_key(rng), after), (other[0][0], run, other[0][2])]
        rows += [(place[0], random_key(rng), place[2]) for place in other[1:]]
    codes = np.array([window(*r) for r in [*rows, *map(tuple, places)]])
    return codes, np.arange(len(codes)) < len(rows)


def fit(sample: pd.DataFrame) -> CharacterNetwork | None:
    """Train on two thirds of the candidates, calibrate on the rest; None with fewer than three of a kind."""
    labels = sample["label"].to_numpy(bool) if len(sample) else np.empty(0, bool)
    if min(labels.sum(), (~labels).sum()) < 3:
        return None
    rng = np.random.default_rng(11)
    found, others = (part.sample(frac=1, random_state=5) for part in (sample[labels], sample[~labels]))
    network = CharacterNetwork.new(rng)
    edge = lambda part: -(-len(part) // 3)
    codes, keys = examples(found[edge(found) :], others[edge(others) :], rng)
    network.train(codes, keys, rng, epochs=max(12, FIT_WINDOWS // len(codes)))
    network.calibrate(*examples(found[: edge(found)], others[: edge(others)], rng), RECALL)
    return network


def fit_on_documents(docs: DataFrame) -> CharacterNetwork | None:
    """Fit on the candidates of about FIT_DOCUMENTS documents, chosen by a hash of doc_id."""
    share = min(1.0, FIT_DOCUMENTS / max(1, docs.count()))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for raw in frame["raw"]:
                text = raw.decode()
                known = pattern_spans(text)
                for start, end in candidates(text):
                    rows.append((*surroundings(text, start, end), any(a < end and start < b for a, _, b in known)))
            yield pd.DataFrame(rows, columns=["before", "run", "after", "label"])

    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = staged(raw_text(chosen, as_string=True).mapInPandas(find, "before string, run string, after string, label boolean").distinct(), "secret-candidates")
    order = [F.xxhash64("before", "run", "after"), "before", "run", "after"]
    most = lambda label: found.filter(F.col("label") == label).orderBy(*order).limit(FIT_CANDIDATES)
    return in_one_task(most(True).union(most(False)), lambda rows: fit(rows.sort_values(["label", "before", "run", "after"], ignore_index=True)))


def find_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """All findings of each document as arrays: doc_id and spans of (start, kind, end, score).

    Positions count code points, the end is exclusive.  The network scores every candidate and adds those
    above its threshold that touch no pattern's finding; a pattern's finding has the best score of the candidates
    that it touches, or none.  Null and empty texts have no spans.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [raw.decode() for raw in frame["raw"]]
            runs = [(row, start, end) for row, text in enumerate(texts) for start, end in candidates(text)]
            scored: list[list[tuple[int, int, float]]] = [[] for _ in texts]
            for at in range(0, len(runs) if network else 0, 4096):
                part = runs[at : at + 4096]
                chance = network.chance(np.array([window(*surroundings(texts[row], start, end)) for row, start, end in part]))
                for (row, start, end), p in zip(part, chance):
                    scored[row].append((start, end, float(p)))
            spans = []
            for text, own in zip(texts, scored):
                found, best = [], {}
                known = pattern_spans(text)
                ends = np.maximum.accumulate([b for _, _, b in known]) if known else []
                for start, end, p in own:
                    i = int(np.searchsorted(ends, start, side="right"))
                    touched = []
                    while i < len(known) and known[i][0] < end:
                        touched += [known[i]] if known[i][2] > start else []
                        i += 1
                    best |= {span: max(p, best.get(span, 0.0)) for span in touched}
                    if not touched and p >= network.threshold:
                        found.append((start, 3, end, p))
                every = sorted([*found, *((*span, best.get(span)) for span in known)], key=lambda s: s[:3])
                spans.append([{"start": a, "kind": KINDS[k], "end": b, "score": p} for a, k, b, p in every])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})

    schema = "doc_id string, spans array<struct<start: int, kind: string, end: int, score: double>>"
    return with_long_id(raw_text(docs, as_string=True).mapInPandas(scan, schema))


def span_text(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document of the folder."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, fit_on_documents(docs))
    count = lambda kind: F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT)")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(F.expr(span_text("filter(spans, s -> s.kind <> 'model')")), 256).alias("base_sha256"),
        F.expr(span_text("spans")).alias("spans"),
    )
