"""Score texts for toxicity with a fuzzy lexicon and the context of each hit.

A lexicon is learned from labelled documents: words, and beginnings of words, that toxic documents
use and others do not.  Levenshtein automata for its entries are intersected with their trie; the
states reached are kept, so matching a word costs one step for each character until no entry is
left that it could be.  Misspelt terms match with one edit, unless the word also stands in documents
labelled as harmless.  Hits inside quotations or next to words of reporting count less than direct
ones.  A logistic regression on the hits gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import WordCache, read_table, staged

#: Labelled documents that the lexicon and the regression are fitted on, at most.
FIT_ROWS = 20_000
#: Terms of this many letters match with an edit, too.
LEAST_FUZZY = 4
THRESHOLD = 0.7
WINDOW = 6
#: A beginning of this many letters stands for all words that start with it.
STEM = 5
#: Words that report what someone else said, in the corpus's languages.
REPORTING = frozenset(
    "said says wrote writes called quote quoted reported sagte schrieb nannte zitierte dit écrit appelé cité"
    " dijo escribió llamó citó".split()
)
#: Common insults, known before any label is seen; labels add terms and set the weights.
INSULTS = (
    "idiot moron stupid dumb loser pathetic worthless disgusting scum trash clown garbage imbecile bastard"
    " dummkopf arschloch abschaum vollidiot connard salaud crétin ordure estúpido imbécil cabrón basura"
).split()
INSULT_WEIGHT = 0.5
QUOTES = "\"“”„«»‘’"
QUOTES_SET = frozenset(QUOTES)
EDGES = QUOTES + "'.,;:!?()[]{}*#$%&|<>_-+=~`^/\\"


def word_forms(text: str) -> list[str]:
    """The text's words in lower case, without marks around them."""
    return [w.strip(EDGES) for w in text.lower().split()]


class FuzzyLexicon:
    """Finds the entry within one edit of a word: the intersection of the entries' automata.

    Entries are words, or stems ending in ``*`` that match by beginning and without edits, as are
    words of fewer than LEAST_FUZZY letters.  A state is a set of (trie node, edits); None: no entry left.
    """

    def __init__(self, entries: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.depth = [0]
        self.longest = [0]
        for entry in entries:
            node, word = 0, entry.rstrip("*")
            for char in word:
                self.longest[node] = max(self.longest[node], 0 if entry[-1] == "*" else len(word))
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.longest.append(0)
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][char]
            self.longest[node] = max(self.longest[node], 0 if entry[-1] == "*" else len(word))
            self.ends[node] = entry
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int | None]] = []
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int | None:
        pending = list(reached)
        while pending:  # letters of an entry that the word leaves out
            node, edits = pending.pop()
            if edits == 0 and self.longest[node] >= LEAST_FUZZY:
                for child in self.children[node].values():
                    if self.longest[child] >= LEAST_FUZZY and (child, 1) not in reached:
                        reached.add((child, 1))
                        pending.append((child, 1))
        if not reached:
            return None
        key = frozenset(reached)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, char: str) -> int | None:
        reached = set()
        for node, edits in self.sets[state]:
            entry = self.ends.get(node, "")
            if entry.endswith("*") and edits == 0:
                reached.add((node, 0))
            if char in self.children[node]:
                child = self.children[node][char]
                if edits == 0 or self.longest[child] >= LEAST_FUZZY:
                    reached.add((child, edits))
            if edits == 0 and self.longest[node] >= LEAST_FUZZY:
                reached.add((node, 1))
                reached.update((c, 1) for c in self.children[node].values() if self.longest[c] >= LEAST_FUZZY)
        return self._state(reached)

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest entry and its distance; the first in order among equals."""
        state = self.start
        for char in word:
            steps = self.steps[state]
            if char not in steps:
                steps[char] = self._step(state, char)
            state = steps[char]
            if state is None:
                return None
        found = [
            (edits, self.ends[node])
            for node, edits in self.sets[state]
            if node in self.ends and (edits == 0 or len(self.ends[node]) >= LEAST_FUZZY and self.ends[node][-1] != "*")
        ]
        return min(found)[::-1] if found else None


def quoted(spoken: list[str]) -> np.ndarray:
    """Which words lie between a mark that opens a quotation and the next one that closes it."""
    inside, start = np.zeros(len(spoken), dtype=bool), None
    for i, word in enumerate(spoken):
        if start is None and word[0] in QUOTES:
            start = i
        if start is not None and len(word) > 1 and word.rstrip(".,;:!?)")[-1:] in QUOTES_SET:
            inside[start : i + 1] = True
            start = None
    return inside


@dataclass
class ToxicityModel:
    """Terms with their weights, words near a term that are harmless, and the regression."""

    weights: dict[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(6))

    def scorer(self):
        """A function from a text to its hits' features; it keeps what it learned about words."""
        lexicon = FuzzyLexicon(sorted(self.weights))
        cache = WordCache(lambda missing: [None if w in self.harmless else lexicon.match(w) for w in missing])

        def features(text: str) -> np.ndarray:
            forms = word_forms(text)
            hits = [(i, hit) for i, hit in enumerate(cache.look_up(forms)) if hit]
            if not hits:
                return np.array([1.0, 0, 0, 0, 0, 0])
            inside = quoted(text.split())
            direct = reported = fuzzy = 0.0
            open_hits = []
            for i, (entry, edits) in hits:
                weight = self.weights[entry] / (1 + edits)
                if inside[i] or not REPORTING.isdisjoint(forms[max(0, i - WINDOW) : i + WINDOW]):
                    reported += weight
                else:
                    direct += weight
                    fuzzy += edits
                    open_hits.append(i)
            at = np.array(open_hits)
            crowd = (np.searchsorted(at, at + WINDOW, side="right") - np.arange(len(at))).max(initial=0)
            rate = 100 * len(at) / len(forms)
            return np.array([1.0, math.log1p(direct), math.log1p(reported), math.log1p(fuzzy), math.log1p(crowd), math.log1p(rate)])

        return features

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.coefficients, -30, 30)))


def learned_terms(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Words and stems with their log-odds, of those that speak clearly for toxic documents, and
    the words one edit from a term that harmless documents use."""

    def terms(text: str) -> set[str]:
        forms = set(word_forms(text))
        return forms | {w[:STEM] + "*" for w in forms if len(w) > STEM}

    abused, clean = Counter(), Counter()
    for i in np.flatnonzero(toxic):
        abused.update(terms(texts[i]))
    often = {t for t, n in abused.items() if n >= 3 and len(t) >= 3}
    harmless = [texts[i] for i in np.flatnonzero(~toxic)]
    for text in harmless:
        clean.update(often & terms(text))
    yes, no = max(1, int(toxic.sum())), max(1, len(harmless))
    odds = {}
    for term in often:
        value = math.log((abused[term] + 0.5) / (yes + 1)) - math.log((clean[term] + 0.5) / (no + 1))
        if value > math.log(10) and clean[term] <= 0.1 * abused[term]:
            odds[term] = value * math.log1p(abused[term])
    top = max(odds.values(), default=1.0)
    weights = dict.fromkeys(INSULTS, INSULT_WEIGHT) | {t: odds[t] / top for t in sorted(odds)}
    lexicon, near = FuzzyLexicon(sorted(weights)), set()
    cache = WordCache(lambda missing: [lexicon.match(w) for w in missing], limit=100_000)
    for text in harmless:
        forms = word_forms(text)
        near.update(w for w, hit in zip(forms, cache.look_up(forms)) if hit and hit[1])
    return ToxicityModel(weights, frozenset(near))


def fit(texts: list[str], toxic: np.ndarray, folds: int = 4) -> ToxicityModel:
    """Fit the lexicon and the regression.

    The regression learns from features by lexicons that did not see the document, so that words
    which only this document has do not count as proof.
    """
    toxic = np.asarray(toxic, dtype=bool)
    if not toxic.any():
        model = learned_terms(texts, toxic)
        model.coefficients = np.array([-3.0, 4.0, 1.0, 0, 0, 0])
        return model
    fold = np.arange(len(texts)) % folds
    features = np.zeros((len(texts), 6))
    for k in range(folds):
        held = np.flatnonzero(fold == k)
        seen = np.flatnonzero(fold != k)
        scorer = learned_terms([texts[i] for i in seen], toxic[seen]).scorer()
        for i in held:
            features[i] = scorer(texts[i])
    coefficients = np.zeros(6)
    ridge = np.diag([1e-6, 0.1, 0.1, 0.1, 0.1, 0.1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ coefficients, -30, 30)))
        slope = features.T @ (toxic - chance) - ridge @ coefficients
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + ridge
        change = np.linalg.solve(curve, slope)
        coefficients += change
        if np.abs(change).max() < 1e-6:
            break
    model = learned_terms(texts, toxic)
    model.coefficients = coefficients
    return model


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most FIT_ROWS labelled documents that are not held out, chosen by a hash of doc_id.

    They are chosen from the labels alone, so no other text leaves the executors.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    chosen = known.filter(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(staged(chosen, "chosen-labels")), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["_toxic"].to_numpy() == 1)


def with_score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1) of each row's text in column ``name``.

    Null texts count as empty; texts without hits all get the same low score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # A text is a Python string only while it is scored; a whole batch of them would take far more memory.
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = shared.value.scorer()
        for texts in batches:
            found = [features(text.as_py()) for text in texts]
            yield pa.array(shared.value.score(np.stack(found)) if found else np.empty(0))
            del texts
        pa.default_memory_pool().release_unused()

    return docs.withColumn(name, F.arrow_udf(score, "double")(F.coalesce("text", F.lit(""))))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from THRESHOLD on) of every row."""
    return with_score(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder, learning from its labels."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, fit_on_labels(docs, read_table(spark, folder, "labels")))
