"""Phrases against a plain count, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cardsentry.llm import collocations

DOCS = "doc_id long, text string, lang string, n long, first string"


def plain(rows, least=10):
    """(lang, phrase) -> (a, l, r, n, score) of the phrases that stay."""
    out = {}
    for lang in {r[2] for r in rows}:
        f, n = Counter(), 0
        for text in (r[1] or "" for r in rows if r[2] == lang):
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                for k in (1, 2, 3):
                    f.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for phrase, a in often.items():
            if any(len(q) > len(phrase) and phrase in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            out[lang or "und", " ".join(phrase)] = (a, f[phrase[:k]], f[phrase[k:]], n, score)
    return out


def made_up():
    rng = np.random.default_rng(7)
    words = ["The", "of", "new", "york", "city", "ä b", "x\x01", " ", "hall", "is", "not", "here"]
    ends = ["", "", "", "", ".", ",", "\n", "\x0b", "!?", " \t "]
    texts = [None, "", " \t\n", "...", "a" * 50, "ÄB ÄB " * 12]
    for n in (5, 40, 40, 300, 3000, 9000):
        texts.append("".join(rng.choice(words, p=[0.3] + [0.7 / 11] * 11) + rng.choice(ends) + " " for _ in range(n)))
    texts += ["new york city hall"] * 30 + ["new york"] * 9
    return [(i, t, (None, "en", "de")[i % 3], 5, "x") for i, t in enumerate(texts)]


def found(spark, rows):
    got = collocations.phrases(spark.createDataFrame(rows, DOCS)).collect()
    assert len({(r.lang, r.phrase) for r in got}) == len(got)
    return {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in got}


def test_phrases_equal_plain_counts(spark, monkeypatch):
    rows = made_up()
    expected = plain(rows)
    assert len(expected) > 50
    assert found(spark, rows) == expected
    # Stripes handed on in many parts.
    monkeypatch.setattr(collocations, "COUNTED_WORDS", 50)
    assert found(spark, rows) == expected


def test_long_texts_are_read_in_steps(monkeypatch):
    text = " ".join(f"w{i % 90}" + ("." if i % 7 == 0 else "") for i in range(500)).encode()
    whole = np.concatenate(collocations.WordNumbers().of(text))
    monkeypatch.setattr(collocations, "STEP", 7)
    assert (np.concatenate(collocations.WordNumbers().of(text)) == whole).all()
    runs = [whole[:-2], whole[1:-1], whole[2:]]
    few, many = collocations.distinct_runs(runs, 9), collocations.distinct_runs(runs, 30)
    assert (np.stack(few[0]) == np.stack(many[0])).all() and (few[1] == many[1]).all()


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 987_654_321_012, 987_654_321_013, 999_999_999_989
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(collocations.score("a", "l", "r").alias("score")).first()
    assert row.score == 10**6 * a * a // (left * right)


def test_best_phrases_and_nothing(spark):
    rows = [("en", p, a, 1, 1, 1, s) for p, a, s in (("b", 5, 9), ("a", 5, 9), ("é", 7, 9), ("z", 1, 10), ("y", 1, 1))]
    table = spark.createDataFrame(rows, "lang string, phrase string, a long, l long, r long, n long, score long")
    best = collocations.best_phrases(table, 4).orderBy("rank").collect()
    assert [(r.rank, r.phrase) for r in best] == [(1, "z"), (2, "é"), (3, "a"), (4, "b")]
    assert collocations.phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations.phrases(spark.createDataFrame([(1, None, None, 1, "x")], DOCS)).select(F.count("*")).first()[0] == 0
