"""Stored token ids come back as they were, whole or in part."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardsentry.llm import packing, token_store

RNG = np.random.default_rng(6)


def shard_of(ids):
    row = token_store.pack_shard(0, 0, [(1, len(ids))], ids.astype("<u4").tobytes())
    return row, token_store.Shard(*(row[k] for k in ("width", "first_rule", "symbols", "rules", "lengths")))


@pytest.mark.parametrize(
    "ids",
    [
        np.zeros(0, int), np.array([7]), np.full(100_000, 3), np.tile([1, 2, 1], 999), np.tile([5, 5, 5, 9], 500),
        RNG.integers(0, 40, 20_000), RNG.zipf(1.3, 50_000) % 49_000, np.tile(RNG.integers(0, 2**32, 3000), 20),
    ],
    ids=["none", "one", "same", "overlaps", "runs", "few", "words", "copies"],
)
def test_any_part_of_a_shard_comes_back(ids):
    row, shard = shard_of(ids)
    assert (shard.ids(0, len(ids)) == ids).all()
    for start, stop in np.sort(RNG.integers(0, len(ids) + 1, (50, 2)), axis=1):
        assert (shard.ids(start, stop) == ids[start:stop]).all()


def test_plain_words_are_encoded_as_by_the_whole_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    letters = ["ab", "The", "'s", "don't", "it'", "it's", "''", "É", "ẞ", "ı", "K", "İ", "1", "a1", "!", "#&", "-", "_", "~", "\x01", "x", "new", "<|endoftext|>"]
    words = {"".join(RNG.choice(letters, RNG.integers(1, 5))).encode() for _ in range(3000)}
    encode, whole = packing.tokenizer_at(path), Tokenizer.from_file(path)
    ids = lambda text: np.array([*whole.encode(text.decode(), add_special_tokens=False).ids, 7], dtype="<u4").tobytes()
    assert [w for w in sorted(words) if encode(w, 7) != ids(w)] == []
    texts = [b"", b" \n", *(b" ".join(RNG.choice(sorted(words), 50)) for _ in range(100)), b"\x0bone\x0c\x1ctwo "]
    assert list(encode.texts(texts, 7)) == list(map(ids, texts))


def test_letters_are_encoded_once_for_all_cases_and_marks(monkeypatch):
    encode, calls = packing.DocumentTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.extend(w for t in texts for w in t.split())
            return letters.encode_batch_fast(texts, **options)

    letters = encode.letters
    monkeypatch.setattr(encode, "letters", Counted())
    list(encode.texts([b"Word word, WORD!", "other wörd Wörd".encode(), b"word."]))
    assert sorted(calls) == ["other", "word", "wörd"]


def test_no_frequent_pair_is_left():
    symbols, rules, _ = token_store.compress(RNG.zipf(1.3, 50_000) % 49_000)
    pairs, counts = np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)
    # Equal neighbours overlap, so of these every second one counts.
    assert counts[pairs[0] != pairs[1]].max() < token_store.LEAST_PAIRS
    assert len(symbols) + 3 * len(rules) < 40_000


def test_a_shard_is_compressed_in_few_passes(monkeypatch):
    passes, search = [], token_store.frequent_pairs
    monkeypatch.setattr(token_store, "frequent_pairs", lambda code: passes.append(len(code)) or search(code))
    token_store.compress(np.random.default_rng(6).zipf(1.3, 200_000) % 49_000)
    assert len(passes) <= 4


def test_documents_come_back_in_order(spark, scratch, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = [None, "", " \n", "One two, THREE é!", "the same words again " * 400] + [f"text {i} of the corpus" for i in range(300)]
    rows = [(i * 5 - 40, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no name", "x", 1), ((1 << 60) + 1, "large", "x", 1), (0, "again", "x", 1)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, ids string, part int")
    monkeypatch.setattr(token_store, "SHARD_IDS", 500)
    token_store.write_tokens(docs, f"{scratch}/ids", path)
    found = token_store.read_tokens(spark, f"{scratch}/ids").orderBy("start").collect()
    model, start = Tokenizer.from_file(path), 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    assert [r.doc_id for r in found] == [r[0] for r in expected]
    for row, (_, text, *_) in zip(found, expected):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert spark.read.schema(token_store.SHARDS).parquet(f"{scratch}/ids").count() > 3


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_tokens(docs, f"{scratch}/ids", os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    assert token_store.read_tokens(spark, f"{scratch}/ids").count() == 0
