"""The manifest against a plain Merkle tree, on made-up rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from cardsentry.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, part string, node string"


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])))


def tree(nodes):
    """The last node, and for each first node its (left, right) siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, i in zip(paths, at):
            path.append(("".join(runs[i // 16][: i % 16]), "".join(runs[i // 16][i % 16 + 1 :])))
        at = [i // 16 for i in at]
        nodes = [sha(*run) for run in runs]
    return nodes[0], paths


def made_up(sizes):
    rows, doc_id = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc_id += 7
            text = None if doc_id % 11 == 0 else f"Some TEXT ä {doc_id}" if doc_id % 3 else "all small"
            rows.append((doc_id, text, None if doc_id % 5 == 0 else "en", source, len(text or ""), "x", "y"))
    return rows


@pytest.mark.parametrize("many", [False, True])
def test_manifest_equals_a_plain_tree(spark, many):
    sizes = {f"s{i}": 1 for i in range(300)} if many else {None: 17, "": 1, "a": 600, "b": 16, "é": 257, "Z": 4400}
    rows = made_up(sizes)
    got = {r.doc_id: r for r in manifest.tamper_check(spark.createDataFrame(rows[::-1], DOCS).repartition(5)).collect()}
    assert len(got) == len(rows)
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: [r for r in rows if r[3] == s] for s in sources}
    below = {s: tree([leaf(r) for r in members[s]]) for s in sources}
    root, above = tree([below[s][0] for s in sources])
    for s, over in zip(sources, above):
        for row, path in zip(members[s], below[s][1]):
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1]) if changed else row[1]
            folded = leaf((row[0], text, *row[2:]))
            for left, right in path + over:
                folded = sha(left, folded, right)
            proof = sha(*(left + right for left, right in path + over))
            assert tuple(got[row[0]]) == (row[0], leaf(row), below[s][0], root, proof, folded, text == row[1])


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, "x", "y")] * 2 + [(1, "A", "en", "s", 1, "x", "y")] * 3
    found = manifest.tamper_check(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1 and len({r.leaf for r in found}) == 2
    assert manifest.tamper_check(spark.createDataFrame([], DOCS)).count() == 0
