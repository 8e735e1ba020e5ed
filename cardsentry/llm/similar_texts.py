"""Join documents whose sets of word shingles have a Jaccard similarity of at least 0.75.

Documents with the same set are one from the start.  The others get PartEnum signatures: hash
values of the part of the set that lies in one partition of the shingle domain.  The number of
partitions depends on a band of set sizes, and sets near a band's edge sign for both bands, so
similar sets always sign for a common one and agree in at least one partition:

* sets of up to SMALL shingles sign with every shingle;
* larger ones have as many partitions as bring the chance that a pair just at the threshold
  differs in every one below MISS; very large ones sign for a fixed part of the domain.

A passage that many documents share brings them under one signature, however unlike the rest of them is.
Each set therefore has signatures to spare and leaves such crowded ones out, unless it has more of them than it can
spare (see ``spared``).

Documents under one signature are compared with the smallest of them, and then only where that left
them in different components.  Every link is confirmed by counting the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import coded_words, map_texts, raw_text, read_table, staged, with_long_id

SHINGLE_WORDS = 5
SMALL = 64
BAND = 1.5
MISS = 1e-6
#: A signature of more documents than this is crowded.
CROWDED = 100
#: The share of its partitions that a set can leave out.
SPARE = 0.2
#: Mean number of shingles in a partition of a very large set.
FULL_PART = 3.5
#: A map of the domain, one bit for each of 1024 parts that the set touches.
MAP_BITS = 1024
#: Each set carries this many of its smallest signatures, to meet each partner under one of them only.
LEAD = 8
ID_BITS = 26
MAP_COLUMNS = tuple(f"map{i}" for i in range(MAP_BITS // 64))
#: The kind of signatures that are single shingles.
SINGLE = 2
ODD = np.uint64(0x9E3779B97F4A7C15)


def spread(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Of each whole text, the sorted distinct 64-bit hashes of its shingles."""
    edges, which, distinct = coded_words(texts, lower=True)
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, distinct.cast("binary").to_pylist())), dtype=np.uint64)
    for start, stop in zip(edges, edges[1:]):
        hashes = digests[which[start:stop]]
        length = min(SHINGLE_WORDS, len(hashes))
        shingles = np.full(len(hashes) - length + 1 if length else 0, length, dtype=np.uint64)
        for i in range(length):
            shingles = spread(shingles * ODD + hashes[i : len(shingles) + i])
        yield np.unique(shingles)


@cache
def partitions(band: int) -> tuple[int, int]:
    """For sets of a band: into how many parts the domain is cut, and how many of them sign.

    Parts that are left out are the same in both sets, so the others hold all differences.
    """
    size, kept = BAND ** (band + 1), 1 - SPARE
    part_miss = lambda part: 1 - np.exp(-2 / 7 * part / kept) * (1 - np.exp(-part))
    full = int(np.ceil(np.log(MISS) / np.log(part_miss(FULL_PART)) / kept))
    if size >= full * FULL_PART:
        return int(np.ceil(size / FULL_PART)), full
    count = next(n for n in range(1, 10 * full) if part_miss(size / n) ** (n * kept) <= MISS or n >= size)
    return count, count


@cache
def part_edges(band: int) -> np.ndarray:
    """Where the parts that sign for a band begin in the domain, and where the last one ends.

    The end is left out if it is the domain's own.
    """
    parts, used = partitions(band)
    return np.array([i * 2**64 // parts for i in range(used + (used < parts))], dtype=np.uint64)


def of_kind(hashes: np.ndarray, kind: int) -> np.ndarray:
    """The hashes with their last two bits telling the kind of signature: SINGLE, or 0 or 1 for even and odd bands."""
    return hashes & ~np.uint64(3) | np.uint64(kind)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Hashes that a set shares with any set of similarity 0.75 and more (see the module's text)."""
    size, found = len(shingles), []
    if size <= SMALL * 4 / 3:
        found.append(of_kind(shingles, SINGLE))
    if size > SMALL:
        band = int(np.log(size) / np.log(BAND))
        for b in (band, band + 1):
            if b > band and size < 0.75 * BAND**b:
                continue
            at = np.searchsorted(shingles, part_edges(b))
            if len(at) == partitions(b)[0]:
                at = np.append(at, size)
            full = np.flatnonzero(at[1:] > at[:-1])
            if not len(full):
                continue
            sums = np.add.reduceat(spread(shingles[: at[-1]]), at[:-1][full])
            found.append(of_kind(spread(sums * ODD + np.uint64(b)), b % 2))
    return np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)


def domain_map(shingles: np.ndarray) -> np.ndarray:
    """Which parts of the domain the set touches, as 64-bit words."""
    bits = np.zeros(MAP_BITS, dtype=np.uint8)
    bits[(shingles // np.uint64(2**64 // MAP_BITS)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def profiles(docs: DataFrame) -> DataFrame:
    """Per document: size of its set, a 128-bit hash of the set, its map and its signatures."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, shingles in zip(frame["doc_id"], shingle_sets(frame["raw"])):
                same = np.frombuffer(xxhash.xxh128_digest(shingles.tobytes()), dtype=np.int64)
                rows.append((doc_id, len(shingles), *same, *domain_map(shingles), signatures(shingles)))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "same_a", "same_b", *MAP_COLUMNS, "signs"])

    maps = "".join(f"{c} long, " for c in MAP_COLUMNS)
    schema = f"doc_id string, size long, same_a long, same_b long, {maps}signs array<long>"
    return with_long_id(map_texts(raw_text(docs, as_string=True), read, schema))


def spared(signed: DataFrame) -> DataFrame:
    """(rep, sign, first) of signatures that several sets share, without the crowded ones that a set can spare.

    ``signed`` has rep, sign and size.  Similar sets share three quarters of the larger one's shingles, so it may miss
    any fewer; of partitions it may miss the share SPARE of the fewest that any band has.  What one of two sets leaves
    out is crowded, and the other keeps all that is not, so they still meet.
    """
    groups = signed.groupBy("sign").agg(F.min("rep").alias("first"), F.max("rep").alias("last"), F.count(F.lit(1)).alias("n"))
    shared = staged(signed.join(groups.where("first < last").select("sign", "first", "n"), "sign"), "shared-signatures")
    kind, crowded = F.col("sign").bitwiseAND(3), F.col("n") > CROWDED
    spare = F.when(F.col("kind") == SINGLE, F.ceil(F.col("size") * 0.75) - 1).otherwise(int(SPARE * partitions(int(np.log(SMALL) / np.log(BAND)))[1]))
    able = (
        shared.where(crowded).groupBy("rep", kind.alias("kind")).agg(F.count(F.lit(1)).alias("missed"), F.first("size").alias("size"))
        .where(F.col("missed") <= spare).select("rep", "kind")
    )
    kept = shared.where(crowded).withColumn("kind", kind).join(able, ["rep", "kind"], "left_anti")
    columns = ["rep", "sign", "first"]
    return staged(shared.where(~crowded).select(columns).unionByName(kept.select(columns)), "kept-signatures")


def plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sizes and maps allow a similarity of 0.75."""
    side = lambda x: sets.select(*(F.col(c).alias(f"{x}_{c}" if c != "rep" else x) for c in ("rep", "size", *MAP_COLUMNS)))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(ALIKE).select("a", "b")


#: On columns a_*, b_*.  Sets of similarity 0.75 differ in a seventh of their sizes' sum at most, and
#: each shingle that one of them lacks changes one bit of the map at most, so no such pair fails.
ALIKE = f"""
    4 * least(a_size, b_size) >= 3 * greatest(a_size, b_size)
    AND 7 * ({" + ".join(f"bit_count(a_{c} ^ b_{c})" for c in MAP_COLUMNS)}) <= a_size + b_size
"""
#: Not under a signature when the pair also meets under a smaller one that both carry.
FIRST_MEETING = "coalesce(array_min(array_intersect(a_lead, b_lead)), sign) >= sign"


def id_place(ids, shift):
    """Where the filter keeps an id.  Generated ids hold a partition in their upper half, so both halves count."""
    return (ids ^ (shift(ids, 33) * 1_000_003)) & (1 << ID_BITS) - 1


def id_filter(ids: DataFrame) -> np.ndarray:
    """One bit for each id, in a table of fixed size."""
    place = F.col("id").bitwiseXOR(F.shiftright("id", 33) * 1_000_003).bitwiseAND((1 << ID_BITS) - 1)
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    found = ids.select(place.alias("place"))
    found = found.groupBy(F.shiftright("place", 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    cells = np.zeros(1 << ID_BITS - 6, dtype=np.int64)
    cells[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return cells


def linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids whose whole sets have a similarity of 0.75 or more."""

    # Texts stay where they are: a table of fixed size tells which documents may be in a pair.
    asked = docs.sparkSession.sparkContext.broadcast(id_filter(pairs.select(F.explode(F.array("a", "b")).alias("id"))))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = id_place(frame["doc_id"].to_numpy(dtype=np.int64), np.right_shift)
            frame = frame[asked.value[ids >> 6] >> (ids & 63) & 1 == 1]
            sets = [shingles.view(np.int64) for shingles in shingle_sets(frame["raw"])]
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "shingles": pd.Series(sets, dtype=object)})

    sets = staged(map_texts(raw_text(docs).filter("doc_id IS NOT NULL"), read, "doc_id long, shingles array<long>"), "shingle-sets").dropDuplicates(["doc_id"])
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"
    )
    # Of sets with a similarity of 0.75, three sevenths of their sizes' sum are common.
    common = F.size(F.array_intersect("left", "right"))
    return staged(both.filter(7 * common >= 3 * (F.size("left") + F.size("right"))).select("a", "b"), "links")


def components(links: DataFrame) -> DataFrame:
    """node and the smallest node it is connected with, of all nodes in ``links`` (a, b).

    Each round takes the smallest label among the neighbours and then that node's own label, so
    labels travel twice as far each time.
    """
    edges = staged(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        .distinct(),
        "edges",
    )
    labels = staged(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        near = (
            edges.join(labels.select(F.col("node").alias("other"), "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("next"), "label")
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        moved = staged(
            lower.join(jump, "next").select("node", F.least("next", "far").alias("label"), (F.least("next", "far") < F.col("label")).alias("moved")),
            "labels",
        )
        labels = moved.select("node", "label")
        if moved.filter("moved").isEmpty():
            return labels


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document: n_shingles and component_id, the smallest doc_id reachable by links.

    Null, empty and blank texts have no shingles and are alone.  Repeated rows give repeated rows.  Rows
    without a doc_id only join documents with the same shingles.
    """
    read = staged(profiles(docs), "shingle-profiles")
    firsts = read.filter("size > 0").groupBy("same_a", "same_b").agg(F.min("doc_id").alias("rep"))
    members = staged(
        read.select("doc_id", "size", "same_a", "same_b")
        .join(firsts, ["same_a", "same_b"], "left")
        .select("doc_id", "size", F.when(F.col("size") > 0, F.col("rep")).otherwise(F.col("doc_id")).alias("rep")),
        "set-members",
    )
    reps = members.filter("size > 0 AND doc_id = rep").select("doc_id").distinct()
    sets = read.join(reps, "doc_id", "left_semi").withColumnRenamed("doc_id", "rep").dropDuplicates(["rep"])
    shared = spared(sets.select("rep", "size", F.explode(F.array_distinct("signs")).alias("sign")))
    leads = shared.groupBy("rep").agg(F.slice(F.sort_array(F.collect_list("sign")), 1, LEAD).alias("lead"))
    traits = staged(sets.select("rep", "size", *MAP_COLUMNS).join(leads, "rep"), "set-traits")

    stars = shared.filter("rep > first").select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct()
    tried = staged(plausible(stars, traits), "candidate-links")
    links = linked(tried, docs)
    labels = components(links)

    placed = (
        shared.select("sign", "rep").join(labels.withColumnRenamed("node", "rep"), "rep", "left")
        .select("sign", "rep", F.coalesce("label", "rep").alias("label"))
    )
    split = placed.groupBy("sign").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    apart = staged(placed.join(split.select("sign", "low"), "sign").join(traits, "rep"), "open-signatures")
    side = lambda x: apart.select("sign", *(F.col(c).alias(x if c == "rep" else f"{x}_{c}") for c in apart.columns if c != "sign"))
    # Sets of the signature's first component meet only those of others, so a large one costs no pairs of its own.
    others = (
        side("a").filter("a_label > a_low").join(side("b"), "sign")
        .filter(f"(b_label = b_low OR a < b) AND a_label <> b_label AND {ALIKE} AND {FIRST_MEETING}")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    more = linked(staged(others, "candidate-links"), docs)
    if not more.isEmpty():
        labels = components(links.union(more))
    return members.join(labels.withColumnRenamed("node", "rep"), "rep", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("label", "rep").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents of the folder."""
    return similar_groups(read_table(spark, folder, "documents"))
