"""A Merkle manifest of a dataset: one hash for each row, source and the whole, with proofs.

Each row is a leaf.  Within a source, in order of doc_id, every 16 nodes in a row become one until a
single one is left, the source's; the sources' nodes give the root in the same way.  A row's proof
holds its siblings on every level, so a changed row is found without reading any other.

The digits of a node's rank (base 16) are grouped away one by one, each time nesting the children's
structs.  A block covers two digits, so its row holds 256 nodes at most, whatever the size of a
source.  Blocks are nodes of the next tier.  On the way back, each block passes its own siblings to
the nodes nested in it, which a transform and an explode turn into proofs.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import read_table, staged

FAN = 16
BLOCK = FAN * FAN
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def no_path() -> Column:
    """A proof without levels; each level has the digests left and right of the node."""
    return F.array().cast("array<struct<left: string, right: string>>")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(**changed: Column) -> Column:
    """The hash of a row: of each field ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with rank (from 0 by ``order`` within ``part``) and n, the number of rows of the part.

    Rows are sorted in ranges; only the ranges' sizes are summed up per part, so a part may hold
    any share of all rows.
    """
    placed = staged(
        rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order).withColumn("_at", F.monotonically_increasing_id()),
        "sorted-nodes",
    )
    block = F.shiftright("_at", 33)
    sizes = placed.groupBy(F.col("part").alias("_part"), block.alias("_range")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    of_part = Window.partitionBy("_part")
    before = F.coalesce(F.sum("_n").over(of_part.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = staged(sizes.select("_part", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(of_part).alias("n")), "node-ranges")
    same = F.col("part").eqNullSafe(F.col("_part")) & (block == F.col("_range"))
    return placed.join(starts, same).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_range", "_shift")


def blocks(nodes: DataFrame) -> DataFrame:
    """part, block, n, node (the block's hash) and runs: its nodes, nested by their last two digits.

    ``nodes`` have part, rank, n, node and any other columns in the struct ``row``.  A part's last node is not
    hashed again: a level is built only while more than one node remains.
    """
    item = F.struct("rank", "node", "row")
    joined = lambda many, column, least: F.when(F.col("n") > least, digest(F.array_join(F.col(many)[column], ""))).otherwise(F.col(many)[0][column])
    runs = (
        nodes.withColumn("block", F.expr(f"rank div {BLOCK}")).repartition("part", "block")
        .groupBy("part", "block", "n", F.expr(f"rank div {FAN}").alias("run"))
        .agg(F.array_sort(F.collect_list(item), lambda a, b: (a["rank"] - b["rank"]).cast("int")).alias("items"))
        .withColumn("node", joined("items", "node", 1))
    )
    return (
        runs.groupBy("part", "block", "n")
        .agg(F.array_sort(F.collect_list(F.struct("run", "node", "items")), lambda a, b: (a["run"] - b["run"]).cast("int")).alias("runs"))
        .withColumn("node", joined("runs", "node", FAN))
    )


def siblings(nodes: Column, at: Column) -> Column:
    """What lies left and right of the node in place ``at`` (from 0)."""
    side = lambda start, length: F.array_join(F.slice(nodes, start, length), "")
    return F.struct(side(F.lit(1), at).alias("left"), side(at + 2, F.lit(FAN)).alias("right"))


def proofs(found: DataFrame, above: DataFrame) -> DataFrame:
    """part, rank, node, row, top and path of every node in the blocks ``found``.

    ``above`` has the same of the blocks themselves, by part and rank: one row for each block.
    """
    level = lambda nodes, at, least: F.when(F.col("n") > least, F.array(siblings(nodes, at))).otherwise(no_path())
    own = above.select(F.col("part").alias("_part"), F.col("rank").alias("_rank"), F.col("path").alias("_path"), "top")
    run = F.transform("runs", lambda run, at: F.struct(run["items"].alias("items"), level(F.col("runs")["node"], at, FAN).alias("over")))
    return (
        found.join(own, F.col("part").eqNullSafe(F.col("_part")) & (F.col("block") == F.col("_rank")))
        .select("part", "n", "_path", "top", F.explode(run).alias("run"))
        .select("part", "n", "_path", "top", F.col("run.over").alias("over"), F.col("run.items").alias("items"))
        .select("part", "n", "_path", "top", "over", F.col("items.node").alias("beside"), F.posexplode("items").alias("at", "item"))
        .select("part", "item.*", "top", F.concat(level(F.col("beside"), F.col("at"), 1), "over", "_path").alias("path"))
    )


def rolled_up(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The last node of each part, and the blocks of every tier, the lowest first."""
    tiers = []
    while True:
        tiers.append(staged(blocks(nodes), "node-blocks"))
        most = tiers[-1].agg(F.max("n")).first()[0] or 0
        if most <= BLOCK:
            return tiers[-1].select("part", "node"), tiers
        up = F.ceil(F.col("n") / BLOCK).cast("long")
        nodes = tiers[-1].select("part", F.col("block").alias("rank"), up.alias("n"), "node", F.struct(F.lit(0)).alias("row"))


def unrolled(tops: DataFrame, tiers: list[DataFrame]) -> DataFrame:
    """The lowest tier's nodes with their paths; ``tops`` has part, top and path of each part's last node."""
    above = tops.withColumn("rank", F.lit(0).cast("long"))
    for tier in tiers[:0:-1]:
        above = proofs(tier, above)
    return proofs(tiers[0], above)


def manifest(docs: DataFrame, **changed: Column) -> DataFrame:
    """Per row: doc_id, leaf, subroot (its source's hash), root and path (its siblings, level by level).

    ``changed`` gives fields of a changed copy of the rows, whose hash is added as changed_leaf.
    Null fields have a hash of their own; rows without a source form one, the first.  Repeated rows are
    leaves of their own.  An empty table has no root.
    """
    hashed = staged(
        docs.select(F.col("source").alias("part"), "doc_id", leaf().alias("node"), leaf(**changed).alias("changed_leaf")), "leaves"
    )
    leaves = ranked(hashed, "doc_id", "node").select("part", "rank", "n", "node", F.struct("doc_id", "changed_leaf").alias("row"))
    subroots, tiers = rolled_up(leaves)
    sources = ranked(subroots.select(F.lit(0).alias("part"), F.struct("part").alias("source"), "node"), "source")
    roots, upper = rolled_up(sources.select("part", "rank", "n", "node", F.col("source").alias("row")))
    found = unrolled(roots.select("part", F.struct(F.col("node").alias("root")).alias("top"), no_path().alias("path")), upper)
    tops = found.select(F.col("row.part").alias("part"), F.struct("top.root", F.col("node").alias("subroot")).alias("top"), "path")
    return unrolled(staged(tops, "source-proofs"), tiers).select(
        "row.doc_id", F.col("node").alias("leaf"), "row.changed_leaf", "top.subroot", "top.root", "path"
    )


def folded(node: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, node, lambda below, level: digest(level["left"], below, level["right"]))


def tamper_check(docs: DataFrame) -> DataFrame:
    """Check every row against the manifest, with A-Z of some rows' texts lower-cased after it was made.

    These are the rows whose doc_id, as decimal text, has a CRC-32 divisible by 5.  A row is verified if
    its proof leads to the root.
    """
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = manifest(docs, text=F.when(tampered, lowered).otherwise(F.col("text")))
    every = F.array_join(F.transform("path", lambda level: F.concat(level["left"], level["right"])), "")
    return rows.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        digest(every).alias("proof_sha256"),
        folded(F.col("changed_leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes, proofs and tamper checks of all documents of the folder."""
    return tamper_check(read_table(spark, folder, "documents"))
