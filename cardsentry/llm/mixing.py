"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a budget of words.  Whole passes over the source come first; the fractional pass
takes documents in the order of exponential keys, scaled by quality weight, until the budget is
spent, and cuts the last one.  Keys come from a hash of doc_id (of the text where that is null), so
reruns agree.

Running totals are taken in buckets of the key and then over the buckets' sums, so that a source
with a third of all documents is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import ROW_KEY, WORD_PATTERN, read_table, staged, with_row_key

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_PASSES = 2.0
#: Qualities whose keys spread evenly over the buckets.
QUALITIES = (1.0, 0.5, 0.25, 0.1)
#: Characters that are rare in prose; their share lowers a text's quality weight.
MARKUP = "0123456789#$%&*|<>{}[]=\\^~_@"


def word_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all words by weight, none above ``most`` times its own size.

    What the limit leaves over is split again among the others until none is above it.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def text_quality(text: Column) -> Column:
    """0.1 to 1: falls with the share of digits and markup."""
    plain = F.length(F.translate(text, MARKUP, ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.pow(F.try_divide(plain, F.length(text)), F.lit(4)), F.lit(0.1)))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = SHARE,
    most: float = MAX_PASSES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of each document the mix takes.

    Columns: doc_id, source, size (words), source_size, target (of the source), taken (words, each
    pass counted).  Sources take the weights in turn, in code-point order with null last.  Texts
    without words and sources without any have size and target 0.  One row per input row, with its
    columns named in ``keep``.
    """
    text = F.col("text").cast("string")
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64("doc_id"))
    sized = staged(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            (-F.log((F.pmod(draw, F.lit(1 << 40)) + 0.5) / (1 << 40)) / text_quality(text)).alias("key"),
            *keep,
        ),
        "mixing-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = word_targets([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    goals = docs.sparkSession.createDataFrame(
        [(r["source"], r["size"], t) for r, t in zip(totals, targets)],
        "goal_source string, source_size long, target double",
    )
    buckets = max(256, sum(r["docs"] for r in totals) // 10_000)
    # Rising with the key, and about even for the keys of any quality.
    spread = sum(F.exp(-F.col("key") * quality) for quality in QUALITIES) / len(QUALITIES)
    sized = sized.withColumn("bucket", F.floor((1 - spread) * buckets))
    earlier = Window.partitionBy("of_source").orderBy("of_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sized.groupBy(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"))
        .agg(F.sum("size").alias("words"))
        .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(goals, F.col("of_source").eqNullSafe(F.col("goal_source")))
    )
    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, 0)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    before = F.col("start") + F.col("running") - F.col("size")
    part = F.least(F.col("size"), F.greatest(budget - before, F.lit(0)))
    return (
        sized.withColumn("running", F.sum("size").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
        .select("doc_id", "source", "size", "source_size", "target", (passes * F.col("size") + part).cast("long").alias("taken"), *keep)
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last copy cut to the words taken.

    Keeps the columns of ``docs``; documents not taken are gone.  Documents without words cost nothing
    and stay once.  Rows count as documents of their own, also when their doc_id is null or repeated.
    """
    rows = with_row_key(docs)
    plan = mix(rows, keep=(ROW_KEY,)).select(ROW_KEY, F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    size, taken = F.greatest(F.col("__size"), F.lit(1)), F.when(F.col("__size") == 0, 1).otherwise(F.col("__taken"))
    copies = F.ceil(taken / size).cast("int")
    placed = rows.join(plan, ROW_KEY).select("*", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("__copy", "__"))
    held = (taken - F.col("__copy") * size).cast("int")
    spaced = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD_PATTERN), F.lit(0))
    cut = F.when(held < F.col("__size"), F.array_join(F.slice(spaced, 1, held), "")).otherwise(F.col("text"))
    return placed.withColumn("text", cut).select(docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of the folder the mix of sources takes."""
    return mix(read_table(spark, folder, "documents"))
