"""Join and window helpers that stay fast when a few keys hold much of the data.

Transactions are heavily skewed: one customer (with a handful of cards) can make a
large share of all rows.  Two situations matter:

* a lookup side (for example the locked cards) is broadcast only when its row count
  is proven small, otherwise the join shuffles and adaptive execution splits skewed
  partitions;
* "previous row of the same customer" is computed with the customer's rows cut into
  ordered ranges when the customer is too big for one task, with an exact fix-up at
  the range boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Largest lookup side, in rows, that is broadcast to every executor (about 100 bytes a row).
BROADCAST_MAX_ROWS = 2_000_000

# Most rows of one key handled by one window task before the key is cut into ranges.
SPLIT_ROWS = 2_000_000


def broadcast_if_bounded(side: DataFrame, bound_by: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast when ``bound_by`` has at most ``max_rows`` rows.

    ``bound_by`` must have at least as many rows as ``side`` (for an aggregate, its
    input).  The count reads no columns and sends one number for each task.
    Beyond the bound the join is left to a shuffle join, where adaptive execution can still choose
    a broadcast from measured sizes and split skewed keys.
    """
    n = bound_by.count()
    return F.broadcast(side) if n <= max_rows else side


def with_previous_row(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    *,
    out: str = "prev",
    split_rows: int = SPLIT_ROWS,
    most_rows: int | None = None,
) -> DataFrame:
    """Add ``out``: a struct of the ``carry`` columns of the row just before, in ``order``, with the same ``key``.

    The first row of a key gets null.  ``order`` must be unique within a key and its
    first column numeric.

    A key with more than ``split_rows`` rows is cut at quantiles of the first order
    column, so no task sorts more than about ``split_rows`` rows of it; the first row
    of each range takes the last row of the previous non-empty range.  Finding such
    keys costs one aggregation pass (skipped when the whole input has at most
    ``split_rows`` rows, or no key has more than ``most_rows``, if given); at most ``rows / split_rows`` keys qualify, so their list is
    small and is broadcast.
    """
    lead = order[0]
    row = F.struct(*[F.col(c) for c in carry])
    plain = Window.partitionBy(key).orderBy(*order)
    if (df.count() if most_rows is None else most_rows) <= split_rows:
        # No key can hold more rows than the whole input; counting it reads no columns.
        return df.withColumn(out, F.lag(row).over(plain))
    hot = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > split_rows).collect()
    if not hot:
        return df.withColumn(out, F.lag(row).over(plain))

    parts = max(-(-r["_n"] // split_rows) for r in hot)
    hot_keys = df.sparkSession.createDataFrame([(r[key],) for r in hot], StructType([df.schema[key]]))
    cuts = (
        df.join(F.broadcast(hot_keys), on=key)
        .groupBy(key)
        .agg(F.percentile_approx(lead, [i / parts for i in range(1, parts)], max(10_000, 20 * parts)).alias("_cuts"))
    )
    part = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < F.col(lead))), F.lit(0))
    tagged = df.join(F.broadcast(cuts), on=key, how="left").withColumn("_part", part)

    within = Window.partitionBy(key, "_part").orderBy(*order)
    ends = (
        tagged.where(F.col("_cuts").isNotNull())
        .groupBy(key, "_part")
        .agg(F.max(F.struct(*[F.col(c) for c in order], row.alias("_row"))).alias("_last"))
    )
    bounds = ends.select(
        key, "_part", F.lag(F.col("_last._row")).over(Window.partitionBy(key).orderBy("_part")).alias("_boundary")
    )
    return (
        tagged.withColumn("_lag", F.lag(row).over(within))
        .join(F.broadcast(bounds), on=[key, "_part"], how="left")
        .withColumn(out, F.coalesce(F.col("_lag"), F.col("_boundary")))
        .drop("_cuts", "_part", "_lag", "_boundary")
    )


def epoch_floor(ts: Column | str, size_ms: int | Column) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ts`` (exact for negatives too).

    Null when the start is below the 64-bit range, instead of failing the job.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    size = size_ms if isinstance(size_ms, Column) else F.lit(int(size_ms)).cast("long")
    return F.try_subtract(ts, F.pmod(ts, size))


def gap_below(later: Column, earlier: Column, limit: Column | int) -> Column:
    """``later - earlier < limit`` for 64-bit times, without overflow.

    When the difference does not fit in 64 bits its sign decides: a negative gap
    qualifies, a positive one does not.
    """
    limit = limit if isinstance(limit, Column) else F.lit(int(limit)).cast("long")
    diff = F.try_subtract(later, earlier)
    return F.when(diff.isNotNull(), diff < limit).otherwise(later < earlier)
