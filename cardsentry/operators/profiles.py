"""Resolving settings profiles (rows of profile, key, value) into typed rule settings.

Keys are case-sensitive and unknown keys are ignored; an exactly repeated row is
harmless.  A numeric key must be an optional sign and ASCII digits within 32 bits.
A missing key takes its default; a key given twice with different values, or an
unparsable number, resolves to null, which makes the profile invalid.  A profile is
valid when nothing is null and window, count and time are all positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.numbers import strict_int
from cardsentry.settings import DEFAULT, NUMERIC_PROPERTIES, PROPERTY_FIELDS, RuleSettings

RESOLVED_COLUMNS = (
    "profile",
    "region",
    "transactions_stream",
    "locks_stream",
    "alerts_stream",
    "window_s",
    "min_count",
    "small_amount",
    "large_amount",
    "time_s",
    "valid",
)


def resolve_profiles(settings_rows: DataFrame) -> DataFrame:
    """One row per profile with every setting typed, defaults applied, and ``valid``."""
    # A key given twice with different values has min != max; repeats of one value agree.
    per_key = (
        settings_rows.groupBy("profile", "prop_key")
        .agg(F.min("prop_value").alias("_lo"), F.max("prop_value").alias("_hi"))
        .select("profile", "prop_key", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("_value"))
    )
    picks = []
    for key in PROPERTY_FIELDS:
        is_key = F.col("prop_key") == key
        picks.append(F.max(F.when(is_key, F.lit(1))).alias(f"_has_{key}"))
        picks.append(F.max(F.when(is_key, F.col("_value"))).alias(f"_val_{key}"))
    wide = per_key.groupBy("profile").agg(*picks)

    resolved = [F.col("profile")]
    for key, field in PROPERTY_FIELDS.items():
        raw = F.col(f"_val_{key}")
        value = strict_int(raw, allow_plus=True) if key in NUMERIC_PROPERTIES else raw
        default = F.lit(getattr(DEFAULT, field))
        resolved.append(F.when(F.col(f"_has_{key}").isNull(), default).otherwise(value).alias(field))
    out = wide.select(*resolved)
    complete = F.lit(True)
    for field in PROPERTY_FIELDS.values():
        complete = complete & F.col(field).isNotNull()
    positive = (F.col("window_s") > 0) & (F.col("min_count") > 0) & (F.col("time_s") > 0)
    return out.withColumn("valid", F.coalesce(complete & positive, F.lit(False))).select(*RESOLVED_COLUMNS)


def _settings_of(row) -> RuleSettings:
    return RuleSettings(**{field: row[field] for field in PROPERTY_FIELDS.values()})


def settings_for_profile(resolved: DataFrame, profile: str) -> RuleSettings:
    """Typed settings of one profile; raises ValueError when it is absent or invalid.

    Reads a single row of the resolved table, which has one row per profile.
    """
    rows = resolved.where(F.col("profile") == profile).limit(2).collect()
    if not rows:
        raise ValueError(f"settings profile {profile!r} not found")
    row = rows[0]
    if not row["valid"]:
        raise ValueError(f"settings profile {profile!r} is not valid")
    return _settings_of(row).validate()


def valid_profiles(resolved: DataFrame) -> dict[str, RuleSettings]:
    """All valid profiles, by name.  The settings table holds a fixed, small set of profiles."""
    return {row["profile"]: _settings_of(row) for row in resolved.where(F.col("valid")).collect()}
