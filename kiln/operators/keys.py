"""Key checks: first row per key, duplicate and NULL keys, distinct counts.

All of these aggregate by key with partial (map-side) aggregation, so a key
that repeats very often is combined inside each task before the shuffle and
never gathers its rows in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def first_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep the row with the smallest ``order`` per key; rows with a NULL key all stay.

    ``order`` must be unique within a key (a line number), so the kept row is
    deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    # One aggregation over one scan: a row with a NULL key gets its own group
    # through its ``order`` value, so it is kept as it is.
    tie = F.when(_any_null(keys), F.col(order)).alias("_tie")
    kept = (df.groupBy(*keys, tie)
            .agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
            .select(*keys, "_first.*"))
    return kept.select(*df.columns)


def key_violations(df: DataFrame, group: list[str], key: str) -> DataFrame:
    """Key values occurring more than once, and NULL keys, with their occurrences."""
    counts = df.groupBy(*group, key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter((F.col("occurrences") > 1) | F.col(key).isNull())


def distinct_per_group(df: DataFrame, group: list[str], key: str) -> DataFrame:
    """``rows`` and ``distinct_ids`` (non-NULL values of ``key``) per group.

    Rows are counted per key value first, so neither a large group nor a
    frequent value gathers its rows in one task.
    """
    per_key = df.groupBy(*group, key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*group).agg(F.sum("_n").alias("rows"), F.count(key).alias("distinct_ids"))
