"""Running counts and carried state over ordered lines, without one task per file.

Files arrive as line tables ``(group..., line_no, line)``.  Many jobs need a
running quantity in line order: a record ordinal, the number of earlier
terminator lines, the last marker seen.  A window over a whole file would put
the whole file into one task, so these helpers use a two-level scan instead:

1. cut each file into buckets of consecutive line numbers and summarise each
   bucket (its count, or its last marker);
2. run a window over the bucket summaries, which are tiny, to get each
   bucket's incoming state;
3. join that state back and finish with a window per bucket.

Every task holds at most one bucket of lines, so a single file holding a third
of all rows still spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_LINES = 1 << 16


def _bucket(order: str, size) -> Column:
    """Bucket number of a row: consecutive ``order`` values share a bucket.

    ``size`` may be a Decimal when ``order`` is a wide exact number whose low
    digits only break ties (a line position times a scale, plus a tuple number).
    """
    return F.floor(F.col(order) / F.lit(size))


def running_sum(df: DataFrame, group: list[str], order: str, value: Column, out: str,
                inclusive: bool = True, bucket_size: int = BUCKET_LINES) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the group in ``order``.

    With ``inclusive`` the current row counts too.  ``order`` must be a number
    that is unique within the group, such as a line number.
    """
    tmp_v, tmp_b, tmp_before = "_scan_v", "_scan_b", "_scan_before"
    x = df.withColumn(tmp_v, value.cast("long")).withColumn(tmp_b, _bucket(order, bucket_size))
    per_bucket = x.groupBy(*group, tmp_b).agg(F.sum(tmp_v).alias("_scan_n"))
    w_buckets = Window.partitionBy(*group).orderBy(tmp_b).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*group, tmp_b,
                               F.coalesce(F.sum("_scan_n").over(w_buckets), F.lit(0)).alias(tmp_before))
    end = 0 if inclusive else -1
    w_in = Window.partitionBy(*group, tmp_b).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    return (x.join(prefix, [*group, tmp_b], "inner")
            .withColumn(out, F.col(tmp_before) + F.coalesce(F.sum(tmp_v).over(w_in), F.lit(0)))
            .drop(tmp_v, tmp_b, tmp_before))


def carry_forward(df: DataFrame, group: list[str], order: str, value: Column, out: str,
                  inclusive: bool = True, bucket_size: int = BUCKET_LINES) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row (before, if not inclusive).

    ``value`` may be any type; ordering ties are impossible because ``order`` is
    unique within the group.
    """
    tmp_v, tmp_b, tmp_in = "_carry_v", "_carry_b", "_carry_in"
    x = df.withColumn(tmp_v, value).withColumn(tmp_b, _bucket(order, bucket_size))
    per_bucket = (x.filter(F.col(tmp_v).isNotNull())
                  .groupBy(*group, tmp_b)
                  .agg(F.max_by(F.col(tmp_v), F.col(order)).alias("_carry_last")))
    # Buckets without any value still need the state carried into them.
    buckets = x.select(*group, tmp_b).distinct()
    w_upto = Window.partitionBy(*group).orderBy(tmp_b).rowsBetween(Window.unboundedPreceding, 0)
    w_prev = Window.partitionBy(*group).orderBy(tmp_b)
    filled = (buckets.join(per_bucket, [*group, tmp_b], "left")
              .withColumn("_carry_upto", F.last("_carry_last", ignorenulls=True).over(w_upto))
              .withColumn(tmp_in, F.lag("_carry_upto").over(w_prev))
              .select(*group, tmp_b, tmp_in))
    end = 0 if inclusive else -1
    w_in = Window.partitionBy(*group, tmp_b).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    return (x.join(filled, [*group, tmp_b], "inner")
            .withColumn(out, F.coalesce(F.last(tmp_v, ignorenulls=True).over(w_in), F.col(tmp_in)))
            .drop(tmp_v, tmp_b, tmp_in))


def ordinal(df: DataFrame, group: list[str], order: str, out: str,
            flag: Column | None = None, bucket_size: int = BUCKET_LINES) -> DataFrame:
    """1-based position of each row among the group's (flagged) rows in ``order``."""
    value = F.lit(1) if flag is None else F.when(flag, 1).otherwise(0)
    return running_sum(df, group, order, value, out, inclusive=True, bucket_size=bucket_size)
