"""Selective-read layouts: range partitions and sorted files.

A database would add secondary indexes and monthly range partitions.  On
Parquet the same effect comes from the file layout: one folder per partition
value (so filters prune folders) and rows sorted inside each file (so row-group
statistics skip most of a file for range filters on the sort column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_of(ts: Column) -> Column:
    """'YYYY-MM' partition value of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def write_layout(df: DataFrame, path: str, sort_by: str, partition_col: str | None = None,
                 partition_value: Column | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by ``partition_col`` with files sorted by ``sort_by``.

    Range partitioning on (partition, sort key) gives every task one contiguous
    slice, so a partition value holding most of the rows is still split over
    many tasks and files never overlap in their sort-key ranges.
    """
    out = df
    keys = [sort_by]
    if partition_col is not None:
        if partition_value is not None:
            out = out.withColumn(partition_col, partition_value)
        keys = [partition_col, sort_by]
    out = out.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    writer = out.write.mode(mode)
    if partition_col is not None:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
