"""Cutting a corpus into shards of near-equal size that keep equal texts together.

Equal texts form one atomic group.  Groups are ordered by a hash of the text
and, so that their number is bounded, gathered into hash ranges that stay
whole.  A binary search finds the smallest capacity at which the ordered
ranges fit into the shards, filling greedily; the shards are then cut at that
capacity, as evenly as it allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.frames import saved

RANGE_BITS = 16


def greedy_ends(totals: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where each shard ends if it takes as many groups as fit; ``totals`` are running sums from 0."""
    ends = [0]
    for _ in range(shards):
        ends.append(int(np.searchsorted(totals, totals[ends[-1]] + capacity, side="right")) - 1)
    return ends


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """``shards`` + 1 cuts of the ordered sizes; the largest part is as small as it can be."""
    totals = np.concatenate([[0], np.cumsum(sizes)])
    low, high = int(max(sizes.max(initial=0), -(-totals[-1] // shards))), int(totals[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(totals, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    # The earliest end of each shard from which the rest still fits, then the end nearest to an equal share.
    backwards = np.concatenate([[0], np.cumsum(sizes[::-1])])
    earliest = [len(sizes) - e for e in greedy_ends(backwards, low, shards)][::-1]
    cuts = [0]
    for shard in range(1, shards):
        start = totals[cuts[-1]]
        share = start + (totals[-1] - start) / (shards - shard + 1)
        end = int(np.searchsorted(totals, share))
        if end > cuts[-1] and share - totals[end - 1] < totals[end] - share:
            end -= 1
        latest = int(np.searchsorted(totals, start + low, side="right")) - 1
        cuts.append(min(max(end, earliest[shard], cuts[-1]), latest))
    return [*cuts, len(sizes)]


def assign_shards(docs: DataFrame, shards: int = 24, overhead: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal size in bytes.

    Returns the id column, ``size`` (UTF-8 bytes of the text plus
    ``overhead``), ``text_crc32``, ``shard`` and ``slot``, the document's place
    in its shard, counted from 0 without gaps.  Equal texts share a shard, so a
    text with more copies than a shard's share makes that shard larger.  A NULL
    text counts as an empty one; repeated rows have a slot each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - RANGE_BITS).cast("int").alias("range")), "shard-rows")

    # At most 2 ** RANGE_BITS rows reach the driver.
    ranges = rows.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("range").toArrow()
    names, sizes, counts = (ranges.column(i).to_numpy() for i in range(3))
    cuts = minimax_cuts(sizes, shards)
    shard = np.repeat(np.arange(shards), np.diff(cuts))

    # Ranges with many rows are numbered in parts, of which there are at most as many as ranges again.
    share = max(1, -(-int(counts.sum()) >> RANGE_BITS))
    plan = docs.sparkSession.createDataFrame(pa.table({"range": names, "shard": shard.astype(np.int32), "parts": -(-counts // share)}))
    placed = rows.join(F.broadcast(plan), "range").withColumn("part", F.pmod(F.xxhash64(id_col), "parts"))
    parts = placed.groupBy("shard", "range", "part").agg(F.count("*").alias("n")).orderBy("range", "part").toArrow()
    numbers = parts.column("n").to_numpy()
    before = np.cumsum(numbers) - numbers
    first = np.searchsorted(parts.column("shard").to_numpy(), np.arange(shards))
    begins = before[np.minimum(first, max(len(before) - 1, 0))] if len(before) else np.zeros(shards, np.int64)
    begin = pa.array(before - begins[parts.column("shard").to_numpy()])
    offsets = docs.sparkSession.createDataFrame(parts.select(["range", "part"]).append_column("begin", begin))
    rank = F.expr(f"row_number() over (partition by range, part order by `{id_col}`, size, text_crc32)")
    return (placed.join(F.broadcast(offsets), ["range", "part"])
            .select(id_col, "size", "text_crc32", "shard", (F.col("begin") + rank - 1).alias("slot")))
