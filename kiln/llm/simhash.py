"""SimHash fingerprints, their near pairs by pivot distance tables, and the groups they form.

Near-duplicate groups are the connected components of all distinct
fingerprints, linked where at most a few bits differ.

* Candidates: the bits are cut into blocks.  Two fingerprints with at most k
  differing bits agree in all but k blocks, so each near pair shares at least
  one combination of blocks.
* Pivots: every fingerprint carries its distances to a set of reference
  fingerprints.  If one of these distances differs by more than k between two
  fingerprints, they can't be near, and the pair is discarded.
* The survivors' own distance decides.

Large buckets are cut into tiles that are compared pair by pair in separate
groups of rows, and each tile pair gives a spanning forest of its links
instead of all of them.  So dense groups of near copies neither meet in one
task nor multiply.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.bpe import blocks
from kiln.llm.frames import saved, tidy

BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
TILE_ROWS = 2048
#: Reference fingerprints: fixed, and random to each other.
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(16)], np.uint64)


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, 42) for run in map(b" ".join, runs)], np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``fingerprint`` of every document.

    Words are parted by ASCII white space and compared without regard to ASCII
    case; repeated shingles count each time.  A text with fewer words than a
    shingle counts as one shingle, and one without words (or NULL) as zero.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(1).to_pylist()):
                found = pa.array([fingerprint(t, shingle) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), found], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(tidy(run), f"`{id_col}` {kind}, fingerprint long")


def block_masks(distance: int, count: int) -> list[int]:
    """Masks of which every near pair agrees on at least one; more bits each for more rows."""
    for parts in range(distance + 1, distance + 5):
        edges = [round(64 * i / parts) for i in range(parts + 1)]
        whole = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
        masks = [sum(kept) for kept in combinations(whole, parts - distance)]
        if count >> min(m.bit_count() for m in masks) < 64:
            break
    return masks


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``distance`` bits.

    Chains of links join exactly the fingerprints that chains of near pairs
    join; pairs that are connected through others may be left out.
    """
    prints = prints.select("fingerprint").where("fingerprint is not null").distinct()
    masks = block_masks(distance, prints.count())
    keyed = prints.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(signed(m))) for m in masks))).alias("mask", "bits"))
    bucket = ["mask", "bits"]
    sizes = keyed.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1").withColumn("tiles", F.ceil(F.col("n") / TILE_ROWS))
    # A row of tile t takes part in the tile pairs (t, u) and (u, t) for every tile u.
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    tiles = (keyed.join(sizes, bucket).select("mask", "bits", "fingerprint", tile.alias("tile"), other.alias("other"))
             .select("mask", "bits", "fingerprint", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))
    group = ["mask", "bits", "low", "high"]
    pairs = tiles.repartition(*group).sortWithinPartitions(*group).mapInArrow(lambda b: _links(b, distance), "a long, b long")
    return pairs.distinct()


def _links(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each group; groups follow each other in the sorted batches."""
    rest = None
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in (0, 1, 3, 4, 2)]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        last = np.logical_and.reduce([c == c[-1:] for c in columns[:4]])
        done = len(last) - int(np.argmin(last[::-1])) if not last.all() else 0  # the last group may go on
        rest = [c[done:] for c in columns]
        yield _forest([c[:done] for c in columns], distance)
    if rest is not None:
        yield _forest(rest, distance)


def _forest(columns: list[np.ndarray], distance: int) -> pa.RecordBatch:
    """A spanning forest of the near pairs inside each group of rows."""
    prints, n = columns[4].view(np.uint64), len(columns[4])
    starts = np.flatnonzero(np.r_[True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns[:4]])]) if n else np.empty(0, np.int64)
    left = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n))) - np.arange(n)  # rows from here to the group's end
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(n)
    a, b = [], []
    rows, step = np.flatnonzero(left > 1), 1
    while len(rows):
        near = rows
        for pivot in table.T:
            near = near[np.abs(pivot[near] - pivot[near + step]) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
        for i in near[root[near] != root[near + step]].tolist():
            x, y = i, i + step
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                a.append(i)
                b.append(i + step)
        if len(near):
            while (root != root[root]).any():
                root = root[root]
        step += 1
        rows = rows[left[rows] > step]
    return pa.RecordBatch.from_arrays([pa.array(columns[4][a]), pa.array(columns[4][b])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for all nodes of links ``a``, ``b``.

    Every round points each node's larger neighbours, then its smaller ones,
    to the smallest neighbour, until all links form stars.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point(both, F.col("b") > F.col("a"))
        small = _point(large, F.lit(True))
        links = saved(small, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _point(links: DataFrame, moved: Column) -> DataFrame:
    """Link each node's ``moved`` neighbours, and the node itself, to the smallest node around it."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    pointed = links.join(least, "a").where(moved).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return pointed.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links of at most ``distance``
    differing bits reach, itself included.  Texts without words share the
    fingerprint zero and are linked like any others.  A NULL id is never the
    smallest; a group of NULL ids alone has a NULL ``component_id``.
    """
    prints = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    roots = components(near_links(prints, distance))
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    linked = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = saved(linked.join(groups, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")
