"""Finding benchmark passages in training documents with suffix arrays.

Documents are searched in shards of bounded size, many per task.  A shard's
suffix array holds its word positions, sorted by the words that follow.  Each
test suffix, cut to the length of a window, is looked up in it by binary
search, which gives every place where the window occurs verbatim.  Windows
that follow each other in an item and in a document join into longer matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.bpe import blocks
from kiln.llm.frames import saved, tidy

#: Bytes of UTF-8 text as words need them: ASCII letters in lower case, other ASCII signs as spaces.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Test sets are searched in parts of at most this many bytes of text.
PART_BYTES = 2 << 20


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class TestSuffixes:
    """The distinct windows of a part of the benchmark, as fixed-width search keys."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        owners: dict[tuple[bytes, ...], set[str]] = {}
        follows = set()
        for item_id, text in items:
            words = words_of(text)
            before = None
            for i in range(max(1, len(words) - window + 1) if words else 0):
                key = tuple(words[i:i + window])
                owners.setdefault(key, set()).add("" if item_id is None else item_id)
                if before:
                    follows.add((before, key))
                before = key
        self.window = window
        self.words = {w: i for i, w in enumerate(sorted({w for key in owners for w in key}), 1)}
        self.owners = [sorted(o) for o in owners.values()]
        self.sizes = np.array([len(key) for key in owners], np.int64)
        self.shortest = int(self.sizes.min()) if owners else 0
        place = {key: i for i, key in enumerate(owners)}
        self.follows = {(place[a], place[b]) for a, b in follows}
        low = np.zeros((len(owners), window), ">u4")
        high = np.full((len(owners), window), 0xFFFFFFFF, ">u4")
        for i, key in enumerate(owners):
            low[i, :len(key)] = high[i, :len(key)] = [self.words[w] for w in key]
        self.low, self.high = keys(low), keys(high)

    def search(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word counts of the texts, and the (position, window) pairs of all occurrences.

        Positions count through all texts, with ``window`` empty places after each.
        """
        known, gap = self.words.get, [0] * self.window
        counts, ids = [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            ids += map(known, words, repeat(0))
            ids += gap
        ids = np.array(ids, np.uint32)
        counts = np.array(counts, np.int64)
        if not self.owners:
            return counts, np.empty(0, np.int64), np.empty(0, np.int64)
        # A word that no item has ends every match, so few suffixes need a place in the array.
        ends = np.flatnonzero(ids == 0)
        starts = np.flatnonzero(ids)
        starts = starts[ends[np.searchsorted(ends, starts)] - starts >= self.shortest]
        rows = ids[starts[:, None] + np.arange(self.window)].astype(">u4")
        # Words behind the first unknown one play no part in the order.
        rows[np.cumsum(rows == 0, axis=1) > 0] = 0
        suffixes = keys(rows)
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        first = np.searchsorted(suffixes, self.low, side="left")
        size = np.searchsorted(suffixes, self.high, side="right") - first
        window = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(window)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
        return counts, starts[at], window


def keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort and compare like the rows."""
    rows = np.ascontiguousarray(rows)
    return rows.view(f"S{rows.shape[1] * 4}").reshape(-1)


def longest_run(matches: list[tuple[int, int]], suffixes: TestSuffixes) -> int:
    """Words in the longest match that successive windows make up; matches are sorted."""
    best, open_runs = 0, {}
    last = -1
    for at, window in matches:
        if at != last:
            before, open_runs = (open_runs if at == last + 1 else {}), {}
            last = at
        size = int(suffixes.sizes[window])
        joined = max((n for w, n in before.items() if (w, window) in suffixes.follows), default=0)
        open_runs[window] = joined + 1 if joined else size
        best = max(best, open_runs[window])
    return best


MATCHES = T.StructType([T.StructField("n_words", T.LongType(), False), T.StructField("hits", T.ArrayType(T.LongType(), False), False),
                        T.StructField("items", T.ArrayType(T.StringType(), False), False), T.StructField("longest_match", T.LongType(), False)])


def search_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents repeat ``window`` successive words of a benchmark item, word for word.

    Returns one row per document: the id column, ``n_words``, ``hits`` (the
    positions of all words inside a match, ascending), ``items`` (the matched
    item ids as sorted text; a NULL id is empty text) and ``longest_match``
    (words in the longest match).  Words are runs of ASCII letters and digits
    and non-ASCII characters, without regard to ASCII case.  An item shorter
    than the window must occur whole; an item without words never matches.
    """
    found = docs.select(F.struct(F.col(id_col)).alias("key"), F.col(text_col).alias("text"),
                        F.lit(None).cast(MATCHES).alias("found"))
    parts = benchmark_parts(benchmark, window, item_col, item_text_col)
    tests = next(parts)
    for after in parts:
        found = saved(_search(found, tests, found.columns), "benchmark-matches")
        tests = after
    found = _search(found, tests, ["key", "found"])
    return found.select(F.col("key")[id_col].alias(id_col), "found.*")


def benchmark_parts(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> Iterator[TestSuffixes]:
    """The benchmark in parts of bounded size, mostly one; each can be sent to all executors."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield TestSuffixes([tuple(r) for r in rows], window)


def _search(docs: DataFrame, suffixes: TestSuffixes, columns: list[str]) -> DataFrame:
    """Add the matches of one part of the benchmark to those found before."""
    sent = docs.sparkSession.sparkContext.broadcast(suffixes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = sent.value
        for batch in batches:
            for start, texts in blocks(batch.column("text").to_pylist()):
                part = batch.slice(start, len(texts))
                found = [join(old, new) for old, new in zip(part.column("found").to_pylist(), matches(tests, texts))]
                yield part.set_column(part.schema.get_field_index("found"), "found", pa.array(found, FOUND)).select(columns)

    return docs.mapInArrow(tidy(run), docs.select(columns).schema)


FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string())), ("longest_match", pa.int64())])


def matches(tests: TestSuffixes, texts: list[str]) -> list[dict]:
    """For each text of a shard, what ``search_documents`` returns."""
    counts, at, window = tests.search(texts)
    first = np.cumsum(counts + tests.window) - counts - tests.window
    order = np.lexsort((window, at))
    at, window = at[order], window[order]
    cuts = np.searchsorted(at, np.append(first, np.iinfo(np.int64).max))
    found = []
    for n, begin, a, b in zip(counts.tolist(), first.tolist(), cuts, cuts[1:]):
        if a == b:
            found.append({"n_words": n, "hits": [], "items": [], "longest_match": 0})
            continue
        places, kinds = at[a:b] - begin, window[a:b]
        edges = np.bincount(places, minlength=n + 1)[:n + 1] - np.bincount(places + tests.sizes[kinds], minlength=n + 1)[:n + 1]
        items = sorted({o for k in np.unique(kinds).tolist() for o in tests.owners[k]})
        found.append({"n_words": n, "hits": np.flatnonzero(np.cumsum(edges)[:n] > 0).tolist(), "items": items,
                      "longest_match": longest_run(list(zip(places.tolist(), kinds.tolist())), tests)})
    return found


def join(old: dict | None, new: dict) -> dict:
    """The matches of two parts of the benchmark together."""
    if old is None:
        return new
    return {"n_words": new["n_words"], "hits": sorted({*old["hits"], *new["hits"]}), "items": sorted({*old["items"], *new["items"]}),
            "longest_match": max(old["longest_match"], new["longest_match"])}


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents without any match that ``search_documents`` would find, with all their columns."""
    for i, tests in enumerate(benchmark_parts(benchmark, window, item_col, item_text_col)):
        if i:  # so that a task holds one part at a time
            docs = saved(docs, "clean-documents")
        sent = docs.sparkSession.sparkContext.broadcast(tests)

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, texts in blocks(batch.column(text_col).to_pylist()):
                    clean = [not found["hits"] for found in matches(sent.value, texts)]
                    yield batch.slice(start, len(texts)).filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(tidy(run), docs.schema)
    return docs
