"""Grouping words that differ by one letter, and naming the usual spelling of each.

Words are arranged in a trie by how often they hold the letters of successive
letter groups.  One inserted, deleted or replaced letter raises at most one of
these counts by one and lowers at most one by one.  So a depth-first search
for a word's neighbours carries a budget of one surplus and one deficit, and
only the words at the leaves it reaches are compared letter by letter.

The trie is spread over tasks by its subtrees.  They are rooted as deep as it
takes for the largest to fit into a task.  A word is stored in one subtree and
searched for in those that the budget can reach; of two subtrees, only one
searches the other, so every pair is found once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.frames import saved

# Letters 26 apart share a group, and common letters come first.
GROUPS = np.array([ord(letter) % 26 for letter in "etaoinsrhldcumfpgwybvkxjqz"])
MOST = 15  # counts from here on are alike
WIDTH = 48  # longer words are compared one by one
SUBTREE_WORDS = 8_000
BLOCK = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3, letters: str = r"A-Za-zÀ-ÿ",
                text_col: str = "text") -> DataFrame:
    """Every word of the texts with ``n``, how often it occurs; only A to Z are put in lower case.

    Words are unbroken runs of ``letters``.  Shorter and rarer ones are left out.
    """
    found = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"[{letters}]{{{least_letters},}}"), 0)).alias("word"))
    cased = found.groupBy("word").agg(F.count("*").alias("n"))
    return (cased.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


class Spelled:
    """Words as arrays: their lengths, first letters (filled up with zeros), and first and last two letters."""

    def __init__(self, words: list[str]):
        self.words = words
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.codes = np.array([w[:WIDTH] for w in words], f"<U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH)
        self.heads, self.tails = (np.array(ends, "<U2").view(np.uint64) for ends in ([w[:2] for w in words], [w[-2:] for w in words]))


def paths(words: list[str]) -> np.ndarray:
    """Each word's way through the trie: its letter counts, group by group."""
    joined = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    counts = np.bincount(owner * 26 + joined % 26, minlength=26 * len(words)).reshape(-1, 26)
    return np.ascontiguousarray(np.minimum(counts[:, GROUPS], MOST), np.uint8)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


class CountTrie:
    """Words under a trie of letter counts."""

    def __init__(self, words: list[str]):
        ways = paths(words)
        order = np.lexsort(ways.T[::-1])
        self.held = Spelled([words[i] for i in order.tolist()])
        ways, node = ways[order], np.zeros(len(words), np.int64)
        self.children = []  # by level: node * (MOST + 2) + count -> child, or -1
        for level in range(len(GROUPS)):
            place = node * (MOST + 2) + ways[:, level]
            node = np.concatenate([[0], np.cumsum(place[1:] != place[:-1])])
            table = np.full((int(place[-1]) // (MOST + 2) + 1) * (MOST + 2), -1, np.int32)
            table[place] = node
            self.children.append(table)
        self.leaves = np.searchsorted(node, np.arange(int(node[-1]) + 2))

    def near(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places, in ``words`` and in ``self.held.words``, of words that are one edit apart."""
        ways, sought = paths(words), Spelled(words)
        start = np.arange(len(words))
        stack = [(0, start, np.zeros_like(start), np.zeros(len(words), np.int8))]
        while stack:
            level, query, node, spent = stack.pop()  # spent: 1 for the surplus, 2 for the deficit
            if len(query) > BLOCK:
                half = len(query) // 2
                stack += [(level, query[half:], node[half:], spent[half:]), (level, query[:half], node[:half], spent[:half])]
                continue
            if level == len(GROUPS):
                held = self.leaves[node + 1] - self.leaves[node]
                first = np.repeat(self.leaves[node] - np.cumsum(held) + held, held)
                yield from verified(sought, self.held, np.repeat(query, held), first + np.arange(len(first)))
                continue
            place = node * (MOST + 2) + ways[query, level]
            found = []
            for step, cost in ((0, 0), (1, 1), (-1, 2)):
                able = (spent & cost) == 0 if cost else np.ones(len(query), bool)
                if step < 0:
                    able &= ways[query, level] > 0
                child = np.where(able, self.children[level][place + step * able], -1)
                on = np.flatnonzero(child >= 0)
                found.append((query[on], child[on].astype(np.int64), spent[on] | cost))
            stack.append((level + 1, *map(np.concatenate, zip(*found))))


def verified(one: Spelled, other: Spelled, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of the candidate pairs of places ``a`` in ``one`` and ``b`` in ``other``, those of words one edit apart."""
    for i in range(0, len(a), BLOCK):
        x, y = a[i:i + BLOCK], b[i:i + BLOCK]
        # An edit leaves the first or the last two of four letters or more as they were.
        close = (one.heads[x] == other.heads[y]) | (one.tails[x] == other.tails[y]) | (np.minimum(one.sizes[x], other.sizes[y]) < 4)
        x, y = x[close], y[close]
        apart_by, right = one.sizes[x] - other.sizes[y], np.zeros(len(x), bool)
        long = np.maximum(one.sizes[x], other.sizes[y]) > WIDTH
        right[long] = [one_edit(one.words[p], other.words[q]) for p, q in zip(x[long].tolist(), y[long].tolist())]
        for shift in (0, 1, -1):
            at = np.flatnonzero(~long & (apart_by == shift))
            wide, narrow = one.codes[x[at]], other.codes[y[at]]
            if shift < 0:
                wide, narrow = narrow, wide
            apart = wide != narrow
            if not shift:
                right[at] = apart.sum(axis=1) == 1
                continue
            # Equal up to the first difference, and shifted by one letter from there on.
            later = wide[:, 1:] != narrow[:, :-1]
            last = np.where(later.any(axis=1), WIDTH - 2 - later[:, ::-1].argmax(axis=1), -1)
            right[at] = apart.argmax(axis=1) > last
        yield x[right], y[right]


def subtree_depth(words: DataFrame, limit: int) -> tuple[int, int]:
    """The depth at which no subtree has more than ``limit`` words, and how many parts the largest needs even so."""
    depth = 1
    while True:
        largest = words.groupBy(F.substring("path", 1, depth)).count().agg(F.max("count")).first()[0] or 0
        if largest <= limit or depth == len(GROUPS):
            return depth, max(1, -(-largest // limit))
        depth += 1


def near_words(words: DataFrame, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """All pairs of words that one edit parts, in both directions: ``word``, ``near`` and ``near_n``.

    ``words`` has different words with their counts ``n``.
    """
    def trace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = (paths(batch.column(0).to_pylist()) + ord("a")).view(f"S{len(GROUPS)}").ravel()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways.astype(str).tolist(), pa.string())], ["word", "n", "path"])

    words = saved(words.select("word", "n").mapInArrow(trace, "word string, n long, path string"), "word-paths")
    depth, parts = subtree_depth(words, subtree_words)
    steps = [[(i == up) - (i == down) for i in range(depth)] for up in range(-1, depth) for down in range(-1, depth) if up != down or up < 0]
    # Of two subtrees the one with the smaller path searches the other.
    steps = np.array([step for step in steps if next((s for s in step if s), 0) >= 0], np.int8)

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.frombuffer("".join(p[:depth] for p in batch.column(2).to_pylist()).encode(), np.int8).reshape(-1, depth)
            part = np.fromiter((zlib.crc32(w.encode()) % parts for w in batch.column(0).to_pylist()), np.int64, batch.num_rows)
            for role, moves in ((0, steps[:1] * 0), (1, steps[~steps.any(axis=1)]), (2, steps[steps.any(axis=1)])):
                for move in moves:
                    aim = own + move
                    at = np.flatnonzero((aim >= ord("a")).all(axis=1) & (aim <= ord("a") + MOST).all(axis=1))
                    places = np.ascontiguousarray(aim[at]).view(f"S{depth}").ravel().astype(str)
                    for k in range(parts if role else 1):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(places.tolist(), pa.string()), pa.array(np.full(len(at), k) if role else part[at]), pa.array(np.full(len(at), role)),
                             batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at))], ["place", "part", "role", "word", "n"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, trie, stored, counts = None, None, [], []
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            names, ns = batch.column(3).to_pylist(), batch.column(4).to_numpy()
            edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for a, b in zip(edges, edges[1:]):
                *subtree, role = keys[a]
                if subtree != now:
                    now, trie, stored, counts = subtree, None, [], []
                if not role:
                    stored += names[a:b]
                    counts.append(ns[a:b])
                elif stored:
                    if trie is None:
                        trie = CountTrie(stored)
                        held = dict(zip(stored, np.concatenate(counts).tolist()))
                        held_n = np.array([held[w] for w in trie.held.words])
                        held_words = pa.array(trie.held.words, pa.string())
                    sought, sought_n = batch.column(3).slice(a, b - a), ns[a:b]
                    for x, y in trie.near(names[a:b]):
                        if role == 1:  # both words search this subtree
                            first = np.array([names[a + p] < trie.held.words[q] for p, q in zip(x.tolist(), y.tolist())], bool)
                            x, y = x[first], y[first]
                        left, right = sought.take(pa.array(x)), held_words.take(pa.array(y))
                        yield pa.RecordBatch.from_arrays([left, right, pa.array(held_n[y])], ["word", "near", "near_n"])
                        yield pa.RecordBatch.from_arrays([right, left, pa.array(sought_n[x])], ["word", "near", "near_n"])

    return (words.mapInArrow(spread, "place string, part long, role long, word string, n long")
            .repartition("place", "part").sortWithinPartitions("place", "part", "role")
            .mapInArrow(search, "word string, near string, near_n long"))


def group_variants(words: DataFrame, least_ratio: float = 2.0) -> DataFrame:
    """Name the usual form of every word.

    ``words`` has different words with their counts ``n``.  Returns ``word``,
    ``n``, ``n_near`` (how many of the words are one edit away), ``form`` and
    ``form_n``: the commonest of these, the first in code-point order among
    equals, if it occurs at least ``least_ratio`` times as often as the word,
    else NULL.  ``root`` is where the forms lead in the end: the word itself if
    it has none.
    """
    words = saved(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= least_ratio * F.col("n")
    formed = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.rank")).alias("form_n")), "word-forms")

    # Each pass doubles the steps that a link spans; counts double at each step, so a few passes reach the end.
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
