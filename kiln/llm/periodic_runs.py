"""Finding stretches of a text that repeat one sequence of words over and over.

A run is a stretch of words with smallest period p that can't be extended on
either side.  By the runs theorem, every run contains a Lyndon root: the
longest Lyndon word at some position, under the order of words or under its
reverse.  So the longest Lyndon words at all positions are the only
candidates.  Each is extended both ways with longest-common-extension queries,
which suffix trees of the words and of their reversal answer in constant time.

A run of r periods or more repeats a window of many words within itself.  Only
stretches that repeated windows cover are searched, which can't miss a run and
leaves out nearly all ordinary text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kiln.llm.bpe import blocks

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of positive integers; 0 marks its end."""

    def __init__(self, sequence: list[int]):
        s = self.sequence = [*sequence, 0]
        width = self.width = max(s) + 1
        edges: dict[int, int] = {}  # node * width + first symbol -> child
        start, stop, link, suffix = [0], [0], [0], [-1]
        end = len(s)
        node, edge, size, waiting = 0, 0, 0, 0
        for i, symbol in enumerate(s):
            waiting += 1
            last = 0
            while waiting:
                if not size:
                    edge = i
                place = node * width + s[edge]
                child = edges.get(place)
                if child is None:
                    edges[place] = len(start)
                    inner = node
                else:
                    a = start[child]
                    if stop[child] - a <= size:  # the place lies further down
                        edge += stop[child] - a
                        size -= stop[child] - a
                        node = child
                        continue
                    if s[a + size] == symbol:
                        size += 1
                        if last:
                            link[last] = node
                        break
                    inner = edges[place] = len(start)
                    start.append(a)
                    stop.append(a + size)
                    link.append(0)
                    suffix.append(-1)
                    start[child] = a + size
                    edges[inner * width + s[a + size]] = child
                    edges[inner * width + symbol] = len(start)
                start.append(i)
                stop.append(end)
                link.append(0)
                suffix.append(i - waiting + 1)
                if last:
                    link[last] = inner
                last = inner if child is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif size:
                    size -= 1
                    edge = i - waiting + 1
        self.edges, self.start, self.stop, self.suffix = edges, start, stop, suffix

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in lexicographic order, and for each how much it shares with the one before.

        An Euler tour passes the lowest common ancestor of two successive
        leaves between them; its depth is all that later queries need.  With
        ``reverse`` the order of symbols is reversed, but the end stays first.
        """
        keys = np.fromiter(self.edges.keys(), np.int64, len(self.edges))
        children = np.fromiter(self.edges.values(), np.int64, len(self.edges))
        parents, symbols = np.divmod(keys, self.width)
        if reverse:
            symbols = np.where(symbols == 0, 0, self.width - symbols)
        order = np.lexsort((-symbols, parents))  # the smallest symbol is pushed last and visited first
        bounds = np.searchsorted(parents[order], np.arange(len(self.start) + 1)).tolist()
        below, start, stop, suffix = children[order].tolist(), self.start, self.stop, self.suffix
        leaves, shared = [], []
        stack = [(0, 0, 0)]  # node, depth above it, depth of the last common ancestor
        while stack:
            node, depth, common = stack.pop()
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                shared.append(common)
                continue
            depth += stop[node] - start[node]
            a, b = bounds[node], bounds[node + 1]
            stack += [(child, depth, depth) for child in below[a:b - 1]]
            stack.append((below[b - 1], depth, common))
        return np.array(leaves), np.array(shared)


class Extensions:
    """Longest common extensions of pairs of positions, each in constant time."""

    def __init__(self, leaves: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.least = [shared.astype(np.int32)]  # minima over 1, 2, 4, ... successive values
        while (half := 1 << len(self.least) - 1) * 2 <= len(shared):
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from positions ``a`` and from positions ``b`` on; a and b differ."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at] + 1], self.least[k][high[at] - (1 << k) + 1])
        return found


def next_smaller(ranks: list[int]) -> np.ndarray:
    """For each position, the next one with a smaller rank: where its longest Lyndon word ends."""
    ends, stack = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            ends[stack.pop()] = i
        stack.append(i)
    return np.array(ends)


def runs_of(sequence: list[int], least_length: int, least_repeats: int) -> np.ndarray:
    """All runs of a sequence of positive integers as rows (start, length, period), in that order."""
    n = len(sequence)
    tree = SuffixTree(sequence)
    leaves, shared = tree.tour()
    forward = Extensions(leaves, shared)
    backward = Extensions(*SuffixTree(sequence[::-1]).tour())
    found = [np.empty((0, 3), np.int64)]
    for order in (leaves, tree.tour(reverse=True)[0]):
        rank = np.empty(n + 1, np.int64)
        rank[order] = np.arange(n + 1)
        ends = next_smaller(rank[:n].tolist())
        starts = np.flatnonzero((ends - np.arange(n)) * least_repeats <= n)
        ends = ends[starts]
        right = forward(starts, ends)
        left = backward(n - starts, n - ends)  # of the words before both places
        run = np.stack([starts - left, ends + right - starts + left, ends - starts], axis=1)
        found.append(run[run[:, 1] >= np.maximum(least_length, least_repeats * run[:, 2])])
    return np.unique(np.concatenate(found), axis=0)


def repeating_stretches(words: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """The bounds of all stretches that are covered by windows which their text holds more than once.

    ``words`` are 64-bit hashes, ``owner`` numbers the texts.  Colliding
    hashes can only add stretches.
    """
    n = len(words)
    if n < window:
        return np.empty((0, 2), np.int64)
    mixed, size = words.astype(np.uint64), 1
    while size < window:  # hashes of windows, doubled and at last overlapping
        step = min(size, window - size)
        mixed = (mixed[:-step] ^ mixed[:-step] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + mixed[step:]
        size += step
    last = n - window + 1
    keys = mixed[:last] + owner[:last].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(last, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    twice &= owner[:last] == owner[window - 1:]
    change = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(twice)
    change[at] += 1
    np.subtract.at(change, at + window, 1)
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edge = np.flatnonzero((covered[1:] != covered[:-1]) | np.concatenate([[False], owner[1:] != owner[:-1], [False]]) & covered[1:])
    starts = edge[covered[1:][edge]]
    return np.stack([starts, edge[np.searchsorted(edge, starts, side="right")]], axis=1)


def text_runs(texts: list[str], least_length: int, least_repeats: int) -> tuple[list[np.ndarray], list[bytes]]:
    """Each text's runs, and its words without the repeats, joined by single spaces."""
    split = [text.encode().split() for text in texts]  # bytes part at the six ASCII white-space signs alone
    sizes = np.array([len(words) for words in split], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    hashes = np.fromiter((h for words in split for h in map(hash, words)), np.int64, int(offsets[-1]))
    owner = np.repeat(np.arange(len(texts)), sizes)
    found: dict[int, list[np.ndarray]] = {}
    # Of a run's words, those before its last period stand again one period later.
    window = math.ceil(least_length * (least_repeats - 1) / least_repeats)
    for a, b in repeating_stretches(hashes, owner, window).tolist():
        text = int(owner[a])
        first = a - int(offsets[text])
        words = split[text][first:first + b - a]
        number = {word: i for i, word in enumerate(sorted(set(words)), 1)}
        runs = runs_of([number[word] for word in words], least_length, least_repeats)
        if len(runs):
            runs[:, 0] += first
            found.setdefault(text, []).append(runs)
    none, runs, kept = np.empty((0, 3), np.int64), [], []
    for i, words in enumerate(split):
        runs.append(np.concatenate(found[i]) if i in found else none)
        if i in found:
            stays = np.zeros(len(words) + 1, np.int64)
            np.add.at(stays, runs[-1][:, 0] + runs[-1][:, 2], 1)
            np.subtract.at(stays, runs[-1][:, 0] + runs[-1][:, 1], 1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(stays[:-1]) == 0).tolist()]
        kept.append(b" ".join(words))
    return runs, kept


def find_runs(docs: DataFrame, least_words: int = 24, least_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of at least ``least_words`` words and ``least_repeats`` periods in every whole text.

    Words are parted by ASCII white space and numbered from 0.  Returns the id
    column, ``runs`` (start, length and period in words, ordered by start, then
    period) and ``collapsed``: the words joined by single spaces, without those
    that a run repeats after its first period.  A text without words, or a NULL
    one, has no runs and collapses to an empty text; repeated rows each get a
    result.  ``least_repeats`` is at least 2.
    """
    fields = [docs.schema[id_col], T.StructField("runs", T.ArrayType(RUN, False), False), T.StructField("collapsed", T.StringType(), False)]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(1).to_pylist()):
                runs, kept = text_runs(texts, least_words, least_repeats)
                rows = np.concatenate(runs)
                lengths = [0, *(len(r) for r in runs)]
                structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)],
                                                     fields=[pa.field(f.name, pa.int64(), False) for f in RUN])
                kind = pa.list_(pa.field("element", structs.type, False))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), structs, type=kind)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), lists, pa.array(kept, pa.binary()).cast(pa.string())],
                                                 [f.name for f in fields])

    return docs.select(id_col, text_col).mapInArrow(search, T.StructType(fields))
