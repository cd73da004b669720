"""Keeping token counts right while texts are edited, without encoding them anew.

A text is cut where a word is followed by white space; no token spans such a
cut, so the parts can be counted alone.  The parts are the leaves of a segment
tree that sums their signs and their tokens.  An edit finds its leaves by
position, encodes them again, together with a neighbour if the cut between
them no longer holds, and updates the sums above.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.bpe import SPACES, WORDS

LEAF_CHARS = 1000
CUT = re.compile(f"(?<=[^{SPACES}])(?=[{SPACES}])")


def leaves_of(text: str) -> list[str]:
    """The text in parts of about LEAF_CHARS signs that can be encoded alone."""
    parts, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        parts.append(text[start:end])
        start = end
    return parts or [""]


class TokenTree:
    """A text's token count under edits.  ``count`` gives the number of tokens of a string."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count = count
        self.encoded = 0  # signs encoded since the tree was built
        self._build([(leaf, count(leaf)) for leaf in leaves_of(text)])

    def _build(self, leaves: list[tuple[str, int]]) -> None:
        self.leaves = [text for text, _ in leaves]
        self.half = 1 << (len(leaves) - 1).bit_length()
        self.signs, self.tokens = [0] * (2 * self.half), [0] * (2 * self.half)
        for i, (text, tokens) in enumerate(leaves, self.half):
            self.signs[i], self.tokens[i] = len(text), tokens
        for i in range(self.half - 1, 0, -1):
            self._sum(i)

    def _sum(self, node: int) -> None:
        self.signs[node] = self.signs[2 * node] + self.signs[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        node = self.half + leaf
        self.leaves[leaf], self.signs[node], self.tokens[node] = text, len(text), tokens
        while node := node >> 1:
            self._sum(node)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf with the sign before position ``at``, and the position in it."""
        node = 1
        while node < self.half:
            node *= 2
            if at > self.signs[node]:
                at -= self.signs[node]
                node += 1
        return node - self.half, at

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next leaf with text in one direction."""
        leaf += step
        while 0 <= leaf < len(self.leaves) and not self.leaves[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.leaves) else None

    @property
    def total(self) -> int:
        return self.tokens[1]

    def replace(self, start: int, stop: int, text: str) -> None:
        """Put ``text`` in place of the signs from ``start`` to ``stop``; places beyond the end mean the end."""
        start = min(max(start, 0), self.signs[1])
        stop = min(max(stop, start), self.signs[1])
        first, a = self._find(start)
        last, b = self._find(stop)
        new = self.leaves[first][:a] + text + self.leaves[last][b:]
        while (left := self._beside(first, -1)) is not None and not (new and CUT.match(self.leaves[left][-1] + new[0], 1)):
            first, new = left, self.leaves[left] + new
        while (right := self._beside(last, 1)) is not None and not (new and CUT.match(new[-1] + self.leaves[right][0], 1)):
            last, new = right, new + self.leaves[right]
        self.encoded += len(new)
        if len(new) > 8 * LEAF_CHARS:  # a leaf has grown too large: cut it up
            old = [(leaf, self.tokens[self.half + i]) for i, leaf in enumerate(self.leaves)]
            self._build(old[:first] + [(leaf, self.count(leaf)) for leaf in leaves_of(new)] + old[last + 1:])
        else:
            self._set(first, new, self.count(new))
            for leaf in range(first + 1, last + 1):
                self._set(leaf, "", 0)


@functools.lru_cache(maxsize=1)
def counter(ranks_file: str) -> Callable[[str], int]:
    """Counts tokens with a file of base64 tokens and ranks."""
    import tiktoken
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encode = tiktoken.Encoding("ranks", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: len(encode(text))


def count_after_edits(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """Token counts of every whole text before and after its edits.

    ``edits_col`` is an array of structs (start, stop, text), applied in turn;
    positions refer to the text as the edits before have left it.  Returns the
    id column, ``n_tokens_before``, ``n_tokens``, ``n_edits`` and ``n_encoded``, the
    signs that the edits made the tree encode again.  NULL texts count as
    empty, NULL edits as none, and NULL positions as the text's start.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks_file)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                tree = TokenTree(text or "", count)
                before = tree.total
                for edit in edits or ():
                    tree.replace(edit["start"] or 0, edit["stop"] or 0, edit["text"] or "")
                rows.append((before, tree.total, len(edits or ()), tree.encoded))
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "n_tokens_before", "n_tokens", "n_edits", "n_encoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    edits = F.transform(edits_col, lambda e: F.struct(e["start"].cast("long").alias("start"), e["stop"].cast("long").alias("stop"), e["text"].alias("text")))
    return docs.select(id_col, text_col, edits.alias("edits")).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens_before long, n_tokens long, n_edits long, n_encoded long")
