"""Byte-level BPE encoding and decoding with a merge automaton.

The merges compile, one gadget after the other, into a deterministic automaton
whose states are tokens and whose arcs carry token ids.  A word has exactly one
path through its table of transitions, and the labels on the path are the
word's token ids.  Decoding emits the bytes of the labels.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kiln.llm.frames import kept_in_worker, tidy

# White space as Unicode defines it; str.isspace() also counts U+001C to U+001F.
SPACES = "\t\n\x0b\x0c\r \x85\xa0  -     　"
# Runs of white space other than one plain space between two words.
GAPS = re.compile(f"([{SPACES}]{{2,}}|[{SPACES.replace(' ', '')}])")
# How the vocabulary's tokenizer splits a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Below this character, letters and digits are the same in every Unicode version.
STABLE = "԰"
BLOCK_CHARS = 2_000_000
CACHED_WORDS = 400_000
TABLE_ARCS = 1_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class MergeAutomaton:
    """A deterministic automaton over token ids: one state per token last read.

    It starts with an arc per byte, every one of which may follow any other.
    Each merge (a, b) -> ab then adds a gadget: the new arc ab goes where a and b
    went in turn, and b may no longer follow a.  The new arc takes over what
    may go before a and what may follow b at that time.  So a word has one path
    on which every transition holds, and that path is its encoding.
    """

    def __init__(self, vocab: dict[str, int], merges: list):
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.gadgets: dict[tuple[int, int], int] = {}
        # For each arc, the arcs at its end and at its start, outermost first, with the rank of the gadget that hides them.
        self.ends = {vocab[c]: ((vocab[c], len(merges)),) for c in byte_of}
        self.starts = dict(self.ends)
        made = {vocab[c]: bytes([b]) for c, b in byte_of.items()}
        for rank, merge in enumerate(merges):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            x, y, token = vocab[a], vocab[b], vocab[a + b]
            if (x, y) in self.gadgets:
                continue
            if x in made and y in made and token not in made and self.joins(x, y):
                made[token] = made[x] + made[y]
                self.ends[token] = ((token, len(merges)), (y, rank), *self.ends[y][1:])
                self.starts[token] = ((token, len(merges)), (x, rank), *self.starts[x][1:])
            self.gadgets[x, y] = rank
        self.arcs = {label: token for token, label in made.items()}
        sizes: dict[bytes, set[int]] = {}
        for label in self.arcs:
            if len(label) >= 3:
                sizes.setdefault(label[:3], {1, 2}).add(len(label))
        self.sizes = {first: tuple(sorted(found, reverse=True)) for first, found in sizes.items()}
        self.table: dict[int, bool] = {}

    def joins(self, a: int, b: int) -> bool:
        """Whether, by the gadgets so far, arc ``b`` may follow arc ``a``."""
        for x, hidden in self.ends[a]:
            for y, covered in self.starts[b]:
                rank = self.gadgets.get((x, y))
                if rank is not None and rank < hidden and rank <= covered:  # of equal gadgets, the left one applies first
                    return False
        return True

    def follows(self, a: int, b: int) -> bool:
        """Whether the automaton has a transition from token ``a`` by token ``b``; the table of them fills with use."""
        arc = a << 24 | b
        if (holds := self.table.get(arc)) is None:
            if len(self.table) >= TABLE_ARCS:
                self.table.clear()
            holds = self.table[arc] = self.joins(a, b)
        return holds

    def encode(self, word: bytes) -> list[int]:
        """The labels on the word's path: at each place the longest arc that the table allows."""
        arcs, table, sizes, n = self.arcs, self.table, self.sizes, len(word)
        path, at, last = [], 0, -1
        while at < n:
            for size in sizes.get(word[at:at + 3], (2, 1)):
                if (token := arcs.get(word[at:at + size])) is not None and at + size <= n and (
                        last < 0 or table.get(last << 24 | token) or self.follows(last, token)):
                    break
            else:
                return self.search(word)
            path.append(token)
            at += size
            last = token
        return path

    def search(self, word: bytes) -> list[int]:
        """The labels on the word's path, going back where longer arcs lead nowhere."""
        path: list[int] = []
        places, dead = [0], set()  # from a dead place no path reaches the end
        choices = [iter(self.sizes.get(word[:3], (2, 1)))]
        at, n = 0, len(word)
        while at < n:
            for size in choices[-1]:
                end = at + size
                if end <= n and end not in dead and (token := self.arcs.get(word[at:end])) is not None and (not path or self.follows(path[-1], token)):
                    path.append(token)
                    places.append(end)
                    choices.append(iter(self.sizes.get(word[end:end + 3], (2, 1))))
                    at = end
                    break
            else:
                dead.add(at)
                places.pop()
                choices.pop()
                path.pop()
                at = places[-1]
        return path


class Codec:
    """Encodes and decodes texts with a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        if (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) != ("ByteLevel", False, True) or spec.get("normalizer"):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
        vocab, added = spec["model"]["vocab"], spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{tokenizer_file} has added tokens that take in their surroundings")
        self.tokenizer_file = tokenizer_file
        self.automaton = MergeAutomaton(vocab, spec["model"]["merges"])
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocab = vocab | {t["content"]: t["id"] for t in added}
        self.labels = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.labels[i] = bytes(map(byte_of.get, token)) if all(c in byte_of for c in token) else token.encode()
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # a full cache becomes the older one, and words still in use return from there

    @functools.cached_property
    def library_split(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self.tokenizer_file).pre_tokenizer.pre_tokenize_str

    def _pieces(self, text: str) -> list[str]:
        """The parts of a text that are encoded alone, mostly words with the space before them.

        A part that starts with a space stands without it; any other part
        stands with a space after it.
        """
        if self.added_pattern and self.added_pattern.search(text):
            return [p for i, part in enumerate(self.added_pattern.split(text))
                    for p in ([part + " "] if i % 2 else self._plain_pieces(part))]
        return self._plain_pieces(text)

    @staticmethod
    def _plain_pieces(text: str) -> list[str]:
        lines, pieces = text.split("\n"), []
        for line in lines:
            words = line.split(" ")
            words[0] += " "
            pieces += words
            pieces.append("\n ")
        pieces.pop()
        alone = text.split()
        if len(pieces) - len(lines) + 1 == len(alone) and sum(map(len, alone)) + text.count(" ") + len(lines) - 1 == len(text):
            return pieces  # single spaces and single line breaks alone part the words
        parts, pieces = GAPS.split(text), []
        for i in range(0, len(parts), 2):
            first, *rest = parts[i].split(" ")
            if i and parts[i - 1][-1] == " " and (first or i + 1 < len(parts)):
                pieces.append(first)  # the gap's last space belongs to this word
            elif first:
                pieces.append(first + " ")
            pieces += rest
            if i + 1 < len(parts):
                gap, ends = parts[i + 1], i + 2 == len(parts) - 1 and not parts[i + 2]
                if ends or len(gap) == 1:
                    pieces.append(gap + " ")
                else:
                    pieces += [gap[:-1] + " "] + [gap[-1] + " "] * (gap[-1] != " ")
        return pieces

    def _words(self, piece: str) -> list[str]:
        if piece[-1:] == " " and piece[:-1] in self.added:
            return [piece[:-1]]
        text = piece[:-1] if piece[-1:] == " " else " " + piece
        if max(text, default="") >= STABLE:
            return [text[a:b] for _, (a, b) in self.library_split(text)]
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return [text]
        return WORDS.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, as unsigned 32-bit integers in native byte order."""
        pieces = [self._pieces(text) for text in texts]
        cache, older, path = self.cache, self.older, self.automaton.encode
        new = set().union(*pieces).difference(cache)
        words: dict[str, bytes] = {}
        for piece in new:
            if (kept := older.get(piece)) is not None:
                cache[piece] = kept
                continue
            ids = []
            for word in self._words(piece):
                if (known := words.get(word)) is None:
                    known = words[word] = self.added.get(word) or array("I", path(word.encode())).tobytes()
                ids.append(known)
            cache[piece] = ids[0] if len(ids) == 1 else b"".join(ids)
        encoded = [b"".join(map(cache.__getitem__, p)) for p in pieces]
        if len(cache) > CACHED_WORDS:
            self.cache, self.older = {}, cache
        return encoded

    def decode(self, ids: bytes) -> str:
        """The text that a sequence of token ids stands for; broken UTF-8 becomes U+FFFD."""
        labels = self.labels
        return b"".join(map(labels.__getitem__, array("I", ids))).decode("utf-8", "replace")


@kept_in_worker
def codec(tokenizer_file: str) -> Codec:
    """The codec of a file, kept with its caches for all tasks of a worker."""
    return Codec(tokenizer_file)


def blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of bounded length, each with the position of its first text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            yield start, [t or "" for t in texts[start:i + 1]]
            start, size = i + 1, 0


def id_lists(encoded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
           with_decoded: bool = False) -> DataFrame:
    """Encode every whole text; returns the id column, ``ids`` and, if asked for, ``decoded``.

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON, readable on every
    executor.  The ids equal those of the tokenizers library without special
    tokens added.  A NULL text has no ids; repeated rows each get a result.
    ``decoded`` is the text that the ids give back.
    """
    fields = [docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)]
    fields += [T.StructField("decoded", T.StringType(), False)] * with_decoded

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(tokenizer_file)
        for batch in batches:
            for start, texts in blocks(batch.column(1).to_pylist()):
                encoded = coder.encode(texts)
                columns = [batch.column(0).slice(start, len(texts)), id_lists(encoded)]
                if with_decoded:
                    columns.append(pa.array([coder.decode(ids) for ids in encoded], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(id_col, text_col).mapInArrow(tidy(run), T.StructType(fields))


def decode(tokens: DataFrame, tokenizer_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every id list: the id column and ``decoded``; NULL ids give an empty text."""
    fields = [tokens.schema[id_col], T.StructField("decoded", T.StringType(), False)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(tokenizer_file)
        for batch in batches:
            texts = [coder.decode(np.asarray(ids.values if ids.is_valid else [], np.uint32).tobytes()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [f.name for f in fields])

    return tokens.select(id_col, ids_col).mapInArrow(run, T.StructType(fields))
