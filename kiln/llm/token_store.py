"""Storing token ids as small compressed frames that can be read one document at a time.

A store is a folder with two Parquet tables.  ``dictionary`` holds one
zstandard dictionary, trained on serialized id arrays, and its hash.
``packs`` holds runs of documents in ascending id order: one compressed frame
per document, joined in ``frames``, with the document ids, the frame offsets,
the number of ids before the pack and the hash of the dictionary it needs.
To read one document, filter packs on ``first_id`` and ``last_id``, cut its
frame out by offset and decompress that frame alone.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.bpe import blocks, byte_characters
from kiln.llm.frames import kept_in_worker, tidy

CACHED_WORDS = 800_000
PACK_BYTES = 1 << 20
PACK_DOCS = 4096
MAX_RANGES = 10_000
# Control characters that str.split() takes for white space and tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
# Up to this character, lower case and composed form depend on one character alone.
SIMPLE = "ɏ"


class CachedEncoder:
    """The tokenizers library with a cache of encoded words.

    For tokenizers that lower-case, drop white space and mark word ends, the
    ids of a text are those of its words in turn, so each word is encoded once.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.full = Tokenizer.from_file(tokenizer_file)
        self.full.no_padding()
        self.full.no_truncation()
        self.words = Tokenizer(self.full.model)  # its input is normalized and spelled in byte characters already
        self.words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.spelling = dict(enumerate(byte_characters()))
        vocab = self.full.get_vocab()
        self.size = max(vocab.values()) + 1
        self.ends = np.zeros(self.size, bool)
        self.ends[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self.added = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # a full cache becomes the older one, and words still in use return from there

    def _encode_new(self, new: Iterable[str]) -> None:
        """Add the ids of unseen words to the cache, encoding their parts in long runs.

        A part's ids are also those of the word that is equal to it, so both share the cache.
        """
        cache, plain, split = self.cache, {}, {}
        for word in new:
            if not word.isascii() and max(word) > SIMPLE:
                cache[word] = np.array(self.full.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
            elif (low := word.lower()).isalpha():
                plain[word] = low
            else:
                split[word] = self.pattern.findall(low)
        parts = set(plain.values()).union(*split.values()).difference(cache)
        names = list(parts)
        for i in range(0, len(names), 1000):
            run = names[i:i + 1000]
            spelled = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.spelling) for w in run]
            encoded, = self.words.encode_batch_fast([" ".join(spelled)], add_special_tokens=False)
            ids = np.array(encoded.ids, np.uint32)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) != len(run):
                raise ValueError("the tokenizer doesn't mark every word's end")
            ends, raw = (4 * cuts).tolist(), ids.tobytes()
            cache.update(zip(run, map(raw.__getitem__, map(slice, [0, *ends], ends))))
        cache.update(zip(plain, map(cache.__getitem__, plain.values())))
        for word, found in split.items():
            cache[word] = b"".join(map(cache.__getitem__, found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, as unsigned 32-bit integers."""
        whole = {i for i, t in enumerate(texts) if SEPARATORS.search(t) or any(a in t for a in self.added)}
        words = [[] if i in whole else t.split() for i, t in enumerate(texts)]
        new = set().union(*words).difference(self.cache)
        again = new & self.older.keys()
        self.cache.update(zip(again, map(self.older.__getitem__, again)))
        self._encode_new(new - again)
        encoded = [b"".join(map(self.cache.__getitem__, w)) for w in words]
        for i in whole:
            encoded[i] = np.array(self.full.encode(texts[i], add_special_tokens=False).ids, np.uint32).tobytes()
        if len(self.cache) > CACHED_WORDS:
            self.cache, self.older = {}, self.cache
        return encoded


@kept_in_worker
def encoder(tokenizer_file: str) -> CachedEncoder:
    """The encoder of a file, kept with its cache for all tasks of a worker."""
    return CachedEncoder(tokenizer_file)


def serialize(ids: bytes, wide: bool) -> bytes:
    """Id arrays are stored as 16-bit integers if the vocabulary allows it."""
    return ids if wide else np.frombuffer(ids, np.uint32).astype("<u2").tobytes()


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; too few samples to train on are used as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def compression_dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", dictionary_docs: int = 1000, dictionary_bytes: int = 1 << 16,
                      docs_per_range: int = 500) -> None:
    """Encode every whole text, add ``end_id``, and write a token store to ``path``.

    Documents are stored in ascending id order, NULL ids first.  A NULL or
    empty text is stored as ``end_id`` alone; repeated rows are all stored.
    The dictionary is trained on about ``dictionary_docs`` documents, drawn
    evenly by a hash of the id.  It affects the size of the store only.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    count = docs.count()
    ranges = min(MAX_RANGES, count // docs_per_range + 1)
    cuts = docs.select(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))
    coding = functools.partial(_encoded, tokenizer_file=tokenizer_file, end_id=end_id)

    share = min(1.0, dictionary_docs / max(count, 1))
    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [frame for batch in batches for frame in batch.column(0).to_pylist()]
        data = train_dictionary(samples, dictionary_bytes)
        yield pa.RecordBatch.from_pydict({"hash": [hashlib.sha256(data).hexdigest()], "dictionary": [data]})

    samples = sample.mapInArrow(lambda b: (pa.RecordBatch.from_arrays([pa.array([s for _, s in run], pa.binary())], ["ids"])
                                           for _, run in coding(b)), "ids binary")
    samples.repartition(1).mapInArrow(train, "hash string, dictionary binary").write.parquet(f"{path}/dictionary")
    found = docs.sparkSession.read.parquet(f"{path}/dictionary").first()
    name, data = (found.hash, bytes(found.dictionary)) if found else ("", b"")

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = compression_dictionary(data)
        shared.precompute_compress(level=3)  # else every frame would digest the dictionary anew
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        for ids, run in coding(batches):
            values = ids.fill_null(-(1 << 63)).to_numpy()
            place = np.searchsorted(cuts, values, side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), ids, pa.array([n for n, _ in run], pa.int64()), pa.array([packer.compress(s) for _, s in run], pa.binary())],
                ["place", "id", "n_ids", "frame"])

    frames = docs.mapInArrow(tidy(compress), "place int, id long, n_ids long, frame binary")
    packs = (frames.repartition("place").sortWithinPartitions("place", F.col("id").asc_nulls_first(), "n_ids", "frame")
             .mapInArrow(functools.partial(_packed, dictionary=name), PACK_TYPE))
    packs.write.parquet(f"{path}/packs")


def _encoded(batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[tuple[pa.Array, list]]:
    """Runs of documents: their ids, and for each the number of token ids and their serialized form."""
    coder = encoder(tokenizer_file)
    end, wide = np.array([end_id], np.uint32).tobytes(), max(coder.size, end_id + 1) > 1 << 16
    for batch in batches:
        for start, texts in blocks(batch.column("text").to_pylist()):
            ids = [e + end for e in coder.encode(texts)]
            yield batch.column("id").slice(start, len(texts)), [(len(e) // 4, serialize(e, wide)) for e in ids]


PACK_TYPE = (
    "place int, pack int, before long, first_id long, last_id long, n_ids long, dictionary string, "
    "ids array<long>, counts array<long>, offsets array<long>, frames binary")


def _packed(batches: Iterable[pa.RecordBatch], dictionary: str) -> Iterator[pa.RecordBatch]:
    """Join sorted frames into packs of bounded size; ``before`` counts the ids of the range so far."""
    place, pack, before, size, rows = None, 0, 0, 0, []

    def full() -> pa.RecordBatch:
        ids, counts, frames = (list(x) for x in zip(*rows))
        offsets = np.cumsum([0] + [len(f) for f in frames]).tolist()
        known = [i for i in ids if i is not None]
        row = [place, pack, before, min(known, default=None), max(known, default=None), sum(counts), dictionary, ids, counts, offsets, b"".join(frames)]
        return pa.RecordBatch.from_pylist([dict(zip(ARROW_PACK_TYPE.names, row))], schema=ARROW_PACK_TYPE)

    for batch in batches:
        for at, doc, count, frame in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and (at != place or size + len(frame) > PACK_BYTES or len(rows) >= PACK_DOCS):
                yield full()
                pack, before = (pack + 1, before + sum(r[1] for r in rows)) if at == place else (0, 0)
                size, rows = 0, []
            place, size = at, size + len(frame)
            rows.append((doc, count, frame))
    if rows:
        yield full()


ARROW_PACK_TYPE = pa.schema([
    ("place", pa.int32()), ("pack", pa.int32()), ("before", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("n_ids", pa.int64()), ("dictionary", pa.string()), ("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds its
    own as little-endian unsigned 32-bit integers.
    """
    packs = spark.read.parquet(f"{path}/packs")
    # One row per range, at most MAX_RANGES + 1.
    totals = packs.groupBy("place").agg(F.sum("n_ids").alias("n")).orderBy("place").collect()
    starts = dict(zip([r.place for r in totals], np.cumsum([0] + [r.n for r in totals]).tolist()))
    known = {r.hash: bytes(r.dictionary) for r in spark.read.parquet(f"{path}/dictionary").collect()}

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {name: zstandard.ZstdDecompressor(dict_data=compression_dictionary(data)) for name, data in known.items()}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                read, frames, offsets = readers[row["dictionary"]].decompress, row["frames"], row["offsets"]
                ids = []
                for a, b, n in zip(offsets, offsets[1:], row["counts"]):
                    raw = read(frames[a:b])
                    ids.append(raw if len(raw) == 4 * n else np.frombuffer(raw, "<u2").astype("<u4").tobytes())
                start = np.cumsum([starts[row["place"]] + row["before"], *row["counts"]])[:-1]
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())],
                                                 ["doc_id", "start", "ids"])

    return (packs.select("place", "before", "dictionary", "ids", "counts", "offsets", "frames")
            .mapInArrow(unpack, "doc_id long, start long, ids binary"))
