"""Toxicity scores that see through disguised words.

Text is restored with a noisy-channel model.  Each word is a lattice in which
a sign may stand for itself, for letters it looks like, or for nothing, and a
repeated letter for fewer of it.  Letters spelled with gaps between them are
read as one word.  A Viterbi search takes the path that is likeliest under a
character language model, counted over the whole corpus, times the
channel's costs.

Restored texts are then scored.  A word, or a word beginning, is a candidate
marker if labelled toxic texts hold it so much more often than others that
chance can't explain it, given how many words were tried.  A logistic
regression weighs the candidates against each other and drops most of them.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.bpe import blocks
from kiln.llm.frames import saved, tidy

# Signs that often stand for letters.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
              "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou"}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
CODE = {c: i + 1 for i, c in enumerate(LETTERS)}  # 0 is the edge of a word
SWAP, DROP, REPEAT = math.log(0.3), math.log(1e-4), math.log(0.1)
SPACED = re.compile(r"(?<![^\W_])[^\W_]([ ._\-])(?:[^\W_]\1){2,}[^\W_](?![^\W_])")
DISGUISED = re.compile(r"[a-z][0-9@$!|+(€£*]+[a-z]|[0-9@$!|+(€£*][a-z]|([a-z])\1\1|[a-z][0-9@$!|+(€£*]")
EDGES = " .,;:?!\"'()[]{}<>-_/\\#%&*=~`^|"
CACHED_WORDS = 200_000
L1, RIDGE = 1.5, 0.1  # how strongly markers are held back while they are chosen, and while they are weighed
LONG_RUN = re.compile(r"(.)\1{3,}")


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Counts of three successive letters over all texts, word edges included: a 27 x 27 x 27 array."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(256, np.uint16)
        for c, i in CODE.items():
            table[ord(c)] = table[ord(c.upper())] = i
        totals = np.zeros(27 ** 3, np.int64)
        for batch in batches:
            for _, texts in blocks(batch.column(0).to_pylist()):
                codes = table[np.frombuffer((" " + "  ".join(texts) + " ").encode(), np.uint8)]
                totals += np.bincount((codes[:-2] * 27 + codes[1:-1]).astype(np.int64) * 27 + codes[2:], minlength=27 ** 3)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["run", "n"])

    counts = docs.select(text_col).mapInArrow(tidy(run), "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(27 ** 3)
    totals[counts.column("run").to_numpy()] = counts.column("n").to_numpy()
    return totals.reshape(27, 27, 27)


class Restorer:
    """Finds the likeliest plain spelling of a word."""

    def __init__(self, counts: np.ndarray):
        smooth = counts + 0.5
        self.logs = np.log(smooth / smooth.sum(axis=2, keepdims=True)).tolist()
        self.cache: dict[str, str] = {}

    def options(self, word: str) -> list[list[tuple[str, float]]]:
        """For each sign of a word, what it may stand for, and the cost."""
        lattice, run = [], 0
        for i, sign in enumerate(word):
            run = run + 1 if i and sign == word[i - 1] else 0
            ways = [(c, SWAP) for c in LOOKALIKES[sign]] if sign in LOOKALIKES else [(sign, 0.0)]
            if run > 1:  # no word has a letter three times in a row
                ways = [(c, cost + DROP) for c, cost in ways]
            lattice.append([*ways, ("", REPEAT if run else DROP)])
            if sign not in LOOKALIKES and not run:
                lattice[-1].pop()
        return lattice

    def viterbi(self, word: str) -> str:
        """The best path through the lattice; states are the last two letters.

        Signs other than a to z count as the edge of a word in the language model.
        """
        best = {(0, 0): (0.0, None)}  # score, and the path as its last letter and the path before
        for ways in self.options(word):
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, path) in best.items():
                for letter, cost in ways:
                    c = CODE.get(letter, 0) if letter else b
                    state = (b, c) if letter else (a, b)
                    reached = score + cost + (self.logs[a][b][c] if letter else 0.0)
                    if state not in after or reached > after[state][0]:
                        after[state] = (reached, (letter, path) if letter else path)
            best = after
        path = max(((score + self.logs[a][b][0], path) for (a, b), (score, path) in best.items()), key=lambda end: end[0])[1]
        letters = []
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))

    def word(self, word: str) -> str:
        """A word in lower case without punctuation, restored if it looks disguised."""
        if (known := self.cache.get(word)) is None:
            plain = word.lower().strip(EDGES)
            if DISGUISED.search(plain):
                plain = self.viterbi(LONG_RUN.sub(r"\1\1\1", plain))
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            known = self.cache[word] = plain
        return known

    def words(self, text: str) -> set[str]:
        """The distinct restored words of a text."""
        found = {self.word(w) for w in set(text.split())}
        if SPACED.search(text):
            found |= {self.word(re.sub(r"[ ._\-]", "", m.group())) for m in SPACED.finditer(text)}
        found.discard("")
        return found


def features(words: Iterable[str]) -> set[str]:
    """Whole words, and word beginnings marked by a trailing hyphen."""
    return {f for w in words for f in (w, w[:4] + "-", w[:5] + "-", w[:6] + "-")[:1 + max(0, min(len(w), 6) - 3)]}


class Scorer:
    """Scores texts by the markers in them."""

    def __init__(self, counts: np.ndarray, weights: dict[str, float], base: float):
        """``weights`` and ``base`` are log odds: of each marker, and of a text without any."""
        self.counts, self.weights, self.base = counts, weights, base

    @functools.cached_property
    def restorer(self) -> Restorer:
        return Restorer(self.counts)

    @functools.cached_property
    def held(self) -> dict[str, list[str]]:
        """Seen words and the markers in them."""
        return {}

    def markers(self, text: str) -> set[str]:
        seen, found = self.held, set()
        for word in self.restorer.words(text):
            if (held := seen.get(word)) is None:
                if len(seen) >= CACHED_WORDS:
                    seen.clear()
                held = seen[word] = [f for f in features([word]) if f in self.weights]
            found.update(held)
        return found

    def score(self, text: str) -> float:
        odds = self.base + sum(self.weights[m] for m in sorted(self.markers(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def fit_weights(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, width: int, penalty: float, ridge: float = 0.0,
                rounds: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression with L1 and L2 penalties on 0/1 features, by accelerated proximal gradient steps.

    ``rows`` and ``columns`` place the ones.  With an L1 ``penalty`` p a
    feature needs the backing of more than p texts.
    """
    n = len(labels)

    def times(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, w[columns], n)

    def back(v: np.ndarray) -> np.ndarray:
        return np.bincount(columns, v[rows], width)

    v = np.ones(width)
    for _ in range(20):
        v = back(times(v)) + 1e-9
        size = np.linalg.norm(v)
        v /= size
    step = 1 / (0.25 * (size + n) + ridge)
    weights, look, base, look_base, pace = np.zeros(width), np.zeros(width), 0.0, 0.0, 1.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(times(look) + look_base, -30, 30))) - labels
        moved = look - step * (back(error) + ridge * look)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        moved_base = look_base - step * error.sum()
        after = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        look = moved + (pace - 1) / after * (moved - weights)
        look_base = moved_base + (pace - 1) / after * (moved_base - base)
        weights, base, pace = moved, moved_base, after
    return weights, base


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          most_labels: int = 50_000) -> Scorer:
    """Learn a scorer: the language model from all texts, the markers from labelled ones.

    About ``most_labels`` labelled texts are used, drawn evenly by a hash of
    the id if there are more.

    ``labels`` has the id column and ``label_col`` (1 for toxic); rows with a
    NULL in either are left out.  Without labels every text scores 0.
    """
    counts = letter_counts(docs, text_col)
    known = (labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("label")).where("key is not null and label is not null")
             .groupBy("key").agg(F.max("label").alias("label")))
    drawn = math.ceil(min(1.0, most_labels / max(known.count(), 1)) * (1 << 20))
    known = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < drawn)
    labelled = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(known), "key").select("text", "label")
    labelled = saved(labelled, "labelled-texts")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(counts)
        for batch in batches:
            toxic, total = Counter(), Counter({"": 0})
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                found = features(restorer.words(text or ""))
                found.add("")  # stands for the text itself
                total.update(found)
                if label:
                    toxic.update(found)
            names = list(total)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[f] for f in names], pa.int64()), pa.array([total[f] for f in names], pa.int64())],
                                             ["feature", "toxic", "total"])

    votes = labelled.mapInArrow(tidy(run), "feature string, toxic long, total long").groupBy("feature").agg(F.sum("toxic").alias("k"), F.sum("total").alias("n"))
    votes = votes.where("k >= 3 or feature = ''").persist()
    row = votes.where("feature = ''").first()
    if not row or not row.k:
        return Scorer(counts, {}, -30.0)
    rate = min(row.k / row.n, 0.99)
    tried = math.log(max(votes.count(), 2))
    share = (F.col("k") + 1) / (F.col("n") + 2)
    # Log-likelihood gain of the feature's own rate over the common one.
    gain = F.col("k") * F.log(share / rate) + (F.col("n") - F.col("k")) * F.log((1 - share) / (1 - rate))
    chosen = votes.where("feature != ''").where((share > rate) & (gain > tried)).orderBy("feature")
    names = [r.feature for r in chosen.select("feature").collect()]
    votes.unpersist()
    place = {f: i for i, f in enumerate(names)}
    draft = docs.sparkSession.sparkContext.broadcast(Scorer(counts, dict.fromkeys(names, 0.0), 0.0))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[place[m] for m in draft.value.markers(t or "")] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["markers", "label"])

    # About most_labels rows of small lists.
    table = labelled.mapInArrow(tidy(mark), "markers array<int>, label int").toArrow().combine_chunks()
    sizes = np.array([len(m) for m in table.column("markers").to_pylist()], np.int64)
    columns = table.column("markers").combine_chunks().flatten().to_numpy().astype(np.int64)
    rows, marked = np.repeat(np.arange(len(sizes)), sizes), table.column("label").to_numpy()
    # The L1 penalty chooses markers, but makes their weights too small; those of the chosen ones are fitted anew.
    chosen = fit_weights(rows, columns, marked, len(names), penalty=L1)[0] != 0
    held = chosen[columns]
    weights, base = fit_weights(rows[held], columns[held], marked, len(names), penalty=0.0, ridge=RIDGE)
    return Scorer(counts, {f: float(w) for f, w, c in zip(names, weights, chosen) if c}, float(base))


def score(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, from 0 to 1; higher means likelier toxic.  Empty texts have a score too."""
    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(tidy(run), f"`{id_col}` {kind}, score double")


def drop_toxic(docs: DataFrame, scorer: Scorer, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([sent.value.score(t or "") < threshold for t in batch.column(text_col).to_pylist()], pa.bool_()))

    return docs.mapInArrow(tidy(run), docs.schema)
