"""Quality rules for documents, with lines that a host repeats across its pages taken out.

Each text is first judged alone, by its length and its repeated phrases.
Then lines are counted per host: a line that too many of its distinct texts
share is page furniture.  A document that is little else is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.frames import let, saved
from kiln.llm.line_runs import document_key, normal_line, word_count

WORD_GAP = r"[ \t\n\x0B\f\r]+"
PLACE_BITS = 31


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that the text has twice or more.

    Window hashes and places are packed into one number each and sorted, so
    equal windows meet.  A packed number has room for part of the hash only, so
    the windows that meet are compared again by their whole hash.
    """
    mask = (1 << PLACE_BITS) - 1

    def met(items: Column, same) -> Column:
        """The items of a sorted array that equal a neighbour."""
        return F.filter(items, lambda x, i: ((i > 0) & same(x, F.get(items, i - 1))) | F.coalesce(same(x, F.get(items, i + 1)), F.lit(False)))

    def window_hash(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    places = F.sequence(F.lit(0), F.size(words) - 3)
    candidates = let(F.sort_array(F.transform(places, lambda i: F.shiftleft(window_hash(i), PLACE_BITS).bitwiseOR(i.cast("long")))),
                     lambda p: met(p, lambda x, y: F.shiftright(x, PLACE_BITS) == F.shiftright(y, PLACE_BITS)))
    whole = F.sort_array(F.transform(candidates, lambda x: let(x.bitwiseAND(F.lit(mask)).cast("int"), lambda i: F.struct(window_hash(i).alias("h"), i.alias("i")))))
    repeated = let(whole, lambda w: met(w, lambda x, y: x["h"] == y["h"]))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(F.size(covered)).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``key``, ``host``, the measures of each text alone, and its distinct lines with their word counts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(document_key(id_col, text).alias("key"), F.col(host_col).alias("host"), text.alias("text"))
    words = F.filter(F.split("text", WORD_GAP), lambda w: w != "")

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        normal = F.filter(F.transform(lines, normal_line), lambda x: x != "")
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                        F.transform(normal, lambda x: F.struct(F.xxhash64(x).alias("line"), word_count(x).alias("words"))).alias("lines"))

    with_words = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    return rows.select("key", "host", F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       let(words, of_words).alias("w"), let(with_words, of_lines).alias("l")).select("key", "host", "n_symbols", "w.*", "l.*")


def judge(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, host_share: float = 0.05, host_texts: int = 2,
          least_left: float = 0.5, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures and a verdict for every document.

    ``base_failed`` is set for texts of fewer than ``least_words`` words and for
    those with more than ``most_repeated`` of their words in repeated windows of three.
    A line is removed if more than ``host_share`` of the host's distinct texts, and
    more than ``host_texts`` of them, have it; the latter only keeps the share
    from deciding over a text or two.  A document is rejected if less
    than ``least_left`` of its words remain.  ``kept`` is the verdict.

    Copies of a text count once.  NULL is a host like any other, and a NULL text
    has no words.  Repeated rows each get the same result.
    """
    # Saved, so that a row keeps its number in every later use.
    measured = saved(measure(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id()), "line-measures")
    # Hashes of lines and texts, per host.  Counting distinct pairs first splits the hot lines and hosts.
    host = F.coalesce(F.xxhash64("host", F.col("host").isNull()), F.lit(0))
    pairs = measured.select(host.alias("host"), F.col("key.hash").alias("hash"), "lines")
    texts = pairs.select("host", "hash").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    lines = pairs.select("host", "hash", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line")).distinct()
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > host_texts)
    common = counts.join(texts, "host").where(F.col("n") > F.col("texts") * host_share).select("host", "line")
    placed = measured.select("row", host.alias("host"), F.inline("lines")).groupBy("row", "host", "line").agg(F.sum("words").alias("words"))
    removed = placed.join(common, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("removed"))

    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.col("n_words") * most_repeated)
    return measured.drop("lines", "host").join(removed, "row", "left").select(
        F.col("key.id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= F.col("n_words") * least_left)).alias("kept"), left.alias("n_words_left"))
