"""Removing runs of lines that repeat an earlier passage.

Lines are hashed, and the shortest runs that reach a number of words are
windows: one forwards from each line, and one backwards from it.  The least
line hash in a window is its fingerprint.  Equal windows have equal
fingerprints, so a passage that is long enough can't be missed.  Documents are
joined on fingerprints, and windows with a fingerprint of their own are set
aside.  Among the others, the first place of each content is kept.  A window
that repeats an earlier place grows by the windows that overlap it, both ways,
into the longest repeated run, which is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.frames import let, saved


def normal_line(line: Column) -> Column:
    """A line in lower case, with single spaces between its words and none around them."""
    plain = F.when(line.rlike(r"[\t\x0B\f\r]|  "), F.regexp_replace(line, r"[ \t\x0B\f\r]+", " ")).otherwise(line)
    return F.lower(F.btrim(plain))


def word_count(normal: Column) -> Column:
    """The number of words in a normal line that has any."""
    return F.length(normal) - F.length(F.replace(normal, F.lit(" "), F.lit(""))) + 1


def document_key(id_col: str, text: Column) -> Column:
    """What tells documents apart even if ids repeat; rows equal in id and text are one document."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"))


def repeated_lines(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key`` and ``lines``: the places of all lines to delete, for documents that have any."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = (docs.select(document_key(id_col, text).alias("key"), F.posexplode(F.split(text, "\n")).alias("line", "raw"))
             .select("key", "line", normal_line(F.col("raw")).alias("normal")).where("normal != ''")
             .select("key", "line", F.xxhash64("normal").alias("hash"), word_count(F.col("normal")).alias("words")).distinct())

    running = Window.partitionBy("key").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("end", F.sum("words").over(running)).withColumn("start", F.col("end") - F.col("words"))
    reach = least_words - 1
    forwards = Window.partitionBy("key").orderBy("start").rangeBetween(0, reach)
    backwards = Window.partitionBy("key").orderBy("end").rangeBetween(-reach, 0)

    def window(span: Window) -> Column:
        return F.struct(F.min("hash").over(span).alias("print"), F.xxhash64(F.collect_list("hash").over(span)).alias("content"),
                        F.min("line").over(span).alias("from"), F.max("line").over(span).alias("to"), F.sum("words").over(span).alias("words"))

    windows = (lines.select("key", window(forwards).alias("after"), window(backwards).alias("before"))
               .select("key", F.explode(F.array("after", "before")).alias("w")).where(F.col("w.words") >= least_words)
               .groupBy("key", F.col("w.print").alias("print")).agg(F.collect_set(F.struct("w.content", "w.from", "w.to")).alias("windows")))
    windows = saved(windows, "line-windows")

    contents = F.transform("windows", lambda w: w["content"])
    again = F.size(F.array_distinct(contents)) < F.size(contents)  # repeated inside one document
    shared = windows.groupBy("print").agg(F.count("*").alias("n"), F.max(again).alias("again")).where("n > 1 or again").select("print")
    shared = saved(shared, "line-fingerprints")  # a join with a stored table can split hot keys
    places = windows.join(shared, "print").select("key", F.inline("windows"))
    first = places.groupBy("content").agg(F.min(F.struct("key", "from")).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = saved(first, "line-first-places")
    later = places.join(first, "content").where(F.struct("key", "from") != F.col("first"))
    runs = later.select("key", F.explode(F.sequence("from", "to")).alias("line"))
    return runs.groupBy("key").agg(F.collect_set("line").alias("lines"))


def remove_repeated_runs(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                         count_col: str | None = None) -> DataFrame:
    """The documents without runs of lines that repeat an earlier passage of ``least_words`` words or more.

    Earlier means a smaller id (NULL first), or further up in the same text.
    Lines are compared without regard to case and spacing; blank lines don't
    part a run, and stay where no line beside them is deleted.  Rows that are
    equal in id and text are one document and don't repeat each other.  All
    columns are kept; ``count_col`` names one to add for the number of deleted
    lines.  A NULL text stays NULL.
    """
    key = document_key(id_col, F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    joined = rows.join(repeated_lines(docs, least_words, id_col, text_col), "key", "left")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lines"))
        return F.array_join(F.transform(places, lambda i: lines[i]), "\n")

    text = F.when(F.col("lines").isNull(), F.col("row")[text_col]).otherwise(let(F.split(F.col("row")[text_col], "\n"), kept))
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    if count_col:
        columns.append(F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias(count_col))
    return joined.select(*columns)
