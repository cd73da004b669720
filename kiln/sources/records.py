"""Multi-line records: marker-terminated records, wrapped TSV and mixed bundles.

Terminated records end at a line whose right-trimmed text ends in the record
marker, so a line's record number is the count of terminator lines before it:
a prefix sum.  Wrapped TSV records end once they hold ``n - 1`` tabs and the
count restarts, which is a small state machine run per bucket of lines
(``kiln.functions.fsm``).  Either way each record's lines are gathered only
with the other lines of that record, and the unfinished tail of a file is
left out of the table and reported instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.fsm import run_machine
from kiln.functions.scan import running_sum

FIELD_MARK = "+|"
RECORD_MARK = "&|"
TRAILING_SPACE = r"[ \t\n\x0B\f\r]+$"


def _assemble(x: DataFrame, group: list[str], order: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Group lines by ``_rec`` into records; split off the unfinished tail.

    ``x`` carries ``_end`` (line ends a record) and ``_rec`` (ends before it).
    Returns (records with group..., record_no, text; tail lines with
    group..., order, text).  Tail lines are never gathered together.
    """
    ends = x.groupBy(*group).agg(F.sum(F.col("_end").cast("long")).alias("_total_ends"))
    y = x.join(ends, group, "inner")
    tails = (y.filter(F.col("_rec") >= F.col("_total_ends"))
             .select(*group, F.col(order), F.col(text_col).alias("text")))
    records = (y.filter(F.col("_rec") < F.col("_total_ends"))
               .groupBy(*group, "_rec")
               .agg(F.array_sort(F.collect_list(F.struct(F.col(order), F.col(text_col)))).alias("_parts"))
               .select(*group, (F.col("_rec") + 1).alias("record_no"),
                       F.concat(F.array_join(F.transform("_parts", lambda p: p[text_col]), "\n"),
                                F.lit("\n")).alias("text")))
    return records, tails


def terminated_records(lines: DataFrame, group: list[str], order: str = "line_no",
                       line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Records framed by '+|' between fields and '&|' at the end.

    NULs go first.  A record ends at a line whose right-trimmed text ends in
    '&|'; the marker elsewhere is data; CR inside a field stays; trailing empty
    fields are kept.  Returns (records: group..., record_no, fields,
    field_count; tail lines: group..., order, text).
    """
    x = lines.withColumn("_clean", F.replace(F.col(line_col), F.lit("\x00"), F.lit("")))
    x = x.withColumn("_end", F.regexp_replace("_clean", TRAILING_SPACE, "").endswith(RECORD_MARK))
    x = running_sum(x, group, order, F.col("_end").cast("int"), "_rec", inclusive=False)
    records, tails = _assemble(x, group, order, "_clean")
    body = F.regexp_replace(F.regexp_replace("text", TRAILING_SPACE, ""), r"&\|$", "")
    fields = F.split(body, r"\+\|", -1)
    return (records.select(*group, "record_no", fields.alias("fields"))
            .withColumn("field_count", F.size("fields").cast("int")), tails)


def wrapped_tsv_records(lines: DataFrame, group: list[str], width: int, order: str = "line_no",
                        line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """TSV records broken by raw newlines, rejoined by counting tabs.

    Lines accumulate, joined by LF, until the buffer holds at least
    ``width - 1`` tabs; then the buffer is a record and the count restarts.
    """
    need = width - 1
    tabs = lines.withColumn("_tabs", F.length(line_col) - F.length(F.replace(F.col(line_col), F.lit("\t"), F.lit(""))))

    def step(state, row):
        total = state + int(row["_tabs"])
        if total >= need:
            return 0, {"_end": True}
        return total, {"_end": False}

    ends = run_machine(tabs, group, order, ["_tabs"], range(need), 0, step,
                       T.StructType([T.StructField("_end", T.BooleanType())]))
    x = tabs.join(ends, [*group, order], "inner")
    x = running_sum(x, group, order, F.col("_end").cast("int"), "_rec", inclusive=False)
    records, tails = _assemble(x, group, order, line_col)
    body = F.regexp_replace("text", r"\n$", "")
    fields = F.split(body, "\t", -1)
    return (records.select(*group, "record_no", fields.alias("fields"))
            .withColumn("field_count", F.size("fields").cast("int")), tails)


def line_records(lines: DataFrame, group: list[str], order: str = "line_no",
                 line_col: str = "line") -> DataFrame:
    """One tab-separated record per line, numbered by line order."""
    x = running_sum(lines, group, order, F.lit(1), "record_no", inclusive=True)
    return (x.select(*group, "record_no", F.split(F.col(line_col), "\t", -1).alias("fields"))
            .withColumn("field_count", F.size("fields").cast("int")))


def detect_framing(lines: DataFrame, group: list[str], wrapped: dict[str, int],
                   order: str = "line_no", line_col: str = "line",
                   file_col: str = "file") -> DataFrame:
    """Framing of each file, first match wins.

    'terminated' if the first line holds '+|'; 'wrapped' if the file's stem is
    declared multi-line (with its width); otherwise 'lines'.  Also reports
    whether the file holds a double quote anywhere.
    """
    firsts = lines.groupBy(*group).agg(
        F.min_by(F.col(line_col), F.col(order)).alias("_first"),
        F.max(F.col(line_col).contains('"').cast("int")).alias("_quotes"))
    stem = F.lower(F.regexp_replace(F.col(file_col), r"\.[^.]*$", ""))
    width = F.try_element_at(F.create_map(*[x for k, v in wrapped.items() for x in (F.lit(k), F.lit(v))]),
                         stem) if wrapped else F.lit(None).cast("int")
    return firsts.select(
        *group,
        F.when(F.col("_first").contains(FIELD_MARK), "terminated")
        .when(width.isNotNull(), "wrapped").otherwise("lines").alias("framing"),
        width.cast("int").alias("width"),
        (F.col("_quotes") > 0).alias("has_quote"),
        stem.alias("table_name"))
