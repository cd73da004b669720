"""Delimited text: quoted CSV, sentinel CSV, raw TSV and multi-line CSV records.

Lines arrive as a line table ``(dataset, file, line_no, line)``.  One-record
lines parse with built-in regular expressions, with no shuffle.  CSV whose
quoted fields may hold newlines is framed by quote parity: a line starts a new
record exactly when the number of quote characters before it in the file is
even, which is a prefix sum (see ``kiln.functions.scan``), so records that
straddle any split are rebuilt without reading a file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.scan import running_sum
from kiln.spec import TableSpec

# One CSV field followed by its comma: a double-quoted field with doubled
# quotes inside, or raw text up to the next comma.
CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'
BOM = "﻿"


def csv_raw_fields(text: Column) -> Column:
    """Fields of one CSV record as written, quotes still on."""
    return F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(CSV_FIELD), 1)


def is_quoted(field: Column) -> Column:
    return field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)


def unquote(field: Column) -> Column:
    """Text of a CSV field: outer quotes removed and doubled quotes undone."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted(field), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(text: Column) -> Column:
    """Unquoted field values of one CSV record."""
    return F.transform(csv_raw_fields(text), unquote)


def tsv_fields(text: Column, blank_is_null: bool = True) -> Column:
    """Fields split on every tab; quotes and backslashes are ordinary characters."""
    parts = F.split(text, "\t", -1)
    if blank_is_null:
        return F.transform(parts, lambda f: F.nullif(f, F.lit("")))
    return parts


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^" + BOM, "")


def typed_columns(fields: Column, spec: TableSpec, null_markers: tuple[str, ...] = (),
                  empty_text_is_null: bool = False) -> list[Column]:
    """Bind fields by position to the declared columns and cast them.

    Missing fields are NULL, surplus ones are ignored.  A field equal to a NULL
    marker is NULL; empty numbers are NULL; empty text stays empty unless
    ``empty_text_is_null``.  A value that does not fit its type is NULL.
    """
    out = []
    for i, c in enumerate(spec.columns):
        v = F.get(fields, i)
        for marker in null_markers:
            v = F.nullif(v, F.lit(marker))
        if c.dtype.typeName() == "string":
            if empty_text_is_null:
                v = F.nullif(v, F.lit(""))
            out.append(v.alias(c.name))
        else:
            out.append(F.nullif(v, F.lit("")).try_cast(c.dtype).alias(c.name))
    return out


def frame_quoted_records(lines: DataFrame, group: list[str], order: str = "line_no",
                         line_col: str = "line") -> DataFrame:
    """Join lines into CSV records whose quoted fields may span lines.

    Returns group..., record_no (from 1 per file), text (lines joined by LF).
    Each record's lines are gathered in one group, which holds one record only.
    """
    x = lines.withColumn("_quotes", F.length(line_col) - F.length(F.replace(F.col(line_col), F.lit('"'), F.lit(""))))
    x = running_sum(x, group, order, F.col("_quotes"), "_quotes_before", inclusive=False)
    x = x.withColumn("_starts", (F.col("_quotes_before") % 2 == 0).cast("int"))
    x = running_sum(x, group, order, F.col("_starts"), "record_no", inclusive=True)
    return (x.groupBy(*group, "record_no")
            .agg(F.array_sort(F.collect_list(F.struct(F.col(order), F.col(line_col)))).alias("_parts"))
            .select(*group, "record_no",
                    F.array_join(F.transform("_parts", lambda p: p[line_col]), "\n").alias("text")))
