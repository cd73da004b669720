"""Attribute-XML row files read as line tables.

A Q&A dump file is one XML document per table: a declaration, an opening
element, one ``<row .../>`` element per line and a closing element.  Because
every record sits on its own line, each line parses independently: the job is
a narrow, shuffle-free projection over the line table, split across as many
tasks as the scan has, whatever the size of one file.

Values come from attributes by name.  An absent attribute is NULL; an empty one
is empty text (or NULL once cast to a number or timestamp).  Undeclared
attributes are ignored by the readers and reported by the drift check.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import xml_unescape
from kiln.spec import QA_TABLES, TableSpec

ROW_ELEMENT = r"(?s)^\s*<row\s.*/>\s*$"
ATTRIBUTE = r'([A-Za-z_][A-Za-z0-9_.:-]*)="([^"]*)"'

NAMES = "_attr_names"
VALUES = "_attr_values"


def table_of_file(file_col: Column) -> Column:
    """Table name of a Q&A file: its stem in lower case."""
    return F.lower(F.regexp_replace(file_col, r"(?i)\.xml$", ""))


def row_elements(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep row-element lines."""
    return lines.filter(F.col(line_col).rlike(ROW_ELEMENT))


def with_all_attributes(rows: DataFrame, line_col: str = "line") -> DataFrame:
    """Add every attribute's name and raw value as two parallel arrays."""
    line = F.col(line_col)
    return (rows.withColumn(NAMES, F.regexp_extract_all(line, F.lit(ATTRIBUTE), 1))
            .withColumn(VALUES, F.regexp_extract_all(line, F.lit(ATTRIBUTE), 2)))


def attribute(name: str, line_col: str = "line") -> Column:
    """Decoded text of attribute ``name``; NULL when absent (the first one wins).

    A targeted pattern stops at the attribute, so reading a few attributes of
    a row with a long body does not scan the body once per attribute.
    """
    pattern = r"\s" + re.escape(name) + r'="([^"]*)"'
    line = F.col(line_col)
    return F.when(F.regexp_instr(line, F.lit(pattern)) > 0,
                  xml_unescape(F.regexp_extract(line, pattern, 1)))


def with_declared(rows: DataFrame, spec: TableSpec, keep: tuple[str, ...], line_col: str = "line") -> DataFrame:
    """``keep`` and the text of every declared attribute, named as its column; NULL when absent (the first one wins).

    A line is cut at its quotes and decoded once, however many attributes are
    declared: every other part ends with a name, and the part after it is the value.
    """
    def decoded(part: Column) -> Column:
        return F.when(part.contains("&"), xml_unescape(part)).otherwise(part)
    parts = rows.select(*keep, F.split(line_col, '"').alias("_parts"))
    cut = parts.select(*keep, F.transform("_parts", lambda p, i: F.when(i % 2 == 0, F.regexp_extract(p, r"\s(\S+)=\z", 1))).alias(NAMES),
                       F.transform(F.slice("_parts", F.lit(2), F.size("_parts")), decoded).alias(VALUES))
    return cut.select(*keep, *[F.get(VALUES, F.array_position(NAMES, F.lit(c.source_name)) - 1).alias(c.name) for c in spec.columns])


def cast_text(col: Column, dtype, strict: bool = True) -> Column:
    """Cast declared text; empty numbers and timestamps are NULL, text stays.

    ``strict`` casts make a value that does not fit its type an error; loads
    that must keep every row use ``strict=False`` and store NULL instead.
    """
    if dtype.typeName() == "string":
        return col
    text = F.nullif(col, F.lit(""))
    return text.cast(dtype) if strict else text.try_cast(dtype)


def qa_rows(lines: DataFrame, table: str | None = None) -> DataFrame:
    """Row elements of the Q&A line table with a ``table_name`` column.

    Restricting to one table filters on the file column first, so the Parquet
    scan reads only that table's files.
    """
    if table is not None:
        return row_elements(lines.filter(F.lower("file") == F.lit(f"{table}.xml")).withColumn("table_name", F.lit(table)))
    out = lines.withColumn("table_name", table_of_file(F.col("file")))
    return row_elements(out.filter(F.col("table_name").isin(list(QA_TABLES))))


def read_table(lines: DataFrame, table: str, typed: bool = True,
               keep: tuple[str, ...] = ("site",), strict: bool = False) -> DataFrame:
    """One declared Q&A table for every site, typed or as text.

    Loads keep every row element: a value that does not fit its declared type
    is stored as NULL unless ``strict`` asks for an error.
    """
    spec = QA_TABLES[table]
    rows = with_declared(qa_rows(lines, table), spec, keep)
    return rows.select(*keep, *[cast_text(F.col(c.name), c.dtype, strict).alias(c.name) for c in spec.columns]) if typed else rows
