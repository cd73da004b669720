"""Column expressions for text codecs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation: XML entity decoding, COPY text escaping, SQL literal quoting
and minimal CSV / TSV quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The named XML entities, with the character each stands for.  ``&amp;`` is decoded last so that ``&amp;lt;``
# yields the text ``&lt;``.
XML_ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&amp;", "&"),
)


def numeric_references(col: Column) -> Column:
    """Decode ``&#39;`` and ``&#x2019;`` forms; an ampersand stays encoded as ``&amp;``."""
    def decoded(part: Column, i: Column) -> Column:
        digits = F.regexp_extract(part, r"^(x[0-9A-Fa-f]{1,6}|[0-9]{1,7});", 1)
        code = F.when(digits.startswith("x"), F.substring(digits, 2, 6)).otherwise(F.hex(digits.try_cast("long")))
        char = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        char = F.when(char == "&", F.lit("&amp;")).otherwise(char)
        return (F.when(i == 0, part).when(digits == "", F.concat(F.lit("&#"), part))
                .otherwise(F.concat(char, F.substr(part, F.length(digits) + 2))))
    return F.when(col.contains("&#"), F.array_join(F.transform(F.split(col, "&#"), decoded), "")).otherwise(col)


def xml_unescape(col: Column) -> Column:
    """Decode XML entities in attribute text."""
    out = numeric_references(col)
    for entity, char in XML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def copy_escape(col: Column) -> Column:
    """Escape text for a COPY text block: backslash first, then tab, LF, CR."""
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def copy_unescape(col: Column) -> Column:
    """Decode one COPY field.

    ``\\t``, ``\\n``, ``\\r`` and ``\\\\`` decode; any other backslash-x gives x;
    a final lone backslash stays.  Splitting on escaped backslashes first keeps
    ``\\\\n`` from turning into a newline.
    """
    pieces = F.split(col, r"\\\\", -1)
    decoded = F.transform(
        pieces,
        lambda p: F.regexp_replace(
            F.regexp_replace(
                F.regexp_replace(F.regexp_replace(p, r"\\t", "\t"), r"\\n", "\n"),
                r"\\r", "\r"),
            r"\\(.)", "$1"),
    )
    return F.array_join(decoded, "\\")


def sql_quote(col: Column) -> Column:
    """Single-quoted SQL literal with quotes doubled (SQLite, DuckDB, CockroachDB)."""
    return F.concat(F.lit("'"), F.replace(col, F.lit("'"), F.lit("''")), F.lit("'"))


def mysql_quote(col: Column) -> Column:
    """MySQL literal: backslash escaped first, then quote, NUL and 0x1A."""
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("'"), F.lit("\\'"))
    out = F.replace(out, F.lit("\x00"), F.lit("\\0"))
    out = F.replace(out, F.lit("\x1a"), F.lit("\\Z"))
    return F.concat(F.lit("'"), out, F.lit("'"))


def csv_field(col: Column, null_marker: str = "\\N") -> Column:
    """Import-CSV field: NULL is a bare marker; text is quoted only when needed.

    Quoting applies to text holding a comma, quote, CR or LF, and to empty text
    so that it differs from NULL.
    """
    needs = col.rlike('[,"\r\n]') | (col == F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(col.isNull(), F.lit(null_marker)).when(needs, quoted).otherwise(col)


def tsv_field(col: Column) -> Column:
    """TSV field quoted only if it holds a tab, CR, LF or double quote."""
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(col.rlike('[\t\r\n"]'), quoted).otherwise(col)


def plain_decimal(col: Column) -> Column:
    """A decimal in plain notation keeping its scale (never exponent form)."""
    return col.cast("string")


def iso_timestamp(col: Column, sep: str = "T") -> Column:
    """Timestamp text in ISO form with milliseconds, as exported sources write it."""
    return F.date_format(col, f"yyyy-MM-dd'{sep}'HH:mm:ss.SSS")
