"""SQL dumps and script sets read as line tables.

Input is ``dump_lines (dump, file, line_no, line binary)``.  The readers here:

* decode every file as a whole: UTF-8 when all of its lines are valid UTF-8,
  else Latin-1 (one small aggregate per file, joined back);
* expand a script's include lines (``source file``) into the named files'
  lines, one level deep, with positions from a prefix sum;
* classify each line -- COPY data, INSERT statement or other -- with a state
  machine that knows literals, comments, dollar-quoted function bodies and
  COPY blocks, run per bucket of lines (``kiln.functions.fsm``);
* read COPY rows (escape-aware field splitting) and INSERT tuples (one row per
  tuple and position), and the column lists of CREATE TABLE statements.

Included files run as scripts of their own, so each physical file is
classified from a clean state and the expanded order only places them.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.fsm import run_machine
from kiln.functions.scan import carry_forward, ordinal, running_sum
from kiln.functions.text import copy_unescape

FILE = ["dump", "file"]
BOM = "﻿"

# An include line: optional white space, 'source', white space, a file name.
INCLUDE = r"(?i)^\s*source\s+([^\s;]+)"

# Schema qualifiers removed when table names are resolved.
STRIPPED_QUALIFIERS = ("public", "cd", "bookings")


# Decoding ------------------------------------------------------------------

def decode_files(lines: DataFrame) -> DataFrame:
    """Add ``encoding`` and ``text``: each file decoded as a whole.

    A file is UTF-8 only if every one of its lines is valid UTF-8; otherwise
    every line decodes as Latin-1.  Lines keep a trailing CR and any BOM.
    """
    valid = F.is_valid_utf8(F.col("line").cast("string"))
    per_file = lines.groupBy(*FILE).agg(F.bool_and(valid).alias("_utf8"))
    # One small row per file; sent to every task, it leaves a large file's lines where they are.
    return (lines.join(F.broadcast(per_file), FILE, "inner")
            .withColumn("encoding", F.when(F.col("_utf8"), "utf-8").otherwise("latin-1"))
            .withColumn("text", F.when(F.col("_utf8"), F.decode(F.col("line"), "UTF-8"))
                        .otherwise(F.decode(F.col("line"), "ISO-8859-1")))
            .drop("_utf8"))


def clean_text(text: Column, line_no: Column) -> Column:
    """Text for parsing: the file's leading BOM dropped."""
    return F.when(line_no == F.lit(1), F.regexp_replace(text, "^" + BOM, "")).otherwise(text)


# Script sets -------------------------------------------------------------------

def _script_files(decoded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The lines with the file that each includes, every file's number of lines, and the root files.

    Raises if an include names a file the dump does not have.
    """
    inc = decoded.withColumn("_target", F.nullif(F.regexp_extract("text", INCLUDE, 1), F.lit("")))
    files = decoded.groupBy(*FILE).agg(F.count(F.lit(1)).alias("_n"))
    named = inc.filter(F.col("_target").isNotNull()).select("dump", F.col("_target").alias("file")).distinct()
    missing = named.join(files, FILE, "left_anti").collect()
    if missing:
        raise ValueError("include names a missing file: " +
                         ", ".join(f"{r.dump}/{r.file}" for r in missing))
    return inc, files, files.join(named, FILE, "left_anti").select(*FILE)


def as_often_as_run(rows: DataFrame, decoded: DataFrame) -> DataFrame:
    """Rows of physical lines, each as often as the scripts run its line, in no order.

    These are the rows that a join with ``expand_includes`` would give, without
    placing every line: the root files and the include lines are few.
    """
    inc, _, roots = _script_files(decoded)
    includes = inc.filter(F.col("_target").isNotNull()).join(roots, FILE, "left_semi").select(*FILE, "line_no", "_target")
    runs = roots.unionByName(includes.select("dump", F.col("_target").alias("file")))
    return (rows.join(F.broadcast(runs), FILE)
            .join(F.broadcast(includes.select(*FILE, "line_no")), [*FILE, "line_no"], "left_anti"))


def expand_includes(decoded: DataFrame) -> DataFrame:
    """Replace each root file's include lines by the named file's lines plus one empty line.

    Root files are those no include line names.  Returns dump, file (root),
    position (from 1), src_file, src_line_no (NULL for the added empty line)
    and text.  Raises if an include names a file the dump does not have.
    """
    inc, files, roots = _script_files(decoded)
    root_lines = inc.join(roots, FILE, "left_semi")
    sizes = files.select("dump", F.col("file").alias("_target"), F.col("_n"))
    root_lines = root_lines.join(sizes, ["dump", "_target"], "left")
    weight = F.when(F.col("_target").isNull(), F.lit(1)).otherwise(F.col("_n") + 1)
    root_lines = running_sum(root_lines, FILE, "line_no", weight, "_before", inclusive=False)
    root_lines = root_lines.withColumn("_start", F.col("_before") + 1)
    plain = root_lines.filter(F.col("_target").isNull()).select(
        *FILE, F.col("_start").alias("position"), F.col("file").alias("src_file"),
        F.col("line_no").alias("src_line_no"), "text")
    incs = root_lines.filter(F.col("_target").isNotNull()).select(
        "dump", "file", "_target", "_start", "_n")
    # Line numbers count from 1 within each file, so a line's number is its place.
    body = decoded.select("dump", F.col("file").alias("_target"), "line_no",
                          F.col("line_no").alias("_k"), "text")
    included = incs.join(body, ["dump", "_target"], "inner").select(
        *FILE, (F.col("_start") + F.col("_k") - 1).alias("position"),
        F.col("_target").alias("src_file"), F.col("line_no").alias("src_line_no"), "text")
    spacer = incs.select(*FILE, (F.col("_start") + F.col("_n")).alias("position"),
                         F.col("_target").alias("src_file"),
                         F.lit(None).cast("long").alias("src_line_no"), F.lit("").alias("text"))
    return plain.unionByName(included).unionByName(spacer)


# Line classification -------------------------------------------------------------

COPY_HEADER = re.compile(r"(?i)^COPY\s+((?:\"[^\"]*\"|[^\s(])+)\s*\(([^)]*)\)\s*FROM\s+stdin")
INSERT_START = re.compile(r"(?i)INSERT\s+INTO\b")
CREATE_START = re.compile(r"(?i)CREATE\s+TABLE\b")
INCLUDE_RE = re.compile(INCLUDE)
NONSPACE = re.compile(r"\S")
STMT_SPECIAL = re.compile(r"['$;]|--|/\*")
# Where another statement than those read here may be cut short: an INSERT starts wherever its words stand.
OTHER_SPECIAL = re.compile(r"(?i)['$;]|--|/\*|\bINSERT\s+INTO\b")
DECLARE_START = re.compile(r"(?i)ALTER\s+TABLE\b|CREATE\s+(?:UNIQUE\s+)?INDEX\b")
FUNCTION_START = re.compile(r"(?i)CREATE\s+(?:OR\s+REPLACE\s+)?FUNCTION\b")
# Commands of the client that end with their line.
CLIENT_COMMAND = re.compile(r"(?i)\\|GO\s*$")
QUOTED_NAME = re.compile(r'"[^"]*"|`[^`]*`|\[[^\]]*\]')
DOLLAR = re.compile(r"\$([A-Za-z_][A-Za-z0-9_]*)?\$")
DOLLAR_TAGS = r"\$([A-Za-z_][A-Za-z0-9_]*)?\$"

# The states inside a statement, and the kind of statement whose text is kept.
STATEMENT_KINDS = {"I": "insert", "SC": "create", "SK": "declare", "SF": "function", "SO": None}
STARTS = ((INSERT_START, "I"), (CREATE_START, "SC"), (DECLARE_START, "SK"), (FUNCTION_START, "SF"))
BASE_STATES = ["N", "C", "B:N", *(f"{form.format(s)}" for s in STATEMENT_KINDS for form in ("{}", "{}Q", "B:{}"))]


def scan_line(state: str, text: str):
    """Advance the dump reader over one line.

    States: N between statements, C inside a COPY block, the keys of
    ``STATEMENT_KINDS`` inside a statement (suffix Q: inside a quoted literal),
    B:x in a block comment, D:tag:x in a dollar-quoted body.
    Returns (state, kind, is_copy_header, n_starts, segments) where segments
    are (continues, statement kind, text, opened, led, trailed) pieces of the
    statements on this line.  ``opened`` is how many more parentheses an
    INSERT's piece opens than it closes, outside literals, comments and quoted
    names.  ``led`` and ``trailed`` say whether other text than spaces stands
    between the piece and the one before it, and between the last piece and the
    end of the line.
    """
    if state == "C":
        if text.rstrip() == "\\.":
            return "N", "other", False, 0, []
        return "C", "copy", False, 0, []
    if state == "SO" and CLIENT_COMMAND.match(text):
        return "N", "other", False, 0, []
    segs: list[list] = []
    opened, last_end = 0, 0
    inside = next((s for s in (state.removesuffix("Q"), state.rpartition(":")[2]) if s in STATEMENT_KINDS), None)
    seg_kind = STATEMENT_KINDS.get(inside)
    seg_start, cont = (0 if seg_kind else None), bool(seg_kind)
    kind, header, starts = "insert" if seg_kind == "insert" else "other", False, 0

    def close(end: int) -> None:
        nonlocal seg_start, last_end
        if seg_start is not None:
            segs.append([cont, seg_kind, text[seg_start:end], opened, bool(text[last_end:seg_start].strip(" ")), False])
            seg_start, last_end = None, end

    i, n = 0, len(text)
    while i < n:
        if state == "N":
            m = NONSPACE.search(text, i)
            if not m:
                break
            i = m.start()
            if text.startswith("--", i):
                break
            if text.startswith("/*", i):
                state, i = "B:N", i + 2
                continue
            if i == 0 and COPY_HEADER.match(text):
                state, header = "C", True
                break
            if not text[:i].strip() and (INCLUDE_RE.match(text[i:]) or CLIENT_COMMAND.match(text, i)):
                break
            state = next((s for pattern, s in STARTS if pattern.match(text, i)), "SO")
            if state != "SO":
                seg_start, seg_kind, cont, opened = i, STATEMENT_KINDS[state], False, 0
                kind = "insert" if state == "I" else kind
                starts += 1
                i += 6
            continue
        if state in STATEMENT_KINDS:
            m = (OTHER_SPECIAL if state == "SO" else STMT_SPECIAL).search(text, i)
            if state == "I":
                plain = QUOTED_NAME.sub("", text[i:m.start() if m else n])
                opened += plain.count("(") - plain.count(")")
            if not m:
                break
            i = m.start()
            c = text[i]
            if c == "'":
                state, i = state + "Q", i + 1
            elif c == ";":
                close(i + 1)
                state, i = "N", i + 1
            elif c == "-":
                close(i)
                break
            elif c == "/":
                state, i = "B:" + state, i + 2
            elif c != "$":
                state = "N"
            else:
                d = DOLLAR.match(text, i)
                if d and state != "I":
                    state, i = "D:" + (d.group(1) or "") + ":" + state, d.end()
                else:
                    i += 1
            continue
        if state.endswith("Q"):
            j = text.find("'", i)
            if j < 0:
                break
            if text.startswith("''", j):
                i = j + 2
                continue
            state, i = state[:-1], j + 1
            continue
        if state.startswith("B:"):
            j = text.find("*/", i)
            if j < 0:
                break
            state, i = state[2:], j + 2
            continue
        _, tag, ret = state.split(":", 2)
        j = text.find("$" + tag + "$", i)
        if j < 0:
            break
        state, i = ret, j + len(tag) + 2
    close(n)
    if segs:
        segs[-1][5] = bool(text[last_end:].strip(" \r"))
    return state, kind, header, starts, segs


def next_state(state: str, text: str) -> str:
    """The state that ``scan_line`` gives, found at once if the line lacks what could end the current one."""
    if state == "C":
        return "N" if text.startswith("\\.") and text.rstrip() == "\\." else "C"
    if state.endswith("Q"):
        stays = "'" not in text
    elif state.startswith("B:"):
        stays = "*/" not in text
    elif state.startswith("D:"):
        stays = f"${state.split(':', 2)[1]}$" not in text
    else:
        stays = state in STATEMENT_KINDS and state != "SO" and not STMT_SPECIAL.search(text)
    return state if stays else scan_line(state, text)[0]


def next_states(states: set[str], text: str) -> dict[str, str]:
    """Those of ``states`` that a line changes, each with the state that ``scan_line`` gives.

    Most lines hold data that ends no state but N.  Where only literals begin
    and end, the number of quotes tells the next state of all statements at once.
    """
    folded = text.lower()
    if not (text.startswith("\\") or folded.startswith("go") or any(mark in text for mark in ("'", ";", "$", "*", "--")) or "nto" in folded):
        states = states & {"N"}
    parts = text.split("'")
    plain = [len(parts) > 1 and len(states) > 2 and not CLIENT_COMMAND.match(text) and not OTHER_SPECIAL.search(" ".join(parts[quoted::2])) for quoted in (0, 1)]
    moved = {}
    for state in states:
        statement = state.removesuffix("Q")
        quoted = state != statement
        after = statement + "Q" * ((quoted + len(parts) - 1) % 2) if statement in STATEMENT_KINDS and plain[quoted] else next_state(state, text)
        if after != state:
            moved[state] = after
    return moved


def _parsed(row) -> str:
    text = row["text"] or ""
    return text.removeprefix(BOM) if row["_first"] else text


def _advance(states, row):
    return next_states(states, _parsed(row))


def _step(state, row):
    state_after, kind, header, starts, segs = scan_line(state, _parsed(row))
    pieces = [[str(int(c)), k, t, str(o), str(int(led)), str(int(trailed))] for c, k, t, o, led, trailed in segs]
    return state_after, {"text": row["text"], "kind": kind, "is_header": header, "is_end": state == "C" and kind == "other", "n_starts": starts,
                         "segs": pieces, "state_after": state_after}


CLASSIFY_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("is_header", T.BooleanType()),
    T.StructField("is_end", T.BooleanType()),
    T.StructField("n_starts", T.IntegerType()), T.StructField("segs", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("state_after", T.StringType())])

def dollar_tags(decoded: DataFrame) -> list[str]:
    """Distinct dollar-quote tags in the dumps (a handful): the extra machine states."""
    tags = (decoded.select(F.explode(F.regexp_extract_all("text", F.lit(DOLLAR_TAGS), 1)).alias("t"))
            .distinct().collect())
    return sorted({r.t or "" for r in tags})


def classify(decoded: DataFrame, tags: list[str]) -> DataFrame:
    """Per physical line: text, kind ('copy', 'insert', 'other'), COPY header flag, statement pieces."""
    states = BASE_STATES + [f"D:{t}:{ret}" for t in tags for ret in STATEMENT_KINDS if ret != "I"]
    x = decoded.withColumn("_first", F.col("line_no") == 1)
    out = run_machine(x, FILE, "line_no", ["text", "_first"], states, "N", _step, CLASSIFY_SCHEMA, advance=_advance)
    return out.withColumn("_ptext", clean_text(F.col("text"), F.col("line_no")))


# COPY blocks -----------------------------------------------------------------

#: What a COPY header names as its delimiter, in the older and the newer form of the clause.
COPY_DELIMITER = r"(?i)\bDELIMITERS?\s+(?:AS\s+)?E?'(\\t|[^'])'"
COPY_HEADER_SQL = r"(?i)^COPY\s+((?:\"[^\"]*\"|[^\s(])+)\s*\(([^)]*)\)\s*FROM\s+stdin"


def unquote_ident(col: Column) -> Column:
    """Identifier without its quoting: double quotes, backticks or brackets."""
    return F.regexp_replace(col, r'^\s*[\["`]|[\]"`]\s*$', "")


def split_qualified(name: Column) -> tuple[Column, Column]:
    """(qualifier or NULL, bare name) of a possibly schema-qualified, quoted name."""
    parts = F.regexp_extract_all(name, F.lit(r'(\[[^\]]*\]|"[^"]*"|`[^`]*`|[^.\s]+)'), 1)
    bare = unquote_ident(F.try_element_at(parts, F.lit(-1)))
    qual = F.when(F.size(parts) > 1, unquote_ident(F.try_element_at(parts, F.lit(-2))))
    return qual, bare


def copy_blocks(classified: DataFrame) -> DataFrame:
    """COPY header lines: dump, file, header line_no, spelling, table (bare), columns, delimiter, column_text (as written)."""
    h = classified.filter(F.col("is_header"))
    spelling = F.regexp_extract("_ptext", COPY_HEADER_SQL, 1)
    qual, bare = split_qualified(spelling)
    cols = F.transform(F.split(F.regexp_extract("_ptext", COPY_HEADER_SQL, 2), ","),
                       lambda c: unquote_ident(F.trim(c)))
    given = F.regexp_extract("_ptext", COPY_DELIMITER, 1)
    delimiter = F.when(given.isin("", "\\t"), F.lit("\t")).otherwise(given)
    return h.select(*FILE, F.col("line_no").alias("header_line"), spelling.alias("spelling"),
                    qual.alias("qualifier"), bare.alias("table"), cols.alias("columns"), delimiter.alias("delimiter"),
                    F.regexp_extract("_ptext", COPY_HEADER_SQL, 2).alias("column_text"))


def copy_fields(text: Column, delimiter: Column) -> Column:
    """Fields of a COPY line: split on delimiters not escaped by a backslash, then decoded."""
    odd_tail = text.rlike(r"(^|[^\\])(\\\\)*\\$")
    padded = F.concat(F.when(odd_tail, F.concat(text, F.lit("\\"))).otherwise(text), delimiter)
    sign = F.concat(F.lit(r"\Q"), delimiter, F.lit(r"\E"))
    raw = F.regexp_extract_all(padded, F.concat(F.lit(r"((?:[^\\"), sign, F.lit(r"]++|\\.)*+)"), sign), 1)
    return F.transform(raw, lambda f: F.when(f == F.lit("\\N"), F.lit(None)).otherwise(copy_unescape(f)))


def copy_rows(classified: DataFrame) -> DataFrame:
    """Data lines of COPY blocks with their block's table and columns.

    Output: dump, file, line_no, header_line, spelling, qualifier, table,
    columns, column_text, row_no (line's ordinal in its block), fields.
    """
    hdr = carry_forward(classified, FILE, "line_no",
                        F.when(F.col("is_header"), F.col("line_no")), "header_line", inclusive=True)
    data = hdr.filter(F.col("kind") == "copy")
    blocks = copy_blocks(classified)
    return (data.join(blocks, [*FILE, "header_line"], "inner")
            .select(*FILE, "line_no", "header_line", "spelling", "qualifier", "table", "columns", "column_text",
                    (F.col("line_no") - F.col("header_line")).alias("row_no"),
                    copy_fields(F.col("_ptext"), F.col("delimiter")).alias("fields")))


# Statements ------------------------------------------------------------------

def statement_pieces(classified: DataFrame) -> DataFrame:
    """The parts of each line that belong to the statements of ``STATEMENT_KINDS``.

    Output: dump, file, stmt_no (per file, from 0), stmt_kind, line_no,
    text, opened (parentheses left open), led and trailed (see ``scan_line``).
    """
    x = running_sum(classified.filter(F.size("segs") > 0), FILE, "line_no",
                    F.col("n_starts"), "_starts_before", inclusive=False)
    x = x.withColumn("_fc", F.coalesce((F.try_element_at(F.try_element_at("segs", F.lit(1)), F.lit(1)) == F.lit("1")).cast("int"),
                                       F.lit(0)))
    segs = x.select(*FILE, "line_no", "_starts_before", "_fc",
                    F.posexplode("segs").alias("_i", "_seg"))
    cont = F.try_element_at("_seg", F.lit(1)) == F.lit("1")
    stmt_no = F.when(cont, F.col("_starts_before") - 1).otherwise(F.col("_starts_before") + F.col("_i") - F.col("_fc"))
    return segs.select(*FILE, stmt_no.alias("stmt_no"), F.try_element_at("_seg", F.lit(2)).alias("stmt_kind"),
                       "line_no", F.try_element_at("_seg", F.lit(3)).alias("text"),
                       F.try_element_at("_seg", F.lit(4)).cast("long").alias("opened"),
                       *((F.try_element_at("_seg", F.lit(i)) == "1").alias(name) for i, name in ((5, "led"), (6, "trailed"))))


def joined_lines() -> Column:
    """Aggregate: the texts of a group's pieces in line order, as one text."""
    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    return F.array_join(F.transform(parts, lambda p: p["text"]), "\n")


def whole_statements(pieces: DataFrame, kind: str) -> DataFrame:
    """The statements of a kind as one text each: dump, file, stmt_no, first_line, text."""
    return (pieces.filter(F.col("stmt_kind") == kind).groupBy(*FILE, "stmt_no")
            .agg(F.min("line_no").alias("first_line"), joined_lines().alias("text")))


IDENT_RE = r'(?:\[[^\]]*\]|"[^"]*"|`[^`]*`|[^\s(.,;]+)'
QUALIFIED_RE = rf"({IDENT_RE}(?:\s*\.\s*{IDENT_RE})*)"
COLUMN_LIST_RE = r"\((?:[^()'\"`\[\]]|\[[^\]]*\]|`[^`]*`|\"[^\"]*\")*+\)"
INSERT_SQL = rf"(?is)^\s*INSERT\s+INTO\s+{QUALIFIED_RE}\s*({COLUMN_LIST_RE})?\s*VALUES$"
# The end of a statement's head, which may have begun on earlier lines.
TO_VALUES_RE = rf"(?is)^\s*(?:INSERT\s+INTO\s+{QUALIFIED_RE}|{QUALIFIED_RE})?\s*(?:{COLUMN_LIST_RE})?\s*VALUES\b"
# Possessive repeats keep long literals off the matcher's stack.
LITERAL_RE = r"'[^']*+(?:''[^']*+)*+'"
CALL_RE = rf"\((?:{LITERAL_RE}|[^'()]++)*+\)"
TUPLE_RE = rf"\(((?:{LITERAL_RE}|[^'()]++|{CALL_RE})*+)\)"
VALUE_RE = rf"\s*({LITERAL_RE}|[^,'()]*+{CALL_RE}[^,'()]*?|[^,']*?)\s*,"


STATEMENT = [*FILE, "stmt_no"]


def insert_runs(pieces: DataFrame) -> DataFrame:
    """The text of INSERT statements, cut at every line that begins outside parentheses.

    So a tuple's lines are gathered only with each other, however many tuples
    a statement has.  Output: dump, file, stmt_no, run (from 1), first_line,
    text, opening (the head's end up to VALUES, or empty) and tuples (their texts).
    """
    x = running_sum(pieces.filter(F.col("stmt_kind") == "insert"), STATEMENT, "line_no", F.col("opened"), "_depth", inclusive=False)
    x = ordinal(x, STATEMENT, "line_no", "run", flag=F.col("_depth") == 0)
    x = x.groupBy(*STATEMENT, "run").agg(F.min("line_no").alias("first_line"), joined_lines().alias("text"))
    x = x.withColumn("opening", F.regexp_extract("text", TO_VALUES_RE, 0))
    body = F.substring(F.col("text"), F.length("opening") + 1, F.length("text"))
    return x.withColumn("tuples", F.regexp_extract_all(body, F.lit(TUPLE_RE), F.lit(0)))


def _numbered_runs(runs: DataFrame) -> DataFrame:
    """The runs of ``insert_runs`` with ``_before``: how many tuples their statement has in earlier ones."""
    return running_sum(runs, STATEMENT, "run", F.size("tuples"), "_before", inclusive=False)


def insert_heads(runs: DataFrame) -> DataFrame:
    """What stands before the tuples of each INSERT that has any: one small row per statement.

    Output: dump, file, stmt_no, first_line, spelling, qualifier, table, head
    (text before VALUES), columns (NULL without a list), ``_start`` (the run in
    which the tuples begin) and ``_skipped`` (earlier texts that only look like tuples).
    """
    numbered = _numbered_runs(runs)
    # A column list on a line of its own looks like a tuple, and is skipped.
    start = (numbered.groupBy(*STATEMENT)
             .agg(F.min(F.when(F.col("opening") != "", F.struct("run", "_before"))).alias("_s"),
                  F.max(F.when(F.size("tuples") > 0, F.col("run"))).alias("_last"))
             .filter(F.col("_last") >= F.col("_s.run"))
             .select(*STATEMENT, F.col("_s.run").alias("_start"), F.col("_s._before").alias("_skipped")))
    lead = F.when(F.col("run") == F.col("_start"), F.col("opening")).otherwise(F.col("text"))
    heads = (numbered.join(start, STATEMENT).filter(F.col("run") <= F.col("_start"))
             .select(*STATEMENT, "_start", "_skipped", F.col("first_line").alias("line_no"), lead.alias("text"))
             .groupBy(*STATEMENT, "_start", "_skipped").agg(F.min("line_no").alias("first_line"), joined_lines().alias("text")))
    spelling = F.regexp_extract("text", INSERT_SQL, 1)
    collist = F.regexp_extract("text", INSERT_SQL, 2)
    qual, bare = split_qualified(spelling)
    cols = F.when(collist != F.lit(""), F.transform(
        F.regexp_extract_all(F.regexp_replace(collist, r"^\(|\)$", ""),
                             F.lit(r'(\[[^\]]*\]|"[^"]*"|`[^`]*`|[^,\s]+)'), 1),
        lambda c: unquote_ident(c)))
    head = F.regexp_replace("text", r"(?is)^\s+|\s*VALUES$", "")
    return heads.filter(spelling != "").select(
        *STATEMENT, "_start", "_skipped", "first_line", spelling.alias("spelling"), qual.alias("qualifier"),
        bare.alias("table"), head.alias("head"), cols.alias("columns"))


def insert_tuples(runs: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Value tuples of INSERT statements: one row per tuple.

    ``heads`` are those of ``insert_heads``, if the caller has them already.

    Output: dump, file, stmt_no, first_line, spelling, qualifier, table,
    head (text before VALUES), columns (NULL without a list), tuple_no (from 0),
    tuple_text, values (text; NULL for NULL).
    """
    heads = insert_heads(runs) if heads is None else heads
    x = (_numbered_runs(runs).select(*STATEMENT, "run", "_before", "tuples").join(heads, STATEMENT).filter(F.col("run") >= F.col("_start"))
         .select(*STATEMENT, "first_line", "spelling", "qualifier", "table", "head", "columns",
                 (F.col("_before") - F.col("_skipped")).alias("_before"), F.posexplode("tuples").alias("_i", "tuple_text"))
         .withColumn("tuple_no", (F.col("_before") + F.col("_i")).cast("int")).drop("_before", "_i"))
    inner = F.regexp_replace(F.regexp_replace("tuple_text", r"^\(", ""), r"\)$", "")
    raw = F.regexp_extract_all(F.concat(inner, F.lit(",")), F.lit(VALUE_RE), 1)
    values = F.transform(raw, lambda v: F.when(v.startswith("'"), F.replace(
        F.regexp_replace(v, r"^'|'$", ""), F.lit("''"), F.lit("'")))
        .when(F.upper(v) == F.lit("NULL"), F.lit(None)).otherwise(F.trim(v)))
    return x.withColumn("values", values)


# CREATE TABLE ---------------------------------------------------------------

_CONSTRAINT_WORDS = {"constraint", "primary", "unique", "check", "foreign", "key", "index"}


def _split_top(body: str) -> list[str]:
    parts, depth, cur, quote = [], 0, [], None
    for ch in body:
        if quote:
            cur.append(ch)
            if ch == quote:
                quote = None
            continue
        if ch in "'\"`":
            quote = ch
        elif ch in "([":
            depth += 1
        elif ch in ")]":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


_IDENT_PY = re.compile(r'^(\[[^\]]*\]|"[^"]*"|`[^`]*`|[^\s(]+)\s*(.*)$', re.S)
_CMP = re.compile(r"^\(*\s*\(?(\w+)\)?\s*(>=|<=|<>|!=|>|<|=)\s*(-?\d+(?:\.\d+)?)\s*\)*$")
_LIST = re.compile(r"^\(*\s*\(?(\w+)\)?(?:::[\w ]+)?\s*=\s*ANY\s*\(\s*\(?ARRAY\[(.*)\]", re.S | re.I)
_INLIST = re.compile(r"^\(*\s*(\w+)\s+IN\s*\((.*)\)\s*\)*$", re.S | re.I)


def _unq(s: str) -> str:
    s = s.strip()
    if len(s) >= 2 and s[0] in '["`' and s[-1] in ']"`':
        return s[1:-1]
    return s


def parse_create_table(text: str):
    """Columns and simple CHECK rules of one CREATE TABLE statement.

    Returns (spelling, [(position, name, type, not_null)], [(rule, column, op, value)])
    where op is a comparison or 'in' with a JSON list value.
    """
    m = re.match(r"(?is)^\s*CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?(.+?)\s*\((.*)\)\s*[^)]*;?\s*$", text)
    if not m:
        return None, [], []
    spelling, body = m.group(1).strip(), m.group(2)
    cols, rules = [], []
    for part in _split_top(body):
        im = _IDENT_PY.match(part)
        if not im:
            continue
        first, rest = im.group(1), im.group(2)
        word = first.lower()
        if word in _CONSTRAINT_WORDS and not first[0] in '["`':
            cm = re.match(r"(?is)^(?:CONSTRAINT\s+(\S+)\s+)?CHECK\s*(.*)$", part)
            if cm:
                rule = _unq(cm.group(1)) if cm.group(1) else None
                expr = cm.group(2).strip()
                c = _CMP.match(expr)
                if c:
                    rules.append((rule, c.group(1), c.group(2), c.group(3)))
                    continue
                lm = _LIST.match(expr) or _INLIST.match(expr)
                if lm:
                    vals = re.findall(r"'((?:[^']|'')*)'", lm.group(2))
                    rules.append((rule, lm.group(1), "in", json.dumps([v.replace("''", "'") for v in vals])))
            continue
        ctype = re.split(r"(?i)\s+(?:NOT\s+NULL|NULL|DEFAULT|PRIMARY|REFERENCES|CHECK|CONSTRAINT|UNIQUE|COLLATE)\b",
                         rest, maxsplit=1)[0].strip()
        not_null = bool(re.search(r"(?i)\bNOT\s+NULL\b", rest)) or bool(re.search(r"(?i)\bPRIMARY\s+KEY\b", rest))
        cols.append((len(cols) + 1, _unq(first), ctype, not_null))
    return spelling, cols, rules


CREATE_SCHEMA = T.StructType([
    T.StructField("spelling", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StructType([
        T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()), T.StructField("not_null", T.BooleanType())]))),
    T.StructField("rules", T.ArrayType(T.StructType([
        T.StructField("rule", T.StringType()), T.StructField("column", T.StringType()),
        T.StructField("op", T.StringType()), T.StructField("value", T.StringType())])))])


@F.pandas_udf(CREATE_SCHEMA)
def create_table_udf(texts: pd.Series) -> pd.DataFrame:
    out = []
    for t in texts:
        spelling, cols, rules = parse_create_table(t or "")
        out.append({"spelling": spelling,
                    "columns": [{"position": p, "name": n, "type": ty, "not_null": nn} for p, n, ty, nn in cols],
                    "rules": [{"rule": r, "column": c, "op": o, "value": v} for r, c, o, v in rules]})
    return pd.DataFrame(out, columns=["spelling", "columns", "rules"])


def created_tables(pieces: DataFrame) -> DataFrame:
    """CREATE TABLE statements: dump, file, first_line, spelling, qualifier, table, columns, rules."""
    parsed = whole_statements(pieces, "create").select(
        *FILE, "first_line", create_table_udf(F.col("text")).alias("_c"))
    qual, bare = split_qualified(F.col("_c.spelling"))
    return parsed.select(*FILE, "first_line", F.col("_c.spelling").alias("spelling"),
                         qual.alias("qualifier"), bare.alias("table"),
                         F.col("_c.columns").alias("columns"), F.col("_c.rules").alias("rules"))


def spark_type_of(sql_type: Column) -> Column:
    """Spark type name for a declared SQL column type."""
    t = F.lower(F.trim(sql_type))
    dec = F.regexp_extract(t, r"^(?:numeric|decimal)\s*\((\d+)\s*,\s*(\d+)\)", 0)
    return (F.when(t.rlike(r"^(small|tiny|medium)?int(eger)?\b|^int[248]?\b|^serial|^smallserial"), "int")
            .when(t.rlike(r"^bigint|^bigserial|^int8"), "bigint")
            .when(dec != F.lit(""), F.regexp_replace(dec, r"^numeric", "decimal"))
            .when(t.rlike(r"^(numeric|decimal)$"), "decimal(20,6)")
            .when(t.rlike(r"^(double|float|real)"), "double")
            .when(t.rlike(r"^bool"), "boolean")
            .when(t.rlike(r"^timestamp(\s*\(\d+\))?\s+with\s+time\s+zone|^timestamptz"), "timestamp")
            .when(t.rlike(r"^(timestamp|datetime)"), "timestamp_ntz")
            .when(t.rlike(r"^date$"), "date")
            .otherwise("string"))
