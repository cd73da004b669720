"""Jobs checked on small input rows the tests build, and by exact round trips.

The dump files below are made up for the tests: they hold the edge cases the
readers must get right (escapes, header-like data, a lone trailing backslash,
values that do not fit their target types).
"""

from __future__ import annotations

import csv
import datetime
import io
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kiln.operators import references
from kiln.plans import dumps, flat, qa_site, trips
from kiln.session import read_input
from kiln.sinks.layout import month_of
from kiln.sources import dumps as sources
from kiln.sources import xml_rows
from kiln.streaming import ingest


def _dump_folder(tmp_path, dump: str, file: str, lines: list[str]) -> str:
    """Write one made-up dump as a dump_lines table in its own folder."""
    table = pa.table({
        "dump": [dump] * len(lines),
        "file": [file] * len(lines),
        "line_no": list(range(1, len(lines) + 1)),
        "line": [s.encode("utf-8") for s in lines],
    })
    pq.write_table(table, tmp_path / "dump_lines.parquet")
    return str(tmp_path)


def test_copy_block_escapes_and_header_like_data(spark, tmp_path):
    lines = [
        "CREATE TABLE public.t (a text, b text);",
        "COPY public.T (a, b) FROM stdin;",
        "x\\ty\t\\N",
        "a\\\\b\tc\\nd",
        "COPY x (a) FROM stdin;\tq\\z",
        "w\tend\\",
        "\\.",
        "SELECT 1;",
    ]
    base = _dump_folder(tmp_path, "made-00", "made.sql", lines)
    got = {(r.table_name, r.row_no, r.column_name): r.value
           for r in dumps.read_copy_dump(spark, base).collect()}
    assert got == {
        ("t", 1, "a"): "x\ty", ("t", 1, "b"): None,
        ("t", 2, "a"): "a\\b", ("t", 2, "b"): "c\nd",
        ("t", 3, "a"): "COPY x (a) FROM stdin;", ("t", 3, "b"): "qz",
        ("t", 4, "a"): "w", ("t", 4, "b"): "end\\",
    }


def test_conform_types_counts_misfits_in_characters(spark, tmp_path):
    long_text = "x" * 256
    lines = [
        "CREATE TABLE bookings.t (",
        "    code character(3) NOT NULL,",
        "    name text,",
        "    n integer,",
        "    at timestamp with time zone,",
        "    label character varying(4)",
        ");",
        "COPY bookings.t (code, name, n, at, label) FROM stdin;",
        "\u0105bc\tshort\t1\t2025-01-01 10:00:00+03\tabcd",
        f"abcd\t{long_text}\tx1\tnot a time\t\u00e9\u00e9\u00e9\u00e9\u00e9",
        "\\N\t\\N\t\\N\t\\N\t\\N",
        "\\.",
    ]
    base = _dump_folder(tmp_path, "bookings-made", "bookings.sql", lines)
    got = {r.column_name: (r.table_name, r.misfits) for r in dumps.conform_types(spark, base).collect()}
    assert got == {c: ("t", 1) for c in ("code", "name", "n", "at", "label")}


def test_split_post_tags_matches_element_parse(spark, sf001):
    lines = read_input(spark, sf001, "qa_xml_lines").filter("file = 'Posts.xml'").collect()
    want = Counter()
    for r in lines:
        text = r.line.strip()
        if not text.startswith("<row"):
            continue
        try:
            attrs = ET.fromstring(text).attrib
        except ET.ParseError:
            continue
        tags = attrs.get("Tags") or ""
        parts = [t for t in tags.split("|") if t] if tags.startswith("|") else re.findall(r"<([^<>]*)>", tags)
        want[(r.site, int(attrs["Id"]), tuple(parts))] += 1
    got = Counter((r.site, r.Id, tuple(r.tags)) for r in qa_site.split_post_tags(spark, sf001).collect()
                  if r.Id is not None)
    assert want and all(got[k] >= n for k, n in want.items())
    assert all(r.tag_count == len(r.tags) for r in qa_site.split_post_tags(spark, sf001).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quoted_tsv_round_trips_to_records(spark, data_dir, folder):
    base = str(data_dir / folder)
    records = {(r.dataset, r.record_no): list(r.fields) for r in flat.read_wrapped_tsv(spark, base).collect()}
    written = flat.write_quoted_tsv(spark, base).collect()
    assert records and len(written) == len(records)
    for r in written:
        parsed = next(csv.reader(io.StringIO(r.text, newline=""), delimiter="\t", quotechar='"'))
        fields = records[(r.dataset, r.record_no)]
        assert parsed == ["" if f is None else f for f in fields]
        quoted = ['"' + f.replace('"', '""') + '"' if any(ch in f for ch in '\t\r\n"') else f
                  for f in ("" if f is None else f for f in fields)]
        assert r.text == "\t".join(quoted)


def test_first_per_key_keeps_first_row_and_every_null_key_row(spark):
    from kiln.operators.keys import first_per_key
    rows = [("a", 1, 3, "late"), ("a", 1, 2, "first"), ("a", 2, 5, "only"), ("b", 1, 1, "other site"),
            ("a", None, 7, "null one"), ("a", None, 8, "null two"), (None, 1, 9, "null site")]
    df = spark.createDataFrame(rows, "site string, Id int, line_no long, v string")
    got = Counter(tuple(r) for r in first_per_key(df, ["site", "Id"], "line_no").collect())
    assert got == Counter([r for r in rows if r[3] != "late"])


def test_xml_rows_survive_ordinary_text(spark):
    from kiln.sources.xml_rows import read_table
    line = '  <row Id="1" PostTypeId="1" Body="it&#39;s &#x2019; &amp;lt; &#38;gt; &#128512; &#zz;\x85" />'
    lines = spark.createDataFrame([("s", "posts.xml", 3, line)], "site string, file string, line_no long, line string")
    assert [r.Body for r in read_table(lines, "posts").collect()] == ["it's ’ &lt; &gt; \U0001F600 &#zz;\x85"]


def test_long_quoted_fields_are_read_whole(spark):
    from pyspark.sql import functions as F
    from kiln.sources.delimited import csv_raw_fields
    from kiln.sources.dumps import TUPLE_RE, VALUE_RE
    long = "it''s, (a) \"\" " * 80_000
    csv = spark.createDataFrame([(f'1,"{long}",2',)], "t string")
    assert csv.select(csv_raw_fields(F.col("t"))).first()[0] == ["1", f'"{long}"', "2"]
    sql = spark.createDataFrame([(f"(1, '{long}'), (2, now(), coalesce(1, ')'))",)], "t string")
    tuples = sql.select(F.regexp_extract_all("t", F.lit(TUPLE_RE), F.lit(1))).first()[0]
    assert tuples == [f"1, '{long}'", "2, now(), coalesce(1, ')')"]
    values = spark.createDataFrame([(tuples[1] + ",",)], "t string").select(F.regexp_extract_all("t", F.lit(VALUE_RE), F.lit(1))).first()[0]
    assert values == ["2", "now()", "coalesce(1, ')')"]


def test_insert_lines_name_the_table_they_feed(spark, sf001):
    from kiln.plans.dumps import classify_dump_lines
    from kiln.session import read_input
    from pyspark.sql import functions as F
    lines = read_input(spark, sf001, "dump_lines").select("dump", F.col("file"), "line_no", F.decode("line", "ISO-8859-1").alias("text"))
    named = lines.select("dump", "file", F.col("line_no").alias("position"),
                         F.regexp_extract("text", r"^INSERT INTO \[([^\]]+)\]", 1).alias("want")).where("want != ''")
    got = classify_dump_lines(spark, sf001).where("kind = 'insert'").join(named, ["dump", "file", "position"]).select("want", "table_name").collect()
    assert got and all(r.table_name is not None and r.want.lower().replace("_", " ") == r.table_name.lower().replace("_", " ") for r in got)


def test_copy_block_with_its_own_delimiter(spark, tmp_path):
    # Made-up dump rows: "|" and "," part the fields, tabs belong to them.
    base = _dump_folder(tmp_path, "d", "a.sql", [
        "COPY t (a, b) FROM stdin WITH DELIMITER '|';", "x\ty|\\N", "p\\|q|r", "\\.",
        "COPY u (a, b) FROM stdin (DELIMITER ',');", "1,2", "\\."])
    rows = dumps.DumpSet(spark, base).copy_rows.orderBy("line_no").collect()
    assert [r.fields for r in rows] == [["x\ty", None], ["p|q", "r"], ["1", "2"]]


def test_values_match_columns_that_differ_in_case(spark):
    rows = spark.createDataFrame([(["EMP_NO", "Name", "name"], ["7", "A", "b"])], "columns array<string>, values array<string>")
    assert rows.select(dumps.value_of("emp_no"), dumps.value_of("name"), dumps.value_of("other")).first() == ("7", "b", None)


def test_items_are_numbered_in_order_at_any_statement_number(spark):
    items = [(1, -1), (2, 1 << 20), (2, (1 << 20) + 1), (3, -1), (3, (1 << 20) + 2), (70_000, -1)]
    df = spark.createDataFrame([("d", "f", *i) for i in reversed(items)], "dump string, file string, line_no long, _sub long")
    assert [(r.line_no, r._sub) for r in dumps.number_items(df).orderBy("seq").collect()] == items
    assert [r.seq for r in dumps.number_items(df).orderBy("seq").collect()] == [1, 2, 3, 4, 5, 6]


def test_streams_read_tables_of_several_part_files(spark, tmp_path):
    rows = read_input(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "trips")
    rows.repartition(3).write.parquet(str(tmp_path / "trips.parquet"))
    streamed = ingest.stream_trips_ingest(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "log"))
    again = ingest.stream_trips_ingest(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "log"))
    whole = sorted(map(str, trips.monthly_summary(rows.withColumn("pickup_month", month_of(rows[trips.PICKUP]))).collect()))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, again.collect())) == whole


def test_rows_below_a_removed_parent_are_removed(spark):
    posts = spark.createDataFrame([("s", 1, None, "a"), ("s", 2, 9, "b"), ("s", 3, 2, "c"), ("s", 4, 3, "d"), ("s", None, 1, "e")],
                                  "site string, id int, parent int, body string")
    kept, report = references.drop_orphans(spark, {"posts": posts}, [("posts", "parent", "posts")], ["site"], "id", "id")
    assert {r.body for r in kept["posts"].collect()} == {"a", "e"}
    assert [(r.kept_rows, r.dropped_rows) for r in report.collect()] == [(2, 3)]


def test_a_long_insert_is_read_in_short_runs(spark):
    # A made-up script: heads and tuples over several lines, and parentheses and semicolons inside literals.
    script = ["INSERT INTO t", '  (id, "note (text)")', "VALUES", *(f"({i}, 'n{i}')," for i in range(300)), "(300, 'open ( and", "(1, 2); ''quoted'' )'),",
              "-- a remark (", "(301,", " now()), (302, NULL);", "INSERT INTO u VALUES (1), (2);"]
    lines = spark.createDataFrame([("d", "f", i + 1, x) for i, x in enumerate(script)], "dump string, file string, line_no long, text string")
    runs = sources.insert_runs(sources.statement_pieces(sources.classify(lines, []))).cache()
    assert max(len(r.text) for r in runs.collect()) < 60
    got = sorted((r.table, r.tuple_no, r.first_line, r.columns, r["values"]) for r in sources.insert_tuples(runs).where("table = 't'").collect())
    want = [[str(i), f"n{i}"] for i in range(300)] + [["300", "open ( and\n(1, 2); 'quoted' )"], ["301", "now()"], ["302", None]]
    assert got == [("t", i, 1, ["id", "note (text)"], v) for i, v in enumerate(want)]
    assert [(r.tuple_no, r["values"]) for r in sources.insert_tuples(runs).where("table = 'u'").orderBy("tuple_no").collect()] == [(0, ["1"]), (1, ["2"])]


def test_states_that_a_line_cannot_end_are_not_scanned(monkeypatch):
    # Made-up lines of a dump, each taken in every state that a part of the dump may begin in.
    lines = ["", "1\tplain text", "it's", "''", "a */ b", "x $$ y", "$f$;", "\\.", "\\. ", "\\.x", "); INSERT INTO t VALUES (1", "-- note", "GO", "COPY t (a) FROM stdin;", "/* open"]
    states = [*sources.BASE_STATES, *(f"D:{tag}:{s}" for tag in ("", "f") for s in ("SC", "SK", "SF", "SO"))]
    for state in states:
        for line in lines:
            assert sources.next_state(state, line) == sources.scan_line(state, line)[0], (state, line)
    scanned = []
    monkeypatch.setattr(sources, "scan_line", lambda state, text: scanned.append(state) or (state,))
    for state in states:
        sources.next_state(state, "1\tplain text")
    assert scanned == ["N", "SO"]


def test_attributes_are_cut_out_once_per_line(spark):
    # Made-up rows: an attribute's text that looks like an attribute, references, tabs between attributes, and a repeated name.
    rows = ['<row Id="1" Name="x Id=" Date="2020-01-02T03:04:05.678" />', '  <row\tUserId="7"\tId="2" Name="a &lt;b&gt; &amp;lt; &#38;lt; &#x41;&#xA;&#39;" />',
            '<row Id="&#51;" Id="4" MyName="no" Name="" UserId="" />', '<row Name="é" Id="x" />']
    lines = spark.createDataFrame([("s", "Badges.xml", i, x) for i, x in enumerate(["<badges>", *rows, "</badges>"])], "site string, file string, line_no long, line string")
    table = xml_rows.read_table(lines, "badges")
    got = sorted(((r.Id, r.UserId, r.Name, r.Date) for r in table.collect()), key=str)
    assert got == sorted([(1, None, "x Id=", datetime.datetime(2020, 1, 2, 3, 4, 5, 678000)), (2, 7, "a <b> &lt; &lt; A\n'", None), (3, None, "", None), (None, None, "é", None)], key=str)
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1 and "regexp_instr" not in plan


def test_a_line_takes_all_states_at_once(monkeypatch):
    # Made-up lines of a dump, each taken in every state that a part of the dump may begin in.
    lines = ["", "1\tplain text", "it's", "''", "'''a'", "a */ b", "x $$ y", "$f$;", "\\.", "\\. ", "\\.x", "\\echo 'a'", "); INSERT INTO t VALUES (1", "INSERT INTO t VALUES (1, 'a;b', 'it''s');",
             "(1, 'a -- b'),", "', 'b; INSERT INTO t", "-- note", "GO", "go ", "into", "COPY t (a) FROM stdin;", "/* open", "'a' - '-b' -", "source 'x'"]
    states = {*sources.BASE_STATES, *(f"D:{tag}:{s}" for tag in ("", "f") for s in ("SC", "SK", "SF", "SO"))}
    for line in lines:
        assert sources.next_states(states, line) == {s: after for s in states if (after := sources.scan_line(s, line)[0]) != s}, line
    scanned = []
    monkeypatch.setattr(sources, "scan_line", lambda state, text: scanned.append(state) or (state,))
    sources.next_states(states, "1\tplain text")
    sources.next_states(states - {"N"}, "(1, 'a', 'b'),")
    assert scanned == ["N"]
