"""Reading, rewriting and checking SQL dumps, on scripts written for the tests."""

from __future__ import annotations

import re

import pytest
from kiln.plans import  dumps
from table_compare import folder_of


def test_every_insert_is_read_in_order(spark, tmp_path):
    base = folder_of(tmp_path, {("d", "a.sql"): "\n".join([
        "USE [shop]", "GO", "INSERT INTO t VALUES (1);", "GO", "\\connect it's", "INSERT INTO t VALUES (2), (3); INSERT INTO t VALUES (4), (5);",
        "PRINT 'INSERT INTO t VALUES (0);'", "INSERT INTO t", "VALUES (6)", ";", "/* INSERT INTO t VALUES (0); */ insert into t values (7); INSERT INTO t VALUES (8);"])})
    rows = dumps.read_insert_dump(spark, base).orderBy("row_no").collect()
    assert [(r.row_no, r.value) for r in rows] == [(i, str(i)) for i in range(1, 9)]


FITS = {
    "smallint": {"32767": None, " -32768\t": None, "32768": "out_of_range", "1.0": "malformed", "": "malformed", "9" * 60: "out_of_range"},
    "serial": {"2147483647": None, "2147483648": "out_of_range", "+5": None}, "bigint": {"9223372036854775807": None, "9223372036854775808": "out_of_range"},
    "numeric(5,2)": {"999.99": None, "999.994": None, "999.995": "out_of_range", "-1e3": "out_of_range", "1e2": None, ".5": None, "NaN": "malformed", "free": "malformed"},
    "numeric": {"99999999999999.999999": None, "123456789012345678.5": "out_of_range"}, "double precision": {"1e308": None, "1e309": "out_of_range", "Infinity": "malformed"},
    "character varying(3)": {"žžž": None, "abc ": "too_long"}, "text": {"x" * 255: None, "x" * 256: "too_long"}, "jsonb": {"{": None},
    "date": {"2024-02-29": None, "2023-02-29": "malformed", "2024-02-29 10:00": "malformed", "unknown": "malformed"},
    "timestamp with time zone": {"2024-05-31 00:04:01+00": None, "2024-05-31T00:04:01.5 -03:30": None, "2024-05-31": "malformed", "2024-05-31 24:00:00": "malformed", "2024-06-31 01:00": "malformed"},
    "boolean": {"t": None, "maybe": "malformed"}, "enum('a')": {"b": None},
}


SHOP = """CREATE TABLE Items (id integer, code varchar(3) UNIQUE, price numeric(4,1), PRIMARY KEY (id));
CREATE TABLE s.sales (item integer REFERENCES items, at date, note text{0});
CREATE TABLE s.empty (a int);
COPY items (id, code, price) FROM stdin;
{1}
\\.
COPY s.Sales (item, at) FROM stdin;
{2}
\\.
ALTER TABLE ONLY s.sales -- remark
    ADD CONSTRAINT p PRIMARY KEY (item, at);
CREATE UNIQUE INDEX i ON s.sales
    USING btree (at); /* CREATE INDEX no ON s.sales (item); */
CREATE INDEX j ON s.sales (note);"""


def test_steps_that_many_others_read_are_computed_once(spark, tmp_path):
    ds = dumps.DumpSet(spark, folder_of(tmp_path, {("d", "a.sql"): "CREATE TABLE t (a int);\nINSERT INTO t VALUES (1), (2);"}))
    for step in (ds.classified, ds.pieces, ds.created, ds.runs, ds.heads):
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1 and "Exchange" not in plan


def test_saved_tables_hold_rows_as_often_as_scripts_run_them(spark, tmp_path):
    base = folder_of(tmp_path, {
        ("d", "a.sql"): "CREATE TABLE t (a text);\nsource b.sql\nCOPY t (a) FROM stdin;\n1\nsource b.sql\n\\.\nINSERT INTO t VALUES (2), (3);",
        ("d", "b.sql"): "INSERT INTO u (b) VALUES (4), (5);\nsource c.sql", ("d", "c.sql"): "INSERT INTO w (c) VALUES (6);"})
    ds = dumps.DumpSet(spark, base)
    saved = dumps.save_dump_tables(ds)
    assert "placement" not in vars(ds)  # the order of rows doesn't matter to tables
    got = {table: sorted(r[0] for r in spark.read.parquet(path).collect()) for (_, table), path in saved.items()}
    assert got == {"t": ["1", "2", "3"], "u": ["4", "4", "5", "5"]}
    assert {(r.table, *r["values"]) for r in ds.rows.collect()} == {(t, v) for t, values in got.items() for v in values}
