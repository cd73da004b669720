"""Dumps for other databases: names, SQLite's affinities and files that DuckDB runs."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F
from kiln.plans import  dumps

NUMBERS = ["1.5", "2.5", "-0.5", " 7 ", "1e3", "1_000", "1__0", "", "+5", "+-5", "1.", ".", ".5", "2147483647.4", "2147483647.5", "12e", "150e-2", "-", "9" * 30]
TIMES = ["2024-01-05", "2024-1-5 1:2:3", "2024/01/05 10:00", "2024-01/05", "2024-01-05 10", "2024-01-05T10:00:01.1234", "2024-01-05 10:00:60", "2023-02-29", "2023-02-29 10:00",
         "2024-01-05 10:00:00Z", "2024-01-05 10:00:00+02", " 2024-01-05 10:00:00 ", "infinity", "epoch", "", "today", "20240105", "2024-01-05x"]
CASTS = {"SMALLINT": NUMBERS, "INTEGER": NUMBERS, "BIGINT": NUMBERS, "DOUBLE": [*NUMBERS, "inf", "-Infinity", "nan"],
         "DECIMAL(5,2)": [*NUMBERS[:-1], "999.994", "999.995", "-999.995", "1.005", "NaN"], "DECIMAL(18,3)": NUMBERS, "DATE": TIMES, "TIMESTAMP": TIMES,
         "BOOLEAN": ["t", "F", "TRUE", "0", "1", "yes", "n", "on", " true ", "", "2"], "VARCHAR": ["", "x"], "ENUM('M', 'F')": ["M", "F", "m", "", "M, F", "', '"]}


SHOP = "\n".join([
    'CREATE TABLE sales."Item" (id serial PRIMARY KEY, "a b" text, price numeric(5,2), day date);', 'CREATE TABLE sales.code (n integer PRIMARY KEY);', "CREATE TABLE empty (a jsonb);",
    'COPY sales.item (id, price, "a b", day) FROM stdin;', "2\t1.005\tO'Neil\\n\t2024-02-29", "3\t1000\tdear\t\\N", "1\t\\N\t\t\\N", "\\.",
    "INSERT INTO sales.code VALUES ('1'), ('01'), ('x');", "INSERT INTO loose (a, b) VALUES (1, NULL);"])


def _held(spark, types):
    """A stand-in for a dump's rows and declarations: one table with a column of each type."""
    names = [f"c{i}" for i in range(len(types))]
    declared = spark.createDataFrame([("d", "t", [(i + 1, n, t, False) for i, (n, t) in enumerate(zip(names, types))])],
                                     "dump string, table string, decl_columns array<struct<position:int,name:string,type:string,not_null:boolean>>")
    rows = spark.createDataFrame([("d", "t", names, ["x"] * len(names), 1)], "dump string, table string, columns array<string>, values array<string>, row_no long")
    return SimpleNamespace(declared=declared, rows=rows, numbered_rows=lambda: rows)


def _lookups(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("array_contains(columns")


def test_a_value_is_looked_up_once(spark):
    rows = spark.createDataFrame([(["a"], ["1"])], "columns array<string>, values array<string>")
    plan = rows.select(dumps.value_of("A").alias("v"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("transform(columns") == 1


def test_mysql_misfits_look_each_value_up_once(spark):
    found = dumps.misfits(_held(spark, ["int", "timestamp", "text"]))
    assert _lookups(found) == 1
    assert {r.column_name: r._misfit for r in found.collect()} == {"c0": True, "c1": True, "c2": False}
