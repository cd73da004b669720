"""Load scripts for MySQL and CockroachDB, and values that typed tables can't hold."""

from __future__ import annotations

from kiln.plans import dumps, qa_site
from kiln.session import output_path
from table_compare import folder_of


def test_text_beside_inserts_stays(spark, tmp_path):
    one = "INSERT INTO t (a) VALUES "
    base = folder_of(tmp_path, {("d", "a.sql"): "\n".join([
        f"{one}(1);", f"/* first */ {one}(2); {one}(3); -- last", f"{one}(4); ANALYZE t; {one}(5);", "-- own line", f"{one}", "(6), -- inside", "(7);", f"{one}(8);"])})
    got = [(r.merged, " ".join(r.text.split())) for r in dumps.export_dump_for_cockroach(spark, base).orderBy("ordinal").collect()]
    assert got == [(1, f"{one}(1);"), (0, "/* first */"), (2, f"{one}(2),(3);"), (0, "-- last"), (1, f"{one}(4);"), (0, "ANALYZE t;"), (1, f"{one}(5);"),
                   (0, "-- own line"), (1, f"{one}(6),(7);"), (0, "-- inside"), (1, f"{one}(8);")]


def test_values_that_do_not_fit_are_kept(spark, tmp_path):
    base = folder_of(tmp_path, {("lost", "a.sql"): "CREATE TABLE t (a integer, b date, c text);\nINSERT INTO t VALUES (1, 'soon', ''), ('x', NULL, 'y'), (3, '2024-01-05', NULL);"})
    assert [(r.table_name, r.row_count) for r in dumps.convert_sql_dump(spark, base).collect()] == [("t", 3)]
    lost = spark.read.parquet(output_path(spark, "reports", "dump_values_lost", "*")).filter("dump = 'lost'")
    assert sorted((r.column_name, r.value, r["values"]) for r in lost.collect()) == [("a", "x", ["x", None, "y"]), ("b", "soon", ["1", "soon", ""])]


def test_tables_without_rows_are_counted(spark, tmp_path):
    rows = [("s", "Tags.xml", 1, "<tags>"), ("s", "Tags.xml", 2, "</tags>"), ("s", "Users.xml", 1, '  <row Id="1" />')]
    spark.createDataFrame(rows, "site string, file string, line_no bigint, line string").write.parquet(str(tmp_path / "qa_xml_lines.parquet"))
    got = qa_site.estimate_distinct_keys(spark, str(tmp_path)).orderBy("table_name").collect()
    assert list(map(tuple, got)) == [("s", "tags", 0, 0), ("s", "users", 1, 1)]
    got = qa_site.drop_orphans(spark, str(tmp_path)).orderBy("table_name").collect()
    assert list(map(tuple, got)) == [("s", "tags", 0, 0), ("s", "users", 1, 0)]
