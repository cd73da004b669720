"""Q&A site tables exported in other databases' bulk-load formats.

Each export is one script folder per site: schema part, data part and index
part, written as ordered text parts (see ``kiln.sinks.scripts``).  The data
part is built from all sites at once and partitioned by site on write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.scan import ordinal
from kiln.plans.qa_site import qa_lines
from kiln.session import output_path, run_id
from kiln.sinks import scripts
from kiln.sources import xml_rows
from kiln.spec import QA_FILE_STEMS, QA_TABLES

STEM = {s.lower(): s for s in QA_FILE_STEMS}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    lines = qa_lines(spark, base_dir)
    return {name: xml_rows.read_table(lines, name, keep=("site", "line_no")) for name in QA_TABLES}


def present_tables(spark: SparkSession, base_dir: str) -> list[tuple[str, str]]:
    """(site, table) for every table that a site has a file of, in the order tables are declared."""
    found = qa_lines(spark, base_dir).select("site", "file").distinct().select("site", xml_rows.table_of_file(F.col("file")).alias("t")).distinct().collect()
    order = list(QA_TABLES)
    return sorted(((r.site, r.t) for r in found if r.t in QA_TABLES), key=lambda x: (x[0], order.index(x[1])))


def copy_head(name: str) -> str:
    """The line that opens a table's COPY block, with names quoted as in its CREATE TABLE."""
    columns = ", ".join(scripts.quote_ident(c, "postgres") for c in QA_TABLES[name].names)
    return f"COPY {scripts.quote_ident(name, 'postgres')} ({columns}) FROM stdin;"


def export_qa_site_copy_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site as a PostgreSQL init script: CREATE TABLE, COPY blocks, then indexes."""
    tables = _tables(spark, base_dir)
    lines = _union([df.select("site", F.lit(name).alias("table_name"), F.col("Id").alias("id"), "line_no",
                              scripts.copy_line(QA_TABLES[name]).alias("line"))
                    for name, df in tables.items()])
    present = present_tables(spark, base_dir)
    base = output_path(spark, "exports", "qa_copy", run_id())
    order = {name: i for i, name in enumerate(QA_TABLES)}
    scripts.write_small_part(spark, f"{base}/01-schema",
                             [(s, scripts.create_table(QA_TABLES[name], "postgres", primary_key=True))
                              for s, name in present], ["site"])
    tnum = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    heads = [(s, name, copy_head(name)) for s, name in present]
    framed = _union([
        spark.createDataFrame([(s, t, 0, 0, h) for s, t, h in heads] + [(s, t, 2, 0, "\\.") for s, t, _ in heads],
                              "site string, table_name string, _part int, line_no long, text string"),
        lines.select("site", "table_name", F.lit(1).alias("_part"), "line_no", F.col("line").alias("text"))])
    framed = framed.withColumn("_t", F.try_element_at(tnum, F.col("table_name")))
    scripts.write_text_part(framed, f"{base}/02-data", ["_t", "_part", "line_no"], partition_by=["site"])
    scripts.write_small_part(spark, f"{base}/03-indexes",
                             [(s, ix) for s, name in present
                              for ix in scripts.create_indexes(QA_TABLES[name], "postgres")], ["site"])
    return lines.select("site", "table_name", "id", "line")


def export_qa_site_insert_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site as a MySQL script: multi-row INSERTs of at most 500 rows in line order."""
    tables = _tables(spark, base_dir)
    parts = []
    for name, df in tables.items():
        spec = QA_TABLES[name]
        stem = STEM[name]
        cols = ", ".join(scripts.quote_ident(c, "mysql") for c in spec.names)
        head = F.lit(f"INSERT INTO {scripts.quote_ident(stem, 'mysql')} ({cols}) VALUES ")
        numbered = ordinal(df, ["site"], "line_no", "_ord")
        parts.append(scripts.insert_batches(numbered, ["site"], "_ord", scripts.value_tuple(spec, "mysql"), head)
                     .withColumn("table_name", F.lit(name)))
    out = _union(parts).select("site", "table_name", "batch_no", "row_count", "statement")
    present = present_tables(spark, base_dir)
    base = output_path(spark, "exports", "qa_mysql", run_id())
    scripts.write_small_part(spark, f"{base}/01-schema",
                             [(s, scripts.create_table(QA_TABLES[n], "mysql", table=STEM[n], primary_key=True))
                              for s, n in present], ["site"])
    scripts.write_text_part(out.withColumnRenamed("statement", "text"), f"{base}/02-data",
                            ["table_name", "batch_no"], partition_by=["site"])
    scripts.write_small_part(spark, f"{base}/03-indexes",
                             [(s, ix) for s, n in present
                              for ix in scripts.create_indexes(QA_TABLES[n], "mysql", table=STEM[n], text_prefix=191)],
                             ["site"])
    return out


def export_qa_site_import_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's tables as headerless import CSV (\\N for NULL) plus one IMPORT per table."""
    tables = _tables(spark, base_dir)
    recs = _union([df.select("site", F.lit(name).alias("table_name"), F.col("Id").alias("id"), "line_no",
                             scripts.csv_record(QA_TABLES[name]).alias("record"))
                   for name, df in tables.items()])
    base = output_path(spark, "exports", "qa_csv", run_id())
    scripts.write_text_part(recs.withColumnRenamed("record", "text"), f"{base}/data", ["line_no"],
                            partition_by=["site", "table_name"])
    files = spark.read.format("binaryFile").load(f"{base}/data").select("path", "site", "table_name").collect()
    listed: dict[tuple[str, str], list[str]] = {}
    for r in files:
        listed.setdefault((r.site, r.table_name), []).append(r.path)
    statements = []
    for (site, table), paths in sorted(listed.items()):
        cols = ", ".join(QA_TABLES[table].names)
        names = ", ".join(f"'{p}'" for p in sorted(paths))
        statements.append((site, f"IMPORT INTO {table} ({cols}) CSV DATA ({names}) WITH nullif = '\\N';"))
    if statements:
        scripts.write_small_part(spark, f"{base}/import", statements, ["site"])
    return recs.select("site", "table_name", "id", "record")
