"""Save tables as named databases ready for SQL.

Each save writes Parquet into a fresh, versioned folder below the output root.
Once all tables of a dataset are written, one small record names them with
their schemas.  The record appears in one step, so ``read_dataset`` gives
either the previous save or the new one as a whole; a save that stops halfway
leaves the previous one in place.  Catalog tables follow the record, and
``show_in_catalog`` brings them up to date if a save stopped before that.
Earlier versions stay on disk; this library never deletes folders it did not
create in the same run.

Tables of many datasets that share one schema are written in one job,
partitioned by dataset, so the number of write jobs does not grow with the
number of datasets.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.session import output_path, run_id


def database_name(dataset: str) -> str:
    """Catalog database for a dataset: '-' and other punctuation become '_'."""
    return re.sub(r"[^0-9A-Za-z_]", "_", dataset)


def _q(ident: str) -> str:
    return "`" + ident.replace("`", "``") + "`"


def _escape_partition_value(value: str) -> str:
    # Characters Hive-style partition folders percent-encode.
    special = set('"#%\'*/:=?\\\x7f{[]^')
    return "".join(f"%{ord(c):02X}" if (c in special or ord(c) < 0x20) else c for c in value)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object for a path, and the file system that it lies on."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _file_system(spark, path)
    return fs.exists(jpath)


def row_counts(spark: SparkSession, locations: dict[tuple[str, str], str], names: tuple[str, str] = ("dataset", "table_name")) -> DataFrame:
    """Exact row counts of saved tables, 0 for those without rows: ``names`` and row_count.

    ``locations`` maps each dataset and table to its folder.  One scan reads no
    columns and counts by file, so the plan stays small however many tables there are.
    """
    folders = []
    for key, path in sorted(locations.items()):
        jpath, fs = _file_system(spark, path)
        folders.append((*key, fs.makeQualified(jpath).toString()))
    tables = spark.createDataFrame(folders, T.StructType([T.StructField(n, T.StringType()) for n in (*names, "_folder")]))
    if not folders:
        return tables.select(*names, F.lit(0).cast("long").alias("row_count"))
    # Tables may lie in partition folders of their own, so a file counts for the folder above it that is a table's.
    files = (spark.read.schema("_unread string").option("recursiveFileLookup", "true").parquet(*locations.values())
             .groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count("*").alias("_rows")))
    steps = F.split(F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B"))), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    held = files.select("_rows", F.explode(above).alias("_folder"))
    return (tables.join(held, "_folder", "left").groupBy(*names)
            .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count")))


# Changing tables on their way ---------------------------------------------------

#: Called with a table's name and rows before they are written; gives the rows to write.
TableHook = Callable[[str, DataFrame], DataFrame]
_HOOK: ContextVar[TableHook | None] = ContextVar("table_hook", default=None)


@contextmanager
def tables_changed_by(hook: TableHook | None) -> Iterator[None]:
    """While this is open, every table that is saved passes through ``hook`` first."""
    token = _HOOK.set(hook)
    try:
        yield
    finally:
        _HOOK.reset(token)


def changed(table: str, df: DataFrame) -> DataFrame:
    """The rows to save for a table: its own, or what the current hook makes of them."""
    hook = _HOOK.get()
    return hook(table, df) if hook else df


# Publishing ---------------------------------------------------------------------

def publish_dataset(spark: SparkSession, dataset: str, tables: dict[str, tuple[str, T.StructType]], release: str | None = None) -> None:
    """Make written tables the current ones of a dataset, all at once and with their schemas.

    ``tables`` maps each table to its folder and schema.  Tables that the
    dataset had before and has no more leave the catalog; their files stay.
    """
    before = published(spark, dataset)
    record = {"release": release, "tables": {name: {"path": path, "schema": schema.jsonValue()} for name, (path, schema) in tables.items()}}
    folder, name = output_path(spark, "published", database_name(dataset)), f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
    written, fs = _file_system(spark, f"{folder}/_{name}")
    stream = fs.create(written)
    stream.write(bytearray(json.dumps(record).encode()))
    stream.close()
    if not fs.rename(written, _file_system(spark, f"{folder}/{name}")[0]):
        raise OSError(f"could not publish {dataset}")
    show_in_catalog(spark, dataset, gone=set((before or {"tables": {}})["tables"]) - set(tables))


def published(spark: SparkSession, dataset: str) -> dict | None:
    """The current record of a dataset: its release, and each table's folder and schema; None if it was never published."""
    folder, fs = _file_system(spark, output_path(spark, "published", database_name(dataset)))
    if not fs.exists(folder):
        return None
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    latest = max((n for n in names if n.endswith(".json") and not n.startswith("_")), default=None)
    if not latest:
        return None
    stream = fs.open(_file_system(spark, f"{folder}/{latest}")[0])
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_dataset(spark: SparkSession, dataset: str) -> dict[str, DataFrame]:
    """All tables of a dataset as they were published together."""
    record = published(spark, dataset) or {"tables": {}}
    return {name: spark.read.schema(T.StructType.fromJson(t["schema"])).parquet(t["path"]) for name, t in record["tables"].items()}


def show_in_catalog(spark: SparkSession, dataset: str, gone: set[str] = frozenset()) -> None:
    """Point the dataset's catalog tables at what is published, and take those that are ``gone`` out."""
    database = database_name(dataset)
    for name, table in (published(spark, dataset) or {"tables": {}})["tables"].items():
        register_table(spark, database, name, table["path"], T.StructType.fromJson(table["schema"]))
    for name in gone:
        spark.sql(f"DROP TABLE IF EXISTS {_q(database)}.{_q(database_name(name))}")


def register_table(spark: SparkSession, database: str, table: str, path: str,
                   schema: T.StructType) -> None:
    """Point the external table ``database.table`` at ``path``, with the columns of ``schema``.

    The session catalog accepts letters, digits and '_' only, so other
    characters in a table name (a space, say) become '_'.
    """
    table = database_name(table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")
    full = f"{_q(database)}.{_q(table)}"
    columns = [(f.name, f.dataType) for f in schema.fields]
    exists = spark.catalog.tableExists(f"{database}.{table}")
    if exists and [(f.name, f.dataType) for f in spark.table(full).schema.fields] != columns:
        spark.sql(f"DROP TABLE {full}")  # the files of an external table stay
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.catalog.refreshTable(full)
    else:
        cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet LOCATION '{path}'")


def write_empty(spark: SparkSession, path: str, schema: T.StructType) -> None:
    spark.createDataFrame([], schema).coalesce(1).write.mode("errorifexists").parquet(path)


def save_dataset(spark: SparkSession, dataset: str, tables: dict[str, DataFrame],
                 kind: str = "datasets") -> dict[str, str]:
    """Save one dataset's tables, empty ones included, and publish them together.

    Returns table name -> saved folder.
    """
    base = output_path(spark, kind, database_name(dataset), run_id())
    written = {}
    for name, df in tables.items():
        df = changed(name, df)
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
        written[name] = (f"{base}/{name}", df.schema)
    publish_dataset(spark, dataset, written)
    return {name: path for name, (path, _) in written.items()}


def save_grouped_tables(spark: SparkSession, group_col: str, tables: dict[str, DataFrame],
                        present: dict[str, list[str]], kind: str,
                        sort_by: dict[str, list[str]] | None = None) -> dict[tuple[str, str], str]:
    """Write tables shared by many datasets once each, partitioned by dataset.

    ``present`` maps each dataset to the tables it has; a present table with no
    rows gets an empty Parquet folder so it still exists.  Each dataset becomes
    a database whose tables point at its partition folders.
    Returns (dataset, table) -> folder.
    """
    base = output_path(spark, kind, run_id())
    sort_by = sort_by or {}
    tables = {name: changed(name, df) for name, df in tables.items()}
    for name, df in tables.items():
        # No shuffle: each task writes its own rows into the dataset folders, so a
        # dataset holding most of the rows still spreads over every task.
        cols = [group_col, *sort_by.get(name, [])]
        df.sortWithinPartitions(*cols).write.mode("errorifexists").partitionBy(group_col).parquet(
            f"{base}/{name}")
    locations = {}
    for dataset, names in present.items():
        for name in names:
            path = f"{base}/{name}/{group_col}={_escape_partition_value(dataset)}"
            schema = T.StructType([f for f in tables[name].schema.fields if f.name != group_col])
            if not path_exists(spark, path):
                write_empty(spark, path, schema)
            locations[(dataset, name)] = path
    for dataset, names in present.items():
        publish_dataset(spark, dataset, {name: (locations[(dataset, name)], T.StructType([
            f for f in tables[name].schema.fields if f.name != group_col])) for name in names})
    return locations
