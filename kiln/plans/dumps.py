"""SQL dumps and script sets: read, classify, load, check and convert.

Input is ``dump_lines (dump, file, line_no, line binary)``; each dump is one
dataset.  ``DumpSet`` runs the shared stages once per job: decode files,
classify lines (persisted to the checkpoint folder before fanning out, since
every later stage reads it), then COPY rows, INSERT tuples and CREATE TABLE
columns.  Data rows meet in one long table ``(dump, table, columns, values)``
from which the typed tables, checks and exports are built.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions import text as tx
from kiln.functions.scan import ordinal, running_sum, carry_forward
from kiln.session import output_path, read_input, run_id, written_once
from kiln.sinks import scripts
from kiln.sinks.dataset import changed, database_name, publish_dataset, row_counts
from kiln.sources import dumps as dp

LINES = "dump_lines"
FILE = dp.FILE

# References between dump tables that the loads keep rather than enforce:
# (child table, column, parent table, parent column).
DUMP_REFERENCES = (
    ("flights", "aircraft_code", "aircrafts_data", "aircraft_code"),
    ("salaries", "emp_no", "people", "emp_no"),
    ("Song", "ArtistId", "Artist", "ArtistId"),
    ("Playlist Entry", "SongId", "Song", "SongId"),
)

# Dump order as one exact number: root file rank, expanded position, statement, tuple.
ORDER_SCALE_FILE = Decimal(10 ** 32)
ORDER_SCALE_LINE = Decimal(10 ** 21)
ORDER_SCALE_STATEMENT = Decimal(10 ** 11)
ORDER_BUCKET = ORDER_SCALE_LINE * (1 << 16)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


class DumpSet:
    """The shared stages of every dump job, built lazily and persisted once."""

    def __init__(self, spark: SparkSession, base_dir: str, prefix: str | None = None, tables: tuple[str, ...] = (LINES,)):
        self.spark = spark
        lines = _union([read_input(spark, base_dir, table) for table in tables])
        if prefix:
            lines = lines.filter(F.col("dump").startswith(prefix))
        self.lines = lines

    @cached_property
    def decoded(self) -> DataFrame:
        return dp.decode_files(self.lines)

    @cached_property
    def texts(self) -> DataFrame:
        """The decoded lines, written once: placing and classifying them takes many passes."""
        return written_once(self.decoded.drop("line"))

    @cached_property
    def expanded(self) -> DataFrame:
        return dp.expand_includes(self.texts)

    @cached_property
    def classified(self) -> DataFrame:
        return written_once(dp.classify(self.texts, dp.dollar_tags(self.texts)))

    @cached_property
    def pieces(self) -> DataFrame:
        # Runs and declarations read the pieces many times.
        return written_once(dp.statement_pieces(self.classified))

    @cached_property
    def created(self) -> DataFrame:
        return written_once(dp.created_tables(self.pieces))

    @cached_property
    def runs(self) -> DataFrame:
        # Numbering and heads read the runs several times.
        return written_once(dp.insert_runs(self.pieces))

    @cached_property
    def heads(self) -> DataFrame:
        return written_once(dp.insert_heads(self.runs))

    @cached_property
    def tuples(self) -> DataFrame:
        return dp.insert_tuples(self.runs, self.heads)

    @cached_property
    def copy_rows(self) -> DataFrame:
        return dp.copy_rows(self.classified)

    @cached_property
    def placement(self) -> DataFrame:
        """Physical line -> (root file, expanded position), with the root file's rank."""
        roots = self.expanded.select("dump", "file").distinct()
        rank = F.dense_rank().over(Window.partitionBy("dump").orderBy("file"))
        ranked = roots.withColumn("_root_rank", rank)
        return (self.expanded.filter(F.col("src_line_no").isNotNull())
                .select("dump", F.col("file").alias("root"), "position",
                        F.col("src_file").alias("file"), F.col("src_line_no").alias("line_no"))
                .join(ranked.withColumnRenamed("file", "root"), ["dump", "root"], "inner"))

    @cached_property
    def declared(self) -> DataFrame:
        """Declared columns per dump and table (resolved name): dump, table, columns, rules."""
        c = self.created
        return (c.groupBy("dump", "table")
                .agg(F.min_by(F.struct("columns", "rules"), F.col("first_line")).alias("_d"))
                .select("dump", "table", F.col("_d.columns").alias("decl_columns"),
                        F.col("_d.rules").alias("rules")))

    @cached_property
    def unplaced(self) -> DataFrame:
        """Every data row of the physical files in the long form.

        Columns: dump, file, line_no, tuple_no, source, stmt_no, spelling,
        qualifier, table, columns, values.
        """
        copy = self.copy_rows.select(
            "dump", "file", "line_no", F.lit(0).alias("tuple_no"), F.lit("copy").alias("source"),
            F.lit(None).cast("long").alias("stmt_no"), "spelling", "qualifier", "table", "columns",
            F.col("fields").alias("values"))
        ins = self.tuples.select(
            "dump", "file", F.col("first_line").alias("line_no"), "tuple_no",
            F.lit("insert").alias("source"), "stmt_no", "spelling", "qualifier", "table", "columns",
            "values")
        decl = self.declared.select("dump", "table", F.transform("decl_columns", lambda c: c["name"])
                                    .alias("_decl"))
        # One row per declared table; sent to every task, it leaves a large table's rows where they are.
        return copy.unionByName(ins).join(F.broadcast(decl), ["dump", "table"], "left").withColumn(
            "columns", F.coalesce("columns", "_decl")).drop("_decl")

    @cached_property
    def unordered_rows(self) -> DataFrame:
        """The data rows that the scripts load, for jobs to which their order doesn't matter."""
        return dp.as_often_as_run(self.unplaced, self.texts)

    @cached_property
    def rows(self) -> DataFrame:
        """Every data row in the long form, placed in dump order.

        Columns: dump, root, position, file, line_no, tuple_no, source, stmt_no,
        spelling, qualifier, table, columns, values, order_key.
        """
        placed = self.unplaced.join(self.placement, ["dump", "file", "line_no"], "inner")
        key = (F.col("_root_rank").cast("decimal(38,0)") * F.lit(ORDER_SCALE_FILE)
               + F.col("position").cast("decimal(38,0)") * F.lit(ORDER_SCALE_LINE)
               + F.coalesce("stmt_no", F.lit(0)).cast("decimal(38,0)") * F.lit(ORDER_SCALE_STATEMENT)
               + F.col("tuple_no").cast("decimal(38,0)"))
        # Every later stage reads the rows, some of them twice; cut the lineage here.
        return written_once(placed.withColumn("order_key", key.cast("decimal(38,0)")).drop("_root_rank"))

    @cached_property
    def spellings(self) -> DataFrame:
        """Every table spelling of CREATE TABLE, COPY and INSERT: dump, spelling, qualifier, table."""
        parts = [self.created.select("dump", "spelling", "qualifier", "table"),
                 dp.copy_blocks(self.classified).select("dump", "spelling", "qualifier", "table"),
                 self.heads.select("dump", "spelling", "qualifier", "table")]
        return _union(parts).distinct()

    def check_qualifiers(self) -> None:
        """Raise if two different explicit schemas would put tables under one name."""
        explicit = (self.spellings.filter(F.col("qualifier").isNotNull()
                                          & ~F.lower("qualifier").isin(list(dp.STRIPPED_QUALIFIERS)))
                    .groupBy("dump", "table").agg(F.count_distinct("qualifier").alias("n"))
                    .filter(F.col("n") > 1).collect())
        if explicit:
            raise ValueError("tables from different schemas collide: " +
                             ", ".join(f"{r.dump}/{r.table}" for r in explicit))

    def table_list(self) -> DataFrame:
        """(dump, table) of every created or filled table, views excluded."""
        return _union([self.created.select("dump", "table"),
                       self.rows.select("dump", "table")]).distinct()

    def numbered_rows(self) -> DataFrame:
        """Rows with row_no: the ordinal among the table's rows in dump order."""
        return ordinal(self.rows, ["dump", "table"], "order_key", "row_no", bucket_size=ORDER_BUCKET)


def value_of(column: str) -> Column:
    """A row's value for ``column``, matched by name in its statement's column list."""
    return value_at(F.lit(column))


def value_at(column: Column) -> Column:
    """Like ``value_of`` for a name in a column; a name that differs in case only serves if no other matches."""
    exact = F.array_position(F.col("columns"), column)
    folded = F.array_position(F.transform("columns", F.lower), F.lower(column))
    # Names are only folded where none matches as it is.
    return F.get("values", F.when(F.array_contains("columns", column), exact).otherwise(folded) - 1)


# Reading ---------------------------------------------------------------------

def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dump line decoded with its file's encoding (UTF-8 if all valid, else Latin-1)."""
    return DumpSet(spark, base_dir).decoded.select("dump", "file", "line_no", "encoding", "text")


def read_script_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each root script with its include lines replaced by the named files' lines."""
    return DumpSet(spark, base_dir).expanded.select("dump", "file", "position", "text")


def classify_dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every expanded line labelled 'copy', 'insert' or 'other', with the table it feeds."""
    ds = DumpSet(spark, base_dir)
    cl = ds.classified
    hdr = carry_forward(cl, FILE, "line_no", F.when(F.col("is_header"), F.col("line_no")),
                        "header_line", inclusive=True)
    blocks = dp.copy_blocks(cl).select(*FILE, "header_line", F.col("table").alias("_copy_table"))
    copy_tables = (hdr.filter(F.col("kind") == "copy").join(blocks, [*FILE, "header_line"], "inner")
                   .select(*FILE, "line_no", "_copy_table"))
    stmts = ds.tuples.select(*FILE, "stmt_no", F.col("table").alias("_ins_table")).distinct()
    ins = running_sum(cl, FILE, "line_no", F.col("n_starts"), "_starts_upto",
                      inclusive=True).filter(F.col("kind") == "insert")
    ins_tables = (ins.withColumn("stmt_no", F.col("_starts_upto") - 1)
                  .join(stmts, [*FILE, "stmt_no"], "left").select(*FILE, "line_no", "_ins_table"))
    labelled = (cl.select(*FILE, "line_no", "kind")
                .join(copy_tables, [*FILE, "line_no"], "left").join(ins_tables, [*FILE, "line_no"], "left")
                .withColumn("table_name", F.when(F.col("kind") == "copy", F.col("_copy_table"))
                            .when(F.col("kind") == "insert", F.col("_ins_table"))))
    exp = ds.expanded.select("dump", "file", "position", F.col("src_file"), "src_line_no")
    return (exp.join(labelled.withColumnRenamed("file", "src_file").withColumnRenamed("line_no", "src_line_no"),
                     ["dump", "src_file", "src_line_no"], "left")
            .select("dump", "file", "position", F.coalesce("kind", F.lit("other")).alias("kind"),
                    F.when(F.col("kind") != "other", F.col("table_name")).alias("table_name")))


def read_copy_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """COPY rows as (table, row_no, column, value); escapes and \\N decoded."""
    ds = DumpSet(spark, base_dir)
    return ds.copy_rows.select("dump", F.lower("table").alias("table_name"), "row_no",
                       F.posexplode(F.arrays_zip(F.col("columns").alias("c"), F.col("fields").alias("v")))
                       .alias("_p", "_cv")).filter(F.col("_cv.c").isNotNull()).select(
        "dump", "table_name", "row_no", F.col("_cv.c").alias("column_name"), F.col("_cv.v").alias("value"))


def read_insert_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """INSERT tuples as (table, row_no, position, column, value) in statement order."""
    ds = DumpSet(spark, base_dir)
    rows = ds.rows.filter(F.col("source") == "insert")
    rows = ordinal(rows, ["dump", "table"], "order_key", "row_no", bucket_size=ORDER_BUCKET)
    raw_cols = ds.tuples.select("dump", "file", "stmt_no", "tuple_no", F.col("columns").alias("_listed"))
    rows = rows.join(raw_cols, ["dump", "file", "stmt_no", "tuple_no"], "left")
    return rows.select("dump", F.col("table").alias("table_name"), "row_no",
                       F.posexplode("values").alias("_p", "value"), "_listed").select(
        "dump", "table_name", "row_no", (F.col("_p") + 1).cast("int").alias("position"),
        F.try_element_at("_listed", (F.col("_p") + 1).cast("int")).alias("column_name"), "value")


# Loading ---------------------------------------------------------------------

def typed_table(rows: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One table's rows with its declared columns, cast (a misfit is NULL)."""
    return rows.select(*[value_of(name).try_cast(dtype).alias(name) for name, dtype in columns])


def table_columns(ds: DumpSet, staged: DataFrame) -> dict[tuple[str, str], list[tuple[str, str]]]:
    """(dump, table) -> [(column, Spark type)] from CREATE TABLE, else from the data's columns."""
    decl = ds.declared.select("dump", "table", F.explode("decl_columns").alias("c")).select(
        "dump", "table", F.col("c.position").alias("p"), F.col("c.name").alias("name"),
        dp.spark_type_of(F.col("c.type")).alias("dtype")).collect()
    out: dict[tuple[str, str], list] = {}
    for r in sorted(decl, key=lambda r: (r.dump, r.table, r.p)):
        out.setdefault((r.dump, r.table), []).append((r.name, r.dtype))
    for r in staged.select("dump", "table", "columns").distinct().collect():
        cols = out.setdefault((r.dump, r.table), [])
        if (r.dump, r.table) in {(d.dump, d.table) for d in decl}:
            continue
        for c in r.columns or []:
            if c not in [n for n, _ in cols]:
                cols.append((c, "string"))
    return out


def lost_values(rows: DataFrame, columns: dict[tuple[str, str], list[tuple[str, str]]]) -> DataFrame:
    """The values that don't fit the types in ``columns``: dump, table, column_name, type, value, with the whole row in columns and values."""
    types = rows.sparkSession.createDataFrame([(dump, table, cols) for (dump, table), cols in columns.items()],
                                              "dump string, table string, _typed array<struct<name:string,type:string>>")  # one row per table

    def lost(value: Column, dtype: Column) -> Column:
        fails = F.lit(False)
        for name in sorted({t for cols in columns.values() for _, t in cols if t != "string"}):
            fails = F.when(dtype == name, value.try_cast(name).isNull()).otherwise(fails)
        return value.isNotNull() & fails
    cells = F.transform("_typed", lambda c: F.struct(c["name"].alias("column_name"), c["type"].alias("type"), value_at(c["name"]).alias("value")))
    return rows.join(F.broadcast(types), ["dump", "table"]).select("dump", "table", "columns", "values", F.inline(F.filter(cells, lambda c: lost(c["value"], c["type"]))))


def write_dump_tables(ds: DumpSet, rows: DataFrame | None = None) -> dict[str, dict[str, tuple[str, T.StructType]]]:
    """Write each dump's tables, created-but-empty ones included: dump -> table -> (folder, schema).

    ``rows`` are those to write, by default all.  The long rows are staged
    once, partitioned by dump and table, so each typed table reads only its own
    folder and the table list comes from the staged rows instead of a second
    pass over the dump.  Values that a typed table can't hold are NULL there,
    and ``reports/dump_values_lost`` keeps them.
    """
    spark = ds.spark
    ds.check_qualifiers()
    base = output_path(spark, "dumps", run_id())
    stage = f"{base}/_rows"
    rows = (ds.unordered_rows if rows is None else rows).select("columns", "values", "dump", "table")
    rows.write.mode("errorifexists").partitionBy("dump", "table").parquet(stage)
    staged = spark.read.schema(rows.schema).parquet(stage)
    written: dict[str, dict[str, tuple[str, T.StructType]]] = {}
    columns = table_columns(ds, staged)
    lost_values(staged, columns).write.mode("errorifexists").parquet(output_path(spark, "reports", "dump_values_lost", run_id()))
    for (dump, table), cols in sorted(columns.items()):
        rows = staged.filter((F.col("dump") == dump) & (F.col("table") == table))
        out = changed(table, typed_table(rows, cols) if cols else rows.select(F.lit(None).cast("string").alias("value")))
        path = f"{base}/{database_name(dump)}/{_safe(table)}"
        out.write.mode("errorifexists").parquet(path)
        written.setdefault(dump, {})[table] = (path, out.schema)
    return written


def save_dump_tables(ds: DumpSet, rows: DataFrame | None = None) -> dict[tuple[str, str], str]:
    """Write each dump's tables and publish them as one dataset per dump: (dump, table) -> folder."""
    written = write_dump_tables(ds, rows)
    for dump, tables in written.items():
        publish_dataset(ds.spark, dump, tables)
    return {(dump, table): path for dump, tables in written.items() for table, (path, _) in tables.items()}


def _safe(name: str) -> str:
    return "".join(c if c.isalnum() or c in "_-" else "_" for c in name)


def convert_sql_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn each dump into typed tables of one dataset and count rows per table."""
    ds = DumpSet(spark, base_dir)
    locations = save_dump_tables(ds)
    return row_counts(spark, locations, ("dump", "table_name"))


def dump_row_counts(ds: DumpSet) -> DataFrame:
    """Rows per dump and table without saving: (dump, table_name, row_count), empties 0."""
    counts = ds.rows.groupBy("dump", "table").agg(F.count(F.lit(1)).alias("row_count"))
    return (ds.table_list().join(counts, ["dump", "table"], "left")
            .select("dump", F.col("table").alias("table_name"),
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def normalize_table_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table spelling with its resolved name and the rows loaded under it."""
    ds = DumpSet(spark, base_dir)
    ds.check_qualifiers()
    counts = ds.rows.groupBy("dump", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    return (ds.spellings.select("dump", "spelling", F.col("table").alias("resolved_name")).distinct()
            .join(counts, ["dump", "spelling"], "left")
            .select("dump", "spelling", "resolved_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def dump_table_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dump and table: COPY rows, INSERT tuples, INSERT statements and source files."""
    ds = DumpSet(spark, base_dir)
    r = ds.rows
    stats = r.groupBy("dump", "table").agg(
        F.count_if(F.col("source") == "copy").alias("copy_rows"),
        F.count_if(F.col("source") == "insert").alias("insert_rows"),
        F.count_distinct(F.when(F.col("source") == "insert",
                                F.struct("root", "position", "file", "stmt_no"))).alias("insert_statements"),
        F.array_sort(F.collect_set("file")).alias("files"))
    return (ds.table_list().join(stats, ["dump", "table"], "left")
            .select("dump", F.col("table").alias("table_name"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("copy_rows", "insert_rows", "insert_statements")],
                    F.coalesce("files", F.array().cast("array<string>")).alias("files")))


# Checks ------------------------------------------------------------------------

def row_rules(ds: DumpSet) -> DataFrame:
    """Declared rules per table: dump, table, rule, column, op, value ('not_null' for NOT NULL)."""
    d = ds.declared
    checks = d.select("dump", "table", F.explode("rules").alias("r")).select(
        "dump", "table", F.coalesce("r.rule", F.concat_ws("_", "table", "r.column", F.lit("check"))).alias("rule"),
        F.col("r.column").alias("column"), F.col("r.op").alias("op"), F.col("r.value").alias("value"))
    nn = d.select("dump", "table", F.explode("decl_columns").alias("c")).filter("c.not_null").select(
        "dump", "table", F.concat(F.lit("not_null_"), F.col("c.name")).alias("rule"),
        F.col("c.name").alias("column"), F.lit("not_null").alias("op"), F.lit(None).cast("string").alias("value"))
    return checks.unionByName(nn)


def check_row_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking NOT NULL, comparison or value-list checks; a NULL result passes."""
    ds = DumpSet(spark, base_dir, prefix="bookings-")
    rows = ds.numbered_rows()
    first = ds.declared.select("dump", "table", F.try_element_at("decl_columns", F.lit(1))["name"].alias("_first"))
    x = rows.join(row_rules(ds), ["dump", "table"], "inner").join(first, ["dump", "table"], "left")
    v = value_at(F.col("column"))
    num = v.try_cast("double")
    lim = F.col("value").try_cast("double")
    fails = (F.when(F.col("op") == "not_null", v.isNull())
             .when(F.col("op") == "in", ~F.array_contains(F.from_json("value", "array<string>"), v))
             .when(F.col("op") == ">", ~(num > lim)).when(F.col("op") == ">=", ~(num >= lim))
             .when(F.col("op") == "<", ~(num < lim)).when(F.col("op") == "<=", ~(num <= lim))
             .when(F.col("op") == "=", ~(num == lim)).when(F.col("op").isin("<>", "!="), ~(num != lim)))
    return (x.filter(F.coalesce(fails, F.lit(False)))
            .select("dump", F.col("table").alias("table_name"), "row_no",
                    value_at(F.coalesce(F.col("_first"), F.try_element_at("columns", F.lit(1)))).alias("row_key"), "rule"))


def localize_json(spark: SparkSession, base_dir: str, lang: str = "en") -> DataFrame:
    """The ``lang`` value of each aircraft's JSON model; NULL if absent, not text or not JSON."""
    ds = DumpSet(spark, base_dir)
    rows = ds.rows.filter(F.col("table") == "aircrafts_data")
    v = F.try_parse_json(value_of("model"))
    path = '$["' + lang.replace('"', '\\"') + '"]'
    item = F.try_variant_get(v, path, "variant")
    text = F.when(F.schema_of_variant(item) == F.lit("STRING"), F.try_variant_get(item, "$", "string"))
    return rows.select("dump", value_of("aircraft_code").alias("aircraft_code"), text.alias("model_local"),
                       value_of("range").try_cast("int").alias("range"))


def mysql_target(sql_type: Column) -> Column:
    """MySQL column type for a declared type: lengths kept, text and jsonb to varchar(255)."""
    t = F.lower(F.trim(sql_type))
    n = F.regexp_extract(t, r"\((\d+)\)", 1)
    return (F.when(t.rlike(r"^(character varying|varchar|nvarchar)\s*\(\d+\)"), F.concat(F.lit("varchar("), n, F.lit(")")))
            .when(t.rlike(r"^(character|char|nchar)\s*\(\d+\)"), F.concat(F.lit("char("), n, F.lit(")")))
            .when(t.rlike(r"^(text|jsonb|json)$"), F.lit("varchar(255)"))
            .when(t.rlike(r"^timestamp"), F.lit("datetime"))
            .when(t.rlike(r"^bool"), F.lit("tinyint(1)"))
            .when(t.rlike(r"^(numeric|decimal)$"), F.lit("decimal(20,6)"))
            .when(t.rlike(r"^(numeric|decimal)\s*\("), F.regexp_replace(t, r"^numeric", "decimal"))
            .when(t.rlike(r"^(int|int4|serial)$"), F.lit("int"))
            .when(t.rlike(r"^(bigint|int8|bigserial)$"), F.lit("bigint"))
            .when(t.rlike(r"^(smallint|int2|smallserial)$"), F.lit("smallint"))
            .otherwise(t))


def misfits(ds: DumpSet) -> DataFrame:
    """Per row and column: the MySQL target type and whether the value does not fit it."""
    cols = ds.declared.select("dump", "table", F.explode("decl_columns").alias("c")).select(
        "dump", "table", F.col("c.name").alias("column_name"), F.col("c.type").alias("src_type"),
        mysql_target(F.col("c.type")).alias("target_type"))
    x = ds.rows.join(cols, ["dump", "table"], "inner").withColumn("_value", value_at(F.col("column_name")))
    v = F.col("_value")
    n = F.regexp_extract("target_type", r"^(?:var)?char\((\d+)\)$", 1).try_cast("int")
    bad = (F.when(n.isNotNull(), F.length(v) > n)
           .when(F.col("target_type") == "datetime", v.try_cast("timestamp").isNull())
           .when(F.col("target_type").isin("integer", "int", "smallint"), v.try_cast("int").isNull())
           .when(F.col("target_type") == "bigint", v.try_cast("bigint").isNull())
           .otherwise(F.lit(False)))
    return x.withColumn("_misfit", v.isNotNull() & F.coalesce(bad, F.lit(False))).drop("_value")


def conform_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns whose values do not fit their MySQL types, with the misfit count."""
    ds = DumpSet(spark, base_dir, prefix="bookings-")
    return (misfits(ds).filter("_misfit").groupBy("dump", F.col("table").alias("table_name"),
                                                  "column_name", "target_type")
            .agg(F.count(F.lit(1)).alias("misfits")))


def dump_reference_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child values with no parent row in the same dump, with the child rows holding them."""
    ds = DumpSet(spark, base_dir)
    rows = ds.rows
    refs = _union([rows.filter(F.col("table") == c).select(
        "dump", F.lit(c).alias("table_name"), F.lit(col).alias("column_name"), F.lit(p).alias("_parent"),
        F.lit(pc).alias("_pcol"), F.trim(value_of(col)).alias("missing_value"))
        for c, col, p, pc in DUMP_REFERENCES]).filter(F.col("missing_value").isNotNull())
    parents = _union([rows.filter(F.col("table") == p).select(
        "dump", F.lit(p).alias("_parent"), F.lit(pc).alias("_pcol"), F.trim(value_of(pc)).alias("missing_value"))
        for _, _, p, pc in DUMP_REFERENCES]).filter(F.col("missing_value").isNotNull()).distinct()
    on = ["dump", "_parent", "_pcol", "missing_value"]
    counted = refs.groupBy("dump", "table_name", "column_name", "_parent", "_pcol", "missing_value").agg(
        F.count(F.lit(1)).alias("rows"))
    return counted.join(parents, on, "left_anti").select(
        "dump", "table_name", "column_name", "missing_value", "rows")


# Exports -------------------------------------------------------------------------

def _export_rows(ds: DumpSet) -> tuple[DataFrame, DataFrame]:
    """Numbered rows plus declared column types (dump, table, position, name, type)."""
    cols = ds.declared.select("dump", "table", F.explode("decl_columns").alias("c")).select(
        "dump", "table", F.col("c.position").alias("position"), F.col("c.name").alias("name"),
        F.col("c.type").alias("type"))
    return ds.numbered_rows(), cols


def _literal(v: Column, sql_type: Column, dialect: str) -> Column:
    numeric = F.lower(sql_type).rlike(r"^(integer|int|int2|int4|int8|bigint|smallint|tinyint|numeric|decimal|real|double|float|serial)")
    is_ts = F.lower(sql_type).rlike(r"^(timestamp|datetime)")
    if dialect == "mysql":
        text = F.when(is_ts, F.regexp_replace(v, r"^(\d{4}-\d\d-\d\d)T", "$1 ")).otherwise(v)
        lit = F.when(numeric & v.rlike(r"^-?\d+(\.\d+)?$"), v).otherwise(tx.mysql_quote(text))
    else:
        lit = tx.sql_quote(v)
    return F.coalesce(lit, F.lit("NULL"))


def insert_export(ds: DumpSet, dialect: str, base: str) -> DataFrame:
    """Write the schema and data parts of each dump's load script below ``base``; returns the INSERTs."""
    rows, cols = _export_rows(ds)
    meta = cols.groupBy("dump", "table").agg(F.array_sort(F.collect_list(F.struct("position", "name", "type")))
                                             .alias("_decl"))
    x = rows.join(meta, ["dump", "table"], "left")
    decl = F.coalesce("_decl", F.transform("columns", lambda c, i: F.struct(
        (i + 1).alias("position"), c.alias("name"), F.lit("text").alias("type"))))
    q = (lambda s: F.concat(F.lit("`"), F.replace(s, F.lit("`"), F.lit("``")), F.lit("`"))) if dialect == "mysql" \
        else (lambda s: F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"')))
    head = F.concat(F.lit("INSERT INTO "), q(F.col("table")), F.lit(" ("),
                    F.array_join(F.transform(decl, lambda c: q(c["name"])), ", "), F.lit(") VALUES "))
    # Each value is looked up once, before the many places where ``_literal`` reads it.
    found = F.transform(decl, lambda c: F.struct(c["type"].alias("type"), value_at(c["name"]).alias("value")))
    tup = F.concat(F.lit("("), F.array_join(F.transform(found, lambda c: _literal(c["value"], c["type"], dialect)), ", "), F.lit(")"))
    out = scripts.insert_batches(x, ["dump", "table"], "row_no", tup, head).checkpoint()
    _write_schema(ds.spark, ds, cols, f"{base}/01-schema", dialect)
    scripts.write_text_part(out.withColumnRenamed("statement", "text"), f"{base}/02-data",
                            ["table", "batch_no"], partition_by=["dump"])
    if dialect == "mysql":
        (misfits(ds).filter("_misfit").select("dump", "table", "column_name", "target_type", "order_key")
         .write.mode("errorifexists").parquet(f"{base}/misfits"))
    return out.withColumnRenamed("table", "table_name")


def _write_schema(spark: SparkSession, ds: DumpSet, cols: DataFrame, path: str, dialect: str) -> None:
    """CREATE TABLE per declared table with the target's types; foreign keys are not carried."""
    typed = cols.withColumn("_t", mysql_target(F.col("type")) if dialect == "mysql" else F.col("type"))
    q = "`" if dialect == "mysql" else '"'
    ddl = (typed.groupBy("dump", "table")
           .agg(F.array_sort(F.collect_list(F.struct("position", "name", "_t"))).alias("_c"))
           .select("dump", F.col("table").alias("_seq_key"), F.concat(
               F.lit(f"CREATE TABLE {q}"), F.col("table"), F.lit(f"{q} ("),
               F.array_join(F.transform("_c", lambda c: F.concat(F.lit(q), c["name"], F.lit(f"{q} "), c["_t"])), ", "),
               F.lit(");")).alias("text")))
    scripts.write_text_part(ddl, path, ["_seq_key"], partition_by=["dump"])


def export_dump_for_sqlite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dump's rows as SQLite/DuckDB multi-row INSERTs with double-quoted identifiers."""
    return insert_export(DumpSet(spark, base_dir), "sqlite", output_path(spark, "exports", "dump_sqlite", run_id()))


def number_items(items: DataFrame) -> DataFrame:
    """Add ``seq``: each item's place in its file, by ``line_no`` and then ``_sub``, counted from 1."""
    per_line = items.groupBy(*FILE, "line_no").agg(F.count(F.lit(1)).alias("_items"))
    per_line = running_sum(per_line, FILE, "line_no", F.col("_items"), "_before", inclusive=False)
    place = F.row_number().over(Window.partitionBy(*FILE, "line_no").orderBy("_sub"))
    return (items.withColumn("_place", place).join(per_line.drop("_items"), [*FILE, "line_no"])
            .withColumn("seq", F.col("_before") + F.col("_place")).drop("_before", "_place"))


def text_beside_inserts(lines: DataFrame, pieces: DataFrame) -> DataFrame:
    """What stands before, between and after the INSERTs of a line, such as a comment or another statement.

    Returns dump, file, line_no, text and ``_sub``: twice the number of the
    statement that the text comes before, so odd numbers place the statements.
    """
    held = (pieces.filter(F.col("stmt_kind") == "insert").groupBy(*FILE, "line_no")
            .agg(F.array_sort(F.collect_list(F.struct("stmt_no", F.col("text").alias("piece")))).alias("_pieces")))
    start = F.struct(F.col("text").alias("rest"), F.array().cast("array<struct<_sub:bigint,text:string>>").alias("beside"))

    def cut(state: Column, p: Column) -> Column:
        at = F.call_function("instr", state["rest"], p["piece"])
        before = F.struct((2 * p["stmt_no"]).cast("long").alias("_sub"), F.call_function("left", state["rest"], at - 1).alias("text"))
        return F.struct(F.substr(state["rest"], at + F.length(p["piece"])).alias("rest"), F.array_append(state["beside"], before).alias("beside"))

    def whole(state: Column) -> Column:
        last = (2 * F.element_at("_pieces", -1)["stmt_no"] + 2).cast("long")
        return F.array_append(state["beside"], F.struct(last.alias("_sub"), state["rest"].alias("text")))
    found = lines.join(held, [*FILE, "line_no"]).select(*FILE, "line_no", F.inline(F.aggregate("_pieces", start, cut, whole)))
    return found.filter(F.col("text").rlike(r"\S")).select(*FILE, "line_no", "_sub", "text")


def export_dump_for_cockroach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge runs of consecutive single-table INSERTs into statements of at most 500.

    Per physical file with INSERT statements: items are statements and other
    lines in file order.  A run continues while the next item is an INSERT with
    the identical table-and-column text; a statement without a column list
    never merges.  Previous-item lookups are joins on the item number, so no
    window spans a whole file.
    """
    ds = DumpSet(spark, base_dir)
    cl = ds.classified
    with_ins = ds.pieces.filter(F.col("stmt_kind") == "insert").select(*FILE).distinct()
    stmts = (dp.whole_statements(ds.pieces, "insert")
             .select(*FILE, F.col("first_line").alias("line_no"), "stmt_no", "text"))
    head = F.regexp_extract("text", r"(?is)^\s*(.*?)\s*VALUES\b", 1)
    has_list = head.rlike(r"\)\s*$")
    tuples = ds.tuples.groupBy(*FILE, "stmt_no").agg(
        F.array_sort(F.collect_list(F.struct("tuple_no", "tuple_text"))).alias("_t"))
    stmts = stmts.join(tuples, [*FILE, "stmt_no"], "left").select(
        *FILE, "line_no", (2 * F.col("stmt_no") + 1).cast("long").alias("_sub"), "text",
        F.when(has_list, head).alias("_key"), head.alias("_head"),
        F.array_join(F.transform("_t", lambda t: t["tuple_text"]), ",").alias("_values"))
    lines = cl.join(with_ins, FILE, "left_semi").select(*FILE, "line_no", "kind", F.col("_ptext").alias("text"))
    others = (lines.filter(F.col("kind") != "insert").select(*FILE, "line_no", F.lit(-1).cast("long").alias("_sub"), "text")
              .unionByName(text_beside_inserts(lines, ds.pieces))
              .select("*", *(F.lit(None).cast("string").alias(c) for c in ("_key", "_head", "_values"))))
    items = stmts.unionByName(others)
    items = number_items(items)
    prev = items.select(*FILE, (F.col("seq") + 1).alias("seq"), F.col("_key").alias("_prev_key"))
    items = items.join(prev, [*FILE, "seq"], "left")
    starts = (F.col("_key").isNull() | F.col("_prev_key").isNull() | (F.col("_key") != F.col("_prev_key")))
    items = carry_forward(items, FILE, "seq", F.when(starts, F.col("seq")), "_run_start", inclusive=True)
    items = items.withColumn("_batch", F.floor((F.col("seq") - F.col("_run_start")) / F.lit(scripts.BATCH_ROWS)))
    groups = (items.groupBy(*FILE, "_run_start", "_batch")
              .agg(F.min("seq").alias("_first"), F.count(F.lit(1)).cast("int").alias("_n"),
                   F.first("_head", ignorenulls=True).alias("_head"), F.max("_key").alias("_key"),
                   F.min_by("text", "seq").alias("_text"),
                   F.array_sort(F.collect_list(F.struct("seq", "_values"))).alias("_vals")))
    text = F.when(F.col("_key").isNull(), F.col("_text")).otherwise(F.concat(
        F.col("_head"), F.lit(" VALUES "), F.array_join(F.transform("_vals", lambda v: v["_values"]), ","), F.lit(";")))
    merged = F.when(F.col("_head").isNull(), F.lit(0)).otherwise(F.col("_n"))
    out = groups.select(*FILE, "_first", merged.alias("merged"), text.alias("text"))
    out = ordinal(out, FILE, "_first", "ordinal").checkpoint()
    base = output_path(spark, "exports", "dump_cockroach", run_id())
    scripts.write_text_part(out, base, ["ordinal"], partition_by=FILE)
    return out.select("dump", "file", "ordinal", "merged", "text")


def verify_export_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required patterns occur and forbidden ones do not, per content rule."""
    rules = read_input(spark, base_dir, "content_rules")
    lines = DumpSet(spark, base_dir).decoded.select(
        "dump", F.regexp_replace(dp.clean_text(F.col("text"), F.col("line_no")), "\r$", "").alias("text"))
    have = lines.select("dump").distinct().withColumn("_has", F.lit(True))
    hits = (lines.join(rules.select("rule_id", F.col("dataset").alias("dump"), "pattern"), "dump", "inner")
            .groupBy("rule_id").agg(F.count_if(F.expr("text RLIKE pattern")).alias("matches")))
    return (rules.join(hits, "rule_id", "left")
            .join(have.withColumnRenamed("dump", "dataset"), "dataset", "left")
            .select("rule_id", "dataset", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
                    F.when(F.col("_has").isNull(), "no files")
                    .when((F.col("mode") == "present") == (F.coalesce("matches", F.lit(0)) > 0), "ok")
                    .otherwise("fail").alias("verdict")))
