"""Delimited exports: gazetteer TSV, flight-route CSV, museum CSV and mixed bundles.

Input is the ``flat_lines`` table ``(dataset, file, line_no, line)``.  The
dataset name says which family a set of files belongs to: ``places-*``,
``flights-*``, ``museum-*`` or ``bundle-*``.  One-record-per-line files parse
with no shuffle; multi-line records are framed with prefix sums or the
bucketed state machine, never by reading a file in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import text as tx
from kiln.functions.scan import ordinal
from kiln.operators import references as ref_ops
from kiln.session import ensure_checkpoint_dir, output_path, read_input, run_id
from kiln.sinks import scripts
from kiln.sinks.dataset import row_counts, save_grouped_tables
from kiln.sources import delimited as dl
from kiln.sources import records as rec
from kiln.spec import ARTISTS, BUNDLE_WRAPPED_WIDTH, CITIES, FLIGHT_TABLES, MUSEUM_TABLES, ROUTES, TableSpec

LINES = "flat_lines"
GROUP = ["dataset"]


def flat_lines(spark: SparkSession, base_dir: str, prefix: str, files: list[str] | None = None) -> DataFrame:
    df = read_input(spark, base_dir, LINES).filter(F.col("dataset").startswith(prefix))
    if files:
        df = df.filter(F.col("file").isin(files))
    return df


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _present(lines: DataFrame, table_of) -> dict[str, list[str]]:
    """Dataset -> its table names, from the delivered files (small metadata)."""
    out: dict[str, list[str]] = {}
    for r in lines.select("dataset", "file").distinct().collect():
        name = table_of(r.file)
        if name:
            out.setdefault(r.dataset, []).append(name)
    return {k: sorted(set(v)) for k, v in out.items()}


# Gazetteer ----------------------------------------------------------------

def cities_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """cities.txt lines split on every tab into the 19 typed columns; blank is NULL."""
    lines = flat_lines(spark, base_dir, "places-", ["cities.txt"])
    return lines.select("dataset", "line_no",
                        *dl.typed_columns(dl.tsv_fields(F.col("line")), CITIES, empty_text_is_null=True))


def save_gazetteer(spark: SparkSession, base_dir: str) -> dict[tuple[str, str], str]:
    """Save each gazetteer's cities table as its dataset; returns (dataset, table) -> folder."""
    rows = cities_rows(spark, base_dir)
    present = _present(flat_lines(spark, base_dir, "places-", ["cities.txt"]),
                       lambda f: "cities" if f == "cities.txt" else None)
    return save_grouped_tables(spark, "dataset", {"cities": rows.drop("line_no")}, present,
                               "places", {"cities": ["geonameid"]})


def build_gazetteer_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load each gazetteer's city file as the typed cities table of its dataset."""
    locations = save_gazetteer(spark, base_dir)
    parts = [spark.read.parquet(path).select(F.lit(ds).alias("dataset"), *CITIES.names)
             for (ds, _), path in sorted(locations.items())]
    return _union(parts)


def write_copy_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities as CREATE TABLE plus one COPY block per dataset; returns the data lines."""
    rows = cities_rows(spark, base_dir).withColumn("text", scripts.copy_line(CITIES))
    base = output_path(spark, "exports", "places_copy", run_id())
    datasets = [r.dataset for r in rows.select("dataset").distinct().collect()]
    cols = ", ".join(CITIES.names)
    scripts.write_small_part(spark, f"{base}/01-schema",
                             [(d, scripts.create_table(CITIES, "postgres")) for d in datasets], ["dataset"])
    head = F.lit(f"COPY cities ({cols}) FROM stdin;")
    framed = _union([
        rows.select("dataset", F.lit(0).alias("_part"), F.lit(0).cast("long").alias("line_no"),
                    head.alias("text")).distinct(),
        rows.select("dataset", F.lit(1).alias("_part"), "line_no", "text"),
        rows.select("dataset", F.lit(2).alias("_part"), F.lit(0).cast("long").alias("line_no"),
                    F.lit("\\.").alias("text")).distinct()])
    scripts.write_text_part(framed, f"{base}/02-data", ["_part", "line_no"], partition_by=["dataset"])
    return rows.select("dataset", "geonameid", F.col("text").alias("line"))


def write_insert_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities as an SQLite script: CREATE TABLE, INSERTs of at most 500 rows, indexes."""
    rows = ordinal(cities_rows(spark, base_dir), GROUP, "line_no", "_ord")
    cols = ", ".join(scripts.quote_ident(c, "sqlite") for c in CITIES.names)
    head = F.lit(f'INSERT INTO "cities" ({cols}) VALUES ')
    out = scripts.insert_batches(rows, GROUP, "_ord", scripts.value_tuple(CITIES, "sqlite"), head)
    base = output_path(spark, "exports", "places_sqlite", run_id())
    datasets = [r.dataset for r in rows.select("dataset").distinct().collect()]
    scripts.write_small_part(spark, f"{base}/01-schema",
                             [(d, scripts.create_table(CITIES, "sqlite")) for d in datasets], ["dataset"])
    scripts.write_text_part(out.withColumnRenamed("statement", "text"), f"{base}/02-data",
                            ["batch_no"], partition_by=["dataset"])
    scripts.write_small_part(spark, f"{base}/03-indexes",
                             [(d, s) for d in datasets for s in scripts.create_indexes(CITIES, "sqlite")],
                             ["dataset"])
    return out


# Flight routes ------------------------------------------------------------

def flight_table(spark: SparkSession, base_dir: str, file: str) -> DataFrame:
    """One flight-route file as its typed table; \\N (quoted or not) is NULL."""
    spec = FLIGHT_TABLES[file]
    lines = flat_lines(spark, base_dir, "flights-", [file])
    return lines.select("dataset", "line_no",
                        *dl.typed_columns(dl.csv_fields(F.col("line")), spec, null_markers=("\\N",)))


def read_sentinel_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports rows typed; \\N is NULL and empty text stays empty."""
    return flight_table(spark, base_dir, "airports.dat").drop("line_no")


def nullify_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes lines split on commas as text; \\N and empty fields become NULL."""
    lines = flat_lines(spark, base_dir, "flights-", ["routes.dat"])
    fields = F.split(F.col("line"), ",", -1)
    cols = [F.nullif(F.nullif(F.get(fields, i), F.lit("\\N")), F.lit("")).alias(c.name)
            for i, c in enumerate(ROUTES.columns)]
    return lines.select("dataset", *cols)


ROUTE_REFERENCES = (
    ("routes", "airline_id", "airlines", "airline_id"),
    ("routes", "source_airport_id", "airports", "airport_id"),
    ("routes", "destination_airport_id", "airports", "airport_id"),
)


def dangling_routes(tables: dict[str, DataFrame]) -> DataFrame:
    """Route references with no airline or airport of that id in the same dataset."""
    routes = tables["routes"].withColumn("table_name", F.lit("routes"))
    refs = ref_ops.reference_rows(routes, [(c, col, p) for c, col, p, _ in ROUTE_REFERENCES],
                                  GROUP, "line_no", F.col)
    parents = _union([tables[p].select("dataset", F.lit(p).alias("_parent"),
                                       F.col(key).alias("missing_value"))
                      for p, key in {(p, k) for _, _, p, k in ROUTE_REFERENCES}])
    return ref_ops.find_orphans(refs, parents, GROUP)


def save_flights(spark: SparkSession, base_dir: str) -> tuple[dict[tuple[str, str], str], DataFrame]:
    """Save airports, airlines and routes per dataset; returns locations and dangling references."""
    tables = {spec.name: flight_table(spark, base_dir, f) for f, spec in FLIGHT_TABLES.items()}
    lines = flat_lines(spark, base_dir, "flights-", list(FLIGHT_TABLES))
    present = _present(lines, lambda f: FLIGHT_TABLES[f].name if f in FLIGHT_TABLES else None)
    locations = save_grouped_tables(spark, "dataset", {n: t.drop("line_no") for n, t in tables.items()},
                                    present, "flights")
    dangling = dangling_routes(tables)
    report = output_path(spark, "reports", "dangling_routes", run_id())
    dangling.write.mode("errorifexists").parquet(report)
    return locations, spark.read.parquet(report)


def build_flight_routes_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed airports, airlines and routes per dataset, dangling references kept and counted."""
    locations, dangling = save_flights(spark, base_dir)
    per_table = (dangling.select("dataset", "table_name", "row_id").distinct()
                 .groupBy("dataset", "table_name").agg(F.count(F.lit(1)).alias("dangling_rows")))
    return (row_counts(spark, locations).join(per_table, ["dataset", "table_name"], "left")
            .select("dataset", "table_name", "row_count",
                    F.coalesce("dangling_rows", F.lit(0)).cast("long").alias("dangling_rows")))


def write_import_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes as headerless import CSV (\\N for NULL) plus an IMPORT statement naming the files."""
    routes = flight_table(spark, base_dir, "routes.dat").withColumn("record", scripts.csv_record(ROUTES))
    base = output_path(spark, "exports", "routes_csv", run_id())
    scripts.write_text_part(routes.withColumnRenamed("record", "text"), f"{base}/data", ["line_no"],
                            partition_by=["dataset"])
    _write_imports(spark, base, ROUTES, "\\N")
    return routes.select("dataset", "line_no", "record")


def _write_imports(spark: SparkSession, base: str, spec: TableSpec, null: str) -> None:
    """Write one statement per dataset that imports the CSV files below ``base``, in order, with ``null`` as NULL."""
    files: dict[str, list[str]] = {}
    for r in spark.read.format("binaryFile").load(f"{base}/data").select("path", "dataset").collect():
        files.setdefault(r.dataset, []).append(r.path)
    statements = [(ds, f"IMPORT INTO {spec.name} ({', '.join(spec.names)}) CSV DATA ({', '.join(repr(p) for p in sorted(paths))}) WITH nullif = '{null}';")
                  for ds, paths in sorted(files.items())]
    if statements:
        scripts.write_small_part(spark, f"{base}/import", statements, ["dataset"])


# Museum -------------------------------------------------------------------

def museum_records(spark: SparkSession, base_dir: str, file: str) -> DataFrame:
    """Records of one museum CSV file, header skipped, fitted to the declared width."""
    spec = MUSEUM_TABLES[file]
    lines = flat_lines(spark, base_dir, "museum-", [file])
    framed = dl.frame_quoted_records(lines, GROUP).filter(F.col("record_no") > 1)
    fields = dl.csv_fields(F.col("text"))
    width = len(spec.columns)
    return framed.select(
        "dataset", (F.col("record_no") - 1).alias("record_no"),
        *[F.nullif(F.get(fields, i), F.lit("")).alias(c.name) for i, c in enumerate(spec.columns)],
        (F.size(fields) < width).alias("_short"), (F.size(fields) > width).alias("_long"))


def read_ragged_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists records as nine text columns; short ones padded with NULL, long ones cut."""
    return museum_records(spark, base_dir, "Artists.csv").select("dataset", *ARTISTS.names)


def save_museum(spark: SparkSession, base_dir: str) -> tuple[dict[tuple[str, str], str], dict]:
    """Save artists and artworks per museum dataset; returns locations and the framed records."""
    recs = {spec.name: museum_records(spark, base_dir, f) for f, spec in MUSEUM_TABLES.items()}
    lines = flat_lines(spark, base_dir, "museum-", list(MUSEUM_TABLES))
    present = _present(lines, lambda f: MUSEUM_TABLES[f].name if f in MUSEUM_TABLES else None)
    tables = {n: r.select("dataset", *MUSEUM_TABLES[f].names)
              for f, spec in MUSEUM_TABLES.items() for n, r in [(spec.name, recs[spec.name])]}
    return save_grouped_tables(spark, "dataset", tables, present, "museum"), recs


def build_museum_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save artists and artworks per museum dataset; count records, short and long ones."""
    locations, recs = save_museum(spark, base_dir)
    shape = _union([r.groupBy("dataset").agg(F.count_if("_short").alias("short_records"),
                                             F.count_if("_long").alias("long_records"))
                    .withColumn("table_name", F.lit(n)) for n, r in recs.items()])
    return (row_counts(spark, locations).join(shape, ["dataset", "table_name"], "left")
            .select("dataset", "table_name", "row_count",
                    F.coalesce("short_records", F.lit(0)).cast("long").alias("short_records"),
                    F.coalesce("long_records", F.lit(0)).cast("long").alias("long_records")))


def export_museum_import_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each museum table as headerless import CSV, with its schema and the statements that import it.

    Missing and empty values are empty fields, which the import reads as NULL.
    """
    parts = []
    for file, spec in MUSEUM_TABLES.items():
        record = F.concat_ws(",", *(tx.csv_field(F.col(c), null_marker="") for c in spec.names))
        records = museum_records(spark, base_dir, file).select("dataset", F.lit(spec.name).alias("table_name"), "record_no", record.alias("record")).checkpoint()
        base = output_path(spark, "exports", "museum_csv", run_id(), spec.name)
        scripts.write_text_part(records, f"{base}/data", ["record_no"], text="record", partition_by=["dataset"])
        datasets = [r.dataset for r in records.select("dataset").distinct().collect()]
        if datasets:
            scripts.write_small_part(spark, f"{base}/schema", [(d, scripts.create_table(spec, "cockroach")) for d in datasets], ["dataset"])
            _write_imports(spark, base, spec, "")
        parts.append(records)
    return _union(parts)


# Bundles ------------------------------------------------------------------

FILE_GROUP = ["dataset", "file"]


def bundle_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return flat_lines(spark, base_dir, "bundle-")


def bundle_records(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every bundle file framed by its own detected rule.

    Returns (framing per file; records: dataset, file, record_no, fields,
    field_count; unfinished tail lines: dataset, file, line_no, text).
    """
    lines = bundle_lines(spark, base_dir)
    framing = rec.detect_framing(lines, FILE_GROUP, BUNDLE_WRAPPED_WIDTH)
    tagged = lines.join(framing.select(*FILE_GROUP, "framing", "width"), FILE_GROUP, "inner")
    term, term_tails = rec.terminated_records(tagged.filter(F.col("framing") == "terminated"), FILE_GROUP)
    parts, tails = [term], [term_tails]
    for width in sorted(set(BUNDLE_WRAPPED_WIDTH.values())):
        wrapped, wrapped_tails = rec.wrapped_tsv_records(
            tagged.filter((F.col("framing") == "wrapped") & (F.col("width") == width)), FILE_GROUP, width)
        parts.append(wrapped)
        tails.append(wrapped_tails)
    parts.append(rec.line_records(tagged.filter(F.col("framing") == "lines"), FILE_GROUP))
    ensure_checkpoint_dir(spark)
    return framing.checkpoint(), _union(parts).checkpoint(), _union(tails).checkpoint()


def read_terminated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person records rebuilt from '+|' fields and '&|' terminators."""
    lines = flat_lines(spark, base_dir, "bundle-", ["Person.csv"])
    records, tails = rec.terminated_records(lines, GROUP)
    tails.write.mode("errorifexists").parquet(output_path(spark, "reports", "person_tails", run_id()))
    return records


def read_wrapped_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """ProductReview records rejoined by counting tabs (8 columns)."""
    lines = flat_lines(spark, base_dir, "bundle-", ["ProductReview.csv"])
    records, tails = rec.wrapped_tsv_records(lines, GROUP, BUNDLE_WRAPPED_WIDTH["productreview"])
    tails.write.mode("errorifexists").parquet(output_path(spark, "reports", "review_tails", run_id()))
    return records


def read_raw_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address and ProductDescription lines split on every tab; blank fields NULL."""
    lines = flat_lines(spark, base_dir, "bundle-", ["Address.csv", "ProductDescription.csv"])
    return lines.select("dataset", "file", "line_no", dl.tsv_fields(F.col("line")).alias("fields")).withColumn(
        "field_count", F.size("fields").cast("int"))


def read_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bundle file: detected framing, records read and dropped tails (0 or 1)."""
    framing, records, tails = bundle_records(spark, base_dir)
    counts = records.groupBy(*FILE_GROUP).agg(F.count(F.lit(1)).alias("records"))
    tail = tails.select(*FILE_GROUP).distinct().withColumn("dropped_tails", F.lit(1))
    return (framing.join(counts, FILE_GROUP, "left").join(tail, FILE_GROUP, "left")
            .select(*FILE_GROUP, "framing", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("dropped_tails", F.lit(0)).cast("long").alias("dropped_tails")))


def save_bundles(spark: SparkSession, base_dir: str) -> tuple[dict[tuple[str, str], str], DataFrame]:
    """Save every bundle file as a table of its stem; returns locations and the tail lines.

    Columns are c1..cN, N being the widest record of that table; rejected tails
    go to a side folder of raw lines.
    """
    framing, records, tails = bundle_records(spark, base_dir)
    stems = F.lower(F.regexp_replace(F.col("file"), r"\.[^.]*$", ""))
    records = records.withColumn("table_name", stems)
    widths = {r.table_name: r.w for r in
              records.groupBy("table_name").agg(F.max("field_count").alias("w")).collect()}
    present: dict[str, list[str]] = {}
    for r in framing.select("dataset", "table_name").collect():
        present.setdefault(r.dataset, []).append(r.table_name)
    tables = {}
    for name in sorted({t for ts in present.values() for t in ts}):
        width = widths.get(name) or 1
        tables[name] = records.filter(F.col("table_name") == name).select(
            "dataset", "record_no", *[F.get("fields", i).alias(f"c{i + 1}") for i in range(width)])
    locations = save_grouped_tables(spark, "dataset", tables, present, "bundle", {n: ["record_no"] for n in tables})
    report = output_path(spark, "reports", "bundle_tails", run_id())
    tails.write.mode("errorifexists").parquet(report)
    return locations, spark.read.parquet(report)


def build_bundle_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save every bundle file as a table of its stem; count rows and rejected tails."""
    locations, tails = save_bundles(spark, base_dir)
    stems = F.lower(F.regexp_replace(F.col("file"), r"\.[^.]*$", ""))
    tail = (tails.select("dataset", stems.alias("table_name")).distinct()
            .withColumn("rejected_tails", F.lit(1)))
    return (row_counts(spark, locations).join(tail, ["dataset", "table_name"], "left")
            .select("dataset", "table_name", "row_count",
                    F.coalesce("rejected_tails", F.lit(0)).cast("long").alias("rejected_tails")))


def quoted_tsv_text(fields):
    return F.array_join(F.transform(fields, lambda f: tx.tsv_field(F.coalesce(f, F.lit("")))), "\t")


def write_quoted_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """ProductReview records as TSV that quotes only fields holding tab, CR, LF or quote."""
    records = read_wrapped_tsv(spark, base_dir)
    return records.select("dataset", "record_no", quoted_tsv_text(F.col("fields")).alias("text"))


def export_bundle_quoted_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite bundle files needing repair as clean quoted TSV, beside untouched copies."""
    lines = bundle_lines(spark, base_dir)
    framing, records, _ = bundle_records(spark, base_dir)
    clean = framing.filter((F.col("framing") == "lines") & ~F.col("has_quote")).select(*FILE_GROUP)
    rewritten = (records.join(clean, FILE_GROUP, "left_anti")
                 .select(*FILE_GROUP, F.col("record_no").alias("ordinal"),
                         quoted_tsv_text(F.col("fields")).alias("text")))
    untouched = lines.join(clean, FILE_GROUP, "left_semi").select(
        *FILE_GROUP, F.col("line_no").alias("ordinal"), F.col("line").alias("text"))
    base = output_path(spark, "exports", "bundle_tsv", run_id())
    scripts.write_text_part(rewritten.unionByName(untouched), base, ["ordinal"], partition_by=FILE_GROUP)
    return rewritten
