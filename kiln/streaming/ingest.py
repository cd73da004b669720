"""Continuous ingestion with Structured Streaming.

Both jobs read their input folder as a file stream and append to Parquet
folders through the file sink, whose commit log (together with the
checkpoint) gives exactly-once output: a stopped job restarted on the same
checkpoint neither loses nor repeats rows.  Neither keeps state -- every record
is appended as it arrives -- so late records are never dropped and no
watermark is needed.  ``availableNow`` processes everything present and stops;
a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans.trips import PICKUP, monthly_summary
from kiln.session import checkpoint_root, output_path, read_input, run_id
from kiln.sinks.layout import month_of
from kiln.sources import xml_rows
from kiln.spec import QA_TABLES


#: Files that one batch takes in; more wait for the next.
FILES_PER_BATCH = 1000


def _file_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The table as a stream of files, whether it is one file or a folder of part files."""
    schema = read_input(spark, base_dir, name).schema
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]"))  # only a pattern may name a single file


def ingest_trips(spark: SparkSession, base_dir: str, layout: str, checkpoint: str) -> None:
    """Append every arriving trip to its pick-up month folder of ``layout``."""
    stream = _file_stream(spark, base_dir, "trips").withColumn("pickup_month", month_of(F.col(PICKUP)))
    query = (stream.writeStream.format("parquet").partitionBy("pickup_month")
             .option("checkpointLocation", checkpoint).option("path", layout)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_trips_ingest(spark: SparkSession, base_dir: str, layout: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Ingest trips as a stream into the monthly layout; summarise the months as read back."""
    rid = run_id()
    layout = layout or output_path(spark, "stream", rid, "trips")
    checkpoint = checkpoint or f"{checkpoint_root(spark)}/stream-trips-{rid}"
    ingest_trips(spark, base_dir, layout, checkpoint)
    return monthly_summary(spark.read.parquet(layout))


def ingest_qa_tables(spark: SparkSession, base_dir: str, root: str, checkpoint: str) -> None:
    """One exactly-once stream per declared table, appending typed rows partitioned by site."""
    lines = _file_stream(spark, base_dir, "qa_xml_lines")
    queries = []
    for name in QA_TABLES:
        typed = xml_rows.read_table(lines, name, typed=True)
        queries.append(typed.writeStream.format("parquet").partitionBy("site")
                       .option("checkpointLocation", f"{checkpoint}/{name}")
                       .option("path", f"{root}/{name}").trigger(availableNow=True).start())
    for q in queries:
        q.awaitTermination()


def stream_qa_xml_ingest(spark: SparkSession, base_dir: str, root: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Ingest Q&A row lines as streams into typed per-site tables; count rows per table."""
    rid = run_id()
    root = root or output_path(spark, "stream", rid, "qa")
    checkpoint = checkpoint or f"{checkpoint_root(spark)}/stream-qa-{rid}"
    ingest_qa_tables(spark, base_dir, root, checkpoint)
    present = (read_input(spark, base_dir, "qa_xml_lines")
               .select("site", xml_rows.table_of_file(F.col("file")).alias("table_name")).distinct()
               .filter(F.col("table_name").isin(list(QA_TABLES))))
    saved = [spark.read.schema("Id long, site string").parquet(f"{root}/{name}").select("site", F.lit(name).alias("table_name"))
             for name in QA_TABLES]
    counts = reduce(DataFrame.unionByName, saved).groupBy("site", "table_name").agg(F.count(F.lit(1)).alias("row_count"))
    return (present.join(counts, ["site", "table_name"], "left")
            .select("site", "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))
