"""Trip records delivered as a columnar source file set.

The trips table keeps the source's own names and types and every row.  It is
laid out by pick-up month (one folder per month, files sorted by pick-up time)
and validated against the dataset's month with simple sanity rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import output_path, read_input, run_id
from kiln.sinks.dataset import changed, database_name, path_exists, publish_dataset, write_empty
from kiln.sinks.layout import month_of, write_layout
from kiln.spec import TRIPS_DATASET

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

def read_parquet_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The columnar source as a table: its own names and types, all files and rows."""
    return read_input(spark, base_dir, "trips")


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Per pick-up month: rows, cent-rounded total_amount sum and rows without passenger_count."""
    cents = F.round(F.col("total_amount"), 2).cast("decimal(18,2)")
    return (trips.groupBy(F.trunc(F.col(PICKUP), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum(cents).cast("decimal(18,2)").alias("total_amount"),
                 F.count_if(F.col("passenger_count").isNull()).alias("null_passenger_rows")))


def save_trips(spark: SparkSession, trips: DataFrame, dataset: str = TRIPS_DATASET,
               table: str = "trips") -> str:
    """Save trips as the dataset's table, laid out by pick-up month."""
    trips, path = changed(table, trips), output_path(spark, "trips", database_name(dataset), run_id(), table)
    write_layout(trips, path, PICKUP, "pickup_month", month_of(F.col(PICKUP)))
    publish_dataset(spark, dataset, {table: (path, spark.read.parquet(path).schema)})
    return path


def build_trips_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the trips table laid out by month and summarise each month as read back."""
    path = save_trips(spark, read_parquet_table(spark, base_dir))
    return monthly_summary(spark.read.parquet(path))


def write_layout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lay trips out in monthly pick-up folders and report each folder as read back."""
    path = output_path(spark, "layout", run_id(), "trips")
    write_layout(read_parquet_table(spark, base_dir), path, PICKUP, "pickup_month",
                 month_of(F.col(PICKUP)))
    back = spark.read.parquet(path)
    return (back.groupBy(F.col("pickup_month").cast("string").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min(PICKUP).alias("min_pickup"), F.max(PICKUP).alias("max_pickup")))


def dataset_month(dataset: str) -> tuple[int, int]:
    """Year and month a trips dataset covers, from its 'trips-YYYY-MM' name."""
    m = re.search(r"(\d{4})-(\d{2})$", dataset)
    if not m:
        raise ValueError(f"dataset name carries no month: {dataset}")
    return int(m.group(1)), int(m.group(2))


def trip_reasons(dataset: str = TRIPS_DATASET) -> Column:
    """Array of the rule codes a trip breaks; NULL values break no rule."""
    year, month = dataset_month(dataset)
    start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + (month == 12)), F.lit(month % 12 + 1), F.lit(1),
                               F.lit(0), F.lit(0), F.lit(0))
    pickup = F.col(PICKUP)
    rules = [
        ("out_of_month", (pickup < start) | (pickup >= end)),
        ("negative_duration", F.col(DROPOFF) < pickup),
        ("negative_total", F.col("total_amount") < 0),
        ("zero_distance", F.col("trip_distance") == 0),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]),
                    lambda r: r.isNotNull())


def quarantine_bad_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split trips into clean rows and quarantined rows with reasons; count per reason.

    One write job produces both outputs: rows go to a 'clean' or 'quarantine'
    folder by their reasons, then the two folders become the dataset's trips
    and trips_quarantine tables.
    """
    trips = read_parquet_table(spark, base_dir)
    base = output_path(spark, "trips_checked", run_id())
    staged = trips.withColumn("reasons", trip_reasons()).withColumn(
        "status", F.when(F.size("reasons") == 0, "clean").otherwise("quarantine"))
    staged.write.mode("errorifexists").partitionBy("status").parquet(base)
    clean_path, bad_path = f"{base}/status=clean", f"{base}/status=quarantine"
    back = spark.read.parquet(base)
    clean_schema = back.drop("status", "reasons").schema
    bad_schema = back.drop("status").schema
    for path, schema in ((clean_path, clean_schema), (bad_path, bad_schema)):
        _ensure_folder(spark, path, schema)
    publish_dataset(spark, TRIPS_DATASET, {"trips": (clean_path, clean_schema), "trips_quarantine": (bad_path, bad_schema)})
    reasons = (back.select(F.explode(
        F.when(F.col("status") == "clean", F.array(F.lit("clean"))).otherwise(F.col("reasons")))
        .alias("reason")))
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def _ensure_folder(spark: SparkSession, path: str, schema) -> None:
    if not path_exists(spark, path):
        write_empty(spark, path, schema)


def typical_trips_by_zone_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a trip between two zones usually takes and costs: exact medians over clean trips, each counted once.

    The medians gather how often each different value occurs, combined in every
    task first, so a busy pair of zones never gathers its rows.
    """
    trips = read_parquet_table(spark, base_dir).filter(F.size(trip_reasons()) == 0).distinct()
    micros = F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col(DROPOFF))
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count("*").alias("trips"), (F.median(micros) / 60e6).alias("median_minutes"), F.median("total_amount").alias("median_total"))


def trips_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pick-up zone: groups of identical trip rows and the surplus copies.

    Grouping on every column treats NULLs as equal.  Map-side partial counts
    keep a zone that holds a tenth of all rows from gathering in one task.
    """
    trips = read_parquet_table(spark, base_dir)
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return copies.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") - 1).cast("long").alias("surplus"))
