"""Preparing a corpus for training: filter, deduplicate, decontaminate and tokenize its documents.

``run`` applies the stages in turn.  Each takes what its predecessor kept,
written to the shared checkpoint folder and read again, so a lost executor
never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import bpe, contamination, line_runs, simhash, toxicity
from kiln.llm.frames import saved
from kiln.llm.jobs import tokenizer_file
from kiln.session import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that score as toxic; the scorer learns from the labelled ones."""
    scorer = toxicity.train(docs, read_input(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, scorer)


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages of 50 words or more that an earlier document has, and documents of which nothing else is left."""
    cleaned = line_runs.remove_repeated_runs(docs, count_col="__removed")
    left = F.col("text").rlike(r"\S") | (F.col("__removed") == 0)
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, by fingerprints of 4-word shingles within 4 bits.

    First means the smallest id; a NULL id comes last.  Rows are told apart
    by a number of their own, so ids may be missing or repeat.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-rows")  # saved, the numbers stay the same
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.col("__row").alias("row"))
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "text"), shingle=4, distance=4, id_col="place")
    first = groups.where("place = component_id").select(F.col("place.row").alias("__row"))
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that repeat 10 successive words of a benchmark item."""
    return contamination.drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, and decode the ids again."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"), with_decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_runs),
    ("near dedup", keep_one_near_copy),
    ("decontamination", drop_contaminated),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized documents that all filters keep."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
