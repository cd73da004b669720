"""The operators applied to the tables of an input folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import bpe, contamination, credentials, line_frequency, line_runs, main_text, periodic_runs, sharding, simhash, token_store, toxicity
from kiln.session import checkpoint_root, read_input, run_id


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again; digests of both."""
    coded = bpe.encode(read_input(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), with_decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_store_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids to a compressed store and read them back from it."""
    path = f"{checkpoint_root(spark)}/token-store-{run_id()}"
    token_store.write_token_store(read_input(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search every document for passages of the benchmark and say which items it gives away."""
    found = contamination.search_documents(read_input(spark, base_dir, "documents"), read_input(spark, base_dir, "benchmark"))
    hits = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"), "longest_match")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in at most 4 bits, directly or in chains."""
    groups = simhash.near_duplicates(read_input(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_labels(spark: SparkSession, base_dir: str, training: Column | None = None) -> DataFrame:
    """The labelled documents that ``training`` selects by id, or all."""
    labels = read_input(spark, base_dir, "labels").select("doc_id", "toxic")
    return labels if training is None else labels.where(training)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_input(spark, base_dir, "documents")
    scorer = toxicity.train(docs, toxicity_labels(spark, base_dir, ~held_out))
    return toxicity.score(docs, scorer).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shard_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into 24 shards of near-equal size in bytes."""
    return sharding.assign_shards(read_input(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the secrets of every document, and the weak parts that are linked to an identifier."""
    found = credentials.find_secrets(read_input(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*credentials.BASE))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, credentials.BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_runs_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages of 50 words or more that an earlier one has."""
    docs = read_input(spark, base_dir, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_runs(docs, count_col="n_removed_lines")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by its own measures and by the lines it shares with its source."""
    return line_frequency.judge(read_input(spark, base_dir, "documents"))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most often, and digests of all runs and of the text without repeats."""
    repeats = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("place"), (-r["period"]).alias("size"), r.alias("run")))
    most = F.array_max(repeats)["run"]
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs.find_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *(most[f].alias(f) for f in ("start", "length", "period")),
        F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(read_input(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
