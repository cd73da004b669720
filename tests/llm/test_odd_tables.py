"""Every corpus operator on rows with NULLs, empty and very long texts, repeats and clashing column names, and on no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kiln.llm import bpe, contamination, credentials, line_frequency, line_runs, sharding, simhash, token_counts, token_store, toxicity
from kiln.session import checkpoint_root, run_id

CLASHING = ["ids", "key", "hash", "row", "found", "lines", "line", "range", "part", "size", "shard", "fingerprint", "n_words", "start", "label"]
PASSAGE = "\n".join(f"line {i} of a passage with some ten words in it" for i in range(8))
ROWS = [(1, PASSAGE), (2, None), (3, ""), (None, PASSAGE + "\nand more"), (5, "same text"), (5, "same text"), (6, "x " * 100_000),
        (7, "y" * 100_000), (8, " \n\t\n "), (9, "\x00\x1c  \U0001F600 ́"), (-4, PASSAGE), (5, "another text under a used id")]


def table(spark, rows, clashing=True):
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, source string")
    return docs.withColumns({c: F.lit(c) for c in CLASHING}) if clashing else docs


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def items(docs):
    return docs.select(F.col("doc_id").alias("item_id"), F.substring("text", 1, 90).alias("text"))


def stored(docs):
    path = f"{checkpoint_root(docs.sparkSession)}/store-{run_id()}"
    token_store.write_token_store(docs, path, tokenizer("word_bpe_49k.json"), end_id=1)
    return token_store.read_token_store(docs.sparkSession, path)


def scored(docs):
    return toxicity.score(docs, toxicity.train(docs, docs.select("doc_id", F.lit(1).alias("toxic"))))


OPERATORS = {
    "encode": lambda d: bpe.encode(d, tokenizer("byte_bpe_50k.json"), with_decoded=True),
    "secrets": credentials.find_secrets,
    "line runs": line_runs.remove_repeated_runs,
    "benchmark": lambda d: contamination.search_documents(d, items(d)),
    "token store": stored,
    "toxicity": scored,
    "near copies": simhash.near_duplicates,
    "shards": sharding.assign_shards,
    "token counts": lambda d: token_counts.count_after_edits(
        d.withColumn("edits", F.expr("array(struct(3 as start, 5 as stop, 'new' as text), struct(null as start, null as stop, null as text))")),
        tokenizer("byte_bpe_50k.tiktoken")),
    "quality": line_frequency.judge,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_every_odd_row(spark, name):
    got = OPERATORS[name](table(spark, ROWS)).collect()
    assert sorted(repr(r.doc_id) for r in got) == sorted(repr(i) for i, _ in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(spark, name):
    assert OPERATORS[name](table(spark, [])).collect() == []


def test_filters_keep_all_columns(spark):
    docs = table(spark, ROWS)
    clean = contamination.drop_contaminated(docs, items(docs.where("doc_id = 1")))
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 3, 5, 5, 5, 6, 7, 8, 9]
    kept = toxicity.drop_toxic(docs, toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic"))))
    assert kept.columns == docs.columns and kept.count() == len(ROWS)


def test_results_of_odd_rows(spark):
    docs = table(spark, ROWS)
    first = {r.text for r in line_runs.remove_repeated_runs(docs).where("doc_id is null or doc_id < 2").collect()}
    assert first == {PASSAGE + "\nand more", ""}  # a NULL id comes first, and its passage stays
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(1, -4), (-4, -4), (2, 2), (3, 2), (8, 2)} <= groups  # texts without words are near copies of each other
    starts = [(r.doc_id, r.start) for r in stored(docs).orderBy("start").collect()]
    assert [i for i, _ in starts] == [None, -4, 1, 2, 3, 5, 5, 5, 6, 7, 8, 9] and starts[0][1] == 0
    slots = sharding.assign_shards(docs, shards=3).collect()
    assert sorted((r.shard, r.slot) for r in slots) == [(s, k) for s in range(3) for k in range(sum(r.shard == s for r in slots))]
