"""Periodic runs against a search of all periods, on rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kiln.llm import jobs, periodic_runs


def all_runs(words, least_words, least_repeats):
    found = set()
    for p in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run, size = words[i:j + p], j + p - i
            if size >= max(least_words, least_repeats * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.add((i, size, p))
            i = j + 1
    return sorted(found)


@pytest.mark.parametrize("least_words, least_repeats", [(24, 3), (4, 2), (6, 4)])
def test_runs_by_brute_force(spark, least_words, least_repeats):
    draw, texts = random.Random(least_words), []
    for _ in range(400):
        words = draw.choices("abcde"[:draw.randint(1, 5)], k=draw.randint(0, 70))
        first, period = draw.randint(0, len(words)), draw.randint(1, 12)
        texts.append([w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs.find_runs(docs, least_words, least_repeats).collect():
        want = all_runs(texts[row.doc_id], least_words, least_repeats)
        repeats = {i for start, size, period in want for i in range(start + period, start + size)}
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == " ".join(w for i, w in enumerate(texts[row.doc_id]) if i not in repeats)


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, " \t\n "), (2, "x " * 50_000), (2, "x " * 50_000), (3, "a\xa0b\x1c " * 8), (4, "é a\nb\r\n" * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(c) for c in ("runs", "collapsed", "start")})
    got = sorted((repr(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_runs(docs).collect())
    assert got == [("1", [], ""), ("1", [], ""), ("2", [(0, 50_000, 1)], "x"), ("2", [(0, 50_000, 1)], "x"),
                   ("3", [], " ".join(["a\xa0b\x1c"] * 8)), ("4", [(0, 24, 3)], "é a b"), ("None", [], "")]
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []


def test_the_summary_names_the_run_with_most_periods(spark):
    text = "a b c " * 10 + "| " + "d e " * 15 + "| " + "f g " * 15
    row, = jobs.run_summaries(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 31, 30, 2, 15_000)
