"""Spelling variants against a comparison of all pairs of words, on words built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kiln.llm import spelling_variants


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts):
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("subtree_words", [20_000, 12])
def test_variants_by_brute_force(spark, monkeypatch, subtree_words):
    # The small limit roots subtrees deep, and splits leaves whose words are permutations of each other.
    monkeypatch.setattr(spelling_variants.near_words, "__defaults__", (subtree_words,))
    draw = random.Random(subtree_words)
    words = {"".join(draw.choices("abcé", k=draw.choice([1, 2, 3, 4, 5, 6, 60]))) for _ in range(400)} | {"a" * n for n in range(1, 70)}
    counts = {w: draw.choice([1, 2, 3, 5, 8, 13, 30, 70]) for w in words}
    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, got.collect())) == variants(counts)


def test_words_of_odd_texts(spark):
    rows = [(1, None), (1, ""), (None, "Harbour harbour"), (2, "HARBOUR É'ÉCOLE École école école"), (2, "four " * 9), (3, "z" * 100_000 + " 1 " + "z" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(c) for c in ("word", "n", "path")})
    counts = spelling_variants.word_counts(docs, least_count=2)
    assert set(map(tuple, counts.collect())) == {("harbour", 3), ("École", 2), ("école", 2), ("z" * 100_000, 2)}
    assert spelling_variants.group_variants(counts).count() == 4
    assert spelling_variants.group_variants(counts.limit(0)).collect() == []
