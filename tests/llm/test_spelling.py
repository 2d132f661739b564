"""Spelling variants against a comparison of all words with each other."""

import random

import pytest

from ledgerspan.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) - len(short) == 1 and any(long_[:i] + long_[i + 1 :] == short for i in range(len(long_)))


def _expected(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("crowd", [10_000, 20])
def test_forms_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    monkeypatch.setattr(spelling, "SHARD", 10 * crowd)
    draw = random.Random(8)
    words = {"".join(draw.choice("abcéX") for _ in range(draw.randint(5, 8))) for _ in range(700)} | {"a" * 5, "a" * 6, "a" * 900, "a" * 901}
    counts = {w: draw.choice([3, 4, 9, 20, 50, 200]) for w in words}
    found = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(words)
    assert set(rows) == _expected(counts)


def test_vocabulary(spark):
    texts = ["Straße straße STRAßE, Éclair éclair", None, "", "éclair éclair d'éclair ab ab ab"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long")
    assert {tuple(r) for r in spelling.vocabulary(docs).collect()} == {("straße", 3), ("éclair", 4)}
    assert spelling.spelling_forms(spelling.vocabulary(docs.limit(0))).collect() == []
