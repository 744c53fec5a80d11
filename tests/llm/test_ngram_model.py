"""Text probabilities against counts kept in dictionaries. All texts are made up."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecheck.llm import ngram_model

START, END = b" start", b" end"


def tokens(text):
    return [*"".join(c.lower() if c.isascii() else c for c in text or "").encode().split(), END]


def brute_force(rows, order, prior):
    counts = [Counter() for _ in range(order + 1)]
    for _, text, train in rows:
        if train:
            seq = [START, *tokens(text)]
            for n in range(1, order + 1):
                counts[n].update(tuple(seq[i:i + n]) for i in range(len(seq) - n + 1))
    n_all, n_words = sum(counts[1].values()) - counts[1][START,], len(counts[1].keys() - {(START,)})

    def chance(context, word):
        if not context:
            return (counts[1][word,] + 0.1) / (n_all + 0.1 * (n_words + 1))
        given = counts[len(context)][context]
        return (counts[len(context) + 1][(*context, word)] + prior * chance(context[1:], word)) / (given + prior)

    out = []
    for i, text, _ in rows:
        seq = [START, *tokens(text)]
        out.append((i, len(seq) - 1, sum(counts[1][w,] > 0 for w in seq[1:]), n_all,
                    sum(math.log10(chance((), w)) for w in seq[1:]),
                    sum(math.log10(chance(tuple(seq[max(0, k - order + 1):k]), seq[k])) for k in range(1, len(seq)))))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_dictionary_counts(spark, monkeypatch, order):
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choices(["Aa", "b", "cC", "dd", "é", "É", "f\t", "g\n\n", "h h"], k=rng.randint(0, 40))),
             i % 4 != 0) for i in range(120)]
    rows += [(200, None, True), (201, "", False), (202, " unseen words ", False), (202, " unseen words ", False),
             (None, "a b", None), (203, "long text " * 40_000, True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, train boolean").withColumn("score", F.lit("extra"))
    monkeypatch.setattr(ngram_model, "TEXTS_AT_ONCE", 16)
    monkeypatch.setattr(ngram_model, "BLOCK_TOKENS", 300)
    got = ngram_model.log_probabilities(docs, F.col("train"), order, prior=3.0).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    for row, want in zip(sorted(got, key=key), sorted(brute_force(rows, order, 3.0), key=key), strict=True):
        assert tuple(row[:4]) == want[:4]
        assert row[4:] == pytest.approx(want[4:], rel=1e-9)


def test_nothing_to_learn_from(spark):
    schema = "doc_id bigint, text string"
    rows = ngram_model.log_probabilities(spark.createDataFrame([(1, "a b")], schema), F.lit(False)).collect()
    assert [tuple(r) for r in rows] == [(1, 3, 0, 0, 0.0, 0.0)]
    assert ngram_model.log_probabilities(spark.createDataFrame([], schema), F.lit(True)).count() == 0
