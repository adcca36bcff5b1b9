"""Language model scores against plain sums, and what they must add up to, over small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicklake.llm import language

SCHEMA = "doc_id long, text string, word string, n int, row long"  # the last three clash with inner names


def words_of(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", text), "\n"]


@pytest.fixture(scope="module")
def docs():
    """Two made-up tongues in which each word is mostly followed by the next one."""
    rng = random.Random(4)
    tongues = [[f"{c}{i}" for i in range(40)] for c in ("Ka", "été")]

    def text(n):
        words, at, out = rng.choice(tongues), 0, []
        for _ in range(n):
            at = (at + 1) % 40 if rng.random() < 0.8 else rng.randrange(40)
            out.append(words[at] + rng.choice([" ", " ", "\t", "\n", "  "]))
        return "".join(out)

    rows = [(i, text(rng.randrange(5, 120))) for i in range(400)]
    return rows + [(400, None), (401, ""), (402, " \n "), (403, text(30_000)), (7, "again, same id"), (None, "no id"), (9, "unseen"), (9, "unseen")]


@pytest.fixture(scope="module")
def scores(spark, docs):
    df = spark.createDataFrame([(*r, "w", 1, 2) for r in docs], SCHEMA).repartition(3)
    return language.score_texts(df, F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))).collect()


def test_counts_match_plain_sums(docs, scores):
    held = lambda i: i is not None and i % 7 == 2
    train = Counter(w for i, t in docs if not held(i) for w in words_of(t))
    total = sum(train.values())
    want = []
    for i, t in docs:
        words = words_of(t)
        base = sum(math.log10((train[w] + 1) / (total + len(train) + 1)) for w in words)
        want.append((str(i), held(i), len(words), sum(train[w] > 0 for w in words), total, round(base, 6)))
    assert sorted((str(r[0]), *r[1:5], round(r[5], 6)) for r in scores) == sorted(want)


def test_model_beats_counts_on_held_out_texts(scores):
    held = [r for r in scores if r["held_out"]]
    words = sum(r["n_tokens"] for r in held)
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 0.5 * words
    assert all(r["score"] < 0 for r in scores)


def test_probabilities_add_up_to_one():
    """Over all known words and one unknown word for each shared leaf, after some learning."""
    rng = np.random.default_rng(1)
    names = [f"w{i:04}" for i in range(language.LEAVES + 2000)]
    counts = np.sort(rng.integers(1, 50, len(names)))[::-1].astype(float)
    words = pa.array(names, pa.string()).cast(pa.large_binary())
    leaves = np.r_[np.arange(language.LEAVES - language.SHARED), language.endings(words)[language.LEAVES - language.SHARED :]]
    rest = leaves >= language.LEAVES - language.SHARED
    shared = np.bincount(leaves[rest] - language.LEAVES + language.SHARED, counts[rest] + 1, language.SHARED)
    vocabulary = language.Vocabulary(words, counts, shared, int(counts.sum()), len(names))
    assert (vocabulary.leaves(words)[0] == leaves).all()
    weights, tree = language.Weights.new(), vocabulary.tree()
    hashes, free = rng.integers(0, 2**63, 5000).astype(np.uint64) % np.uint64(50), np.zeros(5000, bool)
    language.branch_sums(hashes, free, rng.integers(0, 30, 5000), tree, weights, learn=True)
    total = 0.0
    for leaf in range(language.LEAVES):
        context = np.array([3, 4, 0], np.uint64)
        total += math.exp(language.branch_sums(context, free[:3], np.array([0, 0, leaf]), tree, weights, learn=False)[0])
    assert total == pytest.approx(1, abs=1e-4)
    inner = np.bincount(leaves[rest] - language.LEAVES + language.SHARED, (counts[rest] + 1) / (shared[leaves[rest] - language.LEAVES + language.SHARED] + 1), language.SHARED)
    assert inner + 1 / (shared + 1) == pytest.approx(np.ones(language.SHARED))


def test_no_documents(spark):
    assert language.score_texts(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0
