"""The string kernel against direct counting, and accuracy on labelled texts held out from training."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np

from actuarium.llm import jobs, toxicity


def counted(word: str) -> Counter:
    """Three-letter subsequences with gaps, each occurrence weighted by its span."""
    letters = f"^{word}$"
    weights = [(letters[i] + letters[j] + letters[k], toxicity.GAP_DECAY ** (k - i))
               for i, j, k in combinations(range(len(letters)), 3) if k - i <= toxicity.MAX_SPAN]
    norm = sum(w * w for _, w in weights) ** 0.5
    total = Counter()
    for key, w in weights:
        total[key] += w / norm
    return total


def test_kernel_equals_counted_subsequences():
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 12))) for _ in range(60)]
    table = np.zeros((1 << toxicity.HASH_BITS, len(words)), np.float32)
    for place, word in enumerate(words):
        key, weight = toxicity.subsequences([word])
        np.add.at(table[:, place], key[0], weight[0])
    want = np.array([[sum(w * counted(b)[k] for k, w in counted(a).items()) for b in words] for a in words])
    off = np.abs(toxicity._similarity(words, table) - want)
    assert np.median(off) < 1e-5 and off.mean() < 1e-3  # few subsequences share a hash


def test_more_insults_never_lower_a_score():
    rng = np.random.default_rng(3)
    found = np.c_[rng.normal(size=200), rng.random(200), np.full(200, 3.0)]
    line = toxicity._line(found, (found[:, 0] - found[:, 1] > 0).astype(int))
    assert line[0] > 0 and line[1] == 0


def test_held_out_texts(spark, sf0001):
    folder = f"{os.path.dirname(sf0001)}/sf0.1"
    labels = jobs.table(spark, folder, "labels").where("toxic in (0, 1)")
    trial = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in trial.groupBy("toxic", "predicted").count().collect()}
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
