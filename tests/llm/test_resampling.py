"""Resampling against a plain calculation, on made-up and odd texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from actuarium.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", "...", "É a_b-C9\x00d", "x" * 70_000 + " " + "y" * 5000 + " z", "word " * 500, "naïve 😀 text"]


def features(text, buckets):
    words = WORD.findall((text or "").translate(UPPER))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(rows, target, percent, least_words, buckets):
    found = [(i, *features(t, buckets)) for i, t in rows]
    s = Counter(b for _, _, own in found for b in own)
    t = Counter(b for text in target for b in features(text, buckets)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = []
    for i, n, own in found:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        out.append([n >= least_words, i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in out if r[0]), key=lambda r: (-r[4], r[1] is None, r[1]))
    for rank, r in enumerate(able[:percent * len(able) // 100], 1):
        r[5] = rank
    return sorted((tuple(r[1:]) for r in out), key=repr)


def made_up(n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choice(["alpha", "beta", "Gamma", "d3", "of"]) for _ in range(rng.randint(1, 40))) for _ in range(n)]


def resampled(spark, rows, target, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string").repartition(5)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), **options)
    return sorted(map(tuple, found.collect()), key=repr)


def test_draw_equals_a_plain_calculation(spark):
    rows = [*enumerate(ODD + made_up(300, 1)), (None, "of " * 30), (7, made_up(1, 2)[0]), *[(400, "beta of " * 15)] * 30]
    for percent in (0, 5, 37, 100):
        assert resampled(spark, rows, made_up(9, 3), percent=percent, least_words=10, buckets=500) == plain(rows, made_up(9, 3), percent, 10, 500)


def test_without_documents_or_target(spark):
    assert resampled(spark, [], ["a"]) == []
    rows = list(enumerate(made_up(50, 4)))
    assert resampled(spark, rows, [], percent=20, least_words=1) == plain(rows, [], 20, 1, resampling.BUCKETS)


def test_cutoff_is_the_nth_key_among_many_ties(spark):
    rng = random.Random(6)
    keys = [(rng.randint(0, 3), i) for i in range(500)]
    stored = spark.createDataFrame(keys, "score long, id long").repartition(7).checkpoint()
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    assert [resampling.cutoff(stored, n) for n in (1, 77, 250, 500)] == [ordered[n - 1] for n in (1, 77, 250, 500)]
