"""Fingerprints against whole shingle sets, on made-up and odd texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from actuarium.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, fingerprint string"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def overlap(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def made_up(n, words=60):
    rng = random.Random(n)
    return [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(words)) for _ in range(n)]


def test_small_texts_are_compared_exactly_with_the_next_by_id(spark):
    texts = [None, "", " \n", "a", "A", "one two", "é" * 7, "same words in both of these", "same words in both of these", *made_up(20)]
    rows = [(3 * i, t, "x") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    found = fp.compare_with_next(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    texts = [t or "" for t in texts]
    assert [(r.doc_id, r.n_chars) for r in found] == [(3 * i, len(t)) for i, t in enumerate(texts)]
    for r, text, after in zip(found, texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        assert r.edited == text[:len(text) - half] + after[:half]
        assert r.near_edited == pytest.approx(overlap(shingles(text), shingles(r.edited)))
        assert r.near_next == pytest.approx(overlap(shingles(text), shingles(after)))


def test_one_row_repeated_and_null_ids_and_no_rows(spark):
    one = fp.compare_with_next(spark.createDataFrame([(5, "ab cd", "x")], SCHEMA)).collect()
    assert [(r.edited, r.near_next) for r in one] == [("ab ab", 1.0)]
    rows = [(None, "b", "x"), (1, "dddd", "x"), (1, "cccc", "x"), (None, "aa", "x"), (1, "cccc", "x")]
    found = fp.compare_with_next(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.edited) for r in found) == [(0, "ab"), (0, "b"), (1, "cccc"), (1, "ccdd"), (1, "ddaa")]
    assert fp.compare_with_next(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_estimated_well_and_parts_merge_into_the_whole(spark):
    words = made_up(1, 9000)[0].split()
    one, other = " ".join(words[:6000]), " ".join(words[3000:])
    both = shingles(one) | shingles(other)
    sketches = spark.createDataFrame([(one, other)], "a string, b string").select(
        fp.fingerprint(F.col("a")).alias("a"), fp.fingerprint(F.col("b")).alias("b"))
    row = sketches.select(
        fp.resemblance(F.col("a"), F.col("b")).alias("near"), fp.containment(F.col("a"), F.col("b")).alias("inside"),
        fp.distinct_shingles(fp.merged(F.col("a"), F.col("b"))).alias("n")).first()
    assert row.near == pytest.approx(overlap(shingles(one), shingles(other)), abs=0.15)
    assert row.inside == pytest.approx(len(shingles(one) & shingles(other)) / len(shingles(one)), abs=0.2)
    assert row.n == pytest.approx(len(both), rel=0.3)


def test_groups_merge_to_the_lowest_hashes_of_all_their_texts(spark):
    rows = [(i % 3 or None, t) for i, t in enumerate(made_up(40))] + [(7, ""), (7, None)] + [(1, made_up(40)[1])] * 50
    sketched = spark.createDataFrame(rows, "source int, text string").withColumn("fingerprint", fp.fingerprint(F.col("text")))
    want = {}
    for r in sketched.collect():
        want[r.source] = want.get(r.source, set()) | set(r.fingerprint)
    got = {r.source: r.fingerprint for r in fp.merge_groups(sketched, "source").collect()}
    assert got == {k: sorted(v)[:fp.SIZE] for k, v in want.items()}
