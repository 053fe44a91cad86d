"""What each stage of the corpus pipeline does to a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_text_operators import texts

INSULTS = ["blorgface", "snivelwit", "grunkhead"]  # invented for this test


def corpus(spark, folder):
    """Documents by what should happen to them, as ranges of ids."""
    rng = random.Random(11)
    clean = [t for t in texts(400, 21) if len(t.split()) >= 60][:200]
    toxic = [f"{t} {rng.choice(INSULTS)} {t[:40]}" for t in texts(60, 22)]
    copies = [*clean[:10], *(f"{t} more" for t in clean[10:20])]
    personal = [f"{t} write to someone{i}@example.org" for i, t in enumerate(clean[180:])]
    poor = [None, "", "short", "same words again " * 60]
    groups, rows = {}, []
    for name, group in dict(clean=clean[:180], toxic=toxic, copies=copies, personal=personal, poor=poor).items():
        groups[name] = set(range(len(rows), len(rows) + len(group)))
        rows += group
    docs = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(rows)]
    docs.append(docs[50])  # a repeated row
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in groups["toxic"]), int(i in groups["toxic"])) for i in groups["clean"] | groups["toxic"] | groups["personal"]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return groups


def test_every_stage_takes_effect(spark, scratch):
    groups = corpus(spark, scratch)
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        after = spark.read.parquet(f"{scratch}/{number}")
        assert number == 4 or after.columns == docs.columns
        left.append({r.doc_id for r in after.select("doc_id").collect()})
        docs = after
    every = set().union(*groups.values())
    assert left[0] == every - groups["toxic"]
    assert left[1] == left[0] - groups["poor"]
    assert left[2] == left[1] - groups["copies"]  # the first of each group stays
    assert left[3] == left[2] == left[4]
    unique = spark.read.parquet(f"{scratch}/2")
    masked = {r.doc_id: r for r in spark.read.parquet(f"{scratch}/3").collect()}
    assert unique.count() == len(masked) == len(left[2])
    for r in unique.collect():
        assert masked[r.doc_id].n_chars == len(masked[r.doc_id].text)
        assert masked[r.doc_id].text == (r.text.rsplit(" ", 1)[0] + " <email>" if r.doc_id in groups["personal"] else r.text)
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_an_empty_corpus_gives_no_sequences(spark, scratch):
    corpus(spark, f"{scratch}/full")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{scratch}/full/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
