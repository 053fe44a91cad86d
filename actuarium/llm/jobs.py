"""The operators applied to the standard tables of a data folder.

Every job takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``pages.parquet``, and works on whole
tables. Tokenizer files are taken from the folder that TOKENIZER_DIR names, which must
exist on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuarium.llm import (
    fingerprints,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    resampling,
    sentence_pieces,
    top_k,
    toxicity,
    url_filter,
    whitening,
)

# Host and path rules: the longest that fits a URL decides.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
# Unwanted sites, blocked under every top-level domain in use where no rule decides.
BLOCKED_SITES = ["adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
BLOCKED_HOSTS = [f"{site}.example.{domain}" for site in BLOCKED_SITES for domain in ("com", "net", "org")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model, "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and lines that are known licence texts."""
    return licenses.find_licenses(table(spark, data_dir, "documents"), licenses.known_digests(spark))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = table(spark, data_dir, "documents")
    model = tokenizer_file("piece_bpe_32k.model")
    return sentence_pieces.encode_texts(docs, model, decoded=True).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.md5("text").alias("decoded_md5"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    trusted = table(spark, data_dir, "labels").where("quality = 1")
    return quality.judge(table(spark, data_dir, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 percent."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), width=2, least_percent=80).select(
        "doc_id", "n_shingles", "component_id", "kept")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document, counted and listed by kind and place."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    fixed = F.filter("spans", lambda s: s["kind"] != "secret")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.FORMATS),
                        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_k.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every page's URL: by rule, else by the list of blocked hosts.

    Rules meet hosts as written in the URL; blocked hosts also with a port or login.
    """
    listed = spark.createDataFrame(
        [(*rule, 1, True) for rule in URL_RULES] + [(host, "", "block", 0, False) for host in BLOCKED_HOSTS],
        "host string, path string, verdict string, priority int, as_written boolean")
    return url_filter.judge_urls(table(spark, data_dir, "pages"), listed).select(
        "page_id", "host", "path", F.when(F.col("priority") == 1, F.col("entry")).alias("rule"), "verdict")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    found = fingerprints.compare_with_next(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next",
        fingerprints.distinct_shingles(F.col("fingerprint")).alias("distinct_shingles"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five percent of the documents, drawn by their likeness to the benchmark's texts."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 16 leading components, whitened."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))
