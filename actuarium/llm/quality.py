"""Quality rules for documents: how much a text resembles trusted ones.

A text's tokens and pairs of neighbouring tokens are hashed into buckets. Two
multinomials over the buckets, one of trusted texts and one of the whole corpus, give
each text a log-likelihood ratio; divided by the number of n-grams it says whether the
text is more like the trusted ones than the corpus is. The verdict is a fixed threshold
on that score, beside plain rules on length and repetition. All work is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
LEAST_SCORE = -0.25
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of a text's words
SPACE = r"[\x20\x09-\x0D]"
PUNCTUATION = r"""!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~"""
TOKEN = rf"[^\s{PUNCTUATION}]+|[{PUNCTUATION}]+"


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Each window is one number: the high bits of its hash, then its place. Sorted, equal
    windows are neighbours (whole hashes are compared). Their places, sorted again, each
    add the words that the next place does not cover.
    """
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def places(hashes: Column) -> Column:
        bits = F.when(F.size(hashes) < 1 << 20, 20).otherwise(31)
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def repeated(sorted_windows: Column) -> Column:
            def same(one: Column, other: Column) -> Column:
                return F.get(hashes, one.bitwiseAND(low).cast("int")) == F.get(hashes, other.bitwiseAND(low).cast("int"))

            near = F.filter(sorted_windows, lambda w, i: (
                (w.bitwiseXOR(F.get(sorted_windows, i + 1)) <= low) & (w.bitwiseXOR(F.get(sorted_windows, i + 1)) >= 0))
                | ((w.bitwiseXOR(F.get(sorted_windows, i - 1)) <= low) & (w.bitwiseXOR(F.get(sorted_windows, i - 1)) >= 0)))
            return let(near, lambda n: F.sort_array(F.transform(
                F.filter(n, lambda w, i: same(w, F.get(n, i + 1)) | same(w, F.get(n, i - 1))),
                lambda w: w.bitwiseAND(low))))

        packed = F.transform(hashes, lambda h, i: h.bitwiseOR(low).bitwiseXOR(low).bitwiseOR(i))
        return let(F.sort_array(packed), repeated)

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    return let(let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), places), covered)


def plain_rules(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A text fails with fewer than 50 words or with more than half of them repeated.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumn("_words", word_list(F.col("text")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return (counted
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", repeated_words(F.col("_words")))
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
            .drop("_words"))


def tokens(text: Column) -> Column:
    """Runs of letters and digits, and runs of punctuation."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))


def bucket(*ngram: Column) -> Column:
    """The bucket of one token, or of a token and the next; a text's last pair has no second."""
    return F.xxhash64(*ngram).bitwiseAND(BUCKETS - 1).cast("int")


def bucket_weights(docs: DataFrame, trusted: DataFrame, max_trusted: int = 20_000) -> DataFrame:
    """One row, one array: each bucket's log ratio of its share in trusted and in all texts.

    All of ``docs`` count for the corpus. Trusted texts are those whose doc_id is in
    ``trusted``; of more than ``max_trusted`` ids, those with the lowest hash are taken,
    which keeps the broadcast small. Each count starts from one half. If no text is
    trusted, there is nothing to resemble and all ratios are 0.
    """
    ids = (trusted.select(F.col("doc_id").alias("_trusted")).where("_trusted is not null").distinct()
           .orderBy(F.xxhash64("_trusted"), "_trusted").limit(max_trusted))
    counts = (docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("_trusted"), "left")
              .select("_trusted", tokens(F.col("text")).alias("t"))
              .select("_trusted", F.explode(F.arrays_zip("t", F.slice("t", 2, F.greatest(F.size("t"), F.lit(1))).alias("next"))).alias("n"))
              .select("_trusted", F.explode(F.array(bucket(F.col("n.t")), bucket(F.col("n.t"), F.col("n.next")))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("_trusted").alias("n_trusted")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").na.fill(0)
    rows = F.array_sort(F.collect_list(F.struct("bucket", "n", "n_trusted")))
    share = [f"ln((x.{n} + 0.5) / (total.{n} + {BUCKETS / 2}))" for n in ("n_trusted", "n")]
    return (filled.agg(rows.alias("rows"), F.struct(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
                       .alias("total"))
            .select(F.expr(f"transform(rows, x -> if(total.n_trusted = 0, 0D, {share[0]} - {share[1]}))").alias("weights")))


def judge(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Add the plain rules' columns, ``score`` and ``kept`` to every row of ``docs``.

    ``score`` is the text's log-likelihood ratio per n-gram; ``kept`` is true for texts
    that pass the plain rules and score at least ``least_score``. A null or empty text
    has no words, fails and scores 0. Repeated rows get the same verdict. Columns of
    these names in the input are replaced. Without trusted texts all score 0, and the plain
    rules alone decide.
    """
    def total(t: Column) -> Column:
        weighed = F.transform(t, lambda w, i: F.get("_weights", bucket(w)) + F.get("_weights", bucket(w, F.get(t, i + 1))))
        return F.aggregate(weighed, F.lit(0.0), lambda a, b: a + b) / F.greatest(2 * F.size(t), F.lit(1))

    score = let(tokens(F.col("text")), total)
    return (plain_rules(docs).withColumn("_weights", bucket_weights(docs, trusted).scalar())
            .withColumn("score", score).drop("_weights")
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)))
