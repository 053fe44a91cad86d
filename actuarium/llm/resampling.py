"""Importance resampling: draw the documents that look most like a target corpus.

Runs of one to three words are hashed into buckets. How much more often a bucket occurs
in the target than in the documents is its gain, and a document's weight is the sum over
its features. Random noise that depends on the id alone turns the highest scores into a
weighted draw without replacement.

The cut is found without sorting: every partition names the median of the scores that
are still open, and the median of these, weighted by how many each stands for, splits
them. At least a quarter falls away each time, until one score is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuarium.session import ensure_checkpoint_dir

BUCKETS = 10_000
RUN = 3               # words in the longest feature
BLOCK = 200           # texts whose features are held at once
LAST_ID = (1 << 63) - 1  # stands for a null id
# Upper case to lower case; every other ASCII character that is no digit or letter parts words.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """[d, n, byte, value]: what a CRC-32 with this value in that byte becomes after n * 64^d zero bytes."""
    one = np.array([crc32(bytes([i])) ^ crc32(b"\0") for i in range(256)], np.uint32)

    def zero_byte(crc: np.ndarray) -> np.ndarray:
        return one[crc & 255] ^ crc >> np.uint32(8)

    def apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
        return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]

    start = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    step, tables = zero_byte(start), []
    for _ in range(6):
        rows = [start]
        for _ in range(64):
            rows.append(apply(step, rows[-1]))
        tables.append(rows[:64])
        step = rows[64]
    return np.array(tables, np.uint32)


def _extended(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """The part that texts with these CRCs have in the CRC of the text with ``n_bytes`` more."""
    for table in _shifts():
        n = n_bytes & 63
        crc = table[n, 0, crc & 255] ^ table[n, 1, crc >> 8 & 255] ^ table[n, 2, crc >> 16 & 255] ^ table[n, 3, crc >> 24]
        n_bytes = n_bytes >> 6
        if not n_bytes.any():
            break
    return crc


def feature_buckets(texts: list[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of many texts at once: each one's text and bucket, and every text's number of words.

    A bucket is the CRC-32 of the feature's words, joined by single spaces, modulo
    ``buckets``. CRCs of runs are put together from those of their words.
    """
    words, counts = [], []
    for text in texts:
        found = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()
        words += found
        counts.append(len(found))
    owner = np.repeat(np.arange(len(texts)), counts)
    own = np.fromiter(map(crc32, words), np.uint32, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    spaced = _extended(np.full(len(words), crc32(b" "), np.uint32), sizes) ^ own
    runs, owners, run = [own], [owner], own
    for more in range(1, RUN):
        run = _extended(run[:-1], sizes[more:] + 1) ^ spaced[more:]
        inside = owner[more:] == owner[:len(owner) - more]
        runs.append(run[inside])
        owners.append(owner[more:][inside])
    return np.concatenate(owners), np.concatenate(runs) % np.uint32(buckets), np.array(counts, np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield batch.slice(at, BLOCK)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in _blocks(batches):
            total += np.bincount(feature_buckets(batch["text"].to_pylist(), buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's share in the target and in the documents, rounded down."""
    ratio = (target + 1) * (docs.sum() + float(len(docs))) / ((docs + 1) * (target.sum() + float(len(docs))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; a text without words weighs 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            owner, bucket, words = feature_buckets(batch["text"].to_pylist(), len(shared.value))
            n = np.bincount(owner, minlength=batch.num_rows)
            weight = np.zeros(batch.num_rows, np.int64)
            np.add.at(weight, owner, shared.value[bucket])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (words, n, weight))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weights, "doc_id long, n_words long, n_features long, weight long")


def _medians(keys: DataFrame, low: tuple | None, pivot: tuple | None, high: tuple | None) -> list:
    """Per partition and side of the pivot: how many keys are open there, and their median.

    Keys (score, id) are in order of drawing. Open are those after ``low`` and before ``high``.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [(b["score"].to_numpy(), b["id"].to_numpy()) for b in batches]
        if not read:
            return
        score, at = map(np.concatenate, zip(*read, strict=True))

        def before(key: tuple) -> np.ndarray:
            return (score > key[0]) | (score == key[0]) & (at < key[1])

        def same(key: tuple) -> np.ndarray:
            return (score == key[0]) & (at == key[1])

        still = np.ones(len(score), bool)
        if low:
            still &= ~before(low) & ~same(low)
        if high:
            still &= before(high)
        sides = {0: still & before(pivot), 1: still & same(pivot), 2: still & ~before(pivot) & ~same(pivot)} if pivot else {0: still}
        for side, rows in sides.items():
            if n := int(rows.sum()):
                s, i = score[rows], at[rows]
                middle = np.lexsort((i, -s))[n // 2]
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (side, n, s[middle], i[middle])],
                                                 names=["side", "n", "score", "id"])

    return keys.mapInArrow(split, "side long, n long, score long, id long").collect()


def cutoff(keys: DataFrame, n: int) -> tuple[int, int] | None:
    """The n-th key (score, id) by falling score, then rising id; None for n = 0.

    ``keys`` must be stored, as it is read once per step. The driver gets one median per
    partition and side.
    """
    low = pivot = high = None
    while n > 0:
        found = _medians(keys, low, pivot, high)
        if pivot:
            sizes = [sum(r["n"] for r in found if r["side"] == side) for side in range(3)]
            if sizes[0] < n <= sizes[0] + sizes[1]:
                return pivot
            side = 0 if n <= sizes[0] else 2
            if side:
                n, low = n - sizes[0] - sizes[1], pivot
            else:
                high = pivot
            found = [r for r in found if r["side"] == side]
        ordered = sorted(found, key=lambda r: (-r["score"], r["id"]))
        half = np.searchsorted(np.cumsum([r["n"] for r in ordered]), sum(r["n"] for r in ordered) / 2)
        pivot = (ordered[half]["score"], ordered[half]["id"])
    return None


def numbered(rows: DataFrame, *order, name: str = "rank") -> DataFrame:
    """Add each row's place (from 1) in the given order; sorted in ranges, not in one task."""
    place = F.monotonically_increasing_id()
    ranged = rows.orderBy(*order).withColumn("_at", place).checkpoint()
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = ranged.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (ranged.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_part", "_start", "_at"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the texts with enough words, those like the target first.

    ``docs`` has doc_id and text, ``target`` has text. One row per row of ``docs``: doc_id,
    n_features, weight, score (weight plus noise) and rank (1, 2, 3, ... by falling score,
    ties by the smaller doc_id; null where not drawn). The same seed draws the same rows.

    Null texts and texts without words have no features and weigh 0. Repeated rows count
    and are drawn one by one. Null ids come last among ties. Without a target text, or
    without documents, every bucket counts as if seen once. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = (weigh(docs, gain).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even))))
              .withColumn("id", F.coalesce("doc_id", F.lit(LAST_ID))).checkpoint())
    able = scored.where(F.col("n_words") >= least_words)
    n = percent * able.count() // 100
    last = cutoff(able.select("score", "id"), n)
    result = ["doc_id", "n_features", "weight", "score", "rank"]
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(result)
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > last[0]) | (F.col("score") == last[0]) & (F.col("id") <= last[1]))
    ranked = numbered(scored.where(drawn), F.desc("score"), "id")
    # Repeats of the last row drawn may be more than there is room for.
    return (ranked.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank"))).select(result)
            .union(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(result)))
