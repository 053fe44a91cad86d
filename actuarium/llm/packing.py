"""Best-fit packing of tokenised documents into sequences of a fixed length.

Packing proceeds in bulk-synchronous rounds, from the longest documents to the
shortest. Documents and gaps (sequences with room) are held in order of size. In a
round, all waiting documents of the largest size look for the tightest gaps that take
them; those that want the same gaps are served by rank and the rest move on to wider
gaps or open new sequences. Then the gaps shrink, and the next round begins.

Sizes are whole numbers up to the sequence length, so documents of one size, and
sequences with equal room, are interchangeable: rounds move runs of them (a size and a
count), never single rows. The rows take their places in one distributed pass, each by
its rank among the documents of its size. What the driver holds is bounded by the
sequence length, not by the corpus.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuarium.session import ensure_checkpoint_dir

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "part int, turn long")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file; the end-of-text mark is one token."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str, tokenizer: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a text as unsigned 32-bit numbers."""
    special = "all" if END_OF_TEXT in text else set()
    return tokenizer.encode_to_numpy(text, allowed_special=special, disallowed_special=())


def cut(docs: DataFrame, vocabulary: str, capacity: int, closing_id: int) -> DataFrame:
    """Token pieces of every document, without their text.

    Only documents of more than ``capacity`` tokens are cut: the first piece takes
    what is over, all others are full. ``turn`` numbers the pieces of one length
    within one input partition, ``part``.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = encoder(vocabulary), TaskContext.get().partitionId()
        turns: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.append(token_ids(text or "", tokenizer), np.uint32(closing_id)).astype("<u4")
                ends = list(range(len(ids), 0, -capacity))[::-1]
                for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
                    size = end - start
                    rows.append((doc_id, piece, start, size, crc32(ids[start:end].tobytes()), part, turns[size]))
                    turns[size] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    kinds = {"long": pa.int64(), "int": pa.int32()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, PIECES.split(", "))])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECES)


def match_rounds(waiting: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Match all documents with gaps, given how many documents there are of each size.

    Returns runs (size, first rank, count, first sequence, offset): the documents of
    that size and those ranks go to consecutive sequences, all at the same offset.
    """
    gaps: list[tuple[int, int, int]] = []  # (room, first sequence, count), by room
    sequences, runs = 0, []
    for size in sorted(waiting, reverse=True):
        served, left = 0, waiting[size]
        while left:
            tightest = bisect_left(gaps, (size,))
            if tightest == len(gaps):
                opened = -(-left // (capacity // size))
                gaps.append((capacity, sequences, opened))
                sequences += opened
            room, first, count = gaps.pop(tightest)
            n = min(count, left)
            runs.append((size, served, n, first, capacity - room))
            served, left = served + n, left - n
            if n < count:
                insort(gaps, (room, first + n, count - n))
            if room > size:
                insort(gaps, (room - size, first, n))
    return runs


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024, closing_id: int = 2) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is a tokenizer's rank file, readable on every executor. Each text is
    followed by ``closing_id``. One row per piece: doc_id, piece (from 0), start (tokens
    of the document before it), length, ids_crc32 (checksum of its ids as little-endian
    unsigned 32-bit numbers), sequence_id, offset (its place in the sequence).

    Only documents of more than ``capacity`` tokens are cut; their first piece takes what
    is over. Null and empty texts are just the closing id. Repeated rows are packed each
    by itself. Other columns are ignored. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = cut(docs, vocabulary, capacity, closing_id).checkpoint()
    held = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    waiting = {r.length: r.n for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places: dict[int, list] = defaultdict(list)
    for size, *run in match_rounds(waiting, capacity):
        places[size].append(run)
    shared = docs.sparkSession.sparkContext.broadcast({s: np.array(r).T for s, r in places.items()})

    def take_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        for batch in batches:
            size, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            sequence, offset = np.empty_like(size), np.empty_like(size)
            for s in np.unique(size):
                at = size == s
                first_rank, _, first, off = runs[s]
                run = np.searchsorted(first_rank, rank[at], "right") - 1
                sequence[at], offset[at] = first[run] + rank[at] - first_rank[run], off[run]
            kept = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=columns)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = held.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (pieces.join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("turn"))
            .drop("part", "turn", "first")
            .mapInArrow(take_places, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long"))
