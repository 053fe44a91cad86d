"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to whole numbers. The index holds blocks of vectors; of a block,
each component is stored as bitmaps, one per binary digit, with one bit per vector. A
query adds the slices that its own digits select, with bitmap arithmetic, and gets the
scores of the whole block as slices again. The best rows are read off from the highest
slice down; rows that tie at the boundary are settled by their ids.

The index and the queries are dealt into parts, and a task answers one part of the
queries from one part of the index. Neither side is broadcast or copied for the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuarium.session import ensure_checkpoint_dir

BLOCK = 65_536        # vectors in an index block
QUERIES = 128         # queries answered together
PARTS = 100           # most parts of the index, and of the queries
INDEX = "ids binary, low binary, bits binary"
RESULT = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, q): floor(scale * x) of every component, for complete finite vectors."""
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    whole = F.forall("numbers", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("numbers"))
            .where(F.col("vec_id").isNotNull() & F.col("numbers").isNotNull() & whole)
            .select("vec_id", F.transform("numbers", lambda x: F.floor(x * scale)).alias("q")).distinct())


def slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps [component, digit, word] of non-negative numbers [vector, component]."""
    digits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
    padded[:, :len(values)] = values.T
    bitmaps = np.empty((len(padded), digits, padded.shape[1] // 8), np.uint8)
    for digit in range(digits):
        bitmaps[:, digit] = np.packbits((padded >> digit & 1).astype(np.uint8), axis=1, bitorder="little")
    return bitmaps.view(np.uint64)


def index_block(rows: pa.Table) -> pa.Table:
    """The index row of a block: its ids in order, each component's minimum, and the slices above it."""
    ids = rows["vec_id"].to_numpy()
    order = np.argsort(ids)
    vectors = rows["q"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
    low = vectors.min(0)
    return pa.table({"ids": [ids[order].tobytes()], "low": [low.tobytes()], "bits": [slices(vectors - low).tobytes()]})


def add_slices(terms: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum of bitmaps, ``terms[w]`` holding those worth 2^w, as one bitmap per digit.

    Three bitmaps of one worth become one of that worth and one of twice it.
    """
    total, w = [], 0
    while w < len(terms):
        column = terms[w]
        if w + 1 == len(terms) and len(column) > 1:
            terms.append([])
        while len(column) > 2:
            a, b, c = column.pop(), column.pop(), column.pop()
            half = a ^ b
            column.insert(0, half ^ c)
            terms[w + 1].append(a & b | half & c)
        if len(column) == 2:
            a, b = column
            terms[w + 1].append(a & b)
            column = [a ^ b]
        total.append(column[0] if column else None)
        w += 1
    return total


def best_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest sums among allowed rows, with all that tie at the end."""
    sure, open_rows = np.zeros_like(allowed), allowed
    for digit in reversed(total):
        if digit is None:
            continue
        higher = sure | open_rows & digit
        n = int(np.bitwise_count(higher).sum())
        if n > k:
            open_rows = open_rows & digit
        else:
            sure, open_rows = higher, open_rows & ~digit
            if n == k:
                open_rows = np.zeros_like(allowed)
                break
    return np.flatnonzero(np.unpackbits((sure | open_rows).view(np.uint8), bitorder="little"))


def sums_at(total: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """The sums of the rows at these positions."""
    found = np.zeros(len(rows), np.int64)
    for digit, bitmap in enumerate(total):
        if bitmap is not None:
            found += (bitmap[rows // 64] >> (rows % 64).astype(np.uint64) & 1).astype(np.int64) << digit
    return found


def _search(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, low: np.ndarray, index: np.ndarray, k: int) -> Iterator[tuple]:
    everyone = slices(np.ones((len(ids), 1), np.int64))[0, 0]
    for query, query_id in zip(queries, query_ids, strict=True):
        terms: list[list[np.ndarray]] = [[] for _ in range(index.shape[1] + int(np.abs(query).max(initial=0)).bit_length())]
        for component, weight in enumerate(query.tolist()):
            # a negative weight adds the complement of the component instead
            bitmaps = index[component] if weight >= 0 else ~index[component]
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    for digit, bitmap in enumerate(bitmaps):
                        terms[shift + digit].append(bitmap)
        allowed = everyone.copy()
        own = int(np.searchsorted(ids, query_id))
        if own < len(ids) and ids[own] == query_id:
            allowed[own // 64] &= ~np.uint64(1 << own % 64)
        total = add_slices(terms)
        rows = best_rows(total, allowed, k)
        # what the minima add to every sum, less what the complements added
        score = sums_at(total, rows) + query @ low + np.minimum(query, 0).sum() * ((1 << index.shape[1]) - 1)
        best = np.lexsort((ids[rows], -score))[:k]
        yield from ((int(query_id), int(ids[rows[i]]), int(score[i])) for i in best)


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding; rows for which ``is_query`` (a condition on
    vec_id) holds are the queries. Components are quantised to floor(scale * x). Returns
    query_id, rank (from 1), vec_id and score; equal scores go by the smaller vec_id.

    Rows whose id or vector is null, or whose vector holds a null or non-finite
    component, take no part; exact repeats count once. With fewer than k others all are
    returned. All vectors must have the same length. Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = quantised(vectors, scale).checkpoint()
    n = rows.count()
    blocks = max(1, -(-n // BLOCK))
    index = (rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .applyInArrow(index_block, INDEX).repartition(min(blocks, PARTS)))
    asked = rows.where(is_query)
    groups = max(1, -(-asked.count() // QUERIES))
    queries = (asked.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).alias("group"))
               .agg(F.collect_list(F.struct("vec_id", "q")).alias("queries"))
               .select("queries").repartition(min(groups, PARTS)))
    # without the hint, Spark may send all queries through the driver
    pairs = index.hint("shuffle_replicate_nl").crossJoin(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, low, bits = (np.frombuffer(batch[c][i].as_buffer(), t)
                                  for c, t in (("ids", np.int64), ("low", np.int64), ("bits", np.uint64)))
                asked = batch["queries"].slice(i, 1).flatten()
                asked_ids = asked.field("vec_id").to_numpy()
                asked_q = asked.field("q").flatten().to_numpy().reshape(len(asked_ids), -1)
                slices_of = bits.reshape(len(low), -1, -(-len(ids) // 64))
                found = list(zip(*_search(asked_q, asked_ids, ids, low, slices_of, k), strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found],
                                                 names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, RESULT).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
