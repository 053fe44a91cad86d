"""Near-duplicate texts by one-permutation MinHash, banding and star-shaped candidates.

Every text becomes its set of word shingles; texts with equal sets form one class. One
hash of each shingle gives both its bin and its rank there; the lowest per bin is the
signature, and an empty bin borrows from another by a fixed random order of its own
(optimal densification). Classes that agree on a whole band of bins share a bucket.

A bucket offers only stars: its members against a few hubs, so the number of pairs grows
with the members, not with their square. Pairs are confirmed on the full sets and joined
into components. A star misses members that are near each other but not near a hub.

So what is left in buckets of several components is settled exactly: two sets that
overlap enough share one of their rarest shingles, so all pairs of different components
that do are tested. Where these are too many, stars with other hubs come first, also from
buckets split by pairs of bands, which keeps only closer classes together, as long as that
links many. Every near pair that shares a bucket thus ends in one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actuarium.session import ensure_checkpoint_dir

BANDS, ROWS = 32, 6   # a pair of similarity 0.8 shares no band once in 16,000 times
BINS = BANDS * ROWS
SPLITS = 2              # partners that each band gets in a later round
WORTHWHILE = 100        # a round of stars that links less than one class in so many is the last
PAIRS = 10_000          # more than so many pairs a class, a millisecond's work, call for stars first
COUNTERS = 1 << 20      # for how often shingles occur; shingles that share one count as equally rare
BROADCAST_BITS = 100_000  # of 150 bytes each
BROADCAST_KEYS = 2_000_000  # of 8 bytes each
NO_ID = (1 << 63) - 1   # stands for a null doc_id in row keys
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ x >> np.uint64(32)) * _MIX
    x = (x ^ x >> np.uint64(32)) * _MIX
    return x ^ x >> np.uint64(32)


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """Row b: how late bin b turns to each bin when it has to borrow."""
    at = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS)
    return np.argsort(np.argsort(_mixed(at + _ODD), axis=1), axis=1)


@lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    return _mixed(np.arange(1, BINS + 1, dtype=np.uint64) * _ODD) | np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles.

    Words are separated by ASCII white space, with A-Z in lower case. A text of fewer
    words than ``width`` has one shingle, all its words; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total = _mixed(total * _ODD + hashes[i:len(words) - width + 1 + i])
    return np.unique(total)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band for a non-empty shingle set."""
    bins = (shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    filled = bins[first].astype(np.int64)
    signature = np.zeros(BINS, np.uint64)
    signature[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        lender = filled[np.argmin(_lenders()[np.ix_(empty, filled)], axis=1)]
        signature[empty] = signature[lender]
    bands = (_mixed(signature) * _factors()).reshape(BANDS, ROWS).sum(1, dtype=np.uint64)
    return _mixed(bands + np.arange(BANDS, dtype=np.uint64) * _ODD).view(np.int64)


def _features(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, text_key, node (its shingle set's hash), n_shingles and bands."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, bands, known = [], [], [], {}
            for text in batch["text"].to_pylist():
                if text not in known:
                    found = shingle_set(text, width)
                    known[text] = (xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63), len(found),
                                   band_keys(found)) if len(found) else (None, 0, None)
                for column, value in zip((nodes, sizes, bands), known[text], strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "node", "n_shingles", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        describe, "doc_id long, text_key long, node long, n_shingles long, bands array<long>")


def _row_key() -> Column:
    """A number for a row's doc_id and text; copies of a text under other ids have others."""
    return F.xxhash64(F.coalesce("doc_id", F.lit(NO_ID)), "text_key")


def _among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose key is wanted; ``wanted`` is a stored column of numbers of the key's name.

    Up to BROADCAST_KEYS keys are sent to the rows; more are joined by a shuffle.
    """
    return rows.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_KEYS else wanted, wanted.columns, "left_semi")


def _shingles(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The full shingle set of the text in each row whose row_key is wanted."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    texts = _among(keyed.select("text", _row_key().alias("row_key")), wanted)
    return texts.select("text").distinct().mapInArrow(collect, "node long, shingles array<long>")


def _stars(members: DataFrame, roots: DataFrame, turn: int, least_percent: int) -> DataFrame:
    """Candidate pairs (a, b, alike): the members (key, node, root, n_shingles) of each bucket with its hubs.

    The hubs are the lowest and the highest node. In the first turn all buckets order the
    nodes alike, so that a large group, which shares many buckets, has few hubs. Later
    turns scramble the nodes by bucket, twice. Members of a hub's component, which ``roots`` (node, root, n_shingles) names,
    are left out. Pairs that are not ``alike`` differ too much in size to be near each other.
    """
    masks = [F.xxhash64("key", F.lit(2 * turn + i)) for i in range(2)] if turn else [F.lit(0).cast("long")]
    ends = {f"{end.__name__}{i}": (end(F.col("node").bitwiseXOR(mask)), mask)
            for i, mask in enumerate(masks) for end in (F.min, F.max)}
    hubs = F.array_distinct(F.array(*(F.col(name).bitwiseXOR(mask) for name, (_, mask) in ends.items())))
    crowded = (members.groupBy("key").agg(*(end.alias(name) for name, (end, _) in ends.items()),
                                          F.min("root").alias("low"), F.max("root").alias("high"))
               .where("low <> high").select("key", F.explode(hubs).alias("hub"))
               .join(roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"), F.col("n_shingles").alias("hub_n")), "hub").checkpoint())
    alike = 100 * F.least("n_shingles", "hub_n") >= least_percent * F.greatest("n_shingles", "hub_n")
    return members.join(crowded, "key").where("root <> hub_root").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"), alike.alias("alike")).distinct()


def _confirmed(pairs: DataFrame, shingles: DataFrame, least_percent: int) -> DataFrame:
    """The stored pairs whose full sets are similar enough."""
    shingles = _among(shingles, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint())
    one, other = (shingles.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(one, "a").join(other, "b").withColumn("shared", shared)
            .where(100 * F.col("shared") >= least_percent * (F.size("of_a") + F.size("of_b") - F.col("shared")))
            .select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """Components of the links (a, b) as (node, root): every node with its smallest one.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours. The links become stars.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.union(edges.select("b", "a"))
        larger = both.where("b > a").join(smallest(both), "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smaller = larger.join(smallest(larger), "a").select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        edges, before = smaller.where("a <> b").distinct().checkpoint(), now


def _pairs_of_bands(bands: Column, turn: int) -> Column:
    """Keys of every band, alone and joined with others, which each turn changes."""
    def turned(step: int) -> Column:
        return F.concat(F.slice(bands, step + 1, BANDS - step), F.slice(bands, 1, step))

    return F.flatten(F.array(bands, *(F.zip_with(bands, turned(step), lambda x, y: F.xxhash64(x, y))
                               for step in (1 + i % (BANDS - 1) for i in range(SPLITS * turn, SPLITS * (turn + 1))))))


def _rooted(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each class's root; one without links is its own."""
    return classes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _unsettled(close: DataFrame, groups: DataFrame) -> DataFrame:
    """The classes in buckets that hold several components."""
    buckets = _rooted(close, groups).select("node", "root", F.explode("bands").alias("key"))
    mixed = buckets.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return close.join(buckets.join(mixed, "key").select("node").distinct(), "node", "left_semi").checkpoint()


def rare_keys(shingles: np.ndarray, often: np.ndarray, least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rare shingles of a non-empty set, one of which it shares with every set that is near
    it, and how many of its shingles are left from each on.

    The shingles stand in order of how often they occur, by the counters ``often``; those
    that occur once are no keys. From the first that two sets have in common, all that they
    share is left in both. Sets of sizes n and m that are near each other share at least
    p (n + m) / (100 + p), and so at least p n / 100; where fewer are left, keys end.
    """
    n = len(shingles)
    seen = often[shingles % np.uint64(COUNTERS)]
    ranked, once = shingles[np.lexsort((shingles, seen))], int(np.count_nonzero(seen == 1))
    keys = ranked[once:n - int(np.ceil(least_percent * n / 100 - 1e-6)) + 1]
    return keys.view(np.int64), n - once - np.arange(len(keys), dtype=np.int32)


def parities(shingles: np.ndarray) -> np.ndarray:
    """1,024 bits, each whether an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their bits differ.
    """
    odd = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _describe_sets(sets: DataFrame, least_percent: int) -> DataFrame:
    """(node, keys, left, bits): the rare keys of stored shingle sets, and their parities."""
    counted = sets.select(F.explode("shingles").alias("s")).groupBy(
        F.col("s").bitwiseAND(COUNTERS - 1).alias("counter")).count().toArrow()
    often = np.zeros(COUNTERS, np.int64)
    often[counted["counter"].to_numpy()] = counted["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(often)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(s, np.int64).view(np.uint64) for s in batch["shingles"].to_pylist()]
            keys, left = zip(*(rare_keys(s, shared.value, least_percent) for s in found), strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array(keys, pa.list_(pa.int64())), pa.array(left, pa.list_(pa.int32())),
                 pa.array(map(parities, found), pa.list_(pa.int64()))], names=["node", "keys", "left", "bits"])

    return sets.mapInArrow(describe, "node long, keys array<long>, left array<int>, bits array<long>").checkpoint()


def _rare_buckets(described: DataFrame, roots: DataFrame) -> DataFrame:
    """Members (key, node, root, n_shingles, left) of the rare keys that several components of
    ``roots`` share, with the key's most frequent component ``main``, its members ``n`` and
    those outside that component, ``n_others``."""
    members = (described.select("node", F.explode(F.arrays_zip("keys", "left")).alias("k"))
               .join(roots.select("node", "root", "n_shingles"), "node")
               .select(F.col("k.keys").alias("key"), "node", "root", "n_shingles", F.col("k.left").alias("left")))
    sizes = members.groupBy("key", "root").count()
    mixed = (sizes.groupBy("key").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.sum("count").alias("n"),
                                      (F.sum("count") - F.max("count")).alias("n_others")).where("n_others > 0"))
    return members.join(mixed, "key").checkpoint()


def _sharing_rare(members: DataFrame, described: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a rare key.

    Only pairs that cannot be near each other are left out, going by their sizes, by what
    is left of both from the key on, and by their parities. In every bucket the members
    outside its most frequent component meet all others, so that a large component never
    meets itself.
    """
    fewer = members.where("root <> main").select("key", *(F.col(c).alias(f"{c}_one") for c in ("node", "root", "n_shingles", "left")))
    enough = (100 + least_percent) * F.least("left", "left_one") >= least_percent * (F.col("n_shingles") + F.col("n_shingles_one"))
    pairs = (members.join(fewer, "key").where("root <> root_one").where(enough)
             .select(F.least("node", "node_one").alias("a"), F.greatest("node", "node_one").alias("b"),
                     (F.col("n_shingles") + F.col("n_shingles_one")).alias("n")).distinct())
    bits = described.select("node", "bits")
    if described.count() <= BROADCAST_BITS:
        bits = F.broadcast(bits)
    one, other = (bits.select(F.col("node").alias(x), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    unlike = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return (pairs.join(one, "a").join(other, "b")
            .where((100 + least_percent) * unlike <= (100 - least_percent) * F.col("n")).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, least_percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are near copies.

    Two texts are linked when their sets of ``width``-word shingles overlap by at least
    ``least_percent`` of their union; components of links form the groups. One row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id of its group), kept
    (doc_id is that id) and text_key (a hash of the text).

    Null texts and texts without words have no shingles and stand alone. Repeated rows
    share a group, and all rows with the group's smallest id are kept. A null doc_id
    never names a group, unless all its members' ids are null. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    features = _features(docs, width).checkpoint()
    classes = features.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min(_row_key()).alias("row_key"),
        F.min("n_shingles").alias("n_shingles"), F.min("bands").alias("bands")).checkpoint()
    single = classes.withColumn("root", F.col("node"))
    stars = _stars(single.select("node", "root", "n_shingles", F.explode("bands").alias("key")), single, 0, least_percent).checkpoint()
    near = stars.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    close = classes.join(near, "node").checkpoint()  # all that a later round can link
    shingles = _shingles(docs, close.select("row_key"), width).checkpoint()
    tried = stars.where("alike").select("a", "b")
    groups = connected(_confirmed(tried, shingles, least_percent))

    def link(fresh: DataFrame) -> int:
        """Test pairs that were not tried yet, join the components of near ones, and count these."""
        nonlocal groups, tried
        fresh = fresh.join(tried, ["a", "b"], "left_anti").checkpoint()
        more = _confirmed(fresh, shingles, least_percent).checkpoint()
        tried, found = tried.union(fresh), more.count()
        if found:
            groups = connected(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
        return found

    rooted = _rooted(_unsettled(close, groups), groups).checkpoint()
    least = rooted.count() / WORTHWHILE
    described = _describe_sets(_among(shingles, rooted.select("node")), least_percent)
    for turn in count(1):
        rare = _rare_buckets(described, rooted)
        pairs = rare.where("root <> main").agg(F.sum("n")).first()[0] or 0
        if pairs <= PAIRS * WORTHWHILE * least:
            break
        members = rooted.select("node", "root", "n_shingles", F.explode(_pairs_of_bands(F.col("bands"), turn)).alias("key"))
        linked = link(_stars(members, rooted, turn, least_percent).where("alike").select("a", "b"))
        rooted = _rooted(rooted.drop("root"), groups).checkpoint()
        if linked <= least:
            rare = _rare_buckets(described, rooted)
            break
    link(_sharing_rare(rare, described, least_percent))

    rooted = _rooted(close, groups).select("node", "first_id", "root")
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = rooted.join(named, "root").select("node", "component_id")
    by_class = classes.select("node", "first_id").join(linked, "node", "left").select(
        "node", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint()
    return (features.select("doc_id", "n_shingles", "text_key", "node").join(by_class, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key"))


def one_per_group(docs: DataFrame, width: int = 5, least_percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, with one row of each near-duplicate group.

    The row with the smallest doc_id stays. Texts without words stand alone; exact
    repeats of them, with the same id, stay once too.
    """
    found = near_duplicates(docs, width, least_percent).where("kept")
    alone = F.when(F.col("n_shingles") == 0, F.col("text_key"))
    stay = found.groupBy("doc_id", alone.alias("_alone")).agg(F.min("text_key").alias("_key")).select(
        F.col("doc_id").alias("_id"), "_key")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    match = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    return keyed.join(stay, match, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
