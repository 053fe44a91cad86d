"""Document fingerprints: bottom-k sketches of word shingles.

A text's fingerprint is the sorted list of the ``size`` lowest hashes among its distinct
shingles. It is all that later questions need: how alike two texts are, how much of one
the other contains, how many distinct shingles there are. The fingerprint of several
texts or parts together follows from theirs alone, so corpora can be sketched piece by
piece. All work is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuarium.llm.quality import let, word_list

WIDTH = 5            # words in a shingle
SIZE = 128           # hashes in a fingerprint; estimates are off by about 4 percent points
LOWEST = -(1 << 63)  # hashes spread evenly from here over 2^64 numbers


def _lowest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, size)


def fingerprint(text: Column, width: int = WIDTH, size: int = SIZE) -> Column:
    """The lowest hashes of a text's distinct shingles of ``width`` words, in order.

    Words are separated by ASCII white space and compared in lower case. A text of fewer
    words has one shingle, all its words; a null text or one without words has none.
    """
    def shingles(hashes: Column) -> Column:
        return F.when(F.size(hashes) < width, F.filter(F.array(F.xxhash64(hashes)), lambda h: F.size(hashes) > 0)).otherwise(
            F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0))),
                        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + j) for j in range(1, width)))))

    return _lowest(F.array_distinct(let(F.transform(word_list(F.lower(text)), lambda w: F.xxhash64(w)), shingles)), size)


def merged(one: Column, other: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts together."""
    return _lowest(F.array_union(one, other), size)


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """How many distinct shingles there are: exact below ``size``, else estimated from the highest hash kept."""
    share = (F.element_at(sketch, -1).cast("double") - float(LOWEST)) / 2.0 ** 64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the distinct shingles of both texts that both have; 1 for two without any."""
    def shared(both: Column) -> Column:
        common = F.size(F.array_intersect(F.array_intersect(one, other), both))
        return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))

    return let(merged(one, other, size), shared)


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second has too; 1 if it has none."""
    both = distinct_shingles(merged(one, other, size), size)
    return F.when(F.size(one) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), resemblance(one, other, size) * both / distinct_shingles(one, size)))


def as_text(sketch: Column) -> Column:
    """A fingerprint as text, eight bytes a hash in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def merge_groups(sketches: DataFrame, by: str, size: int = SIZE) -> DataFrame:
    """(by, fingerprint): the fingerprint of all rows of each group together.

    ``sketches`` has ``by`` and ``fingerprint``. Equal hashes are dropped and all but a
    group's lowest are left behind before rows move, so that a group of any size costs a
    task no more than ``size`` hashes from every other. Null is a group of its own; groups
    without shingles have an empty fingerprint.
    """
    hashes = sketches.select(by, F.explode_outer("fingerprint").alias("_hash")).distinct()
    first = Window.partitionBy(by).orderBy(F.asc_nulls_last("_hash"))
    return (hashes.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= size)
            .groupBy(by).agg(F.sort_array(F.collect_list("_hash")).alias("fingerprint")))


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most ``key``, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    listed = F.lit(bounds)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(listed, at + step - 1) <= key, at + step).otherwise(at)) if bounds else F.lit(0)


def in_id_order(docs: DataFrame) -> tuple[DataFrame, Window]:
    """``docs`` (doc_id, text) in ranges of ids, and the window in which each row sees the next one.

    The first row of every range is also in the range before, and the first of all in the
    last; these extra rows have ``_guest`` = 1. So no range needs another, and texts move
    once. Rows are ordered by doc_id, a null one first, then by text.
    """
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = docs.select(F.percentile_approx(key, shares, 20 * ranges)).first()[0]
    keyed = docs.select("doc_id", "text", key.alias("_key")).withColumn("_range", _range_of(F.col("_key"), sorted(set(bounds or []))))
    every = Window.orderBy("_range")  # one row per range
    firsts = keyed.groupBy("_range").agg(F.min("_key").alias("_first")).select(
        "_first", F.coalesce(F.lag("_range").over(every), F.max("_range").over(Window.partitionBy())).alias("_reader"))
    places = F.filter(F.array(F.struct(F.col("_range"), F.lit(0).alias("_guest")), F.struct(F.col("_reader").alias("_range"), F.lit(1).alias("_guest"))),
                      lambda place: place["_range"].isNotNull())
    placed = (keyed.join(F.broadcast(firsts), F.col("_key") == F.col("_first"), "left")
              .select("doc_id", "text", "_key", F.explode(places).alias("_place")).select("doc_id", "text", "_key", "_place.*"))
    return placed.repartition("_range"), Window.partitionBy("_range").orderBy("_guest", "_key", "text")


def compare_with_next(docs: DataFrame, width: int = WIDTH, size: int = SIZE) -> DataFrame:
    """Fingerprint every text, and show how it changes when its second half is replaced.

    The replacement is the start of the next document by doc_id (after the last comes the
    first), of as many characters, or all if it is shorter. One row per row of ``docs``
    (doc_id, text): doc_id, n_chars, edited (the new text), fingerprint,
    edited_fingerprint, near_edited and near_next (resemblance to the edited and to the next text).

    Null texts count as empty. Repeated ids, null ones included, follow each other by their
    texts. A single document is its own next one. Other columns are ignored.
    """
    placed, order = in_id_order(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half), F.substring(F.col("_next.text"), F.lit(1), half))
    return (placed.withColumn("fingerprint", fingerprint(F.col("text"), width, size))
            .withColumn("_next", F.lead(F.struct("text", "fingerprint")).over(order)).where("_guest = 0")
            .withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited"), width, size))
            .select("doc_id", F.char_length("text").cast("long").alias("n_chars"), "edited", "fingerprint", "edited_fingerprint",
                    resemblance(F.col("fingerprint"), F.col("edited_fingerprint"), size).alias("near_edited"),
                    resemblance(F.col("fingerprint"), F.col("_next.fingerprint"), size).alias("near_next")))
