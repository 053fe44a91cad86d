"""URL verdicts from lists of hosts and paths, by a blocked Bloom filter and a hash join.

A list entry names a host, with all its subdomains, and the beginning of a path. Every
canonical URL is looked up under all keys that could name it. A Bloom filter whose
blocks are single 64-bit numbers drops nearly all keys that no list holds; the rest meet
the list itself in an exact join, which removes the filter's false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_BLOCKS = 1 << 21   # 16 MB; longer lists let more keys through to the exact join
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it has no ``://``."""
    known = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(known, PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(known, PARTS, 2)


def site(host: Column) -> Column:
    """The canonical host: without login, port and trailing dots, which all lead to the same site."""
    return F.regexp_replace(host, r"^.*@|\.*(?::[0-9]*)?$", "")


def read_list(spark: SparkSession, path: str, verdict: str = "block") -> DataFrame:
    """Entries for ``judge_urls`` from text files with one host or URL a line.

    Lines in the form of a hosts file (an address, then the host) count too. Blank lines
    and what follows a ``#`` are left out; entries are canonical and each is given once.
    """
    line = F.trim(F.regexp_replace("value", r"(?:^|\s)#.*$|\t", " "))
    entry = F.regexp_replace(line, r"^(?:0\.0\.0\.0|127\.0\.0\.1|::1?) +", "")
    host, start = parts(F.when(entry.contains("://"), entry).otherwise(F.concat(F.lit("http://"), entry)))
    return (spark.read.text(path).select(site(host).alias("host"), start.alias("path")).where("host <> ''").distinct()
            .select("host", "path", F.lit(verdict).alias("verdict"), F.lit(0).alias("priority"), F.lit(False).alias("as_written")))


def _place(host: Column, path: Column, blocks: int) -> tuple[Column, Column]:
    """A key's block in the filter, and its three bits there."""
    mixed = F.xxhash64(host, path)

    def bit(shift: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"),
                               F.shiftrightunsigned(mixed, shift).bitwiseAND(63).cast("int"))

    return F.pmod(mixed, F.lit(blocks)).cast("int"), bit(46).bitwiseOR(bit(52)).bitwiseOR(bit(58))


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """One row, one column: the filter's blocks as an array."""
    block, bits = _place(F.col("host"), F.col("path"), blocks)
    held = listed.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    every = listed.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    rows = every.join(held, "block", "left").select("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return rows.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "bits"))), lambda x: x["bits"]).alias("filter"))


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Verdict of every page's URL: page_id, host, path, entry (the list's, or null), verdict.

    ``listed`` has host, path, verdict, priority and as_written. An entry fits its host
    and all subdomains if the URL's path starts with the entry's; logins, ports and
    trailing dots are removed from the URL's host first, unless the entry is to meet it
    as written. Of several that fit, the
    highest priority wins, then the longest host and path, then the last in order.
    URLs that no entry fits, null ones among them, get ``otherwise``. Every row of
    ``pages`` gives one row, repeated ones too; other columns are ignored. Each different
    pair of host labels and path length in the list adds one key per URL.
    """
    labels = F.size(F.split("host", r"\."))
    shapes = listed.select("as_written", labels.alias("labels"), F.char_length("path").alias("length")).distinct().collect()
    blocks = min(MOST_BLOCKS, max(64, 1 << (listed.count() // 4).bit_length()))
    host, path = parts(F.col("url"))
    urls = (pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("site", site(F.col("host")))
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("filter", bloom_filter(listed, blocks).scalar()))
    keys = F.array(*(F.struct(F.substring_index("host" if s.as_written else "site", ".", -s.labels).alias("host"),
                              F.substring("path", 1, s.length).alias("path"), F.lit(s.as_written).alias("as_written"))
                     for s in shapes))

    def possible(key: Column) -> Column:
        block, bits = _place(key["host"], key["path"], blocks)
        return F.get("filter", block).bitwiseAND(bits) == bits

    hits = urls.withColumn("key", F.explode_outer(F.array_distinct(F.filter(keys, possible)))).drop("filter")
    exact = listed.select(F.struct("host", "path", "as_written").alias("key"), F.struct(
        "priority", F.char_length(F.concat("host", "path")).alias("length"),
        F.concat("host", "path").alias("entry"), "verdict").alias("found"))
    best = hits.join(exact, "key", "left").groupBy("row").agg(
        *(F.first(c).alias(c) for c in ("page_id", "host", "path")), F.max("found").alias("found"))
    return best.select("page_id", "host", "path", "found.entry", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"),
                       F.col("found.priority").alias("priority"))
