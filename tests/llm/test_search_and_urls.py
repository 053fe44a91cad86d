"""Vector search against brute force, and URL verdicts worked out by hand."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from actuarium.llm import jobs, top_k, url_filter


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(400)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (None, [9.0] * 6), rows[7]]
    found = top_k.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=5, scale=4)
    q = np.floor(np.array([v for _, v in rows]) * 4).astype(int)
    want = []
    for i in range(0, 400, 10):
        score = q @ q[i]
        order = [j for j in np.lexsort((np.arange(400), -score)) if j != i][:5]
        want += [(i, rank, j, score[j]) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_top_k_over_many_blocks_broadcasts_nothing(spark, monkeypatch):
    for name, size in (("BLOCK", 50), ("QUERIES", 4), ("PARTS", 3)):
        monkeypatch.setattr(top_k, name, size)
    rng = np.random.default_rng(2)
    q = rng.integers(-200, 100, (300, 5))
    q[100:140] = q[0]  # more equal vectors than are asked for
    found = top_k.top_k(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q.astype(float))], "vec_id long, embedding array<double>"),
                        F.col("vec_id") % 5 == 0, k=7, scale=1)
    want = []
    for i in range(0, 300, 5):
        score = q @ q[i]
        order = [j for j in np.lexsort((np.arange(300), -score)) if j != i][:7]
        want += [(i, rank, j, score[j]) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_longest_entry_decides(spark):
    listed = spark.createDataFrame(
        [("com", "/", "allow", 1, True), ("example.com", "/en/", "block", 1, True), ("www.example.com", "/en/", "allow", 1, True),
         ("bad.org", "", "block", 0, False)],
        "host string, path string, verdict string, priority int, as_written boolean")
    urls = {
        "http://a.com/x": ("com/", "allow"), "https://m.Example.com/en/1?q=/": ("example.com/en/", "block"),
        "https://www.example.com/en/1#a": ("www.example.com/en/", "allow"), "http://a.com": (None, "allow"),
        "http://x.bad.org": ("bad.org", "block"), "http://xbad.org/": (None, "allow"), None: (None, "allow"),
        "http://me:pw@x.bad.org.:8080/": ("bad.org", "block"), "http://a.com:80/": (None, "allow"),
        "no url": (None, "allow"), "": (None, "allow"), "http://a.com?x=/": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    found = url_filter.judge_urls(pages, listed).orderBy("page_id").collect()
    assert [(r.entry, r.verdict) for r in found] == [v for v in urls.values() for _ in range(2)]


def test_unwanted_sites_are_blocked_under_every_domain(spark, scratch):
    # Made-up pages, none of which a rule decides.
    urls = {
        "http://adult-x.example.net/de/1": "block", "http://m.casino-win.example.org/": "block",
        "http://ads-track.example.org/en/2": "block", "http://spam-farm.example.com": "block",
        "http://cheap-pills.example.net/de/": "block", "http://fine.example.org/en/": "allow",
    }
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    found = jobs.url_verdicts(spark, scratch).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [(None, v) for v in urls.values()]


def test_lists_come_from_files(spark, scratch):
    # Made-up list in the forms that are in use.
    with open(f"{scratch}/list.txt", "w") as f:
        f.write("# unwanted\nBad.example.org\n0.0.0.0 ads.example.net  # ads\n\nhttps://fine.example.com:443/spam/\nbad.example.org\n")
    listed = url_filter.read_list(spark, f"{scratch}/list.txt")
    assert sorted(tuple(r)[:2] for r in listed.collect()) == [
        ("ads.example.net", ""), ("bad.example.org", ""), ("fine.example.com", "/spam/")]
    urls = ["http://m.bad.example.org:81/x", "https://ads.example.net", "http://fine.example.com/", "http://fine.example.com/spam/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [r.verdict for r in url_filter.judge_urls(pages, listed).orderBy("page_id").collect()] == ["block", "block", "allow", "block"]
    assert url_filter.judge_urls(pages.limit(0), listed).count() == 0
