"""Stall, stop and numbering rules on hand-made crawls.

Every page, title, response and URL below is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from gleaner.operators import crawl as CR


def _states(spark, crawls):
    """crawls: {crawl_id: [(first_href, next_action, n_links), ...]} in seq order."""
    rows = []
    for cid, pages in crawls.items():
        for seq, (first, action, n) in enumerate(pages, start=1):
            links = ([first] if first else []) + [f"https://x.example/firm/{cid}-{seq}-{i}"
                                                  for i in range(max(n - (1 if first else 0), 0))]
            rows.append((cid, seq, f"https://x.example/s/{cid}/{seq}", links, first, 1, action, True))
    return spark.createDataFrame(rows, "crawl_id string, seq int, url string, links array<string>, "
                                       "first_href string, ui_page int, next_action string, "
                                       "has_html boolean")


def test_detect_stalls(spark):
    st = _states(spark, {
        "a": [(h, "forward", 1) for h in ["A", "B", "B", "B", "B", "C"]],
        "b": [(h, "forward", 1) for h in ["A", "A", None, None, "A"]],
    })
    got = {(r["crawl_id"], r["seq"]): r["repeat_count"] for r in CR.detect_stalls(st).collect()}
    assert [got[("a", s)] for s in range(1, 7)] == [0, 0, 1, 2, 3, 0]
    assert [got[("b", s)] for s in range(1, 6)] == [0, 1, 0, 0, 0]


def test_cut_crawl(spark):
    st = _states(spark, {
        "stall": [(h, "forward", 1) for h in ["A", "B", "B", "B", "B", "C"]],
        "nulls": [(h, "forward", 1) for h in ["A", "A", None, None, "A"]],
        "end": [(f"P{i}", "end" if i == 3 else "forward", 1) for i in range(1, 6)],
        "cap": [(f"P{i}", "forward", 1) for i in range(1, 503)],
        "short": [(f"P{i}", "forward", 1) for i in range(1, 9)],
    })
    searches = spark.createDataFrame([("short", 5)], "crawl_id string, max_pages int")
    kept = CR.cut_crawl(st, searches).groupBy("crawl_id").agg(
        F.max("seq").alias("last"), F.count(F.lit(1)).alias("n"), F.first("stop_reason").alias("r"))
    got = {r["crawl_id"]: (r["last"], r["n"], r["r"]) for r in kept.collect()}
    assert got == {"stall": (4, 4, "stall"), "nulls": (5, 5, "exhausted"), "end": (3, 3, "end"),
                   "cap": (500, 500, "cap"), "short": (5, 5, "cap")}


def test_numbering_is_gap_free_across_crawls(spark):
    st = _states(spark, {"b": [("x", "forward", 3), (None, "forward", 0), ("y", "end", 2)],
                         "a": [("z", "forward", 4)]})
    kept = CR.cut_crawl(st, None)
    rows = CR.number_urls(kept).orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(1, 10))
    assert [r["crawl_id"] for r in rows] == ["a"] * 4 + ["b"] * 5
    progress = {(r["crawl_id"], r["seq"]): (r["n_links"], r["total_links"])
                for r in CR.crawl_progress(kept).collect()}
    assert progress[("b", 2)] == (0, 3) and progress[("b", 3)] == (2, 5)


def test_estimate_depth(spark):
    st = _states(spark, {"a": [("x", "forward", 12), ("y", "forward", 12), (None, "forward", 0),
                               ("z", "forward", 12)],
                         "gap": [("x", "forward", 5)], "none": [(None, "end", 0)]})
    st = st.where(~((F.col("crawl_id") == "gap") & (F.col("seq") == 2)))
    got = {r["crawl_id"]: (r["n_pages"], r["est_low"], r["est_high"])
           for r in CR.estimate_depth(st).collect()}
    assert got == {"a": (2, 20, 30), "gap": (1, 10, 15), "none": (0, 0, 0)}


def test_resolve_url(spark):
    df = spark.createDataFrame([
        ("https://h.example/a/b?q=1", "/firm/1"), ("https://h.example/a/b", "https://o.example/firm/2"),
        ("https://h.example/a/b", "//c.example/firm/3"), ("https://h.example/a/b", "firm/4"),
        ("https://h.example", "firm/5"), ("https://h.example/a/b?x", "?p=2")], "base string, href string")
    got = [r[0] for r in df.select(CR.resolve_url(F.col("href"), F.col("base"))).collect()]
    assert got == ["https://h.example/firm/1", "https://o.example/firm/2", "https://c.example/firm/3",
                   "https://h.example/a/firm/4", "https://h.example/firm/5", "https://h.example/a/b?p=2"]


def test_plan_listing_urls(spark):
    s = spark.createDataFrame([("a", "https://x/s", "bare", 2), ("b", "https://x/s", "path", 2),
                               ("c", "https://x/s", "query", 2), ("d", "https://x/s", "path", 0),
                               ("e", "https://x/s", "other", 3)],
                              "crawl_id string, base_url string, page_style string, max_pages int")
    got = sorted(tuple(r) for r in CR.plan_listing_urls(s).collect())
    assert got == [("a", 1, "https://x/s"), ("a", 2, "https://x/s/page/2"), ("b", 1, "https://x/s/page/1"), ("b", 2, "https://x/s/page/2"),
                   ("c", 1, "https://x/s?p=0"), ("c", 2, "https://x/s?p=1")]
