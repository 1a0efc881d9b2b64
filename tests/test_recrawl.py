"""Ranks in repeated crawls and the age of links, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest

from gleaner.operators.recrawl import count_passed, search_rank_changes
from gleaner.plans import catalog as C
from gleaner.sources.tables import Harvest


def passed(rows):
    """Rows (prev_rank, rank) of one crawl with both counts, pair by pair."""
    return [(p, r, sum(a < p and b > r for a, b in rows), sum(a > p and b < r for a, b in rows)) for p, r in rows]


def test_count_passed(spark):
    rng = random.Random(5)
    crawls = {}
    for n in (1, 2, 3, 8, 37, 200):
        # ranks have gaps where a URL is in one crawl only
        crawls[f"c{n}"] = list(zip(rng.sample(range(1, 2 * n + 1), n), rng.sample(range(1, 3 * n + 1), n)))
    rows = spark.createDataFrame([(c, p, r) for c, ranks in crawls.items() for p, r in ranks],
                                 "crawl_id string, prev_rank long, rank long")
    got = defaultdict(list)
    for r in count_passed(rows).collect():
        got[r.crawl_id].append((r.prev_rank, r.rank, r.n_passed, r.n_passed_by))
    assert {c: sorted(v) for c, v in got.items()} == {c: sorted(passed(v)) for c, v in crawls.items()}
    assert count_passed(rows.limit(0)).count() == 0


def test_previous_crawl_of_a_search(spark):
    # made up for the test: one search crawled three times, the second time without a result
    started = "crawl_id string, base_url string, started_at timestamp"
    searches = spark.createDataFrame([(c, "s", datetime(2026, 1, d)) for c, d in (("z", 1), ("m", 2), ("a", 3))], started)
    links = spark.createDataFrame([(c, i, u) for i, (c, u) in enumerate(
        [("a", "C"), ("a", "A"), ("a", "C"), ("a", "D"), ("a", "B"), ("z", "A"), ("z", "B"), ("z", "C"), ("x", "A")])],
        "crawl_id string, id long, url string")
    assert sorted(map(tuple, search_rank_changes(links, searches).collect())) == [
        ("s", "a", "A", 1, 2, 0, 1), ("s", "a", "B", 2, 4, 0, 1), ("s", "a", "C", 3, 1, 2, 0)]


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_search_rank_changes(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    ranks = defaultdict(dict)
    for r in sorted(C.number_urls(spark, folder).collect(), key=lambda r: r.id):
        ranks[r.crawl_id].setdefault(r.url, len(ranks[r.crawl_id]) + 1)
    repeated = defaultdict(list)
    for s in Harvest(spark, folder).searches.collect():
        if s.crawl_id in ranks:
            repeated[s.base_url].append((s.started_at, s.crawl_id))
    expected = []
    for base, crawls in repeated.items():
        crawls.sort()
        for (_, before), (_, now) in zip(crawls, crawls[1:]):
            both = {(ranks[before][u], ranks[now][u]): u for u in ranks[now] if u in ranks[before]}
            expected += [(base, now, both[p, r], p, r, a, b) for p, r, a, b in passed(list(both))]
    assert sorted(map(tuple, C.search_rank_changes(spark, folder).collect())) == sorted(expected)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_link_age_at_download(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    harvest = Harvest(spark, folder)
    times = {(r.crawl_id, r.seq): r.us for r in harvest.result_snapshots.selectExpr(
        "crawl_id", "seq", "unix_micros(captured_at) us").collect()}
    listed = defaultdict(set)
    for r in C.harvest_links(spark, folder).collect():
        listed[r.url].add((times[r.crawl_id, r.seq], r.crawl_id, r.seq))
    expected = set()
    for r in harvest.responses.selectExpr("url", "attempt", "http_status", "unix_micros(requested_at) us").collect():
        at, crawl, seq = max((p for p in listed[r.url] if p[0] <= r.us), default=(None, None, None))
        expected.add((r.url, r.attempt, (r.http_status or 999) < 400, crawl, seq, None if at is None else r.us - at))
    got = list(map(tuple, C.link_age_at_download(spark, folder).collect()))
    assert len(got) == len(expected) and set(got) == expected
    assert any(r[3] for r in got) and any(r[3] is None for r in got)
