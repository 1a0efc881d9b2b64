"""Pager rules and the crawl frontier on hand-made result pages.

Every page and URL below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from gleaner.operators import crawl as CR

T0 = dt.datetime(2026, 1, 1)
BASE = "https://x.example/city/search/cafe"


def pager(active, nums=(), buttons=()):
    items = "".join(f'<li><a class="pgr-num" href="#">{n}</a></li>' for n in nums)
    btns = "".join(f'<button class="{b}">›</button>' for b in buttons)
    return f'<div class="pgr-x1"><ul><li class="pgr-item pgr-on"> {active} </li>{items}</ul>{btns}</div>'


PAGES = {
    1: ('<a href="/firm/1">a</a><a href="https://x.example/firm/2">b</a>', (None, 1, "end")),
    2: (pager(3, nums=(1, 2, 4)), (None, 3, "numbered")),
    3: (pager(3, nums=(1, 2), buttons=("pgr-btn", "pgr-btn")), (None, 3, "forward")),
    4: (pager(5, buttons=("pgr-btn", "pgr-btn-off")), (None, 5, "end")),
    5: (pager(5, buttons=("pgr-btn-off",)), (None, 5, "end")),
    6: (pager(2, buttons=("pgr-btn-off", "pgr-btn", "pgr-btn-off")), (None, 2, "forward")),
    7: (pager(2), (None, 2, "end")),
    8: (pager("x", nums=(2,)), (None, 1, "numbered")),
    9: ('<a class="pgr-num">3</a>' + pager(2, buttons=("pgr-btn-off",)), (None, 2, "end")),
    10: (None, (None, 1, "end")),
    11: ('<!-- <a href="/firm/0">c</a> --><script>"<a href=\'/firm/9\'>"</script>'
         '<a href="/FIRM/3">d</a><a href="/firm/4?x=1&amp;y=2">e</a>' + pager(1, nums=(2,)),
         ("https://x.example/firm/4?x=1&y=2", 1, "numbered")),
}


def _snapshots(spark, pages, crawl="c1"):
    rows = [(crawl, seq, f"{BASE}/page/{seq}", T0, html) for seq, (html, _) in pages.items()]
    return spark.createDataFrame(rows, "crawl_id string, seq int, url string, captured_at timestamp, "
                                       "html string")


def test_listing_state_rules(spark):
    states = CR.page_states(_snapshots(spark, PAGES))
    got = {r["seq"]: (r["first_href"] if r["seq"] != 1 else None, r["ui_page"], r["next_action"])
           for r in CR.listing_state(states).collect()}
    assert got == {seq: exp for seq, (_, exp) in PAGES.items()}
    links = {r["seq"]: r["url"] for r in CR.harvest_links(states).where("seq in (1, 11)").collect()
             if r["link_pos"] == 0}
    assert links == {1: "https://x.example/firm/1", 11: "https://x.example/firm/4?x=1&y=2"}


def test_crawl_frontier(spark):
    go = pager(1, nums=(2,))
    pages = {1: (go, None), 2: (go, None), 3: (pager(3), None), 4: (go, None)}
    snaps = _snapshots(spark, pages)
    gap = spark.createDataFrame([("c2", 1, BASE, T0, go)],
                                "crawl_id string, seq int, url string, captured_at timestamp, html string")
    searches = spark.createDataFrame(
        [("c1", BASE, "path", None), ("c2", BASE, "bare", None), ("c3", BASE, "query", 2)],
        "crawl_id string, base_url string, page_style string, max_pages int")
    states = CR.page_states(snaps.unionByName(gap))
    got = {(r["crawl_id"], r["page"]): (r["visited"], r["next_action"], r["last"])
           for r in CR.crawl_frontier(states, searches).collect()}
    assert got == {
        ("c1", 1): (True, "numbered", False), ("c1", 2): (True, "numbered", False),
        ("c1", 3): (True, "end", True),
        ("c2", 1): (True, "numbered", False), ("c2", 2): (False, None, True),
        ("c3", 1): (False, None, True),
    }
