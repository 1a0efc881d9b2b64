"""Fetch replay rules, retries and resumable downloads on hand-made responses.

Every page, title, response and URL below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from gleaner.operators import fetch as FE
from gleaner.plans.download import resume_download, run_download

T0 = dt.datetime(2026, 1, 1)
SCHEMA = ("response_id bigint, url string, attempt int, requested_at timestamp, final_url string, "
          "http_status int, body string, error string")


def _responses(spark, rows):
    return spark.createDataFrame([(i, u, a, T0, f, s, b, e) for i, (u, a, f, s, b, e) in enumerate(rows)],
                                 SCHEMA)


def _urls(spark, pairs):
    return spark.createDataFrame(pairs, "id bigint, url string")


def test_acceptance_rules(spark):
    resp = _responses(spark, [
        ("u200", 1, "https://x/firm/1", 200, "<h1>a</h1>", None),
        ("u203", 1, "https://x/firm/2", 203, "b", None),
        ("u404", 1, "https://x/firm/3", 404, "nf", None),
        ("uto", 1, None, None, None, "timeout"),
        ("u200", 1, "https://x/firm/1", 200, "<h1>a</h1>", None),
        ("u200b", 1, "https://x/check", 200, "robot", None),
    ])
    urls = _urls(spark, [(1, "u200"), (2, "u203"), (3, "u404"), (4, "uto"), (5, "none"), (6, "u200b"),
                         (7, "u200")])
    lenient = {r["id"]: r["status"] for r in FE.fetch_pages(urls, resp, 1, "lenient").collect()}
    strict = {r["id"]: r["status"] for r in FE.fetch_pages(urls, resp, 1, "strict").collect()}
    assert {i for i, s in lenient.items() if s == "success"} == {1, 2, 6, 7}
    assert {i for i, s in strict.items() if s == "success"} == {1, 7}
    errors = {r["id"]: r["error"] for r in FE.fetch_pages(urls, resp, 1, "lenient").collect()}
    assert errors[5] == "no response" and errors[4] == "timeout" and errors[1] is None
    assert all(e is None or 0 < len(e) <= 100 for e in errors.values())
    report = {r["reason"]: (r["n_ids"], r["n_urls"])
              for r in FE.fetch_failure_report(FE.fetch_pages(urls, resp, 1, "lenient")).collect()}
    assert report == {"http_404": (1, 1), "timeout": (1, 1), "no_response": (1, 1)}


def test_retry_and_merge(spark):
    resp = _responses(spark, [
        ("a", 1, "https://x/firm/a", 200, "A1", None),
        ("b", 1, None, None, None, "timeout"), ("b", 2, "https://x/city/firm/b", 200, "B2", None),
        ("c", 1, "https://x/firm/c", 404, "nf", None), ("c", 2, None, None, None, "x" * 300),
        ("c", 3, "https://x/firm/c", 200, "C3", None),
    ])
    urls = _urls(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "b")])
    assert sorted(r["id"] for r in FE.retry_queue(urls, resp).collect()) == [2, 3, 4]
    merged = {r["id"]: (r["attempt"], r["url"], r["html"]) for r in FE.merge_attempts(urls, resp).collect()}
    assert merged == {1: (1, "a", "A1"), 2: (2, "https://x/city/firm/b", "B2"),
                      4: (2, "https://x/city/firm/b", "B2")}
    settled = {r["id"]: (r["attempts"], r["status"], r["http_status"])
               for r in FE.retry_until_settled(urls, resp).collect()}
    assert settled == {1: (1, "success", 200), 2: (2, "success", 200), 3: (3, "success", 200),
                       4: (2, "success", 200)}


def test_resume_matches_uninterrupted(spark, tmp_dir):
    rows = [(f"u{i}", 1, f"https://x/firm/{i}", 200 if i % 3 else 500, f"<h1>{i}</h1>", None)
            for i in range(40)]
    resp = _responses(spark, rows)
    urls = _urls(spark, [(i, f"u{i % 37}") for i in range(1, 60)])
    full = run_download(spark, urls, resp, os.path.join(tmp_dir, "full"))
    store = os.path.join(tmp_dir, "store")
    assert resume_download(spark, urls, resp, store, batches=4, max_batches=1) is None
    assert resume_download(spark, urls, resp, store, batches=4, max_batches=2) is None
    out = resume_download(spark, urls, resp, store, batches=4)
    assert sorted(map(tuple, out["results"].collect())) == sorted(map(tuple, full["results"].collect()))
    archive = out["archive"].collect()
    assert len(archive) == len({r["filename"] for r in archive})
    manifest = out["manifest"].collect()
    assert len(manifest) == len({r["id"] for r in manifest}) == len(archive)
    again = resume_download(spark, urls, resp, store, batches=4)
    assert again["archive"].count() == len(archive)
