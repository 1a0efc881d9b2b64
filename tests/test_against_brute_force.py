"""The Spark jobs against a brute-force Python reading of the same rules,
on the sample tables (regular and with odd rows)."""

from __future__ import annotations

import duckdb
import pytest

from gleaner.plans import catalog as C
from tests import brute

FOLDERS = ["sf0.01", "odd"]


def _rows(folder, sql):
    con = duckdb.connect()
    return con.sql(sql.replace("{f}", folder)).fetchall()


@pytest.mark.parametrize("name", FOLDERS)
def test_listing_table(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    manifests = _rows(folder, "SELECT id, filename FROM '{f}/manifests.parquet'")
    archive = _rows(folder, "SELECT path, content FROM '{f}/page_archive.parquet'")
    expected = brute.listing_table(manifests, archive)
    got = {r["id"]: r.asDict() for r in C.listing_table(spark, folder).collect()}
    assert set(got) == set(expected)
    diffs = [(i, k, got[i][k], expected[i][k]) for i in expected for k in expected[i]
             if got[i][k] != expected[i][k]]
    assert diffs == []


@pytest.mark.parametrize("spec,query", [("profile", None), ("contact", C.contact_fields),
                                        ("extra", C.reextract_fields)])
@pytest.mark.parametrize("name", FOLDERS)
def test_rule_driven_fields(spark, data_dir, name, spec, query):
    folder = f"{data_dir}/{name}"
    specs = _rows(folder, "SELECT field, priority, rule_id, tag, attr, test, pattern, ignore_case, "
                          "value, strip_prefix, max_chars FROM '{f}/field_specs.parquet' "
                          f"WHERE spec = '{spec}' ORDER BY priority, rule_id")
    keys = ["field", "priority", "rule_id", "tag", "attr", "test", "pattern", "ignore_case",
            "value", "strip_prefix", "max_chars"]
    fields: dict[str, list] = {}
    for row in specs:
        s = dict(zip(keys, row))
        fields.setdefault(s["field"], []).append(s)
    archive = _rows(folder, "SELECT path, content FROM '{f}/page_archive.parquet'")
    best = {}
    for path, content in archive:
        nm = path.rsplit("/", 1)[-1]
        if nm.startswith("cafe_") and nm.endswith(".html") and (nm not in best or path > best[nm][0]):
            best[nm] = (path, content)
    if query is None:
        got = {r["filename"]: r.asDict() for r in C.body_fields(spark, folder).collect()}
    else:
        got = {r["filename"]: r.asDict() for r in query(spark, folder).collect()}
    import re
    checked = 0
    for nm, (_path, content) in best.items():
        if not re.search(r"cafe_[0-9]+\.html", nm):
            continue
        html = brute.decode(content)
        if html is None:
            assert nm not in got
            continue
        root = brute.parse(html)
        for f, sels in fields.items():
            want = brute.run_spec(root, sels)
            if spec == "profile" and f == "rating" and want is not None:
                want = brute.grab(r"(\d+[.,]\d+|\d+)", want)
            if spec == "profile" and f == "reviews" and want is not None:
                want = brute.grab(r"(\d+)", want)
            assert got[nm][f] == want, (nm, f)
            checked += 1
    assert checked > 0


@pytest.mark.parametrize("name", FOLDERS)
def test_page_states(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    snaps = _rows(folder, "SELECT DISTINCT ON (crawl_id, seq) crawl_id, seq, url, html "
                          "FROM '{f}/result_snapshots.parquet'")
    expected = {}
    links = {}
    for crawl, seq, url, html in snaps:
        ls, first, ui, action = brute.page_state(html, url)
        expected[(crawl, seq)] = (first, ui, action)
        for i, u in enumerate(ls):
            links[(crawl, seq, i)] = u
    got = {(r["crawl_id"], r["seq"]): (r["first_href"], r["ui_page"], r["next_action"])
           for r in C.listing_state(spark, folder).collect()}
    assert got == expected
    got_links = {(r["crawl_id"], r["seq"], r["link_pos"]): r["url"]
                 for r in C.harvest_links(spark, folder).collect()}
    assert got_links == links


@pytest.mark.parametrize("name", FOLDERS)
def test_profile_phone(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    archive = _rows(folder, "SELECT path, content FROM '{f}/page_archive.parquet'")
    got = {r["filename"]: r["phone"] for r in C.extract_phones_digits(spark, folder).collect()}
    for path, content in archive:
        nm = path.rsplit("/", 1)[-1]
        if nm in got:
            html = brute.decode(content)
            if html is not None:
                assert got[nm] == brute.phone_digits(brute.parse(html)), nm


@pytest.mark.parametrize("name", FOLDERS + ["sf0.1"])
def test_cut_and_numbering(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    snaps = _rows(folder, "SELECT crawl_id, seq, url, html FROM '{f}/result_snapshots.parquet'")
    caps = dict(_rows(folder, "SELECT crawl_id, max_pages FROM '{f}/searches.parquet'"))
    kept, numbered = brute.cut_and_number(snaps, caps)
    got = {(r["crawl_id"], r["seq"]): r["stop_reason"] for r in C.cut_crawl(spark, folder).collect()}
    assert got == kept
    got_links = sorted((r["crawl_id"], r["id"], r["url"]) for r in C.number_urls(spark, folder).collect())
    assert got_links == numbered
