"""Stream jobs end equal to their batch jobs, whatever the arrival order."""

from __future__ import annotations

import os
from datetime import timedelta

import pyarrow.parquet as pq

from gleaner.plans import catalog as C
from gleaner.plans.collect import kept_pages
from gleaner.sources.tables import read_table
from gleaner.streaming import jobs as ST


def _split(src, out, n, reverse=True):
    """Write a table as n files, in reverse order of rows, with some rows twice."""
    t = pq.read_table(src)
    os.makedirs(out, exist_ok=True)
    idx = list(range(t.num_rows))[::-1] if reverse else list(range(t.num_rows))
    step = max(1, len(idx) // n)
    for k in range(n):
        part = idx[k * step:(k + 1) * step] if k < n - 1 else idx[k * step:]
        if part:
            pq.write_table(t.take(part + part[:2]), os.path.join(out, f"part-{k:03d}.parquet"))
    return out


def test_stream_crawl_cut_and_numbering(spark, sf001, tmp_dir):
    snaps = _split(f"{sf001}/result_snapshots.parquet", os.path.join(tmp_dir, "snaps"), 4)
    searches = read_table(spark, sf001, "searches")
    cut = ST.stream_crawl_cut(spark, snaps, searches, os.path.join(tmp_dir, "cut"), max_files=1)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, C.cut_crawl(spark, sf001).collect()))
    num = ST.stream_url_numbering(spark, snaps, searches, os.path.join(tmp_dir, "num"), max_files=1)
    assert sorted(map(tuple, num.collect())) == sorted(map(tuple, C.number_urls(spark, sf001).collect()))


def test_stream_listing_restart(spark, sf001, tmp_dir):
    archive = _split(f"{sf001}/page_archive.parquet", os.path.join(tmp_dir, "arch"), 3)
    manifests = read_table(spark, sf001, "manifests")
    out = os.path.join(tmp_dir, "listing")
    files = sorted(os.listdir(archive))
    # first run sees one file; the rest arrive before the restart
    staged = os.path.join(tmp_dir, "staged")
    os.makedirs(staged)
    os.replace(os.path.join(archive, files[0]), os.path.join(staged, files[0]))
    for f in files[1:]:
        os.replace(os.path.join(archive, f), os.path.join(tmp_dir, f))
    ST.stream_listing_table(spark, staged, manifests, out)
    for f in files[1:]:
        os.replace(os.path.join(tmp_dir, f), os.path.join(staged, f))
    table = ST.stream_listing_table(spark, staged, manifests, out, max_files=1)
    expected = C.present_table(spark, sf001)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_fetch_status(spark, sf001, tmp_dir):
    resp = _split(f"{sf001}/responses.parquet", os.path.join(tmp_dir, "resp"), 3)
    got = ST.stream_fetch_status(spark, resp, os.path.join(tmp_dir, "st"), max_files=1)
    r = read_table(spark, sf001, "responses").dropDuplicates(["url", "attempt"])
    exp = {}
    for row in r.collect():
        n, s, e = exp.get(row["attempt"], (0, 0, 0))
        ok = row["http_status"] is not None and row["http_status"] < 400
        exp[row["attempt"]] = (n + 1, s + ok, e + (not ok))
    assert {x["attempt"]: (x["n_rows"], x["n_success"], x["n_error"]) for x in got.collect()} == exp


def test_file_before_its_manifest_entry(spark, sf001, tmp_dir):
    man_src = pq.read_table(f"{sf001}/manifests.parquet")
    man_dir = os.path.join(tmp_dir, "manifests")
    os.makedirs(man_dir)
    half = man_src.num_rows // 2
    pq.write_table(man_src.slice(0, half), os.path.join(man_dir, "part-0.parquet"))
    archive = _split(f"{sf001}/page_archive.parquet", os.path.join(tmp_dir, "arch"), 2)
    out = os.path.join(tmp_dir, "listing")

    def manifests():
        return spark.read.schema(read_table(spark, sf001, "manifests").schema).parquet(man_dir)

    first = ST.stream_listing_table(spark, archive, manifests, out)
    assert first.count() < C.present_table(spark, sf001).count()
    # the rest of the manifest arrives after all files did
    pq.write_table(man_src.slice(half), os.path.join(man_dir, "part-1.parquet"))
    table = ST.stream_listing_table(spark, archive, manifests, out)
    expected = C.present_table(spark, sf001)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, expected.collect()))


def test_silent_crawls(spark, data_dir, tmp_dir):
    # as if every crawl had broken off after its second page
    begun = read_table(spark, f"{data_dir}/sf0.1", "result_snapshots").where("seq <= 2").toArrow()
    pq.write_table(begun, os.path.join(tmp_dir, "begun.parquet"))
    snaps = _split(os.path.join(tmp_dir, "begun.parquet"), os.path.join(tmp_dir, "snaps"), 3)
    late = os.path.join(snaps, "part-000.parquet")
    os.replace(late, os.path.join(tmp_dir, "late.parquet"))
    out = os.path.join(tmp_dir, "silent")
    searches = read_table(spark, f"{data_dir}/sf0.1", "searches")
    ST.stream_silent_crawls(spark, snaps, searches, out, max_files=1)
    assert len([n for n in os.listdir(f"{out}/alarms") if n.startswith("batch=")]) == 2
    os.replace(os.path.join(tmp_dir, "late.parquet"), late)
    got = ST.stream_silent_crawls(spark, snaps, searches, out, max_files=1)

    pages = spark.createDataFrame(begun)
    going_on = {r.crawl_id for r in kept_pages(pages, searches).collect() if r.stop_reason == "exhausted"}
    visits = {}
    for r in pages.select("crawl_id", "seq", "url", "captured_at").collect():
        visits.setdefault(r.crawl_id, []).append(r)
    newest = {c: max(r.captured_at for r in rows) for c, rows in visits.items()}
    clock = max(newest.values())
    expected = [(c, *max((r.seq, r.url) for r in visits[c]), newest[c]) for c in going_on
                if clock - newest[c] > timedelta(minutes=15)]
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)
