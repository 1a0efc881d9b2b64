"""What must hold at any size: page bytes stay in place, hot keys are split, running sums are exact."""

from __future__ import annotations

import datetime as dt
import glob
import os
from urllib.parse import urljoin

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gleaner import session
from gleaner.operators.crawl import resolve_url
from gleaner.operators.fetch import fetch_pages, merge_attempts
from gleaner.operators.numbering import running
from gleaner.plans.listing import listing_rows
from gleaner.plans.refresh import read_listing, read_quarantine, refresh_listing
from gleaner.sources.archive import may_be_in
from gleaner.streaming import jobs as ST

T0 = dt.datetime(2026, 1, 1)
ARCHIVE = "path string, modified_at timestamp, length bigint, content binary"
MANIFEST = "id bigint, filename string, url string, quick_name string, collected_at string"
RESPONSE = ("response_id bigint, url string, attempt int, requested_at timestamp, final_url string, http_status int, "
            "body string, error string")


def page(name):
    # made-up venue page for the test
    return f"<title>{name}, кафе, улица Абая, 5, Астана — ГорКарта</title>".encode()


def archive(spark, files):
    return spark.createDataFrame([(p, T0, len(c), bytearray(c)) for p, c in files], ARCHIVE)


def manifest(spark, ids):
    return spark.createDataFrame([(i, f"cafe_{i:04d}.html", f"u{i}", "q", None) for i in ids], MANIFEST)


@pytest.fixture()
def no_broadcast(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_bytes_are_not_joined_however_many_names_repeat(spark, tmp_dir, no_broadcast):
    files = [(f"/{folder}/cafe_{i:04d}.html", page(f"{folder}{i}")) for i in range(60) for folder in "abc"]
    archive(spark, files).repartition(40).write.parquet(f"{tmp_dir}/archive")
    rows = listing_rows(manifest(spark, range(60)), spark.read.parquet(f"{tmp_dir}/archive"))
    assert {r.id: r.name for r in rows.collect()} == {i: f"c{i}" for i in range(60)}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("MapInArrow") > 0
    assert "hashpartitioning" not in plan.split("MapInArrow")[-1]  # below the parse, files are only read


def test_hot_url_is_split_between_tasks(spark, no_broadcast):
    urls = spark.range(4000).select("id", F.when(F.col("id") < 3000, "http://h/firm/0").otherwise(
        F.concat(F.lit("http://h/firm/"), "id")).alias("url")).repartition(8)
    responses = spark.createDataFrame([(i, f"http://h/firm/{i}", 1, T0, f"http://h/firm/{i}", 200, "x" * 50, None)
                                       for i in [0, 0, *range(3000, 4000)]], RESPONSE)
    fetched = fetch_pages(urls, responses)
    assert "skew=true" in final_plan(fetched)
    assert fetched.where("status = 'success'").count() == 4000
    assert merge_attempts(urls, responses)._jdf.queryExecution().optimizedPlan().toString().count("body#") <= 12


def test_running_sum_over_many_keys(spark):
    rows = spark.range(300_000).select(F.format_string("c%06d", F.col("id")).alias("k"), (F.col("id") % 7).alias("n"), "id")
    summed = running(rows, ["k"], F.col("n"), "sum", "before", inclusive=False)
    full, rest = F.floor(F.col("id") / 7) * 21, F.col("id") % 7
    assert summed.where(F.col("before") != full + rest * (rest - 1) / 2).count() == 0 and summed.count() == 300_000


@pytest.mark.parametrize("href", ["../firm/1", " /a/./b/../firm/2 ", "../../../x", "./firm/3?q=../a", "..", "firm/4/", "//o/x",
                                  "?p=2", "#t", "", "http://o/a/../b", "/firm/5#x/../y"])
def test_links_resolve_like_a_browser_does(spark, href):
    for base in ("https://h/a/b/c?x=/../1#f", "https://h", "https://h/a/"):
        got = spark.createDataFrame([(href, base)], "h string, b string").select(resolve_url(F.col("h"), F.col("b"))).first()[0]
        want = urljoin(base, href.strip())
        assert got.removesuffix("/") == want.removesuffix("/") if want.count("/") < 4 else got == want


def test_page_bytes_stay_in_place_in_refreshes_and_streams(spark, tmp_dir, no_broadcast, monkeypatch):
    monkeypatch.setattr(session, "SPREAD_BYTES", 0)  # as with a large input
    moved, write = [], DataFrameWriter.parquet

    def watched(self, path, *args, **kwargs):
        plan = self._df._jdf.queryExecution().executedPlan().toString()
        moved.extend(line for line in plan.split("\n") if "Exchange" in line and "content#" in plan.split(line)[1].split("+-")[1])
        return write(self, path, *args, **kwargs)

    archive(spark, [(f"/a/cafe_{i:04d}.html", page(f"N{i}")) for i in range(40)]).write.parquet(f"{tmp_dir}/in")
    files = spark.read.parquet(f"{tmp_dir}/in")
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    for known in (range(20), range(30)):
        table = refresh_listing(spark, manifest(spark, known), files, f"{tmp_dir}/store")
        assert {r.id for r in table.collect()} == set(known)
        assert spark.read.parquet(f"{tmp_dir}/store/changed").count() == (20 if len(known) == 20 else 10)
    table = ST.stream_listing_table(spark, f"{tmp_dir}/in", manifest(spark, range(20)), f"{tmp_dir}/out")
    assert table.count() == 20 and not moved


def test_filter_by_many_names(spark):
    names = spark.range(0, 3000, 3).select(F.concat(F.lit("n"), "id").alias("name"))
    kept = {r.id for r in spark.range(3000).where(may_be_in(names, F.concat(F.lit("n"), "id"))).collect()}
    assert set(range(0, 3000, 3)) <= kept and len(kept) < 1100
    assert spark.range(9).where(may_be_in(names.limit(0), F.concat(F.lit("n"), "id"))).count() == 0


def test_stop_while_the_pointer_is_written(spark, tmp_dir):
    files = archive(spark, [("/a/cafe_0001.html", page("A")), ("/a/cafe_0002.html", page("B"))])
    for known in ([1], [1, 2]):
        refresh_listing(spark, manifest(spark, known), files, tmp_dir)
    os.remove(f"{tmp_dir}/_current-0/_SUCCESS")  # the pointer of the second refresh, half written
    assert [r.id for r in read_listing(spark, tmp_dir).collect()] == [1]
    assert refresh_listing(spark, manifest(spark, [1, 2]), files, tmp_dir).count() == 2


def test_quarantine_is_kept_and_not_parsed_again(spark, tmp_dir):
    files = archive(spark, [("/a/cafe_0001.html", page("A")), ("/a/cafe_0002.html", b"\xff\xfe")])
    refresh_listing(spark, manifest(spark, [1, 2]), files, tmp_dir)
    for _ in range(3):
        assert [r.id for r in read_quarantine(spark, tmp_dir).collect()] == [2]
        assert [r.id for r in refresh_listing(spark, manifest(spark, [1, 2]), files, tmp_dir).collect()] == [1]
        assert spark.read.parquet(f"{tmp_dir}/changed").count() == 0
    assert len(glob.glob(f"{tmp_dir}/*/rows")) == 2


def test_repeated_batch_loses_no_row(spark, tmp_dir):
    source, out = f"{tmp_dir}/in", f"{tmp_dir}/out"
    for i in range(1, 5):
        archive(spark, [(f"/a/cafe_{i:04d}.html", page(f"N{i}"))]).coalesce(1).write.mode("append").parquet(source)
    known = manifest(spark, [1, 2])
    ST.stream_listing_table(spark, source, lambda: known, out, max_files=1)
    last = max((f for f in os.listdir(f"{out}/checkpoint/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{out}/checkpoint/commits/{name}")  # as if the driver was lost just before the commit
    known = manifest(spark, [1, 2, 3, 4])
    table = ST.stream_listing_table(spark, source, lambda: known, out, max_files=1)
    assert {r.id: r.name for r in table.collect()} == {i: f"N{i}" for i in range(1, 5)}


def test_late_page_that_ends_a_crawl_removes_its_links(spark, tmp_dir):
    html = '<a href="/firm/{}">x</a><div class="pgr-x1"><a class="pgr-btn" href="#">next</a></div>'
    source = f"{tmp_dir}/in"
    for seqs in ((2, 3), (1,)):
        rows = [("c1", s, f"https://h/{s}", T0, None if s == 1 else html.format(s)) for s in seqs]
        spark.createDataFrame(rows, "crawl_id string, seq int, url string, captured_at timestamp, html string") \
            .coalesce(1).write.mode("append").parquet(source)
        links = ST.stream_url_numbering(spark, source, None, f"{tmp_dir}/out")
        assert links.count() == (2 if 2 in seqs else 0)
