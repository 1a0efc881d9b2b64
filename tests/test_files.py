"""Archive decoding, manifest pairing and the file sinks, with round trips.

Every page, title, response and URL below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gleaner.operators.pairing import attach_pages, manifest_reconcile, split_errors
from gleaner.sources.archive import (read_archive_folder, read_manifest, read_page_files,
                                     write_manifest)
from gleaner.sources.csv import BOM, read_table_csv, write_table_csv
from gleaner.sources.urllist import read_url_list, write_url_list, written_lines

T0 = dt.datetime(2026, 1, 1)


def _archive(spark, files):
    return spark.createDataFrame([(p, T0, len(c), bytearray(c)) for p, c in files],
                                 "path string, modified_at timestamp, length bigint, content binary")


def test_read_page_files(spark):
    arch = _archive(spark, [
        ("/a/c1/cafe_0007.html", b"<h1>x</h1>\r\nline\rend"),
        ("/a/c1/cafe_12345.html", "﻿<h1>ок</h1>".encode()),
        ("/a/c1/cafe_x.html", b"stray"),
        ("/a/c1/notes", b"stray"),
        ("/a/c1/cafe_0008.html", b"bad \xff byte"),
        ("/a/c0/cafe_0009.html", b"old"),
        ("/a/c2/cafe_0009.html", b"new"),
        ("/a/c1/cafe_0010.html", b""),
    ])
    got = {r["filename"]: r.asDict() for r in read_page_files(arch).collect()}
    assert set(got) == {"cafe_0007.html", "cafe_12345.html", "cafe_0008.html", "cafe_0009.html",
                        "cafe_0010.html"}
    assert got["cafe_0007.html"]["html"] == "<h1>x</h1>\nline\nend" and got["cafe_0007.html"]["id"] == 7
    assert got["cafe_12345.html"]["html"].startswith("﻿") and got["cafe_12345.html"]["id"] == 12345
    assert got["cafe_0008.html"]["html"] is None and 0 < len(got["cafe_0008.html"]["error"]) <= 100
    assert got["cafe_0009.html"]["html"] == "new"
    assert got["cafe_0010.html"]["html"] == "" and got["cafe_0010.html"]["error"] is None


def test_attach_modes_and_quarantine(spark):
    arch = _archive(spark, [("/a/cafe_0001.html", b"<h1>1</h1>"), ("/a/cafe_0003.html", b"3"),
                            ("/a/cafe_0004.html", b"\xff")])
    man = spark.createDataFrame([(11, "cafe_0001.html", "u1"), (12, "cafe_0002.html", "u2"),
                                 (14, "cafe_0004.html", "u4")], "id bigint, filename string, url string")
    skip = {r["id"] for r in attach_pages(man, arch, "skip").collect()}
    assert skip == {11, 14}
    err = attach_pages(man, arch, "error")
    good, bad = split_errors(err)
    assert {r["id"] for r in good.collect()} == {11}
    assert {(r["id"], r["status"]) for r in bad.collect()} == {(12, "error"), (14, "error")}
    assert good.count() + bad.count() == err.count() == 3
    rec = {(r["filename"], r["kind"], r["id"]) for r in manifest_reconcile(man, arch).collect()}
    assert rec == {("cafe_0002.html", "missing_file", 12), ("cafe_0003.html", "unlisted_file", 3)}


def test_csv_round_trip(spark, tmp_dir):
    rows = [(10, 'a "quoted", value'), (2, " padded "), (100000, "line\nbreak"), (3, "")]
    df = spark.createDataFrame(rows, "id bigint, name string").repartition(3)
    path = os.path.join(tmp_dir, "csv")
    assert write_table_csv(df, path, ["№", "Название"])
    parts = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    for p in parts:
        with open(os.path.join(path, p), "rb") as fh:
            head = fh.read()
        assert head.startswith(BOM.encode()) and head[3:].startswith("№,Название".encode())
    back = read_table_csv(spark, path, ["id", "name"], {"id": "bigint"}).collect()
    assert [r["id"] for r in back] == [2, 3, 10, 100000]
    assert {r["id"]: r["name"] for r in back} == {10: 'a "quoted", value', 2: " padded ",
                                                  100000: "line\nbreak", 3: None}
    empty = df.where(F.lit(False))
    assert not write_table_csv(empty, os.path.join(tmp_dir, "empty"))
    assert not os.path.exists(os.path.join(tmp_dir, "empty"))


def test_url_list_round_trip(spark, tmp_dir):
    lines = [("L1", i + 1, f"{n}. https://x.example/firm/{n % 3}") for i, n in enumerate([5, 3, 9, 7])]
    lines += [("007", 1, "1. https://y.example/?q=a b")]
    urls = read_url_list(spark.createDataFrame(lines, "list_id string, line_no int, line string"))
    path = os.path.join(tmp_dir, "lists")
    write_url_list(urls, path)
    back = written_lines(spark, path)
    got = sorted((r["list_id"], r["line_no"], r["id"], r["line"]) for r in back.collect())
    assert got == [("007", 1, 1, "1. https://y.example/?q=a b"),
                   ("L1", 1, 3, "3. https://x.example/firm/0"), ("L1", 2, 5, "5. https://x.example/firm/2"),
                   ("L1", 3, 7, "7. https://x.example/firm/1"), ("L1", 4, 9, "9. https://x.example/firm/0")]
    reread = read_url_list(back.select("list_id", "line_no", "line"))
    assert sorted((r["list_id"], r["id"], r["url"]) for r in reread.collect()) == \
        sorted((r["list_id"], r["id"], r["url"]) for r in urls.collect())


def test_manifest_keeps_cyrillic(spark, tmp_dir):
    df = spark.createDataFrame([(2, "cafe_0002.html", "u", "Кафе «Дом»"), (1, "cafe_0001.html", "u", "x")],
                               "id bigint, filename string, url string, quick_name string")
    path = os.path.join(tmp_dir, "manifest")
    write_manifest(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".json"))
    assert "Кафе «Дом»" in text
    assert text.index('"id":1') < text.index('"id":2')


def test_archive_folder_and_manifest_files(spark, tmp_dir):
    root = os.path.join(tmp_dir, "archive")
    os.makedirs(os.path.join(root, "crawl-1"))
    os.makedirs(os.path.join(root, "crawl-2"))
    pages = {"crawl-1/cafe_0001.html": "<h1>один</h1>".encode(), "crawl-2/cafe_0001.html": b"<h1>2</h1>",
             "crawl-1/cafe_0002.html": b"\xff", "crawl-1/notes.txt": b"x"}
    for rel, data in pages.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    got = {r["filename"]: r for r in read_page_files(read_archive_folder(spark, root)).collect()}
    assert set(got) == {"cafe_0001.html", "cafe_0002.html"}
    assert got["cafe_0001.html"]["html"] == "<h1>2</h1>" and got["cafe_0001.html"]["path"].endswith("crawl-2/cafe_0001.html")
    assert got["cafe_0002.html"]["error"] is not None
    array = os.path.join(tmp_dir, "manifest.json")
    with open(array, "w", encoding="utf-8") as fh:
        fh.write('[\n  {"id": 1, "filename": "cafe_0001.html", "url": "u", "quick_name": "Дом"},\n'
                 '  {"id": 2, "filename": "cafe_0002.html", "url": "v", "quick_name": "x",'
                 ' "collected_at": "2026-01-02 03:04:05"}\n]')
    lines = os.path.join(tmp_dir, "manifest.jsonl")
    with open(lines, "w", encoding="utf-8") as fh:
        fh.write('{"id": 1, "filename": "cafe_0001.html", "url": "u", "quick_name": "Дом"}\n'
                 '{"id": 2, "filename": "cafe_0002.html", "url": "v", "quick_name": "x",'
                 ' "collected_at": "2026-01-02 03:04:05"}\n')
    for path, layout in ((array, "array"), (lines, "lines")):
        rows = sorted(tuple(r) for r in read_manifest(spark, path, layout).collect())
        assert rows == [(1, "cafe_0001.html", "u", "Дом", None),
                        (2, "cafe_0002.html", "v", "x", "2026-01-02 03:04:05")]
