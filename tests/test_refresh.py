"""Incremental refresh equals a full rebuild after inputs change."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gleaner.plans.listing import listing_table
from gleaner.plans.refresh import refresh_listing

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "path string, modified_at timestamp, length bigint, content binary"
MAN = "id bigint, filename string, url string, quick_name string, collected_at string"


def _page(name, check):
    # made-up venue page for the test
    return (f"<title>{name}, кафе, улица Абая, 5, Астана — ГорКарта</title>"
            f'<meta name="description" content="Фото и как доехать. Кафе. Чек {check} ₸">'
            f'<a href="tel:+7 700">x</a>').encode()


def _tables(spark, files, entries):
    arch = spark.createDataFrame([(p, T0, len(c), bytearray(c)) for p, c in files], SCHEMA)
    man = spark.createDataFrame(entries, MAN)
    return man, arch


def test_refresh_tracks_changes(spark, tmp_dir):
    store = os.path.join(tmp_dir, "store")
    files = [(f"/a/cafe_000{i}.html", _page(f"N{i}", i * 100)) for i in range(1, 5)]
    entries = [(i, f"cafe_000{i}.html", f"u{i}", "q", None) for i in range(1, 5)]
    man, arch = _tables(spark, files, entries)
    first = refresh_listing(spark, man, arch, store)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, listing_table(man, arch).collect()))
    # change page 2, break page 3, drop entry 4, add page 5
    files2 = [files[0], ("/a/cafe_0002.html", _page("N2b", 999)), ("/a/cafe_0003.html", b"\xff\xfe"),
              files[3], ("/b/cafe_0005.html", _page("N5", 500))]
    entries2 = entries[:3] + [(5, "cafe_0005.html", "u5", "q", "2026-01-02 00:00:00")]
    man2, arch2 = _tables(spark, files2, entries2)
    second = refresh_listing(spark, man2, arch2, store)
    expected = listing_table(man2, arch2)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, expected.collect()))
    assert {r["id"] for r in second.collect()} == {1, 2, 5}
    assert second.where(F.col("id") == 2).first()["avg_check"] == "999 тнг"
    third = refresh_listing(spark, man2, arch2, store)
    assert sorted(map(tuple, third.collect())) == sorted(map(tuple, second.collect()))
