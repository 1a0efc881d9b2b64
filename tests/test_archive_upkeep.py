"""Jobs that extend, match and watch an archive, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
import shutil
import time
from collections import Counter

import pytest

from gleaner.operators import matching
from gleaner.operators.drift import archive_growth, layout_drift
from gleaner.operators.matching import match_venues
from gleaner.operators.report import business_groups_report
from gleaner.plans import new_venues as NV
from gleaner.sources.urllist import read_url_files, write_url_list

T0 = dt.datetime(2026, 3, 2)  # a Monday
RESPONSE = ("response_id bigint, url string, attempt int, requested_at timestamp, final_url string, http_status int, "
            "body string, error string")
MANIFEST = "id bigint, filename string, url string, quick_name string, collected_at string"
ARCHIVE = "path string, modified_at timestamp, length bigint, content binary"


def site(venue):
    return f"https://h/firm/{venue}"


def test_new_venues_are_downloaded_once(spark, tmp_dir):
    links = spark.createDataFrame(
        [("c", i, u) for i, u in enumerate([site("known?x"), site("a"), site("b") + "/tab", site("a") + "#t", site("b"),
                                            site("late"), site("gone"), "https://h/other", site(""), None], 1)],
        "crawl_id string, id bigint, url string")
    manifests = spark.createDataFrame([(70, "cafe_0070.html", site("known"), "K", None)], MANIFEST)
    ok = [(1, site("a"), 1, T0, site("a"), 200, "<h1>A</h1>", None), (2, site("b") + "/tab", 1, T0, None, None, None, "timeout"),
          (3, site("b") + "/tab", 2, T0, site("b2"), 200, "<p>", None), (4, site("late"), 1, T0, site("late"), 503, "busy", None)]
    store = f"{tmp_dir}/store"

    def run(responses):
        rows = NV.download_new_venues(spark, links, spark.createDataFrame(responses, RESPONSE), manifests, store).collect()
        return {r.venue: tuple(r)[1:] for r in rows}

    first = run(ok)
    assert first == {"a": (site("a"), 1, "success", 71, "cafe_0071.html", "A"),
                     "b": (site("b2"), 2, "success", 72, "cafe_0072.html", "Неизвестно"),
                     "late": (site("late"), 2, "error", None, None, None), "gone": (site("gone"), 2, "error", None, None, None)}
    shutil.rmtree(f"{store}/manifest/run=1")  # as if the run had stopped before its last step
    assert run(ok) == first
    second = run([*ok, (5, site("late"), 2, T0, site("late"), 200, "<h1>L</h1>", None)])
    assert second == {"late": (site("late"), 2, "success", 73, "cafe_0073.html", "L"), "gone": first["gone"]}
    files = NV.extended_archive(spark, spark.createDataFrame([("/x/cafe_0070.html", T0, 1, bytearray(b"k"))], ARCHIVE), store).collect()
    entries = NV.extended_manifest(spark, manifests, store).collect()
    assert sorted(r.path.rsplit("/", 1)[1] for r in files) == sorted(r.filename for r in entries) == [
        f"cafe_00{i}.html" for i in range(70, 74)]
    assert {bytes(r.content) for r in files} == {b"k", b"<h1>A</h1>", b"<p>", b"<h1>L</h1>"}


def test_matches_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    words = ["кафе", "алма", "ТОО", "bar", "Nomad", "улица", "Абая", "5", "17а", "Сәулет", "x", "жк"]

    def name(n):
        return " ".join(rng.choice(words) for _ in range(rng.randint(1, n))) + rng.choice(["", "!", " -- "])

    places = [(i, name(3), name(3)) for i in range(150)] + [(1, "", "x"), (2, None, "кафе алма")] + [(7, "кафе", "алма")] * 2
    venues = [(f"u{i:03d}", name(3), name(3)) for i in range(150)] + [("u999", None, "кафе"), ("u998", "кафе", "алма")]

    def pieces(*parts):
        text = re.sub(r"[\W_]+", " ", " ".join(p for p in parts if p is not None).lower()).strip()
        return {text[i:i + 3] for i in range(len(text) - 2)}

    def best(place):
        found = [(-len(a & b) / len(a | b), url) for url, n, addr in venues if n is not None
                 for a, b in [(pieces(*place[1:]), pieces(n, addr))] if a and b and len(a & b) / len(a | b) >= 0.5]
        return (*place, min(found)[1], -min(found)[0]) if found else (*place, None, None)

    columns = "name string, address string"
    got = match_venues(spark.createDataFrame(places, f"id bigint, {columns}"), spark.createDataFrame(venues, f"url string, {columns}"))
    assert Counter(map(tuple, got.collect())) == Counter(map(best, places))


def test_many_alike_texts_are_matched_in_time(spark, monkeypatch):
    monkeypatch.setattr(matching, "CROWD", 500)
    rng = random.Random(7)
    names = ["".join(rng.choice("абвгдежзиклмнопрстуфхцчшэюя") for _ in range(9)) for _ in range(5000)]
    street = "{}, проспект Каменный Ручей, Астана"
    venues = spark.createDataFrame([(f"u{i:04d}", n, street.format(i)) for i, n in enumerate(names)], "url string, name string, address string")
    places = spark.createDataFrame([(i, n + " кафе", street.format(i)) for i, n in enumerate(names)], "id bigint, name string, address string")
    start = time.monotonic()
    got = match_venues(places, venues).collect()
    assert time.monotonic() - start < 60  # each of the 25 million pairs has a similarity of about 0.6
    assert {r.id: r.url for r in got} == {i: f"u{i:04d}" for i in range(5000)}
    assert min(r.similarity for r in got) > 0.8


def test_equal_pieces_count_as_equal_texts(spark):
    """Also beyond the characters of two bytes."""
    columns = "name string, address string"
    places = spark.createDataFrame([(1, "aaaaa", ""), (2, "\U00010428\U00010429\U0001042a", "b"), (3, "ab", "")], f"id bigint, {columns}")
    venues = spark.createDataFrame([("v", "aaaaa", ""), ("u", "aaa", "a"), ("t", "aaa", ""), ("x", "\U00010428\U00010429\U0001042a", "c"),
                                    ("w", "ab", "")], f"url string, {columns}")
    assert {r.id: (r.url, r.similarity) for r in match_venues(places, venues).collect()} == {
        1: ("t", 1.0), 2: ("x", 0.5), 3: (None, None)}


def files(spark, pages):
    """(day, name, markup) as archive rows."""
    return spark.createDataFrame([(f"/{i}/cafe_{n}.html", T0 + dt.timedelta(days=day), len(html), bytearray(html))
                                  for i, (day, n, html) in enumerate(pages)], ARCHIVE)


def test_layout_changes_by_week(spark):
    rows = layout_drift(files(spark, [
        (0, 1, b'<p class="a b">x<p class="a"><i>'), (6, 2, b"<p>"), (6, 3, b"\xff"), (6, 4, b""), (5, 5, b"<b>"),
        (21, 5, b'<p class="b"><script>"<u>"</script><!-- <u> -->')])).collect()
    assert {(r.week.day, r.tag, r["class"]): tuple(r)[3:] for r in rows} == {
        (2, "p", "a"): (3, 1, 1 / 3, None), (2, "p", "b"): (3, 1, 1 / 3, None), (2, "p", ""): (3, 1, 1 / 3, None),
        (2, "i", ""): (3, 1, 1 / 3, None), (23, "p", "a"): (1, 0, 0.0, 1 / 3), (23, "p", "b"): (1, 1, 1.0, 1 / 3),
        (23, "p", ""): (1, 0, 0.0, 1 / 3), (23, "i", ""): (1, 0, 0.0, 1 / 3), (23, "script", ""): (1, 1, 1.0, 0.0)}


def test_growth_by_week(spark):
    link = b'<link rel="canonical" href="%s">'
    rows = archive_growth(files(spark, [(0, 1, link % b"u"), (1, 2, link % b"u"), (2, 3, b"\xff"), (7, 4, link % b"u"),
                                        (8, 5, link % b"v"), (8, 6, link % b""), (8, 7, b"")])).collect()
    assert sorted((r.week.day, *tuple(r)[1:]) for r in rows) == [(2, 3, 1, 1), (9, 4, 2, 1)]


def test_business_group_sizes(spark):
    rows = spark.createDataFrame([(5, "u1", "+7 701 111 22 33", "A"), (6, "u2", "87011112233", "B"), (7, "u3", "7011112233", None),
                                  (8, "", "12", ""), (9, "u3", None, "B")], "id bigint, url string, phone string, name string")
    assert sorted(map(tuple, business_groups_report(rows).collect())) == [(5, 4, 3, 1, 2), (8, 1, 0, 0, 0)]


@pytest.mark.parametrize("name", ["_x", ".x", "a b+%20=é", "007", ""])
def test_lists_keep_their_names(spark, tmp_dir, name):
    urls = spark.createDataFrame([(name, i, f"https://h/{i}") for i in range(50)], "list_id string, id bigint, url string")
    write_url_list(urls, f"{tmp_dir}/lists")
    assert sorted(map(tuple, read_url_files(spark, f"{tmp_dir}/lists").collect())) == sorted(map(tuple, urls.collect()))
