"""Title, metric, category and URL-line rules on hand-made rows.

Every page, title, response and URL below is made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gleaner.functions import fields as FX
from gleaner.sources.urllist import read_url_list, url_list_rejects

NBSP = " "

TITLES = [
    ("Арман, кафе, улица Абая, 5, Астана — ГорКарта", "Арман", "улица Абая, 5, Астана"),
    ("Дәм, Абай КӨШЕСІ, 7, Астана – горкарта", "Дәм", "Абай КӨШЕСІ, 7, Астана"),
    ("Арман, кафе, Туран, 37, Астана - ГорКарта", "Арман", "37, Астана"),
    (f"Арман, Астана{NBSP}—{NBSP}ГорКарта", "Арман", "Астана"),
    ("Арман — ГорКарта", "Арман", None),
    ("Ням, пирожковая, улица Абая, 5", "Ням", "пирожковая, улица Абая, 5"),
    ("Проспект, бар, 12, Астана", "Проспект", "12, Астана"),
    ("Арман, пряники, 3, Астана", "Арман", "3, Астана"),
    ("Арман,,", "Арман", ", "),
    (None, None, None),
    ("", None, None),
    ("Тёплый угол, пекарня, бульвар Звёздный, 8Б, Орал — ГорКарта", "Тёплый угол",
     "бульвар Звёздный, 8Б, Орал"),
]


def test_split_title(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "title string")
    name, address = FX.split_title(F.col("title"))
    got = df.select("title", name.alias("n"), address.alias("a")).collect()
    assert [(r["n"], r["a"]) for r in got] == [(n, a) for _, n, a in TITLES]


METRICS = [
    ("description", "оценка 4,8, 1 204 отзыва, 9 фото, Чек 2 500 ₸", ("4.8", "1204", "9", "2500 тнг")),
    ("og", "оценка 4,8, 1 204 отзыва, 9 фото, Чек 2 500 ₸", ("4.8", "204", "9", None)),
    ("og", "Оценка 5, чек 900тг", (None, None, None, "900 тнг")),
    ("description", "Оценка 4.5 120 отзывов", ("4.5", "5120", None, None)),
    ("description", f"чек 3{NBSP}000 тнг, 1 200 фото", (None, None, "200", f"3{NBSP}000 тнг")),
    ("og", "Здесь чек 740 тнг, 61 отзыв, оценка 3.9 и 17 фото", ("3.9", "61", "17", "740 тнг")),
    ("og", "Чек 1 250 тнг; оценка 3.9; 7 041 отзыв; 17 фото", ("3.9", "041", "17", None)),
    ("description", "", (None, None, None, None)),
    ("og", None, (None, None, None, None)),
]


@pytest.mark.parametrize("kind,text,expected", METRICS)
def test_metrics(spark, kind, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    rule = FX.description_metrics if kind == "description" else FX.og_metrics
    m = rule(F.col("t"))
    row = df.select(*[m[k].alias(k) for k in FX.METRICS]).first()
    assert tuple(row) == expected


def test_merge_prefers_og(spark):
    desc = "оценка 4,8, 1 204 отзыва, 9 фото, Чек 2 500 ₸"
    df = spark.createDataFrame([(desc, desc)], "d string, o string")
    m = FX.merge_metrics(FX.og_metrics(F.col("o")), FX.description_metrics(F.col("d")))
    assert tuple(df.select(*[m[k] for k in FX.METRICS]).first()) == ("4.8", "204", "9", "2500 тнг")


@pytest.mark.parametrize("text,expected", [
    ("Фото и Как Доехать. Кафе, , Бар. Прочее", "Кафе, Бар"),
    ("как доехать. а, б, в, г, д, е", "а, б, в, г, д"),
    ("как доехать сюда", None),
    ("как доехать.  , ,. x", None),
    (None, None),
])
def test_categories(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(FX.categories(F.col("d"))).first()[0] == expected


def test_url_lines(spark):
    lines = [
        ("a", 1, "  007.   https://dir.example/firm/7 "),
        ("a", 2, "8.https://dir.example/firm/8"),
        ("a", 3, "9. not a url"),
        ("a", 4, "   "),
        ("a", 5, "# comment 1. x"),
        ("a", 6, "\t10.\thttps://x.example/a b\r"),
        ("a", 7, "99999999999999999999. https://big.example/"),
        ("a", 8, "12. https://x.example/1 https://x.example/2"),
        ("a", 9, ""),
        ("a", 10, "abc"),
    ]
    df = spark.createDataFrame(lines, "list_id string, line_no int, line string")
    kept = {r["line_no"]: (r["id"], r["url"]) for r in read_url_list(df).collect()}
    assert kept == {1: (7, "https://dir.example/firm/7"), 3: (9, "not a url"),
                    6: (10, "https://x.example/a b"),
                    8: (12, "https://x.example/1 https://x.example/2")}
    rejects = {r["line_no"]: r["reason"] for r in url_list_rejects(df).collect()}
    assert rejects == {2: "malformed", 4: "blank", 5: "comment", 7: "too_large", 9: "blank",
                       10: "malformed"}
