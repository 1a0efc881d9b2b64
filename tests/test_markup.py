"""Tokenizer structure and page-level rules on hand-made markup.

Every page, title, response and URL below is made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gleaner.functions.markup import tokenize
from gleaner.operators import extract as X
from gleaner.operators.html import head_fields, quick_name


def test_tree_rules():
    nodes = tokenize('<H1 class=" x  y "> A <b>&amp;</b> B </H1><script>"</p>"</script>'
                     '<!-- <a href="/firm/2">c</a> --><p>x<p>y</div></i><br/>z')
    h1 = nodes[0]
    assert (h1["tag"], h1["attrs"], h1["text"]) == ("h1", [("class", "x y")], "A&B")
    tags = [n["tag"] for n in nodes if n["kind"] == "element"]
    assert tags == ["h1", "b", "script", "p", "p", "br"]
    assert not any(n["tag"] == "a" for n in nodes)
    outer_p = [n for n in nodes if n["tag"] == "p"][0]
    assert outer_p["text"] == "xyz"
    comment = [n for n in nodes if n["kind"] == "comment"][0]
    assert comment["text"] == '<a href="/firm/2">c</a>'


def test_tokenize_never_fails():
    for html in ["", "<", "<<<>>>", "<a href='x", "</p></p>", "<!--", "<![CDATA[x]]>", "\x00﻿"]:
        assert isinstance(tokenize(html), list)


def _pages(spark, rows):
    return spark.createDataFrame([(f"cafe_{i:04d}.html", i, h, None) for i, h in rows],
                                 "filename string, id bigint, html string, error string")


def test_head_and_phones(spark):
    pages = _pages(spark, [
        (1, '<!-- <meta property="og:description" content="Оценка 4.1"> --><title> T </title>'),
        (2, '<meta property="og:description" content=""><meta name="description">'
            '<link rel="alternate canonical" href="https://x.example/firm/2">'
            '<a href="tel:+7 (700) 000-00-01">x</a>'),
        (3, '<a href="tel:">позвонить</a><a href="hotel:1">h</a>'),
        (4, '<a href=" tel:1">a</a><a href="ttel:2">b</a>'),
    ])
    head = {r["id"]: r.asDict() for r in head_fields(pages).collect()}
    assert head[1]["og_description"] == "Оценка 4.1" and head[1]["title"] == "T"
    assert head[1]["description"] is None and head[1]["url"] is None
    assert head[2]["description"] == "" and head[2]["og_description"] is None
    assert head[2]["url"] == "https://x.example/firm/2"
    raw = {r["id"]: r["phone"] for r in X.extract_phones(pages, "raw").collect()}
    digits = {r["id"]: r["phone"] for r in X.extract_phones(pages, "digits").collect()}
    assert raw == {1: None, 2: "+7 (700) 000-00-01", 3: None, 4: None}
    assert digits == {1: None, 2: "77000000001", 3: "позвонить", 4: "1"}


def test_quick_name(spark):
    df = spark.createDataFrame([("<H1 class=x> A <b>&amp;</b> B </H1>",), ("<p>none</p>",),
                                ("<h1></h1>",), ("<h1>a\n<i>b</i></h1><h1>c</h1>",), (None,)],
                               "b string")
    got = [r[0] for r in df.select(quick_name(F.col("b"))).collect()]
    assert got == ["A &amp; B", "Неизвестно", "", "a\nb", None]


def test_unknown_sections_do_not_end_the_page():
    tags = [n["tag"] for n in tokenize("<p>a</p><![foo[bar]]><h1>b</h1><![if x]><i>c</i>", text=False)]
    assert tags == ["p", "h1", "i"]


def test_text_only_of_some_classes():
    nodes = tokenize('<div class="x"><b class="y z">1</b><b>2</b></div>', text=False, text_classes=frozenset({"y"}))
    assert [n["text"] for n in nodes] == ["", "1", ""]


@pytest.mark.parametrize("reference", ["&#" + "1" * 5000 + ";", "&#" + "0" * 5000 + "65;", "&#x" + "f" * 5000 + ";", "&#" + "0" * 5000 + ";"])
def test_overlong_character_references_keep_the_page(reference):
    nodes = tokenize(f'<p title="{reference}">{reference}</p><a href="/firm/1">b</a>')
    assert [n["text"] for n in nodes if n["tag"] in ("p", "a")] == ["A" if "65;" in reference else "�", "b"]
