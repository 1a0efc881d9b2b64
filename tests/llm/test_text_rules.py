"""Quality rules and line deduplication against plain readings of the rules."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from gleaner.llm import lines, quality
from tests.llm.samples import documents, odd_texts, prose


def slow_measures(text: str | None) -> tuple:
    raw = (text or "").encode()
    words = raw.split()
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    held = Counter(x for x in raw.split(b"\n") if x.split())
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(n - 1 for n in held.values()), len(covered))


def test_measures(spark):
    texts = [*odd_texts(), "a | b # c\na | b # c\n\n \n", "1 2 3 4 5 6 7 8 9 " * 3]
    rows = quality.measured(documents(spark, texts), keep=["doc_id"]).select("doc_id", "quality.*").collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_measures(texts[r.doc_id])


def test_documents_of_shared_lines_are_rejected_but_copies_stay(spark):
    shared = [prose(1000 + i, 12) for i in range(4)]
    texts = ([f"{prose(i)}\n" + "\n".join(shared) for i in range(150)]  # enough of its own
             + ["\n".join(shared)]  # nothing of its own
             + [prose(5000, 100)] * 300  # one document, copied
             + ["too short", None])
    docs = documents(spark, texts)
    docs = docs.withColumnRenamed("lang", "quality")  # a name that the operator uses
    rows = quality.passing(docs).collect()
    assert {r.quality for r in rows} == {"en"}
    kept = {r.doc_id for r in rows}
    assert kept == set(range(150)) | set(range(151, 451))
    assert quality.passing(docs.limit(0)).count() == 0


def test_hosts_are_judged_apart_and_may_be_missing(spark):
    line = prose(1, 12)
    texts = [f"{line}\n{prose(i, 24)}" for i in range(2, 152)]
    mixed = documents(spark, texts, source="a").union(documents(spark, [line * 3], source="b")).union(
        documents(spark, texts[:50], source=None))
    rows = quality.measured(mixed).select(F.col("source").alias("host"), F.monotonically_increasing_id().alias("doc"), "quality.lines")
    assert {r.host for r in quality.boilerplate(rows).collect()} == {"a", None}


def test_small_and_large_hosts_have_one_limit(spark):
    notice = prose(1, 60, line=60)
    small = documents(spark, [f"{notice}\n{prose(i, 10)}" for i in range(2, 32)], source="small")
    large = documents(spark, [f"{notice}\n{prose(i, 10)}" for i in range(2, 32)] + [prose(i) for i in range(100, 5100)], source="large")
    kept = Counter(r.source for r in quality.passing(small.union(large)).collect())
    assert kept["small"] <= 1 and 5000 <= kept["large"] <= 5001


def test_pages_that_are_mostly_one_notice_are_rejected(spark):
    notice = prose(1, 60, line=60)
    texts = [f"{notice}\n{prose(i, 10)}" for i in range(2, 202)]
    assert quality.passing(documents(spark, texts)).count() <= 1  # the first may keep it


def test_one_of_many_near_copies_stays(spark):
    own = prose(1, 120).split("\n")
    texts = ["\n".join([*own[:i % 10], prose(1000 + i, 12), *own[i % 10 + 1:]]) for i in range(300)]
    assert quality.passing(documents(spark, texts)).count() >= 1


def test_boilerplate_lines_go(spark):
    texts = [f"  Share this PAGE \n{prose(i)}\n\nlast {i}" for i in range(20)] + [None, "", "share this page"]
    docs = documents(spark, texts).withColumnRenamed("lang", "pages")  # a name that the operator uses inside
    rows = {r.doc_id: r for r in lines.without_boilerplate(docs).collect()}
    assert rows[3].text == f"{prose(3)}\n\nlast 3" and rows[3].lines_dropped == 1
    assert rows[20].text is None and rows[21].text == "" and rows[22].text == ""
    few = lines.without_boilerplate(documents(spark, texts[:4])).collect()
    assert all(r.text == f"{prose(r.doc_id)}\n\nlast {r.doc_id}" for r in few)
    two = lines.without_boilerplate(documents(spark, texts[:2])).collect()
    assert all(r.text == texts[r.doc_id] for r in two)  # too few pages to tell
    assert lines.without_boilerplate(docs.limit(0)).count() == 0


def test_line_share_counts_pages_not_occurrences(spark):
    texts = [("menu\n" * 50 if i < 10 else "") + prose(i) for i in range(100)]
    assert all(r.lines_dropped == 0 for r in lines.without_boilerplate(documents(spark, texts), max_share=0.1).collect())
    for share in ({"max_share": 0.09}, {}):
        rows = lines.without_boilerplate(documents(spark, texts), **share).collect()
        assert sum(r.lines_dropped for r in rows) == 500


def test_copies_weigh_as_one_page(spark):
    texts = [prose(5000, 100)] * 30 + [prose(i) for i in range(60)]
    rows = lines.without_boilerplate(documents(spark, texts)).collect()
    assert all(r.text == texts[r.doc_id] for r in rows)


def test_one_of_many_near_copies_stays_whole(spark):
    own = prose(1, 120).split("\n")
    texts = ["\n".join([*own[:i % 10], prose(1000 + i, 12), *own[i % 10 + 1:]]) for i in range(50)]
    rows = lines.without_boilerplate(documents(spark, texts)).collect()
    assert sum(r.text == texts[r.doc_id] for r in rows) == 1


def test_code_keeps_its_braces_and_columns_may_have_any_name(spark):
    texts = [f"def {prose(i, 3)} {{\n  {prose(i + 100, 5)}\n}}\n---" for i in range(50)]
    docs = documents(spark, texts).withColumnsRenamed({"lang": "_host", "n_chars": "boilerplate"})
    rows = lines.without_boilerplate(docs).collect()
    assert all(r.text == texts[r.doc_id] and r["_host"] == "en" for r in rows) and len(rows) == 50


def test_dropped_lines_equal_a_plain_count(spark):
    rng = random.Random(8)
    shared = [f"Shared line {i}" for i in range(12)]
    texts = ["\n".join([prose(i, 60), *(x for k, x in enumerate(shared) if rng.random() < 0.01 * k), "  "]) for i in range(300)]
    pages = {t: {x.strip(" ").lower() for x in t.split("\n") if any(c.isalnum() for c in x)} for t in texts}
    held = Counter(x for page in pages.values() for x in page)
    boilerplate = {x for x, n in held.items() if n >= lines.MIN_PAGES and n > lines.MAX_SHARE * len(pages)}
    assert 3 < len(boilerplate) < 12
    for r in lines.without_boilerplate(documents(spark, texts)).collect():
        assert r.text == "\n".join(x for x in texts[r.doc_id].split("\n") if x.strip(" ").lower() not in boilerplate)
