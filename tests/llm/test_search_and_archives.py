"""Top-k search against all inner products; archives against their pages."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import os

import numpy as np
import pytest

from gleaner.llm import topk, warc
from tests.llm.samples import odd_texts, prose


@pytest.mark.parametrize("block", [16_384, 70])
def test_top_k_equals_all_products(spark, block):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(0, 0.3, (250, 8)), np.tile(rng.normal(0, 0.3, 8), (50, 1))]).astype(np.float32)
    rows = [(int(i), v.tolist()) for i, v in enumerate(values)]
    odd = [(None, rows[0][1]), (900, None), (950, [None] * 8), (951, [float("nan")] * 8), (952, [float("inf")] * 8)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    whole = np.floor(256 * values.astype(float)).astype(int)
    expected = set()
    for q in range(0, 300, 25):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, n + 1, i, scores[i]) for n, i in enumerate(order)}
    found = topk.nearest(vectors, vectors.where("vec_id % 25 = 0"), shard=block).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3, -4]), (2, [5])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in topk.nearest(vectors, vectors.where("vec_id != 1")).collect()] == [(0, 1, 1, -5)]
    assert topk.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def pages(spark):
    html = [*odd_texts(), prose(1), "", None]
    rows = [(2**60 + i if i > 9 else i, f"http://host/é {i}", h) for i, h in enumerate(html)] + [(None, None, prose(1)), (3, "http://again/", "one")]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_hold_every_page(spark, tmp_dir):
    rows, table = pages(spark)
    warc.write_archives(table, tmp_dir, shard_bytes=50_000, file_bytes=900)
    found = warc.read_archives(spark, tmp_dir).collect()
    digest = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, (_, _, h) in enumerate(rows)}
    order = [-1 if i is None else i for i, _, _ in rows]
    largest = {d: max(order[i] for i, e in digest.items() if e == d) for d in digest.values()}
    expected = [(order[i], len((h or "").encode()), digest[i], "response" if largest[digest[i]] == order[i] else "revisit",
                 None if largest[digest[i]] == order[i] else largest[digest[i]]) for i, (_, _, h) in enumerate(rows)]
    assert sorted(map(str, expected)) == sorted(str((-1 if r.page_id is None else r.page_id, *r[1:])) for r in found)
    files = glob.glob(f"{tmp_dir}/archives/file=*.warc.gz/*")
    assert len(files) == spark.read.parquet(f"{tmp_dir}/manifest").count() > 3
    with gzip.open(files[0]) as f:
        assert f.read(8) == b"WARC/1.1"


def test_equal_pages_give_equal_files(spark, tmp_dir):
    _, table = pages(spark)
    content = []
    for name, parts in (("a", 1), ("b", 5)):
        os.mkdir(f"{tmp_dir}/{name}")
        warc.write_archives(table.repartition(parts), f"{tmp_dir}/{name}", shard_bytes=50_000, file_bytes=2_000)
        content.append({f.split("/")[-2]: open(f, "rb").read() for f in glob.glob(f"{tmp_dir}/{name}/archives/file=*/*")})
    assert content[0] == content[1] and len(content[0]) > 1


def test_no_pages(spark, tmp_dir):
    _, table = pages(spark)
    warc.write_archives(table.limit(0), tmp_dir)
    assert warc.read_archives(spark, tmp_dir).count() == 0


def test_very_long_page(spark, tmp_dir):
    size = 17_000_000  # the last byte of its compressed record is not zero
    warc.write_archives(spark.createDataFrame([(1, "u", "x" * size), (2, "u", "y")], "page_id long, url string, html string"), tmp_dir, file_bytes=1)
    assert sorted(r.payload_bytes for r in warc.read_archives(spark, tmp_dir).collect()) == [1, size]
