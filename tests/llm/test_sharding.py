"""Shards keep their byte limit, and split only where they must."""

from __future__ import annotations

from collections import Counter

import pytest

from gleaner.llm.sharding import document_shards
from tests.llm.samples import documents, odd_texts


@pytest.mark.parametrize("ids", ["distinct", "missing"])
def test_every_shard_fits_and_no_shard_could_be_whole(spark, ids):
    texts = [f"{i} " + "x" * (i * 37 % 900) for i in range(700)] + ["y" * 5_000]
    docs = documents(spark, texts, None if ids == "distinct" else [None] * len(texts))
    rows = document_shards(docs, 4_000).collect()
    size, members = Counter(), Counter(r.shard for r in rows)
    for r in rows:
        size[r.shard] += r.n_bytes
    assert len(rows) == len(texts) and sum(size.values()) == sum(map(len, texts))
    assert all(n <= 4_000 or members[s] == 1 for s, n in size.items())
    assert not any(a != b and b.startswith(a) for a in size for b in size)
    assert all(sum(n for s, n in size.items() if s.startswith(p[:-1])) > 4_000 for p in size)


def test_equal_rows_can_be_parted(spark):
    rows = document_shards(documents(spark, ["same" * 25] * 60, [1] * 60), 1_000).collect()
    assert max(Counter(r.shard for r in rows).values()) <= 10


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    assert {r.shard for r in document_shards(docs).collect()} == {""}
    assert document_shards(docs.limit(0)).count() == 0
