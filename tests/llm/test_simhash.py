"""Fingerprints and components against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from gleaner.llm import simhash
from gleaner.operators.components import connected
from tests.llm.samples import documents, odd_texts, prose


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values: list[int], radius: int) -> list[int]:
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def near_prints(n: int, seed: int = 3) -> list[int]:
    """Random prints, half of them a few bits away from an earlier one."""
    rng = random.Random(seed)
    out = [rng.getrandbits(64)]
    while len(out) < n:
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
        out.append(rng.choice(out) ^ flips if rng.random() < 0.5 else rng.getrandbits(64))
    return out


def test_fingerprint_of_odd_texts():
    for text in odd_texts():
        assert simhash.fingerprint((text or "").encode()) == slow_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_comparison_finds_exactly_the_close_pairs(radius):
    prints = near_prints(300)
    last = np.repeat([99, 180, 299], [100, 81, 119])  # three buckets
    found = {(int(i), int(j)) for a, b in simhash.close_pairs(np.array(prints, np.uint64), last, radius) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(300) for j in range(i + 1, last[i] + 1)
                     if (prints[i] ^ prints[j]).bit_count() <= radius}


@pytest.mark.parametrize("tile", [2048, 16])
def test_links_join_exactly_the_reachable_prints(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    crowd = [7 << 40 | sum(1 << b for b in random.Random(i).sample(range(20), 3)) for i in range(150)]  # one large bucket
    prints = sorted(set(near_prints(150) + crowd))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    roots = {r.node: r.root for r in connected(simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"))).collect()}
    groups = {}
    for p, g in zip(signed, slow_groups(prints, 4)):
        groups.setdefault(g, set()).add(roots.get(p, p))
    assert all(len(r) == 1 for r in groups.values())
    assert len({next(iter(r)) for r in groups.values()}) == len(groups)


def test_components_of_documents(spark):
    texts = [*odd_texts(), prose(1).replace("ka", "KA"), None]
    ids = [None, *range(10, 10 + len(texts) - 1)]
    rows = simhash.components(documents(spark, texts, ids)).collect()
    groups = slow_groups([slow_fingerprint(t) for t in texts], 4)
    least = {g: min((i for i, h in zip(ids, groups) if h == g and i is not None), default=None) for g in groups}
    assert sorted((str(r.doc_id), r.component_id) for r in rows) == sorted((str(i), least[g]) for i, g in zip(ids, groups))


def test_one_of_each_group_stays(spark):
    docs = documents(spark, [prose(1), prose(1), prose(2), prose(2), prose(3), None], [5, 4, None, None, 9, 9])
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect() if r.text) == [
        ("4", prose(1)), ("9", prose(3)), ("None", prose(2))]
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected(links).collect()}
    assert {roots[n] for n in order} == {0} and roots[1001] == roots[1000] == 1000
