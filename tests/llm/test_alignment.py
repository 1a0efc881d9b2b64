"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gleaner.llm import alignment as AL
from tests.llm.samples import documents, odd_texts, prose

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
RISING = st.lists(st.integers(1, 5), max_size=300).map(np.cumsum)


@given(RISING, RISING)
def test_common_ends(a, b):
    in_a, in_b = AL.common_ends(a, b)
    want = sorted(set(a.tolist()) & set(b.tolist()))
    assert a[in_a].tolist() == b[in_b].tolist() == want


def plain(text: str | None) -> tuple[int, int, str, list[tuple[int, int]]]:
    aligner = AL.aligner(*PATHS)
    if not text:
        return 0, 0, "", []
    a, b = aligner.a.encode(" " + text).tolist(), aligner.b.encode(text).tolist()
    if any(b"".join(names[i] for i in ids) != (" " + text).encode() for names, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b))):
        return 0, 0, "", []
    groups, links, own, place = [], [], [[], []], [0, 0]
    rest = [a[::-1], b[::-1]]
    while rest[0] or rest[1]:
        side = 0 if place[0] <= place[1] and rest[0] else 1
        token = rest[side].pop()
        own[side].append(token)
        place[side] += len((aligner.bytes_a, aligner.bytes_b)[side][token])
        if place[0] == place[1]:
            groups.append("|".join(",".join(map(str, x)) for x in own))
            links.append((own[0][-1], own[1][-1]))
            own = [[], []]
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(AL, "FREQUENT_PAIRS", 20)  # so that both ways to look up a count are used
    texts = [*odd_texts(), "holds ▁ itself", "<|endoftext|> <s>", *(prose(i, 40) for i in range(30))]
    want = [plain(t) for t in texts]
    counts = Counter(link for *_, links in want for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = AL.aligned(documents(spark, texts).withColumnRenamed("lang", "pairs"), *PATHS)
    found = AL.with_link_counts(rows, AL.aligner(*PATHS).n_b).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_best, r.count_sum) for r in found} == {
        i: (n_a, n_b, groups, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (n_a, n_b, groups, links) in enumerate(want)}
    empty = AL.with_link_counts(AL.aligned(documents(spark, texts).limit(0), *PATHS), 10)
    assert empty.count() == 0
