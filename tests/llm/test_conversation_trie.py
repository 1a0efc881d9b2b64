"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from gleaner.llm import conversation_trie as CT

SCHEMA = "conv_id long, turn long, role string, text string, name1 string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """Nodes by (conv_id, depth)."""
    nodes, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            nodes[tuple(conversations[conv][:depth])].append(conv)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)
    totals, out = {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        own = nodes[node]
        leaves = sum(totals[c][0] for c in children[node]) or 1
        saved = sum(totals[c][1] for c in children[node]) + (len(own) - 1) * (len(node[-1][1]) if node else 0)
        totals[node] = leaves, saved
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        out[own[0], len(node)] = (nodes[node[:-1]][0] if node else None, len(own), len(children[node]), leaves, saved,
                                  hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("block", [2, 1024])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, block):
    monkeypatch.setattr(CT.with_prefix_names, "__defaults__", (block,))
    rng = random.Random(3)
    turns = [("user", "a"), ("user", "bb"), ("bot", "a"), ("", ""), ("bot", "é😀")]
    conversations = {i * 3 - 20: [rng.choice(turns[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 9))] for i in range(60)}
    conversations[500] = [turns[0]] * 40
    conversations[9_000] = conversations[500]
    rows = [(c, t or None, r or None, x or None, "?") for c, own in conversations.items() for t, (r, x) in enumerate(own)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "belongs to none", "?"))
    conversations[8] = []
    found = CT.trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(8,), (500,), (None,)], "conv_id long")).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain(conversations) and len(found) == len(plain(conversations))


def test_no_conversations(spark):
    assert CT.trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_prefix_names_do_not_depend_on_what_follows():
    names = np.random.default_rng(0).integers(0, 2**63, (50, 2), np.uint64)
    whole = CT.prefix_names(names, np.arange(50))
    assert all((CT.prefix_names(names[:n], np.arange(n)) == whole[:n]).all() for n in range(1, 50))
    assert len(np.unique(whole, axis=0)) == 50
