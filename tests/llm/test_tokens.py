"""BPE and packing against the public tokenizer libraries."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleaner.llm import bpe, packing
from tests.llm.samples import documents, odd_texts, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
codec = bpe.codec(RANKS)
library = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
PIECES = st.lists(st.one_of(st.text(max_size=8), st.sampled_from([" ", "  ", "\n", "\t", " \n", "aaa", "aaaaa", "'s", "the", "<|endoftext|>"])))


@settings(max_examples=300, deadline=None)
@given(PIECES)
def test_merge_replay_equals_the_library(pieces):
    text = "".join(pieces)
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]


@settings(max_examples=300, deadline=None)
@given(PIECES)
def test_kept_words_equal_the_library(pieces):
    text = "".join(pieces)
    assert packing.tokenizer(RANKS).encode(text).tolist() == reader.encode(text, add_special_tokens=False).ids


def test_round_trip(spark):
    texts = odd_texts()
    docs = documents(spark, texts).withColumnRenamed("lang", "ids")
    rows = bpe.decoded(bpe.encoded(docs, RANKS), RANKS).collect()
    assert all(bytes(r.bytes) == (texts[r.doc_id] or "").encode() for r in rows) and len(rows) == len(texts)
    assert bpe.encoded(docs.limit(0), RANKS).count() == 0


def test_every_token_is_packed_once(spark):
    texts = [*odd_texts(), "one<|endoftext|> two <|endoftext|>", *(prose(i, 20 + i * 7) for i in range(60))]
    ids = [e.ids + [0] for e in reader.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = packing.packed(documents(spark, texts), RANKS, shard_tokens=10_000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, spans, full in [*((k, v, len(ids[k])) for k, v in pieces.items()), *((k, v, None) for k, v in sequences.items())]:
        end = 0
        for start, length in sorted(spans):
            assert start == end and length > 0, key
            end += length
        assert end == full if full else end <= 1024
    assert len(pieces) == len(texts)
    assert packing.packed(documents(spark, texts).limit(0), RANKS).count() == 0


def test_large_ids_stay_exact_beside_missing_ones(spark):
    rows = packing.packed(documents(spark, ["a", "b", "c"], [2**60 + 1, None, 7]), RANKS).collect()
    assert {r.doc_id for r in rows} == {2**60 + 1, None, 7}


def test_neighbours_share_rare_terms():
    rng = np.random.default_rng(1)
    topics = [rng.integers(1000 * t, 1000 * t + 40, 100).astype(np.uint16) for t in (1, 2, 3) for _ in range(10)]
    order = rng.permutation(30)
    windows = packing.fill_windows([topics[i] for i in order], 500)
    same = [len({order[doc] // 10 for doc, _, _ in w}) for w in windows]
    assert sum(length for w in windows for _, _, length in w) == 3000 and same.count(1) >= len(same) - 2


def test_seeds_ask_for_all_their_terms():
    """The second document of each window is the best of all by BM25, each term of the seed counted."""
    rng = np.random.default_rng(2)
    tails = [rng.integers(0, 60, 100).astype(np.uint16) for _ in range(40)]
    counts = np.stack([np.bincount(t, minlength=60) for t in tails])
    df = (counts > 0).sum(axis=0)
    weight = np.log1p((40 - df + 0.5) / (df + 0.5)) * counts * (packing.K1 + 1) / (counts + packing.K1)
    used = set()
    for first, second in ([doc for doc, _, _ in w] for w in packing.fill_windows(tails, 200)):
        score = weight @ (counts[first] > 0)
        best = max(score[i] for i in range(40) if i not in used | {first})
        assert np.isclose(score[second], best, rtol=1e-5)
        used |= {first, second}


def test_like_documents_share_a_shard(spark):
    """Where topics are smaller than a shard, most of the ten best neighbours by BM25 lie in the seed's own shard."""
    rng = np.random.default_rng(3)
    topics = [["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(60)] for _ in range(100)]
    texts = [" ".join(rng.choice(topics[i % 100], 80)) for i in range(1200)]
    tokens = packing.tokenizer(RANKS)
    tails = [tokens.encode(t) for t in texts]
    rows = spark.createDataFrame([(i, bytearray(t.tobytes()), bytearray(tokens.position(t).tobytes())) for i, t in enumerate(tails)],
                                 "row long, tail binary, position binary")
    counts = np.zeros((1200, 50257), np.float32)
    for i, t in enumerate(tails):
        np.add.at(counts[i], t, 1)
    df, size = (counts > 0).sum(axis=0), counts.sum(axis=1, keepdims=True)
    weight = np.log1p((1200 - df + 0.5) / (df + 0.5)) * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * size / size.mean()))
    score = (counts > 0).astype(np.float32) @ weight.T
    np.fill_diagonal(score, -1)
    best = np.argsort(-score, axis=1)[:, :10]
    for shards in (5, 20):
        shard = np.array([r.shard for r in packing.by_likeness(rows, sum(t.nbytes for t in tails) // shards + 1).orderBy("row").collect()])
        assert len(set(shard)) >= shards and (shard[best] == shard[:, None]).mean() >= 0.9


@pytest.mark.parametrize("sizes", [[0, 0, 1], [1024], [1023, 1], [700, 700, 700]])
def test_windows_of_few_documents(sizes):
    windows = packing.fill_windows([np.zeros(n, np.uint16) for n in sizes])
    assert [sum(x[2] for x in w) for w in windows] == [1024] * (sum(sizes) // 1024) + [sum(sizes) % 1024] * (sum(sizes) % 1024 > 0)
