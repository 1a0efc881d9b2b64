"""Vocabulary encoders against their libraries, and token files against the ids that went in."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleaner.llm import token_store as TS
from gleaner.llm import vocabularies as V
from tests.llm.samples import documents, odd_texts, prose

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
PIECES = st.lists(st.one_of(st.text(max_size=6), st.sampled_from(
    [" ", "  ", "\n", "\t", "\x85", "\xa0", "\x00", "▁", "'s", "'S", "It's", "the", "...", "12", "Σ", "İ", "<|endoftext|>", "<0x41>"])))


@settings(max_examples=300, deadline=None)
@given(PIECES)
def test_words_equal_the_library(pieces):
    text, encoder = "".join(pieces), V.word_encoder(WORDS)
    assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, max_size=5))
def test_many_texts_have_the_ids_of_the_library(texts):
    texts = [None, *("".join(t) for t in texts), "", "ends in a space ", " begins with one", "it's 'sa ''s don't12 x--7 "]
    encoder = V.word_encoder(WORDS)
    assert [i.tolist() for i in encoder.encode_all(pa.array(texts, pa.string()))] == [
        encoder.library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_a_repeated_word_is_looked_at_once(monkeypatch):
    encoder, seen = V.WordEncoder(WORDS), []
    bpe = encoder.bpe
    monkeypatch.setattr(encoder, "bpe", lambda text: seen.append(text) or bpe(text))
    texts = pa.array([f"Common words, number{i % 3} " * 20 for i in range(500)])
    ids = [t for found in TS.encoded_texts(encoder, texts, 1, 2) for t in [np.frombuffer(found.as_py(), "<u2")]]
    assert len(ids) == 500 and all(i[-1] == 1 for i in ids)
    assert len(seen) == 1 and seen[0].count("common") == 1


@settings(max_examples=300, deadline=None)
@given(PIECES)
def test_cuts_do_not_change_the_ids(pieces):
    text = "".join(pieces)
    for encoder in (V.word_encoder(WORDS), V.piece_encoder(os.path.join(FOLDER, "piece_bpe_32k.model")),
                    V.byte_encoder(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))):
        whole = encoder.encode(text).tolist()
        size, V.parts.__defaults__ = V.parts.__defaults__, (2,)
        try:
            assert encoder.encode(text).tolist() == whole
        finally:
            V.parts.__defaults__ = size


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=60), min_size=1, max_size=8))
def test_compressed_documents_expand_to_themselves(docs):
    ids = np.array([i for d in docs for i in d], np.int64)
    ends = np.cumsum([len(d) for d in docs])
    symbols, new_ends, rules, lengths = TS.compress(ids, ends)
    assert TS.expand(symbols, rules).tolist() == ids.tolist()
    assert [len(TS.expand(np.array([TS.FIRST_RULE + i]), rules)) for i in range(len(rules))] == lengths.tolist()
    for doc, first, last in zip(docs, [0, *new_ends], new_ends):
        own = symbols[first:last]
        for start in range(0, len(doc), 7):
            assert TS.tokens_between(own, rules, lengths, start, start + 5).tolist() == doc[start:start + 5]


def test_a_run_next_to_a_more_frequent_pair():
    assert TS._chosen(np.array([1, 5, 5])).tolist() == [0]
    assert TS._chosen(np.array([5, 5, 5])).tolist() == [0, 2]


def test_repetition_is_compressed():
    ids = np.tile(np.arange(50), 400)
    symbols, _, rules, _ = TS.compress(ids, np.array([len(ids)]))
    assert len(symbols) + 3 * len(rules) < len(ids) / 20


@pytest.mark.parametrize("shard_tokens", [50, 10**6])
def test_files_return_every_document(spark, tmp_dir, shard_tokens):
    texts = [*odd_texts(), *(prose(i % 7, 30) for i in range(50))]
    ids = [*range(len(texts) - 2), None, 5]  # one missing and one repeated id
    rows = TS.encoded(documents(spark, texts, ids).withColumnRenamed("lang", "ids"), WORDS)
    TS.write_tokens(rows, f"{tmp_dir}/tokens", shard_tokens)
    found = sorted(TS.read_tokens(spark, f"{tmp_dir}/tokens").collect(), key=lambda r: r.start)
    want = [(i, V.word_encoder(WORDS).library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in zip(ids, texts)]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert [i for i, _ in got] == [None, *sorted(i for i in ids if i is not None)]
    assert [r.start for r in found] == np.cumsum([0, *(len(x) for _, x in got)])[:-1].tolist()


def test_no_documents(spark, tmp_dir):
    TS.write_tokens(TS.encoded(documents(spark, ["a"]).limit(0), WORDS), f"{tmp_dir}/tokens")
    assert TS.read_tokens(spark, f"{tmp_dir}/tokens").count() == 0
