"""The trained models: accuracy on texts that the fit has not seen, and exact counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from gleaner.llm import language_model, toxicity
from tests.llm.samples import documents, odd_texts, prose

INSULTS = ["idiot", "moron", "scumbag", "trash"]


def labelled(n: int, seed: int, spoil: bool = False) -> tuple[list[str], np.ndarray]:
    """Made-up texts; in every third one a word is an insult, with other characters put into it if ``spoil``."""
    rng, texts = random.Random(seed), []
    for i in range(n):
        words = prose(seed * 10_000 + i, rng.randint(20, 80)).split(" ")
        if i % 3 == 0:
            word = rng.choice(INSULTS)
            if spoil:
                at = rng.randint(1, len(word) - 1)
                word = word[:at] + rng.choice("*-.x") + word[at:]
            words.insert(rng.randrange(len(words)), word)
        texts.append(" ".join(words))
    return texts, np.arange(n) % 3 == 0


def test_insults_are_found_also_with_inserted_characters():
    texts, toxic = labelled(400, 1)
    model = toxicity.fit(texts, toxic, np.ones(400))
    for spoil, least in ((False, 0.98), (True, 0.9)):
        new, truth = labelled(300, 2, spoil)
        guess = np.array(model.score(pa.array(new))) >= 0.5
        assert (guess == truth).mean() >= least


def test_spelled_out_insults_are_found():
    texts, toxic = labelled(400, 1)
    model = toxicity.fit(texts, toxic, np.ones(400))
    clean, _ = labelled(300, 5)
    for between in "-", " ", ".", "*":
        spelled = [t + " " + between.join(INSULTS[i % 4]) + " " + prose(i, 9) for i, t in enumerate(clean) if i % 3]
        assert (np.array(model.score(pa.array(spelled))) >= 0.5).mean() >= 0.9, between


def test_letters_are_closed_up_within_a_text():
    data, bounds = toxicity.closed_up(*toxicity.joined_bytes(pa.array(["x i-d i. o", "t a", None, "b, c, dd e"])))
    assert bytes(data) == b"\nxidio\nta\n\nbc, dd e\n" and (data[bounds] == 10).all()


def test_a_response_is_the_kernel_sum_over_all_triples():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=64**3).astype(np.float32)
    words = ["idiot", "a", "id*iot", "Strasse"]

    def plain(word: str) -> float:
        codes, total = [0, *(toxicity._CODES[b] for b in word.encode()), 0], 0.0
        for i in range(len(codes)):
            for k in range(i + 2, min(i + toxicity.MAX_SPAN, len(codes) - 1) + 1):
                total += sum(weights[codes[i] * 64**2 + codes[j] * 64 + codes[k]] for j in range(i + 1, k)) * toxicity.DECAY**(k - i)
        return total / float(toxicity._norms(np.array([len(word)]))[0])

    model = toxicity.Model(weights, 0.0, 1.0, 0.0)
    assert np.allclose(model.response(pa.array(words)), [plain(w) for w in words], atol=1e-4)
    long = " ".join(words * 600_000)  # some megabytes, in several slices
    assert np.isclose(model.response(pa.array([long]))[0], max(map(plain, words)), atol=1e-4)


def test_scores_of_odd_texts_and_labels(spark):
    texts, toxic = labelled(120, 3)
    docs = documents(spark, texts + odd_texts()).withColumnRenamed("lang", "toxic")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(None, 1), (5, None), (10**6, 0)],
                                   "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.scored(docs, labels).collect()}
    assert len(scores) == len(texts) + len(odd_texts()) and all(0 <= s <= 1 for s in scores.values())
    assert scores[120] == scores[121] < 0.5  # NULL and empty
    kept = toxicity.without_toxic(docs, labels.where("toxic = 0"))
    assert kept.count() == docs.count() and kept.columns == docs.columns
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0


def test_class_model_is_normalised_and_learns_order():
    n = language_model.CLASSES
    counts = np.zeros((n, n, n))
    for a in range(n):
        for b in range(n):
            counts[a, b, (b + 1) % n] = 8
            counts[a, b, (a + b) % n] += 2
    table = language_model.train(counts)
    assert np.allclose(np.exp(table).sum(axis=1), 1)
    gain = (table * counts.reshape(n * n, n)).sum() / counts.sum() + math.log(n)
    assert gain > 1.5  # natural units a token above equal chances


def test_counts_cover_the_training_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)  # most words then go through the join
    texts = [*odd_texts(), *(prose(i) for i in range(40))]
    ids = [None, None, *range(len(texts) - 2)]
    rows = language_model.scored(documents(spark, texts, ids)).collect()
    held = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in ids]
    tokens = [[*(t or "").encode().lower().split(), "end"] for t in texts]
    count = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total, kinds = sum(count.values()), len(count)
    expected = sorted((str(i), h, len(t), sum(w in count for w in t), total,
                       sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in t)) for i, h, t in zip(ids, held, tokens))
    found = sorted((str(r.doc_id), *r[1:6]) for r in rows)
    assert [x[:5] for x in found] == [x[:5] for x in expected]
    assert np.allclose([x[5] for x in found], [x[5] for x in expected])
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows)


def test_order_of_infrequent_words_counts(spark):
    rng = random.Random(6)
    first, second = [f"a{i}x" for i in range(300)], [f"b{i}y" for i in range(300)]
    texts = [" ".join(f"the {rng.choice(first)} of {rng.choice(second)} {rng.choice(first)}" for _ in range(30)) for _ in range(150)]
    probes = [" ".join(f"of {a} {b}" for a, b in zip(x, y)) for k in range(20)
              for a_side, b_side in [(rng.sample(first, 20), rng.sample(second, 20))] for x, y in ((b_side, a_side), (a_side, b_side))]
    ids = [i for i in range(10_000) if zlib.crc32(str(i).encode()) % 7 != 2][:len(texts)]
    held = [i for i in range(10_000) if zlib.crc32(str(i).encode()) % 7 == 2][:len(probes)]
    rows = {r.doc_id: r.score for r in language_model.scored(documents(spark, texts + probes, ids + held)).collect()}
    better = [rows[a] > rows[b] for a, b in zip(held[::2], held[1::2])]  # "of b a" occurs in the texts, "of a b" does not
    assert sum(better) >= 18


def test_no_documents(spark):
    assert language_model.scored(documents(spark, ["x"]).limit(0)).count() == 0
