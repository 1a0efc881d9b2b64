"""A log-bilinear language model that scores documents.

Words are too many for a softmax, so a word's probability is that of its class
after the two classes before it, times the word's share of its class. The most
frequent words are classes of their own. All other words get a vector: how often
each frequent word stands before and after them in the corpus. Words with similar
vectors form a class, so the order of rare words counts, too. Vectors are kept by a
hash of the word; their number grows with the vocabulary, up to ``MAX_VECTORS``,
beyond which rare words share them.

The class model is log-bilinear: the vectors of the two classes before, each
through its own matrix, add up to a prediction that is compared with the vector
of every class. It is trained by noise-contrastive estimation on the counts of
all class triples of the corpus, which are bounded in number however large the
corpus is, so every training token takes part. A matrix product over all
contexts then gives one table of normalised log-probabilities.

Word counts cover the whole corpus. The counts of the most frequent words travel
to every task; for the others, each document's words are joined with the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import LOWER, add_column, directions, joined_bytes, most_frequent, portions, read, span_hashes, word_bounds
from gleaner.session import ship_package, stored

FOLDS, HELD_OUT_FOLD = 7, 2
FREQUENT_WORDS = 200_000  # words whose counts every task holds
CLASSES = 64
WORD_CLASSES = 40  # the end of a text (0) and the most frequent words
MAX_VECTORS = 1 << 17
NEIGHBOURS = 16  # entries of a word's vector for the word before it, and as many for the one after it
VECTOR = 24
NOISE = 10  # noise classes per observed one
STEPS = 400

_END = np.uint64(0)  # stands for the end of a text among word hashes


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of the lower-cased words of all texts, each text's end included."""
    data, bounds = joined_bytes(texts)
    starts, ends = word_bounds(data)
    words = span_hashes(LOWER[data], starts, ends)
    words[words == _END] = 1
    after = np.searchsorted(starts, bounds[1:])
    return np.insert(words, after, _END), np.insert(np.searchsorted(bounds, starts) - 1, after, np.arange(len(texts)))


def _frequent(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """1, 2, ... for the words whose hashes ``frequent`` holds, -1 for others, and 0 for the end of a text."""
    if not len(frequent):
        return np.where(words == _END, 0, -1)
    order = np.argsort(frequent)
    at = order[np.minimum(np.searchsorted(frequent, words, sorter=order), len(frequent) - 1)]
    return np.where(words == _END, 0, np.where(frequent[at] == words, at + 1, -1))


def _classes(words: np.ndarray, frequent: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """The class of each token; ``learned`` has one for each hash value of the other words."""
    own = _frequent(words, frequent)
    return np.where(own >= 0, own, learned[words & np.uint64(len(learned) - 1)])


def _triples(classes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each token's class with the two before it as one number; a text starts after two ends."""
    padded = np.concatenate([[0, 0], classes])
    place = np.arange(len(text)) - np.searchsorted(text, text)
    before = np.where(place >= 1, padded[1:-1], 0)
    return (np.where(place >= 2, padded[:-2], 0) * CLASSES + before) * CLASSES + classes


def held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count) over all texts, summed in each task first."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in portions(batches, "text", 16 << 20):
            code, known = pd.factorize(_tokens(b["text"])[0])
            yield pa.record_batch({"word": known.view(np.int64), "count": np.bincount(code)})

    return texts.select("text").mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def word_vectors(texts: DataFrame, frequent: np.ndarray, size: int) -> np.ndarray:
    """How often each of the most frequent words stands before and after the words
    of each of ``size`` hash values, over all texts. Tasks send whole blocks of counts."""
    ship_package(texts.sparkSession)
    width, block = 2 * NEIGHBOURS, min(size, 4096)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * width, np.int32)
        for b in portions(batches, "text", 8 << 20):
            words, text = _tokens(b["text"])
            known = _frequent(words, frequent[:NEIGHBOURS - 2]) + 1  # 0: any other word, 1: a text's end
            own = (words & np.uint64(size - 1)).astype(np.int64) * width
            inner = words != _END
            before = np.where(np.diff(text, prepend=-1) > 0, 1, np.append(1, known[:-1]))
            for cell in (own + before, own + NEIGHBOURS + np.append(known[1:], 1)):
                np.add.at(total, cell[inner], 1)
        for i, part in enumerate(total.reshape(-1, block * width)):
            yield pa.record_batch({"block": [i], "counts": [part.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for i, counts in zip(b["block"].to_pylist(), b["counts"]):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.float32)
        for i, counts in sums.items():
            yield pa.record_batch({"block": [i], "counts": [counts.tobytes()]})

    out = np.zeros((size // block, block * width), np.float32)
    sums = texts.select("text").mapInArrow(run, "block long, counts binary").repartition("block").mapInArrow(add, "block long, counts binary")
    for r in sums.toLocalIterator():  # size * width numbers in all
        out[r.block] = np.frombuffer(r.counts, np.float32)
    return out.reshape(size, width)


def learned_classes(vectors: np.ndarray, n: int = CLASSES - WORD_CLASSES) -> np.ndarray:
    """Groups vectors by direction (k-means); the classes are WORD_CLASSES, WORD_CLASSES + 1, ..."""
    times = vectors.sum(axis=1)
    x = np.sqrt(vectors / np.maximum(times, 1)[:, None])
    x -= np.average(x, axis=0, weights=times + 1e-9)
    return WORD_CLASSES + np.argmax(x @ directions(x, times + 1e-9, n).T, axis=1)


def class_triples(texts: DataFrame, frequent: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """How often each class follows each two classes, over all texts."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for b in portions(batches, "text"):
            words, text = _tokens(b["text"])
            total += np.bincount(_triples(_classes(words, frequent, learned), text), minlength=CLASSES**3)
        found = np.flatnonzero(total)
        yield pa.record_batch({"triple": found, "count": total[found]})

    found = texts.select("text").mapInArrow(run, "triple long, count long")
    rows = found.groupBy("triple").agg(F.sum("count").alias("count")).toPandas()  # at most CLASSES ** 3 rows
    out = np.zeros(CLASSES**3)
    out[rows["triple"].to_numpy(int)] = rows["count"]
    return out.reshape(CLASSES, CLASSES, CLASSES)


def train(counts: np.ndarray, steps: int = STEPS, seed: int = 0) -> np.ndarray:
    """The natural log-probability of each class after each two classes, as a table of CLASSES ** 2 rows.

    Noise classes are drawn in proportion to their frequency. With all counts at
    hand the noise need not be drawn: its expected share of the loss is exact.
    """
    n = counts.shape[0]
    rng = np.random.default_rng(seed)
    observed = counts.reshape(n * n, n) / max(1.0, counts.sum())
    noise = observed.sum(axis=0) + 1e-6
    noise /= noise.sum()
    expected = NOISE * observed.sum(axis=1, keepdims=True) * noise
    p = {"context": rng.normal(0, 0.1, (n, VECTOR)), "far": np.eye(VECTOR) * 0.5, "near": np.eye(VECTOR),
         "target": rng.normal(0, 0.1, (n, VECTOR)), "bias": np.log(noise)}
    mean = {k: np.zeros_like(v) for k, v in p.items()}
    square = {k: np.zeros_like(v) for k, v in p.items()}

    def predicted() -> np.ndarray:
        return ((p["context"] @ p["far"])[:, None] + (p["context"] @ p["near"])[None]).reshape(n * n, VECTOR)

    for step in range(1, steps + 1):
        h = predicted()
        real = 1 / (1 + np.exp(-np.clip(h @ p["target"].T + p["bias"] - np.log(NOISE * noise), -40, 40)))
        slope = observed * (1 - real) - expected * real  # of the log-likelihood by each score
        by_h = (slope @ p["target"]).reshape(n, n, VECTOR)
        far, near = by_h.sum(axis=1), by_h.sum(axis=0)
        gradient = {"context": far @ p["far"].T + near @ p["near"].T, "far": p["context"].T @ far,
                    "near": p["context"].T @ near, "target": slope.T @ h, "bias": slope.sum(axis=0)}
        for k, g in gradient.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            p[k] = p[k] + 0.03 * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (
                np.sqrt(square[k] / (1 - 0.99**step)) + 1e-9)
    scores = predicted() @ p["target"].T + p["bias"]
    top = scores.max(axis=1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))


def scored(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Learns from the rows outside the held-out fold; rows without an id belong to
    them. ``base_score`` is the log10 probability by smoothed word counts alone.
    A word that training never saw shares one place in its class. NULL texts are empty.
    """
    training = docs.where(~held_out())
    counts = stored(word_counts(training), "word-counts")
    top = most_frequent(counts, FREQUENT_WORDS)
    heads = top.loc[top["word"] != 0, "word"].to_numpy(np.int64).view(np.uint64)[:WORD_CLASSES - 1]
    n_vectors = min(MAX_VECTORS, 1 << max(8, int(counts.count()).bit_length()))
    learned = learned_classes(word_vectors(training, heads, n_vectors))
    table = train(class_triples(training, heads, learned)) / np.log(10)

    in_class = counts.where(~F.col("word").isin([int(w) for w in heads.view(np.int64)]) & (F.col("word") != 0))
    sizes = np.zeros(CLASSES)
    places = in_class.groupBy(F.col("word").bitwiseAND(F.lit(n_vectors - 1)).alias("place")).agg(
        (F.sum("count") + F.count(F.lit(1))).alias("n")).toPandas()  # at most one row per vector
    np.add.at(sizes, learned[places["place"].to_numpy(np.int64)], places["n"].to_numpy(np.float64))
    shares = np.where(np.arange(CLASSES) < WORD_CLASSES, 0.0, -np.log10(sizes + 1))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    top = top.sort_values("word")
    known, known_counts = top["word"].to_numpy(np.int64), top["count"].to_numpy(np.float64)

    def measure(texts: pa.Array) -> pa.Array:
        words, text = _tokens(texts)
        classes = _classes(words, heads, learned)
        model = table.ravel()[_triples(classes, text)] + shares[classes]
        code, distinct = pd.factorize(words)
        distinct = distinct.view(np.int64)
        at = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
        hit = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
        logs = np.where(hit, np.log10(known_counts[at] + 1) if len(known) else 0.0, 0.0)[code]
        n = len(texts)
        own = classes >= WORD_CLASSES
        rest = np.flatnonzero(~hit[code])
        first = np.searchsorted(text[rest], np.arange(n + 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.bincount(text, minlength=n), pa.int64()),
             pa.array(np.bincount(text[hit[code]], minlength=n), pa.int64()),
             pa.array(np.bincount(text, logs, n)), pa.array(np.bincount(text, model + logs * own, n)),
             pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(distinct[code[rest]]))],
            names=["n_tokens", "n_known", "logs", "model", "rest"])

    rows = add_column(docs, "lm", "struct<n_tokens: long, n_known: long, logs: double, model: double, rest: array<long>>",
                      measure, keep=["doc_id"])
    rows = stored(rows.select("doc_id", "lm.*", F.monotonically_increasing_id().alias("row")), "lm-scores")
    rare = (rows.select("row", F.explode("rest").alias("word")).join(counts.select("word", "count"), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs")))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * float(np.log10(total.n + total.words + 1))).alias("base_score"),
        (F.col("model") + logs).alias("score"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document."""
    return scored(read(spark, folder, "documents"))
