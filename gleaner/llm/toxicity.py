"""Toxic documents, found by a support vector machine on a string kernel.

The kernel compares two words by the letter triples that both hold in order,
with gaps: a triple that spans d letters counts ``DECAY ** d``. So ``id*iot``
still resembles ``idiot``. Words that are spelled out, such as ``i-d-i-o-t`` or
``i d i o t``, are closed up first.

The machine works in the space of a few landmark words (Nyström): words that
mark toxic documents, and ordinary ones. Labels belong to whole texts, but one
insult makes a text toxic, so training looks for the word to blame: it fits,
takes of each toxic text the word that responds most, and fits again, each time
against the ordinary words that come closest. A document scores as its worst
word does.

The response to a word is a sum over its triples. Folding the landmarks into one
weight per triple therefore gives the same score, without comparing each word
with each landmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import SPACES, add_column, filtered, joined_bytes, read, span_hashes, word_bounds
from gleaner.session import ship_package

SAMPLE_ROWS = 1_500  # labelled documents of either kind that the fit reads at most
SAMPLE_BYTES = 50_000  # longer documents are not used for the fit
LANDMARKS = 256
ORDINARY_WORDS = 10_000  # the closest ones, in each round of the fit
ROUNDS = 4
MAX_SPAN = 6
DECAY = 0.8
HELD_OUT_FOLDS = 5

_LETTERS = 64
_EDGE = 0


def _codes() -> np.ndarray:
    """Space bytes are a word's edge; a-z in either case, 26 codes; the rest shares the others."""
    codes = 27 + np.arange(256) % (_LETTERS - 27)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[SPACES] = _EDGE
    return codes.astype(np.int32)


_CODES = _codes()
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_SLICE = 4 << 20  # bytes whose triples are in memory at a time


def closed_up(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joined texts without the one or two characters between letters that stand alone."""
    letter = _LETTER[data]
    alone = np.flatnonzero(letter[1:-1] & ~letter[:-2] & ~letter[2:]) + 1
    near = np.flatnonzero(np.diff(alone) <= 3)
    gone = np.concatenate([alone[near] + 1, alone[near + 1] - 1])
    keep = np.ones(len(data), bool)
    keep[gone] = False
    keep[bounds] = True
    if keep.all():
        return data, bounds
    return data[keep], (np.cumsum(keep) - 1)[bounds]


def _triples(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(start, triple, weight) of all triples that lie in one word, its two edges included."""
    codes = _CODES[data]
    edges = np.cumsum(codes == _EDGE, dtype=np.int32)
    for span in range(2, MAX_SPAN + 1):
        start = np.flatnonzero(edges[span - 1:-1] == edges[:-span]) if len(codes) > span else np.empty(0, np.int64)
        ends = codes[start] * _LETTERS**2 + codes[start + span]
        for middle in range(1, span):
            yield start, ends + codes[start + middle] * _LETTERS, DECAY**span


def _norms(length: np.ndarray) -> np.ndarray:
    """What a word's own kernel value would be if no triple came twice."""
    spans = np.arange(2, MAX_SPAN + 1)
    return np.sqrt(sum(np.maximum(length + 2 - s, 1) * (s - 1) * DECAY**(2 * s) for s in spans))


def _responses(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The response to each word: the weights of its triples, by its norm."""
    sums = np.zeros(len(data), np.float32)
    for start, triple, weight in _triples(data):
        sums[start] += weights[triple] * np.float32(weight)
    return np.add.reduceat(sums, np.stack([starts - 1, ends], axis=1).ravel())[::2] / _norms(ends - starts)


@dataclass
class Model:
    """One weight per letter triple, the machine's offset, and the line that turns a response into log-odds."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def response(self, texts: pa.Array) -> np.ndarray:
        """The strongest response to a word of each text; -1 for texts without words."""
        data, bounds = closed_up(*joined_bytes(texts))
        starts, ends = word_bounds(data)
        worst = np.full(len(texts), -1.0)
        if len(starts):
            cuts = np.append(np.flatnonzero(np.diff(starts // _SLICE, prepend=-1)), len(starts))
            words = np.concatenate([
                _responses(data[starts[a] - 1:ends[b - 1] + 1], starts[a:b] - starts[a] + 1, ends[a:b] - starts[a] + 1, self.weights)
                for a, b in zip(cuts, cuts[1:])])
            doc = np.searchsorted(bounds, starts) - 1
            first = np.flatnonzero(np.diff(doc, prepend=-1))
            worst[doc[first]] = np.maximum.reduceat(words, first) + self.offset
        return worst

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(self.slope * self.response(texts) + self.shift, -50, 50))))


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps. The last column of x is constant."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    active = np.ones(len(y), bool)
    for _ in range(30):
        a = x[active] * (cost * weight[active])[:, None]
        w = np.linalg.solve(ridge + a.T @ x[active], a.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def _log_odds_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through labelled scores, by damped Newton steps."""
    a = np.stack([x, np.ones_like(x)], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a.T * (weight * p * (1 - p))) @ a + 1e-2 * np.eye(2),
                               a.T @ (weight * (y - p)) - 1e-2 * w)
        w += np.clip(step, -1, 1)
    return float(w[0]), float(w[1])


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Trains on whole documents. ``weight``: how many documents each one stands for."""
    data, bounds = closed_up(*joined_bytes(pa.array(texts, pa.large_string())))
    starts, ends = word_bounds(data)
    if not len(starts) or toxic.all() or not toxic.any():
        return Model(np.zeros(_LETTERS**3, np.float32), 0.0, 0.0, 10.0 if len(toxic) and toxic.all() else -10.0)
    doc = (np.searchsorted(bounds, starts) - 1).astype(np.int32)
    known, at, word = np.unique(span_hashes(_CODES.astype(np.uint8)[data], starts, ends),
                                return_index=True, return_inverse=True)

    word = word.astype(np.int32)

    # words of the landmarks: those that toxic documents hold far more often, and common ones
    pairs = np.unique(word.astype(np.int64) * len(texts) + doc)
    held, by = pairs // len(texts), toxic[pairs % len(texts)]
    bad = np.bincount(held[by], minlength=len(known)) / toxic.sum()
    good = np.bincount(held[~by], minlength=len(known)) / (~toxic).sum()
    contrast = (bad - good) / np.sqrt(bad / toxic.sum() + good / (~toxic).sum() + 1e-5)
    marks = np.argsort(-contrast, kind="stable")[:LANDMARKS // 2]
    common = np.argsort(-good - bad, kind="stable")
    landmarks = np.concatenate([marks, common[~np.isin(common, marks)][:LANDMARKS - len(marks)]])

    def spelled(words: np.ndarray) -> np.ndarray:
        """The bytes of some known words, with a space byte around each."""
        first, size = starts[at[words]], ends[at[words]] - starts[at[words]] + 1
        place = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        return np.concatenate([np.array([32], np.uint8), data[place]])

    # the triples of the landmarks are the columns in which words are compared
    used = np.unique(np.concatenate([triple for _, triple, _ in _triples(spelled(landmarks))]))
    column = np.full(_LETTERS**3, -1, np.int32)
    column[used] = np.arange(len(used))

    def rows_of(words: np.ndarray) -> np.ndarray:
        """One row per word: the weight of each landmark triple in it."""
        text, out = spelled(words), np.zeros(len(words) * len(used), np.float32)
        first, last = word_bounds(text)
        owner = np.cumsum(SPACES[text]) - 1
        for start, triple, weight in _triples(text):
            known_triple = column[triple] >= 0
            np.add.at(out, owner[start[known_triple]] * len(used) + column[triple[known_triple]], np.float32(weight))
        return out.reshape(-1, len(used)) / _norms(last - first)[:, None].astype(np.float32)

    vocabulary = spelled(np.arange(len(known)))
    spans = word_bounds(vocabulary)
    basis = rows_of(landmarks)
    size, vectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    sound = size > 1e-4 * size[-1]
    space = basis.T @ (vectors[:, sound] / np.sqrt(size[sound])).astype(np.float32)

    # a quarter of the documents only sets the threshold
    judging = np.arange(len(texts)) % 4 == 3
    in_clean = np.bincount(held[~by & ~judging[pairs % len(texts)]], minlength=len(known)) > 0
    del pairs, held, by
    top = np.flatnonzero(np.diff(doc, prepend=-1))
    response = np.where(in_clean, -1.0, contrast)
    for _ in range(ROUNDS):
        strongest = np.lexsort((response[word], doc))[np.append(top[1:], len(doc)) - 1]
        blamed = word[strongest[(toxic & ~judging)[doc[top]]]]
        guilty, times = np.unique(blamed[~in_clean[blamed]], return_counts=True)
        clean = np.flatnonzero(in_clean)
        clean = clean[np.argsort(-response[clean], kind="stable")][:ORDINARY_WORDS]
        x = np.concatenate([rows_of(words) @ space for part in (guilty, clean)
                            for words in np.array_split(part, 1 + len(part) // 500) if len(words)])
        x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
        y = np.repeat([1.0, -1.0], [len(guilty), len(clean)])
        w = _machine(x, y, np.concatenate([np.sqrt(times), np.ones(len(clean))]))
        weights = np.zeros(_LETTERS**3, np.float32)
        weights[used] = space @ w[:-1]
        response = _responses(vocabulary, *spans, weights) + w[-1]
    scores, label = np.maximum.reduceat(response[word], top), toxic[doc[top]]
    judges = judging[doc[top]]
    if len(np.unique(label[judges])) < 2:
        judges = np.ones(len(top), bool)
    slope, shift = _log_odds_line(scores[judges], label[judges].astype(float), weight[doc[top]][judges])
    return Model(weights, float(w[-1]), slope, shift)


def held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits on labelled documents outside the held-out fold, at most
    ``SAMPLE_ROWS`` of either kind. Rows without an id or a label are left out."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").alias("_id"), "toxic").distinct()
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_ROWS) for k in (0, 1)]
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), F.col("doc_id") == F.col("_id"))
              .where(F.octet_length("text") <= SAMPLE_BYTES)
              .select("doc_id", "text", (F.col("toxic") == 1).alias("label")).orderBy(F.xxhash64("doc_id"), "text")
              .limit(2 * SAMPLE_ROWS).select("text", "label").coalesce(1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        label = rows["label"].to_numpy(bool)
        weight = np.where(label, totals.get(1, 0) / max(1, label.sum()), totals.get(0, 0) / max(1, (~label).sum()))
        model = fit(rows["text"].tolist(), label, weight / max(1e-9, weight.mean()) if len(weight) else weight)
        yield pd.DataFrame([(model.weights.tobytes(), model.offset, model.slope, model.shift)],
                           columns=["weights", "offset", "slope", "shift"])

    # the sample is small, but the fit needs more memory than a driver may have to spare
    ship_package(docs.sparkSession)
    found = sample.mapInPandas(run, "weights binary, offset double, slope double, shift double").first()
    if found is None:
        return fit([], np.zeros(0, bool), np.zeros(0))
    return Model(np.frombuffer(found.weights, np.float32), found.offset, found.slope, found.shift)


def scored(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that each whole text is toxic.

    Empty and NULL texts get the probability of a text in which nothing was found.
    Without labels of both kinds, every text gets the same extreme value.
    """
    return add_column(docs, "toxicity", "double", train(docs, labels).score, keep=keep)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are more likely clean than toxic."""
    return filtered(docs, ["doc_id", "text"], lambda rows: scored(rows, labels).where("toxicity < 0.5"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    rows = scored(read(spark, folder, "documents"), read(spark, folder, "labels"), keep=["doc_id"])
    return rows.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                       (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
