"""Aligns the tokens that two vocabularies cut the same text into.

Both token lists of a text become lists of byte offsets at which a token ends.
Offsets in both lists are found by galloping: each end of the shorter list steps
through the longer one in doubling strides, then halves back to its place. The
text between two common ends is a group: the tokens of either list that cover
the same bytes. The last tokens of a group end together and are linked.

How often each pair of ids is linked is counted over all texts. The counts of
the most frequent pairs travel to every task; for the others, each text's pairs
are joined with the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import add_column, most_frequent, portions, read
from gleaner.llm.tokenizer_files import tokenizer_file
from gleaner.llm.vocabularies import byte_encoder, piece_encoder
from gleaner.session import ship_package, stored

FREQUENT_PAIRS = 400_000  # pairs whose counts every task holds
_STRIDE = 16


def _gallop(values: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The first place from ``start`` on at which ``ends`` is not below each value."""
    last, low, step = len(ends) - 1, start - 1, 1
    while (ends[np.minimum(low + step, last)] < values).any() and step <= last:
        step *= 2
    while step:
        at = np.minimum(low + step, last)
        low = np.where(ends[at] < values, at, low)
        step //= 2
    return np.minimum(low + 1, last)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two rising lists at which they hold the same number."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # every 16th value gallops from the start, those after it from where it was found
    posts = _gallop(a[::_STRIDE], b, np.zeros(-(-len(a) // _STRIDE), np.int64))
    place = _gallop(a, b, np.repeat(posts, _STRIDE)[:len(a)])
    same = np.flatnonzero(b[place] == a)
    return same, place[same]


class Aligner:
    """Aligns texts by a byte-level rank file and a file of pieces that start with a space."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = byte_encoder(byte_path), piece_encoder(piece_path)
        self.bytes_a, self.bytes_b = self.a.spelling, self.b.spelling
        self.widths_a, self.widths_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        self.n_b = len(self.bytes_b)
        # how an id is written inside a group, and as its last one: a1,a2|b1;
        self.written = [f"{i}{mark}" for n, marks in ((len(self.bytes_a), ",|"), (self.n_b, ",;"))
                        for i in range(n) for mark in marks]

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """(n_a, n_b, groups, linked pairs) of a text with a space before it. A
        text that the second vocabulary does not spell out byte by byte has no tokens."""
        nothing = 0, 0, "", np.empty(0, np.int64)
        if not text:
            return nothing
        a, b = self.a.encode(" " + text), self.b.encode(text)
        # byte-level tokens spell out any text
        if b"".join(map(self.bytes_b.__getitem__, b.tolist())) != (" " + text).encode():
            return nothing
        in_a, in_b = common_ends(np.cumsum(self.widths_a[a], dtype=np.int32), np.cumsum(self.widths_b[b], dtype=np.int32))
        # a group's tokens of the first list stand before those of the second
        group_a, group_b = np.searchsorted(in_a, np.arange(len(a))), np.searchsorted(in_b, np.arange(len(b)))
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[in_a] = last_b[in_b] = 1
        order[np.arange(len(a)) + np.append(0, in_b + 1)[group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + in_a[group_b] + 1] = 2 * (len(self.bytes_a) + b) + last_b
        groups = "".join(map(self.written.__getitem__, order.tolist()))[:-1]
        return len(a), len(b), groups, a[in_a].astype(np.int64) * self.n_b + b[in_b]


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def aligned(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, groups, pairs) for every row of ``docs``.

    ``groups`` is written as ``a1,a2|b1;a3|b2,b3``. ``pairs`` has one number for
    each group's two last ids: the first times the size of the second vocabulary,
    plus the second. NULL and empty texts, and those that a vocabulary cannot
    spell out, have no tokens.
    """
    def align(texts: pa.Array) -> pa.Array:
        n_a, n_b, groups, pairs = zip(*(aligner(byte_path, piece_path).align(t.as_py()) for t in texts))
        ends = np.cumsum([0, *map(len, pairs)])
        return pa.StructArray.from_arrays(
            [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(pairs), pa.int64()))],
            names=["n_a", "n_b", "groups", "pairs"])

    rows = add_column(docs, "aligned", "struct<n_a: long, n_b: long, groups: string, pairs: array<long>>", align, keep=["doc_id"])
    return rows.select("doc_id", "aligned.*")


def pair_counts(rows: DataFrame, n_b: int) -> DataFrame:
    """(pair, count, best) over all ``pairs`` of ``rows``: best is 1 for the pairs
    with the highest count of their second id, else 0."""
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("count")), "pair-counts").withColumn("b", F.col("pair") % n_b)
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))


def with_link_counts(rows: DataFrame, n_b: int) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum``, over their ``pairs``: how many are
    ``best`` in :func:`pair_counts`, and the sum of their counts."""
    ship_package(rows.sparkSession)
    counts = stored(pair_counts(rows, n_b), "pair-ranks")
    top = most_frequent(counts, FREQUENT_PAIRS, "pair").sort_values("pair")
    known, times, best = (np.append(top[c].to_numpy(np.int64), 0) for c in ("pair", "count", "best"))
    known[-1] = -1
    others = [c for c in rows.columns if c != "pairs"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in portions(batches, "pairs", 1 << 19):
            sizes = b["pairs"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            pairs, row = b["pairs"].flatten().to_numpy(), np.repeat(np.arange(b.num_rows), sizes)
            at = np.searchsorted(known[:-1], pairs)
            hit = known[at] == pairs
            rare = np.flatnonzero(~hit)
            first = np.searchsorted(row[rare], np.arange(b.num_rows + 1))
            found = [np.bincount(row, np.where(hit, x[at], 0), b.num_rows).astype(np.int64) for x in (best, times)]
            yield pa.RecordBatch.from_arrays(
                [*(b[c] for c in others), *map(pa.array, found),
                 pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(pairs[rare]))],
                names=[*others, "n_best", "count_sum", "rare"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "pairs")
    found = rows.mapInArrow(look_up, f"{schema}, n_best long, count_sum long, rare array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "link-counts")
    more = (found.select("row", F.explode("rare").alias("pair")).join(counts, "pair")
            .groupBy("row").agg(F.sum("best").alias("more_best"), F.sum("count").alias("more_count")))
    return found.join(more, "row", "left").select(
        *others, *((F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_best", "more_best"), ("count_sum", "more_count"))))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece tokens of every document align, with a digest of its groups."""
    paths = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = stored(aligned(read(spark, folder, "documents"), *paths).select(
        "doc_id", "n_a", "n_b", F.size("pairs").cast("long").alias("n_groups"), "pairs", digest.alias("groups_sha256")), "aligned")
    return with_link_counts(rows, len(piece_encoder(paths[1]).spelling)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
