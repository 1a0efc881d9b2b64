"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are linked, and linked documents form
components. Two fingerprints within ``radius`` bits agree wholly on at least
two of ``radius + 2`` bit blocks, so they share a bucket keyed by some pair of
blocks; no link is missed. Inside the buckets, fingerprints are stored as
vertical bit planes, 64 to a machine word: bitwise carry-save adders count the
differing bits of 64 pairs at once, and words in which every pair is already
beyond the radius are dropped before the next planes. A large bucket is cut
into tiles that meet in pairs, so no task gets all of it. A task returns a
spanning forest of its links, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import add_column, read
from gleaner.operators.components import connected
from gleaner.session import stored

SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
TILE = 2048  # fingerprints of a bucket that are compared in one piece
_STEP = 1 << 16  # words of a text hashed at a time
_ONES = np.uint64(2**64 - 1)


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The bits set in more than half of the hashes of the text's shingles."""
    words = text.lower().split()
    if not words:
        return 0
    votes, shingles = np.zeros(64, np.int64), max(1, len(words) - size + 1)
    for first in range(0, shingles, _STEP):
        part = words[first:first + _STEP + size - 1]
        joined = b" ".join(part)
        ends = [e - 1 for e in accumulate(len(w) + 1 for w in part)]
        starts = [0, *(e + 1 for e in ends)]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts, ends[min(size, len(part)) - 1:])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * votes > shingles).tolist()))


def with_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, print): the fingerprint of every whole text as a
    signed 64-bit number, and a hash that tells apart rows with one id."""
    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint((t.as_py() or "").encode(), size) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return add_column(rows, "print", "long", prints, keep=["doc_id", "text_key"])


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save adder: the sum bit and the carry bit of three bits, in every lane."""
    d = a ^ b
    return d ^ c, (a & b) | (d & c)


def _beyond(count: list[np.ndarray], radius: int) -> np.ndarray:
    """The lanes whose count (bits of value 1, 2, 4, and 8 or more) is above ``radius``."""
    above, equal = count[3].copy(), ~count[3]
    for k in (2, 1, 0):
        if radius >> k & 1:
            equal = equal & count[k]
        else:
            above |= equal & count[k]
            equal = equal & ~count[k]
    return above


def close_pairs(prints: np.ndarray, last: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j <= last[i], of prints that differ in at most ``radius`` (up to 7) bits."""
    n, lanes = len(prints), -(-len(prints) // 64)
    padded = np.zeros(lanes * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)
    rows = np.flatnonzero(last > np.arange(n))
    spans = last[rows] // 64 - (rows + 1) // 64 + 1
    ends = np.cumsum(spans)
    done = 0
    while done < len(rows):  # some 50,000 comparisons of one print with a word of 64 at a time
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + 50_000)))
        own, width = rows[done:upto], spans[done:upto]
        i = np.repeat(own, width)
        word = np.arange(len(i)) - np.repeat(np.cumsum(width) - width, width) + np.repeat((own + 1) // 64, width)
        low = np.clip(i + 1 - word * 64, 0, 63).astype(np.uint64)
        high = np.clip(last[i] - word * 64, 0, 63).astype(np.uint64)
        open_ = (_ONES << low) & (_ONES >> (np.uint64(63) - high))
        count = [np.zeros(len(i), np.uint64) for _ in range(4)]
        for first in range(0, 64, 8):
            own_bits = prints[i] >> np.uint64(first)
            d = [planes[first + k, word] ^ (np.uint64(0) - (own_bits >> np.uint64(k) & np.uint64(1)))
                 for k in range(8)]
            ones, twos, fours, more = count
            carried = []
            for k in range(0, 8, 2):
                ones, c = _add(ones, d[k], d[k + 1])
                carried.append(c)
            twos, c0 = _add(twos, carried[0], carried[1])
            twos, c1 = _add(twos, carried[2], carried[3])
            fours, eights = _add(fours, c0, c1)
            count = [ones, twos, fours, more | eights]
            open_ &= ~_beyond(count, radius)
            keep = np.flatnonzero(open_)
            if len(keep) < len(i):
                i, word, open_, count = i[keep], word[keep], open_[keep], [c[keep] for c in count]
            if not len(i):
                break
        if len(i):
            at, lane = np.nonzero(np.unpackbits(open_.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield i[at], word[at] * 64 + lane
        done = upto


def forest(prints: np.ndarray, last: np.ndarray, radius: int) -> np.ndarray:
    """For each print the first position that it is linked with, over any number of links."""
    root = np.arange(len(prints))
    for a, b in close_pairs(prints, last, radius):
        while len(a):
            x, y = root[a], root[b]
            open_ = x != y
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): links that join exactly the distinct prints reachable from each
    other over steps of at most ``radius`` differing bits."""
    blocks = np.array_split(np.arange(64), radius + 2)
    masks = [int(np.array([sum(1 << int(k) for k in [*x, *y])], np.uint64).view(np.int64)[0])
             for x, y in combinations(blocks, 2)]
    keys = prints.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("blocks", "bits"))
    large = stored(keys.groupBy("blocks", "bits").count().where(F.col("count") > TILE)
                   .select("blocks", "bits", F.ceil(F.col("count") / TILE).alias("tiles")), "simhash-buckets")
    own = F.pmod(F.xxhash64("print"), F.col("tiles"))
    met = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != own)
    tiled = keys.join(large, ["blocks", "bits"], "left").select(
        "print", "blocks", "bits", F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0).cast("long")))
            .otherwise(F.transform(met, lambda t: F.least(t, own) * F.col("tiles") + F.greatest(t, own)))).alias("tile"))
    bucket = ["blocks", "bits", "tile"]

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        ends = np.append(np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1, len(rows))
        own = rows[:, 3].copy()
        root = forest(own.view(np.uint64), np.repeat(ends - 1, np.diff(ends, prepend=0)), radius)
        moved = np.flatnonzero(root != np.arange(len(rows)))
        return pa.record_batch({"a": own[moved], "b": own[root[moved]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 4), np.int64)
        for b in batches:
            if b.num_rows:
                new = np.stack([b[c].to_numpy().astype(np.int64) for c in [*bucket, "print"]], axis=1)
                rows = np.concatenate([rest, new])
                cut = int(np.argmax((rows[:, :3] == rows[-1, :3]).all(axis=1)))  # the last bucket may go on
                if cut:
                    yield linked(rows[:cut])
                rest = rows[cut:]
        if len(rest):
            yield linked(rest)

    return (tiled.repartition(*bucket).sortWithinPartitions(*bucket, "print")
            .mapInArrow(run, "a long, b long").distinct())


def components(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, text_key, print, root, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    row's own included; NULL if no linked row has an id. A text without words
    has the fingerprint zero and is linked like any other. Repeated rows are
    linked with each other.
    """
    rows = stored(with_fingerprints(docs, size), "simhash-prints")
    least = rows.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = connected(links(least.select("print"), radius))
    joined = (least.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    smallest = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(joined.join(smallest, "root").select("print", "root", "component_id"), "simhash-components")
    return rows.join(named, "print")


def one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row left of each component: the smallest doc_id's.

    Rows without an id stay only where no linked row has one.
    """
    found = components(docs, size, radius)
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    kept = found.groupBy("root").agg(F.min(first).alias("row")).select("row.doc_id", "row.text_key")
    keys = ["_simhash_id", "_simhash_text"]
    marked = docs.withColumns({keys[0]: F.col("doc_id").cast("long"), keys[1]: F.xxhash64("text")})
    same = marked[keys[0]].eqNullSafe(kept.doc_id) & (marked[keys[1]] == kept.text_key)
    return marked.join(kept, same, "left_semi").dropDuplicates(keys).select(*docs.columns)


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return components(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
