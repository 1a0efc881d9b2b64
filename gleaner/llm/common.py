"""Helpers shared by the corpus operators: stored tables, text bytes and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gleaner.session import ship_package

# The bytes that end a word: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
# A-Z to a-z, all other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BYTE_CODES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_WINDOW = 1 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def portions(batches: Iterator[pa.RecordBatch], column: str,
             size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column`` at most
    (a longer text comes alone), which bounds the memory of array work."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        bounds = np.cumsum([0, *length(values).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def add_column(docs: DataFrame, name: str, kind: str, compute: Callable[[pa.Array], pa.Array],
               text: str = "text", keep: list[str] | None = None, size: int = 1 << 20) -> DataFrame:
    """``docs`` with the column ``name`` that ``compute`` makes of the texts, about
    ``size`` bytes at a time. Of the other columns only ``keep`` stays, if given;
    an older column of the same name is replaced."""
    ship_package(docs.sparkSession)
    rows = docs.drop(name) if name != text else docs
    kept = [c for c in (rows.columns if keep is None else keep) if c != name]
    rows = rows.select(*dict.fromkeys([*kept, text]))
    schema = StructType([rows.schema[c] for c in kept]).add(name, DataType.fromDDL(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in portions(batches, text, size):
            yield pa.RecordBatch.from_arrays([*(b[c] for c in kept), compute(b[text])], names=[*kept, name])

    return rows.mapInArrow(run, schema)


def filtered(docs: DataFrame, needed: list[str], judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` leaves, with their columns unchanged.
    All but the ``needed`` ones are renamed meanwhile, so none can clash with a new one."""
    names = {c: c if c in needed else f"_column_{i}" for i, c in enumerate(docs.columns)}
    left = judge(docs.withColumnsRenamed(names))
    return left.select(*[left[new].alias(old) for old, new in names.items()])


def most_frequent(counts: DataFrame, limit: int, key: str = "word") -> pd.DataFrame:
    """The rows of ``counts`` (``key``, count, ...) with the highest counts, at most ``limit``, the most frequent first.

    The cut is found from a histogram of counts in steps of a few percent, so
    that tasks send only the chosen rows to the driver.
    """
    step = F.floor(F.log2("count") * 16)
    sizes = sorted(((r.step, r.n) for r in counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()),
                   reverse=True)  # at most 16 rows for each doubling of the count
    lowest, total = None, 0
    for value, n in sizes:
        total += n
        if total > limit:
            break
        lowest = value
    chosen = counts.where(step >= lowest if lowest is not None else F.lit(False)).toPandas()
    return chosen.sort_values(["count", key], ascending=[False, True])


def directions(x: np.ndarray, weight: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """``n`` unit vectors around which the rows of ``x`` gather by direction (k-means).
    It begins with rows of high weight that differ from each other."""
    x = x / (np.sqrt((x**2).sum(axis=1, keepdims=True)) + 1e-9)
    heavy = x[np.argsort(-weight, kind="stable")[:50 * n]]
    centres, nearest = heavy[:1], heavy @ heavy[0]
    while len(centres) < n:
        centres = np.concatenate([centres, heavy[[np.argmin(nearest)]]])
        nearest = np.maximum(nearest, heavy @ centres[-1])
    for _ in range(rounds):
        own = np.argmax(x @ centres.T, axis=1)
        for k in np.unique(own):
            centre = weight[own == k] @ x[own == k]
            if centre.any():
                centres[k] = centre / np.sqrt((centre**2).sum())
    return centres


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's bounds in it. NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``text_bytes``, with a line feed before each text and at the end,
    so that no word spans two texts. Bound i is the place of text i's line feed."""
    data, bounds = text_bytes(texts)
    return np.insert(data, bounds, 10), bounds + np.arange(len(bounds))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in bytes that begin and end with a space byte."""
    edges = np.flatnonzero(np.diff(SPACES[data].view(np.int8))) + 1
    return edges[::2], edges[1::2]


@lru_cache(maxsize=4)
def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and do not overlap.

    It is a polynomial in the place of a byte, modulo 2**64, taken from a
    running sum, so the cost per span does not depend on Python.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _WINDOW, "right")))
        n = int(ends[j - 1] - base)
        size = -(-n // _WINDOW) * _WINDOW + 1
        up, down = _powers(_STEP, size), _powers(pow(_STEP, -1, 2**64), size)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[base:base + n]] * up[:n], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return out ^ (out >> np.uint64(29))


def ordered_hashes(parts: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run ``parts[first:end]`` of hashes, in which their order counts."""
    size = -(-len(parts) // _WINDOW) * _WINDOW + 1
    up, down = _powers(_STEP, size), _powers(pow(_STEP, -1, 2**64), size)
    sums = np.zeros(len(parts) + 1, np.uint64)
    np.cumsum(parts * up[:len(parts)], out=sums[1:])
    out = (sums[end] - sums[first]) * down[first]
    return out ^ (out >> np.uint64(29))
