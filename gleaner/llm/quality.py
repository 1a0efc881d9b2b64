"""Quality rules: thin, repetitive and boilerplate documents.

A document fails the base rules if it has few words or repeats itself. Beyond
that, normalised lines are hashed and the different documents of a host that
hold each line are counted. Lines above the limit are boilerplate, and a
document of which too little is left without them is rejected.

Copies of one document have the same lines throughout and count as one. Near
copies differ in a few lines and look like pages that hold little besides
boilerplate. So the first document that holds a line, by the order of hashes,
has it as its own: of a group that shares nearly all its text, one stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import (
    LOWER,
    add_column,
    filtered,
    joined_bytes,
    ordered_hashes,
    read,
    span_hashes,
    word_bounds,
)
from gleaner.session import stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MAX_LINE_DOCS = 10  # different documents of one host that may hold a line
MIN_LEFT_PERCENT = 30  # words of a document that must lie in other lines

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MEASURES = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
             "n_repeat_words: long, lines: array<long>, line_words: array<long>>")


def _measure(texts: pa.Array) -> pa.Array:
    """The measures of each text, with the hash and the words of each line that has a word."""
    data, bounds = joined_bytes(texts)
    n = len(texts)
    starts, ends = word_bounds(data)
    doc = np.searchsorted(bounds, starts) - 1
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts], inside[ends] = 1, -1
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    chars = np.add.reduceat(inside & (data & 0xC0 != 0x80), bounds[:-1], dtype=np.int64)
    symbols = np.add.reduceat(_SYMBOLS[data], bounds[:-1], dtype=np.int64)
    words = span_hashes(LOWER[data], starts, ends)

    exact = span_hashes(data, starts, ends)
    first = np.arange(max(0, len(exact) - WINDOW_WORDS + 1))
    first = first[doc[first] == doc[first + WINDOW_WORDS - 1]]
    windows = ordered_hashes(exact, first, first + WINDOW_WORDS) ^ doc[first].astype(np.uint64) << np.uint64(32)
    in_order = np.sort(windows)
    twice = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    found = first[np.isin(windows, twice)] if len(twice) else first[:0]
    cover = np.bincount(found, minlength=len(exact) + 1) - np.bincount(found + WINDOW_WORDS, minlength=len(exact) + 1)
    repeated = np.bincount(doc[np.cumsum(cover[:len(exact)]) > 0], minlength=n)

    feeds = np.flatnonzero(data == 10)
    of_line = np.searchsorted(feeds, starts) - 1
    held, at, held_words = np.unique(of_line, return_index=True, return_counts=True)
    line_doc = doc[at]
    raw = span_hashes(data, feeds[held] + 1, feeds[held + 1])
    order = np.lexsort((raw, line_doc))
    again = (raw[order][1:] == raw[order][:-1]) & (line_doc[order][1:] == line_doc[order][:-1])
    dup_lines = np.bincount(line_doc[order][1:][again], minlength=n)
    offsets = pa.array(np.searchsorted(line_doc, np.arange(n + 1)), pa.int32())
    normal = ordered_hashes(words, at, at + held_words).view(np.int64)
    columns = {"n_words": np.bincount(doc, minlength=n), "word_chars": chars, "n_symbols": symbols,
               "n_dup_lines": dup_lines, "n_repeat_words": repeated}
    return pa.StructArray.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns.values()), pa.ListArray.from_arrays(offsets, pa.array(normal)),
         pa.ListArray.from_arrays(offsets, pa.array(held_words, pa.int64()))],
        names=[*columns, "lines", "line_words"])


def measured(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the struct ``quality`` of each whole text's measures (NULL text: no words)."""
    return add_column(docs, "quality", _MEASURES, _measure, keep=keep)


def _same_lines() -> Column:
    """Equal for documents that have the same lines in the same order."""
    return F.xxhash64("quality.lines")


def _different(rows: DataFrame, host: str) -> DataFrame:
    """(host, doc, n_words, lines, line_words) of the different documents of each host."""
    return rows.select(F.col(host).alias("host"), _same_lines().alias("doc"), "quality.n_words", "quality.lines",
                       "quality.line_words").dropDuplicates(["host", "doc"])


def boilerplate(different: DataFrame, max_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """(host, line, first): the lines that more than ``max_docs`` different
    documents of a host hold, and the first of these. A NULL host is one host."""
    return (different.select("host", "doc", F.explode(F.array_distinct("lines")).alias("line"))
            .groupBy("host", "line").agg(F.count(F.lit(1)).alias("docs"), F.min("doc").alias("first"))
            .where(F.col("docs") > max_docs).drop("docs"))


def depleted(rows: DataFrame, host: str = "source", max_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """(host, doc): the documents of which too little is left without boilerplate."""
    different = stored(_different(rows, host), "quality-documents")
    lines = stored(boilerplate(different, max_docs), "quality-lines").withColumnsRenamed({"host": "_host", "line": "_line"})
    held = different.select("host", "doc", "n_words", F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
    return (held.join(lines, F.col("host").eqNullSafe(F.col("_host")) & (F.col("x.lines") == F.col("_line")))
            .where(F.col("doc") != F.col("first"))
            .groupBy("host", "doc", "n_words").agg(F.sum("x.line_words").alias("shared"))
            .where(100 * (F.col("n_words") - F.col("shared")) < MIN_LEFT_PERCENT * F.col("n_words"))
            .select("host", "doc"))


def judged(rows: DataFrame, poor: DataFrame, host: str = "source") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to rows that have the struct ``quality``; ``poor`` are the depleted documents."""
    poor = poor.withColumnsRenamed({"host": "_host", "doc": "_doc"})
    q = F.col("quality")
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
    return (rows.join(poor, F.col(host).eqNullSafe(F.col("_host")) & (_same_lines() == F.col("_doc")), "left")
            .withColumns({"base_failed": failed, "kept": ~failed & F.col("_doc").isNull()})
            .drop("_host", "_doc"))


def passing(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass all rules."""
    poor = stored(depleted(stored(measured(docs, keep=[host]), "quality-measures"), host), "quality-depleted")
    return filtered(docs, ["text", host], lambda rows: judged(measured(rows), poor, host).where("kept"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    rows = stored(measured(read(spark, folder, "documents"), keep=["doc_id", "source"]), "quality-measures")
    poor = stored(depleted(rows), "quality-depleted")
    return judged(rows, poor).select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols",
                                     "quality.n_dup_lines", "quality.n_repeat_words", "base_failed", "kept")
