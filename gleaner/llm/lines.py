"""Boilerplate lines, by how large a share of a host's different pages holds them.

Copies of a page have the same lines and count as one page. The lines of many
near copies look like boilerplate, too. So a page that is the first to hold
several such lines, by the order of hashes, stays whole if they are most of it:
of a group that shares nearly all its text, one page is left as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import read
from gleaner.session import stored

MAX_SHARE = 0.02
MIN_PAGES = 3  # a line on fewer different pages of its host may be there by chance and stays


def _lines(text: str | Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """The hash of a line without its outer spaces and letter case; NULL if it has no letter or digit."""
    plain = F.lower(F.trim(line))
    return F.when(plain.rlike(r"[\p{L}\p{N}]"), F.xxhash64(plain))


def _keys(text: str | Column) -> Column:
    """The different lines of a text that have a letter or digit, as hashes in order of their first place."""
    return F.array_distinct(F.filter(F.transform(_lines(text), _key), lambda k: k.isNotNull()))


def boilerplate(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, boilerplate, whole): per host the hashes of the lines that stand on at
    least ``min_pages`` of its different pages and on more than ``max_share`` of
    them, and the hashes of the pages that stay whole.

    A page has few lines, so a host has few such lines: at most the mean number
    of lines of a page, divided by ``max_share``.
    """
    pages = docs.select(F.col(host).alias("host"), _keys("text").alias("lines")).where(F.size("lines") > 0)
    pages = stored(pages.withColumn("page", F.xxhash64("lines")).dropDuplicates(["host", "page"]), "boilerplate-pages")
    totals = pages.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("pages"))
    counts = (pages.select("host", F.struct("page", F.size("lines").alias("size")).alias("page"), F.explode("lines").alias("line"))
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_line"), F.min("page").alias("first"))
              .where(F.col("with_line") >= min_pages))
    return (counts.join(totals, F.col("host").eqNullSafe(F.col("_host")))
            .where(F.col("with_line") > max_share * F.col("pages"))
            .groupBy("host", "first").agg(F.collect_list("line").alias("lines"))
            .withColumn("whole", F.when((F.size("lines") > 1) & (2 * F.size("lines") > F.col("first.size")), F.col("first.page")))
            .groupBy("host").agg(F.flatten(F.collect_list("lines")).alias("boilerplate"), F.collect_list("whole").alias("whole")))


def without_boilerplate(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                        min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``lines_dropped``, their number.

    Lines without a letter or digit, such as a closing brace, stay, as do NULL texts. Documents with a
    NULL host form one host. A text that was all boilerplate is left empty, not removed.
    """
    found = stored(boilerplate(docs, host, max_share, min_pages), "boilerplate-lines").withColumnRenamed("host", "of_host")
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}  # so that no column clashes with a new one
    text, lines = names["text"], _lines(names["text"])
    left = F.filter(lines, lambda x: F.coalesce(~F.array_contains("boilerplate", _key(x)), F.lit(True)))
    stays = F.col("boilerplate").isNull() | (F.size("whole") > 0) & F.array_contains("whole", F.xxhash64(_keys(text)))
    rows = docs.withColumnsRenamed(names).join(found, F.col(names[host]).eqNullSafe(F.col("of_host")), "left").withColumn(
        "left", F.when(stays, lines).otherwise(left))
    return rows.select(*[F.array_join("left", "\n").alias(c) if c == "text" else F.col(new).alias(c)
                         for c, new in names.items() if c != "lines_dropped"],
                       F.coalesce(F.size(lines) - F.size("left"), F.lit(0)).alias("lines_dropped"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that much of its source repeats."""
    docs = read(spark, folder, "documents")
    return without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
