"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a row's hash to shards. It starts with one shard
for all rows. A shard that is over its byte limit splits on the next bit of the
hash, and only such shards do, until every one fits. Rows differ in size and
hashes are even, so shards end up between about half the limit and the limit.

Each round settles up to ``ROUND_BITS`` bits at once: the bytes below every
longer prefix are summed, and a row belongs to its shortest prefix that fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import read
from gleaner.session import stored

SHARD_BYTES = 64 << 20
ROUND_BITS = 8
HASH_BITS = 128


def shards(rows: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` (with the columns address, a string of 0 and 1, and bytes) and
    ``shard``: the shortest prefix of the address below which all rows together
    have at most ``limit`` bytes. A row that is larger gets a shard of its own."""
    done, open_, depth = [], rows, 0
    while depth < HASH_BITS:
        longest = F.substring("address", 1, depth + ROUND_BITS)
        cells = open_.groupBy(longest.alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        levels = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(depth + ROUND_BITS))).alias("length"))
        levels = levels.withColumn("shard", F.expr("substring(cell, 1, length)"))
        fits = (levels.groupBy("shard").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
                .where((F.col("bytes") <= limit) | (F.col("rows") == 1)).select("shard"))
        shortest = levels.join(fits, "shard").groupBy("cell").agg(F.min("shard").alias("shard"))
        found = stored(open_.withColumn("cell", longest).join(shortest, "cell", "left").drop("cell"), "shards")
        done.append(found.where("shard is not null"))
        open_ = found.where("shard is null").drop("shard")
        depth += ROUND_BITS
        if open_.isEmpty():
            break
    return reduce(DataFrame.union, done)


def document_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, shard) for every row of ``docs``.

    The address is a hash of id and text, then one of the row's place, which
    only parts rows that are wholly equal. NULL texts count as no bytes.
    """
    def bits(hashed: Column) -> Column:
        return F.lpad(F.bin(hashed), 64, "0")

    rows = stored(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
                              F.xxhash64("doc_id", "text").alias("hashed"),
                              F.monotonically_increasing_id().alias("place")), "shard-rows")
    rows = rows.select("doc_id", "bytes", F.concat(bits(F.col("hashed")), bits(F.xxhash64("place"))).alias("address"))
    return shards(rows, limit).select("doc_id", F.col("bytes").alias("n_bytes"), "shard")


def extendible_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return document_shards(read(spark, folder, "documents"))
