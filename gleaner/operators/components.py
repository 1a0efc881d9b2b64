"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.session import stored


def _star(links: DataFrame, keep: F.Column) -> DataFrame:
    """Links every neighbour that ``keep`` allows with the smallest one of its node."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (links.where(keep).join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b"))


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``links`` (a, b) can reach.

    Each round links larger neighbours, then smaller ones, with the smallest
    neighbour. Rounds grow with the logarithm of the longest chain. Minima are
    taken before the shuffle, and Spark splits the join of a node with many links.
    """
    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "components")
    before, here = None, state(now)
    while here != before:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, F.col("b") > F.col("a")).distinct()
        large = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("x")).select("x.a", "x.b").where("a != b").distinct())
        now = stored(small, "components")
        before, here = here, state(now)
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(now.select("b", "b").distinct())
