"""Matches names and addresses from elsewhere with the venues of the directory.

Texts are compared by the three-character pieces they have in common. Two texts
whose similarity is at least ``t`` share at least ``t`` of the pieces of either one.
So if each text's pieces are ranked from rare to frequent, the two have a common piece
among the first ``(1 - t)`` of each, plus one. Only these are joined; pieces that very
many texts hold are hardly ever among them, and no pair is missed.

A high ``t`` leaves few pieces to join. As only the most similar venue is wanted, the
search begins with equal texts and lowers ``t`` step by step for places still without one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.session import stored

PIECE = 3
LEAST = 0.5
STEPS = (0.875, 0.75, 0.625)  # similarities to look for before the least one
SKETCH = 2  # 64-bit numbers in a text's sketch
CROWD = 5000  # texts with one piece that are compared in one place; more are dealt out


def plain_text(*columns: str) -> F.Column:
    """The columns' text in lower case, with one space for whatever is neither letter nor digit."""
    return F.trim(F.regexp_replace(F.lower(F.concat_ws(" ", *columns)), r"[^\p{L}\p{Nd}]+", " "))


def pieces(text: str) -> F.Column:
    """The different pieces of a text in order, each as one number made of its characters' code
    points; none if the text is shorter than a piece."""
    def number(start: F.Column) -> F.Column:
        codes = [F.ascii(F.substring(text, start + i, F.lit(1))).cast("long") for i in range(PIECE)]
        return reduce(lambda high, low: high * (1 << 21) + low, codes)

    starts = F.sequence(F.lit(1), F.length(text) - PIECE + 1)
    return F.when(F.length(text) >= PIECE, F.array_sort(F.array_distinct(F.transform(starts, number))))


def _sketch(i: int) -> F.Column:
    """Bits that each piece flips one of. Two texts' sketches differ in no more bits than the texts in pieces."""
    def flip(bits: F.Column, piece: F.Column) -> F.Column:
        place = F.pmod(F.xxhash64(piece), F.lit(64 * SKETCH)) - 64 * i
        return bits.bitwiseXOR(F.when(place.between(0, 63), F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int")))
                               .otherwise(F.lit(0).cast("long")))

    return F.aggregate("pieces", F.lit(0).cast("long"), flip)


def _ranked(texts: DataFrame, frequency: DataFrame) -> DataFrame:
    """``texts`` (id, pieces, ...) with size, sketch and ``ranked``, the pieces from rare to frequent."""
    order = texts.select("id", F.explode("pieces").alias("piece")).join(frequency, "piece", "left").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece"))).alias("ranked"))  # a text's own pieces
    return texts.join(order, "id").select("*", F.size("pieces").alias("size"), *[_sketch(i).alias(f"sketch_{i}") for i in range(SKETCH)])


def _nearest(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """(id, url, similarity) of the texts in ``left`` for which ``right`` has one with a
    similarity of at least ``least``: pieces in both texts by pieces in either."""
    def keys(texts: DataFrame, side: str, parts: F.Column) -> DataFrame:
        enough = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
        rows = texts.select("*", F.posexplode(F.slice("ranked", 1, enough.cast("int"))).alias("place", "key")).where("key.n > 0")
        return rows.select(F.col("key.piece").alias("piece"), parts.alias("part"), *[
            F.col(c).alias(f"{side}_{c}") for c in rows.columns if c not in ("ranked", "key")])

    parts = F.ceil(F.col("key.n") / CROWD)
    pairs = keys(left, "left", F.pmod(F.xxhash64("id"), parts)).join(
        keys(right, "right", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))), ["piece", "part"])
    total = F.col("left_size") + F.col("right_size")
    needed = total * (least / (1 + least)) - 1e-9  # common pieces of texts that are similar enough
    # after the rarest common piece of two texts, only what follows it in both can be common
    follow = F.least(F.col("left_size") - F.col("left_place"), F.col("right_size") - F.col("right_place"))
    apart = sum(F.bit_count(F.col(f"left_sketch_{i}").bitwiseXOR(F.col(f"right_sketch_{i}"))) for i in range(SKETCH))
    both = F.size(F.array_intersect("left_pieces", "right_pieces"))
    near = pairs.where((follow >= needed) & (total - apart >= 2 * needed)).withColumn("similarity", both / (total - both)).where(
        F.col("similarity") >= least)
    return near.groupBy(F.col("left_id").alias("id")).agg(
        F.min(F.struct((-F.col("similarity")).alias("below"), F.col("right_url").alias("url"))).alias("best")).select(
        "id", "best.url", (-F.col("best.below")).alias("similarity"))


def match_venues(places: DataFrame, venues: DataFrame, least: float = LEAST) -> DataFrame:
    """``places`` (id, name, address) with ``url``, the most similar of ``venues`` (url,
    name, address), and its ``similarity``. Ties go to the first url.

    Both are NULL where no venue is similar enough. Venues without a name or an
    address take no part. Repeated places stay, and texts are compared once each.
    """
    asked = places.withColumn("text", plain_text("name", "address"))
    texts = stored(asked.select("text").distinct().withColumn("pieces", pieces("text")).where(F.col("pieces").isNotNull())
                   .withColumn("id", F.monotonically_increasing_id()), "texts-to-match")
    held = stored(venues.where(F.col("name").isNotNull() & F.col("address").isNotNull())
                  .select("url", plain_text("name", "address").alias("text")).select("url", pieces("text").alias("pieces"))
                  .where(F.col("pieces").isNotNull()).groupBy("pieces").agg(F.min("url").alias("url"))
                  .withColumn("id", F.monotonically_increasing_id()), "texts-of-venues")
    found = [texts.join(held.drop("id"), "pieces").select("id", "url", F.lit(1.0).alias("similarity"))]
    frequency = held.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    left = stored(_ranked(texts.drop("text").join(held.select("pieces"), "pieces", "left_anti"), frequency), "ranked-texts")
    right = stored(_ranked(held, frequency), "ranked-venues")
    for step in [*(s for s in STEPS if s > least), least]:
        found.append(stored(_nearest(left, right, step), "nearest-venues"))
        left = left.join(found[-1], "id", "left_anti")
    best = reduce(DataFrame.union, found).join(texts.select("id", "text"), "id").drop("id")
    return asked.join(best, "text", "left").select("id", "name", "address", "url", "similarity")
