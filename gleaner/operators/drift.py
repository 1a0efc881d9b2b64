"""How an archive changes from week to week: its growth, and the site's page layout.

Pages are parsed where they lie; of files with one name, the one that counts is
chosen among the small extracted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions import nodes as N
from gleaner.functions.text import nonempty
from gleaner.operators.html import parse_nodes
from gleaner.profile import DEFAULT_PROFILE, SiteProfile
from gleaner.sources.archive import decode, file_name, latest_by_name, name_rule


def _pages(archive: DataFrame, profile: SiteProfile) -> DataFrame:
    """(path, filename, week, html, error) of every well-named file; the week by its Monday (UTC)."""
    html, error = decode(F.col("content"))
    utc = F.to_utc_timestamp("modified_at", F.current_timezone())
    return archive.withColumn("filename", file_name()).where(name_rule(F.col("filename"), profile)).select(
        "path", "filename", F.to_date(F.date_trunc("week", utc)).alias("week"), html.alias("html"), error.alias("error"))


def archive_growth(archive: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """week, n_pages, n_venues and n_new: pages saved in each week, different
    canonical URLs on them, and those that no earlier week has. Pages that
    cannot be read, or name no URL, count as pages only."""
    parsed = parse_nodes(_pages(archive, profile), tags=("link",), text=False, attrs=("rel", "href"))
    link = N.first(F.col("nodes"), lambda n: N.is_element(n, "link") & N.has_token(N.attr(n, "rel"), "canonical"))
    pages = latest_by_name(parsed.withColumn("link", link).select("path", "filename", "week", nonempty(N.attr(F.col("link"), "href")).alias("url")))
    # one row per week and venue, so that a venue on very many pages is no hot key
    seen = pages.groupBy("week", "url").agg(F.count(F.lit(1)).alias("pages"))
    first = seen.where(F.col("url").isNotNull()).groupBy("url").agg(F.min("week").alias("first"))
    return seen.join(first, "url", "left").groupBy("week").agg(
        F.sum("pages").alias("n_pages"), F.count("url").alias("n_venues"), F.count_if(F.col("week") == F.col("first")).alias("n_new"))


def layout_drift(archive: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """week, tag, class, n_pages, n_with, share, prev_share: on how many of a week's
    readable pages each kind of element stands, and the share in the last week before it that has pages.

    A kind is a tag with one of its classes, or with '' for elements without a
    class. A kind that vanishes has one row with share 0.
    """
    parsed = parse_nodes(_pages(archive, profile), text=False, attrs=("class",))
    kinds = F.array_distinct(F.flatten(F.transform("nodes", lambda n: F.transform(
        F.split(F.coalesce(N.attr(n, "class"), F.lit("")), " "), lambda c: F.struct(n["tag"].alias("tag"), c.alias("class"))))))
    pages = latest_by_name(parsed.select("path", "filename", "week", "error", kinds.alias("kinds"))).where(F.col("error").isNull())
    counts = (pages.select("week", F.explode(F.concat(F.array(F.struct(F.lit(None).cast("string").alias("tag"), F.lit("").alias("class"))), "kinds")).alias("kind"))
              .groupBy("week", "kind.tag", "kind.class").agg(F.count(F.lit(1)).alias("n")))
    # one row per week of the archive's life
    by_week = Window.orderBy("week")
    weeks = counts.where(F.col("tag").isNull()).select(
        "week", F.col("n").alias("n_pages"), F.lag("week").over(by_week).alias("prev_week"), F.lead("week").over(by_week).alias("next_week"))
    found = counts.where(F.col("tag").isNotNull()).join(F.broadcast(weeks), "week")
    share = F.col("n") / F.col("n_pages")
    both = found.select("week", "tag", "class", F.col("n").alias("n_with"), F.lit(None).cast("double").alias("before")).union(
        found.where(F.col("next_week").isNotNull()).select("next_week", "tag", "class", F.lit(0).cast("long"), share))
    both = both.groupBy("week", "tag", "class").agg(F.sum("n_with").alias("n_with"), F.max("before").alias("before"))
    return both.join(F.broadcast(weeks), "week").select(
        "week", "tag", "class", "n_pages", "n_with", (F.col("n_with") / F.col("n_pages")).alias("share"),
        F.when(F.col("prev_week").isNotNull(), F.coalesce("before", F.lit(0.0))).alias("prev_share"))
