"""Field extraction operators over page tables.

All operators take a page table (id, filename, html, error, ...) and return a
table with one row per readable page.  Each parses a page once; the listing
job composes the same expressions so that a page is parsed a single time for
all of its fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions import fields as FX
from gleaner.functions.text import nonempty
from gleaner.operators.html import HEAD_ATTRS, head_nodes, head_values, og_fallback, parse_nodes
from gleaner.profile import DEFAULT_PROFILE, SiteProfile

LISTING_TAGS = ("title", "meta", "link", "a")


def readable(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("html").isNotNull())


def with_head(pages: DataFrame, keys: tuple[str, ...] = ("filename", "id"),
              tags: tuple[str, ...] = LISTING_TAGS, text: bool = False) -> DataFrame:
    """Parse pages once and add title, description, og_description, url and
    the node array (for further selectors)."""
    pre = pages.select(*keys, "html", og_fallback().alias("og_raw"))
    parsed = parse_nodes(pre, tags=tags, text=text, attrs=HEAD_ATTRS)
    return parsed.withColumns(head_nodes()).select(*keys, *head_values(), "nodes")


def split_titles(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """filename, id, title, name, address of each readable page."""
    head = with_head(readable(pages), tags=("title",)).select("filename", "id", "title")
    staged = head.withColumn("_parts", FX.title_parts(F.col("title"), profile))
    staged = staged.withColumn("_start", FX.address_start(F.col("_parts"), profile))
    name, address = FX.split_title(F.col("title"), profile, F.col("_parts"), F.col("_start"))
    return staged.select("filename", "id", "title", name.alias("name"), address.alias("address"))


def description_metrics(pages: DataFrame) -> DataFrame:
    """filename, id, rating, reviews, photos, check from the meta description."""
    head = with_head(readable(pages), tags=("meta",))
    m = FX.description_metrics(F.col("description"))
    return head.select("filename", "id", *[m[k].alias(k) for k in FX.METRICS])


def og_metrics(pages: DataFrame) -> DataFrame:
    """filename, id, rating, reviews, photos, check from the og description."""
    head = with_head(readable(pages), tags=("meta",))
    m = FX.og_metrics(F.col("og_description"))
    return head.select("filename", "id", *[m[k].alias(k) for k in FX.METRICS])


def merge_metrics(pages: DataFrame) -> DataFrame:
    """og values win field by field; the description fills the gaps."""
    head = with_head(readable(pages), tags=("meta",))
    m = FX.merge_metrics(FX.og_metrics(F.col("og_description")),
                         FX.description_metrics(F.col("description")))
    return head.select("filename", "id", *[m[k].alias(k) for k in FX.METRICS])


def extract_categories(pages: DataFrame, limit: int = 5,
                       profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    head = with_head(readable(pages), tags=("meta",))
    return head.select("filename", "id",
                       FX.categories(F.col("description"), limit, profile).alias("categories"))


def extract_phones(pages: DataFrame, style: str = "raw") -> DataFrame:
    """filename, id, phone by the 'raw' (listing) or 'digits' (profile) rule."""
    if style not in ("raw", "digits"):
        raise ValueError("style must be 'raw' or 'digits'")
    parsed = parse_nodes(readable(pages).select("filename", "id", "html"), tags=("a",), text=False,
                         attrs=("href",))
    if style == "raw":
        return parsed.select("filename", "id", FX.phone_raw(F.col("nodes")).alias("phone"))
    staged = parsed.withColumn("_a", FX.tel_anchor(F.col("nodes")))
    return staged.select("filename", "id", FX.phone_digits(F.col("_a")).alias("phone"))


def listing_fields(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                   keys: tuple[str, ...] = ("id", "filename", "error")) -> DataFrame:
    """Listing values of every page row, NULL where nothing was found.

    Input: ``keys`` and html.  Rows with an error keep it and get NULL
    fields.  '' counts as missing.  Output: the listing columns in table
    order, with id and filename where they are among the keys, then the
    other keys.
    """
    head = with_head(pages, keys=keys, tags=LISTING_TAGS)
    staged = head.select(*keys, "title", "description", "og_description",
                         F.col("url").alias("canonical"),
                         FX.phone_raw(F.col("nodes")).alias("phone"),
                         FX.title_parts(F.col("title"), profile).alias("_parts"))
    staged = staged.withColumn("_start", FX.address_start(F.col("_parts"), profile))
    name, address = FX.split_title(F.col("title"), profile, parts=F.col("_parts"),
                                   start=F.col("_start"))
    m = FX.merge_metrics(FX.og_metrics(F.col("og_description")),
                         FX.description_metrics(F.col("description")))
    lead = ["id"] if "id" in keys else []
    tail = [k for k in keys if k not in ("id", "filename")]
    return staged.select(
        *lead,
        nonempty(name).alias("name"),
        nonempty(address).alias("address"),
        nonempty(F.col("phone")).alias("phone"),
        nonempty(m["rating"]).alias("rating"),
        nonempty(m["reviews"]).alias("reviews"),
        nonempty(m["photos"]).alias("photos"),
        nonempty(m["check"]).alias("avg_check"),
        nonempty(FX.categories(F.col("description"), 5, profile)).alias("categories"),
        nonempty(F.col("canonical")).alias("url"),
        "filename", *tail,
    )
