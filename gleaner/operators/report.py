"""Reports over the listing table: typed view, categories, venues, quantiles.

Every report is a grouped aggregate with map-side partial aggregation, so a
venue or category that holds a large share of the rows is combined inside
each task before the shuffle and never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.text import nonempty, ustrip
from gleaner.operators.components import connected
from gleaner.plans.listing import LISTING_COLUMNS, coverage, present_table
from gleaner.profile import DEFAULT_PROFILE, SiteProfile


def _digits(c: F.Column) -> F.Column:
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def rating_number(c: F.Column) -> F.Column:
    """Rating text as DECIMAL(4,2); NULL unless a plain number in range."""
    return F.when(c.rlike(r"^[0-9]+(\.[0-9]+)?$"), c.try_cast("decimal(4,2)"))


def check_amount(c: F.Column, profile: SiteProfile = DEFAULT_PROFILE) -> F.Column:
    """Average check without its currency suffix, as BIGINT."""
    suffix = profile.currency_suffix
    amount = F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - F.lit(len(suffix))))
    return _digits(amount)


def listing_numeric(rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Typed listing values: rating DECIMAL(4,2), reviews, photos and
    check_amount BIGINT; NULL when missing or not a clean number."""
    return rows.select(
        "id",
        rating_number(F.col("rating")).alias("rating"),
        _digits(F.col("reviews")).alias("reviews"),
        _digits(F.col("photos")).alias("photos"),
        check_amount(F.col("avg_check"), profile).alias("check_amount"),
    )


def row_categories(rows: DataFrame) -> DataFrame:
    """(row columns, category): each row's lower-cased categories, once per row."""
    cats = F.array_distinct(F.transform(F.split(F.col("categories"), ", "), lambda c: F.lower(c)))
    return rows.where(F.col("categories").isNotNull()).select("*", F.explode(cats).alias("category"))


def category_counts(rows: DataFrame) -> DataFrame:
    return row_categories(rows).groupBy("category").agg(F.count(F.lit(1)).alias("n_rows"))


def category_rating_summary(rows: DataFrame) -> DataFrame:
    per_row = row_categories(rows.select("id", "categories",
                                         rating_number(F.col("rating")).alias("rating_num")))
    return per_row.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating_num").alias("n_rated"),
        F.avg(F.col("rating_num").cast("double")).alias("avg_rating"),
    )


def archive_folder_coverage(rows: DataFrame) -> DataFrame:
    """Coverage per archive folder (the last directory of the file path)."""
    folder = F.substring_index(F.substring_index(F.col("path"), "/", -2), "/", 1)
    return (rows.withColumn("folder", folder).groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("phone").alias("with_phone"),
                 F.count("rating").alias("with_rating"), F.count("avg_check").alias("with_check")))


def venue_latest(rows: DataFrame) -> DataFrame:
    """Per canonical URL, the listing row of the most recently saved page
    (ties: larger id).  Rows without a canonical URL are left out."""
    presented = present_table(rows, LISTING_COLUMNS + ["modified_at"])
    keyed = presented.where(F.col("url") != F.lit(""))
    best = F.max(F.struct(F.col("modified_at"), F.col("id"),
                          *[F.col(c) for c in LISTING_COLUMNS if c not in ("id", "url")]))
    agg = keyed.groupBy("url").agg(best.alias("b"))
    return agg.select(*[F.col("url") if c == "url" else F.col("b")[c].alias(c)
                        for c in LISTING_COLUMNS])


def venue_occurrences(rows: DataFrame) -> DataFrame:
    presented = present_table(rows)
    return (presented.where(F.col("url") != F.lit("")).groupBy("url")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("first_id"),
                 F.max("id").alias("last_id"), F.countDistinct("name").alias("n_names")))


def approx_check_quantiles(rows: DataFrame, accuracy: int = 10000,
                           profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Approximate quartiles of check amounts per city (last address part).

    ``percentile_approx`` keeps a bounded sketch per group, so a city holding
    most rows costs no more memory than any other.
    """
    city = ustrip(F.element_at(F.split(F.col("address"), ","), -1))
    base = rows.select(city.alias("city"), check_amount(F.col("avg_check"), profile).alias("amount"))
    q = F.percentile_approx(F.col("amount"), [0.25, 0.5, 0.75], accuracy)
    return (base.where(F.col("amount").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("city", "n", *[F.col("q")[i].cast("double").alias(n)
                                   for i, n in enumerate(("p25", "p50", "p75"))]))


def profile_numeric(rows: DataFrame) -> DataFrame:
    """Typed profile values: rating DECIMAL(4,2), its comma read as a dot, and
    reviews BIGINT; NULL when missing or not a clean number."""
    return rows.select("id", rating_number(F.translate("rating", ",", ".")).alias("rating"),
                       _digits(F.col("reviews")).alias("reviews"))


def venue_changes(rows: DataFrame) -> DataFrame:
    """Per canonical URL and field (rating, reviews, check) with more than one
    value among the venue's saved pages: the number of values, and the first
    and last id with a value, with these values."""
    numbers = listing_numeric(rows).join(rows.where(F.col("url") != "").select("id", "url"), "id")
    fields = {"rating": "rating", "reviews": "reviews", "check": "check_amount"}
    values = numbers.select("url", "id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(c).cast("decimal(21,2)").alias("value"))
        for name, c in fields.items()])).alias("v")).select("url", "id", "v.*").where(F.col("value").isNotNull())
    return (values.groupBy("url", "field")
            .agg(F.countDistinct("value").alias("n_values"), F.min("id").alias("first_id"),
                 F.max("id").alias("last_id"), F.min_by("value", "id").alias("first_value"),
                 F.max_by("value", "id").alias("last_value"))
            .where(F.col("n_values") > 1))


DIRECTORY_FIELDS = ["name", "address", "phone", "rating", "reviews", "photos", "avg_check", "categories",
                    "email", "instagram", "website"]


def venue_directory(rows: DataFrame) -> DataFrame:
    """One record per canonical URL: each field's value from the latest saved
    page that has one (ties: larger id), and the venue's number of pages."""
    def newest(c: str) -> F.Column:
        found = F.col(c).isNotNull() & (F.col(c) != "")
        return F.max_by(c, F.when(found, F.struct("modified_at", "id"))).alias(c)

    return (rows.where(F.col("url") != "").groupBy("url")
            .agg(*[newest(c) for c in DIRECTORY_FIELDS], F.count(F.lit(1)).alias("n_pages")))


def business_groups(rows: DataFrame) -> DataFrame:
    """id and business_id of every listing row: the smallest id reachable over
    rows that share a canonical URL or the last ten digits of a phone number."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    shared = rows.select("id", F.explode(F.array(
        F.when(F.col("url") != "", F.concat(F.lit("url "), "url")),
        F.when(F.length(digits) >= 10, F.concat(F.lit("phone "), F.right(digits, F.lit(10)))))).alias("key")).where(
        F.col("key").isNotNull())
    first = shared.groupBy("key").agg(F.min("id").alias("b"))
    roots = connected(shared.join(first, "key").select(F.col("id").alias("a"), "b"))
    return (rows.select("id").join(roots, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("root", "id").alias("business_id")))


def business_groups_report(rows: DataFrame) -> DataFrame:
    """Per group of :func:`business_groups`: listing rows, and different canonical
    URLs, phone numbers (last ten digits) and names among them; '' counts as missing."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    values = rows.select("id", nonempty("url").alias("url"), nonempty("name").alias("name"),
                         F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))).alias("phone"))
    return values.join(business_groups(rows), "id").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("url").alias("n_venues"),
        F.countDistinct("phone").alias("n_phones"), F.countDistinct("name").alias("n_names"))


def listing_coverage(rows: DataFrame) -> DataFrame:
    return coverage(rows)
