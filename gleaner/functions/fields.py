"""Field rules of the listing table as native Column expressions.

Each function takes Columns and returns Columns, so the rules compose inside
one ``select`` and stay in whole-stage code generation where Spark allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions import nodes as N
from gleaner.functions.text import capture, col_, nonempty, remove_spaces, ustrip
from gleaner.profile import (DEFAULT_PROFILE, DESC_CHECK_RE, DESC_REVIEWS_RE, OG_CHECK_RE,
                             OG_REVIEWS_RE, PHOTOS_RE, RATING_RE, SiteProfile)


# ---- titles ----------------------------------------------------------------

def title_parts(title: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Title without the site suffix, split on commas, each part stripped."""
    bare = F.regexp_replace(title, profile.title_suffix_re, "")
    return F.transform(F.split(bare, ",", -1), lambda p: ustrip(p))


def address_start(parts: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """1-based index of the first part after the first whose lower-case form
    contains an address keyword; NULL when there is none."""
    flags = F.transform(parts, lambda p: F.lower(p).rlike(profile.keyword_re))
    pos = F.array_position(F.slice(flags, 2, F.greatest(F.size(parts) - 1, F.lit(0))), True)
    return F.when(pos > 0, (pos + 1).cast("int"))


def split_title(title: Column | str, profile: SiteProfile = DEFAULT_PROFILE,
                parts: Column | None = None, start: Column | None = None) -> tuple[Column, Column]:
    """(name, address) of a page title.

    The name is the first comma-separated part.  The address runs from the
    first later part containing an address keyword (lower-case, literal,
    also inside words) to the end; without a keyword it is the last two parts
    when there are three or more, else the last part.  One part: no address.
    ``parts`` and ``start`` may pass :func:`title_parts` and
    :func:`address_start` computed in an earlier projection.
    """
    title = col_(title)
    parts = title_parts(title, profile) if parts is None else parts
    start = address_start(parts, profile) if start is None else start
    n = F.size(parts)
    missing = title.isNull() | (title == F.lit(""))
    name = F.when(~missing, F.element_at(parts, 1))
    address = (F.when(missing | (n == 1), F.lit(None).cast("string"))
               .when(start.isNotNull(),
                     F.array_join(F.slice(parts, start, n - start + 1), ", "))
               .when(n >= 3, F.concat_ws(", ", F.element_at(parts, -2), F.element_at(parts, -1)))
               .otherwise(F.element_at(parts, -1)))
    return name, address


# ---- metrics from description texts ---------------------------------------

def description_metrics(desc: Column | str, suffix: str = DEFAULT_PROFILE.currency_suffix) -> dict[str, Column]:
    """rating, reviews, photos, check from a meta description.

    Digit groups of check and reviews lose their ordinary spaces; the rating's
    comma becomes a dot; the check gains the currency suffix.
    """
    d = nonempty(col_(desc))
    check = capture(d, DESC_CHECK_RE)
    return {
        "rating": F.replace(capture(d, RATING_RE), F.lit(","), F.lit(".")),
        "reviews": remove_spaces(capture(d, DESC_REVIEWS_RE)),
        "photos": capture(d, PHOTOS_RE),
        "check": F.concat(remove_spaces(check), F.lit(suffix)),
    }


def og_metrics(og: Column | str, suffix: str = DEFAULT_PROFILE.currency_suffix) -> dict[str, Column]:
    """rating, reviews, photos, check from an og:description (no digit groups)."""
    d = nonempty(col_(og))
    return {
        "rating": F.replace(capture(d, RATING_RE), F.lit(","), F.lit(".")),
        "reviews": capture(d, OG_REVIEWS_RE),
        "photos": capture(d, PHOTOS_RE),
        "check": F.concat(capture(d, OG_CHECK_RE), F.lit(suffix)),
    }


METRICS = ("rating", "reviews", "photos", "check")


def merge_metrics(preferred: dict[str, Column], fallback: dict[str, Column]) -> dict[str, Column]:
    """Field by field, the preferred value wins and the fallback fills gaps."""
    return {k: F.coalesce(preferred[k], fallback[k]) for k in METRICS}


def categories(desc: Column | str, limit: int = 5, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Up to ``limit`` categories after the directions phrase, joined by ', '."""
    raw = capture(col_(desc), profile.categories_re)
    items = F.filter(F.transform(F.split(raw, ",", -1), lambda p: ustrip(p)),
                     lambda p: p != F.lit(""))
    # kept items are never empty, so an empty join means nothing was kept
    return F.nullif(F.array_join(F.slice(items, 1, limit), ", "), F.lit(""))


# ---- phones -----------------------------------------------------------------

def phone_raw(nodes: Column) -> Column:
    """Listing phone: the first anchor whose href starts with 'tel:', every
    'tel:' removed, ends stripped; '' gives NULL."""
    a = N.first(nodes, lambda n: N.is_element(n, "a") & N.attr(n, "href").startswith("tel:"))
    return nonempty(ustrip(F.replace(N.attr(a, "href"), F.lit("tel:"), F.lit(""))))


def tel_anchor(nodes: Column) -> Column:
    """First anchor whose href contains 'tel:' anywhere (profile rule)."""
    return N.first(nodes, lambda n: N.is_element(n, "a") & N.attr(n, "href").contains("tel:"))


def phone_digits(anchor: Column) -> Column:
    """Profile phone from a staged :func:`tel_anchor`: the href without
    'tel:', '+', '-', '(', ')' and ordinary spaces, or the anchor text when
    nothing is left."""
    digits = F.translate(F.replace(N.attr(anchor, "href"), F.lit("tel:"), F.lit("")), "+-() ", "")
    return F.when(anchor.isNotNull(), F.coalesce(nonempty(digits), anchor["text"]))
