"""Adds venues that the archive does not hold yet.

A run looks at the venue part of link URLs. Venues of the manifest are known and
are not requested again; of every other venue one link is downloaded. Pages and
manifest entries go to a store of additions, run by run:

    <store>/pages/run=N       archive rows of the new pages
    <store>/manifest/run=N    their manifest entries
    <store>/report/run=N      what became of each new venue

The manifest of a run is written last and makes it count. A run that was stopped
before that is written again under the same number, so archive and manifest never
disagree, and no id is used twice. Existing pages and entries are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import nonempty
from gleaner.operators.fetch import with_archive_names
from gleaner.operators.numbering import global_index
from gleaner.plans.collect import fetch_links
from gleaner.profile import DEFAULT_PROFILE, SiteProfile
from gleaner.session import child_names, exists
from gleaner.sources.tables import MANIFESTS, PAGE_ARCHIVE

# A folder name that sorts after all others, so that a new page counts even if the
# archive has a stray file of the same name.
NEW_FOLDER = "/\U0010FFFF/new/"
REPORT_COLUMNS = ["venue", "url", "attempts", "status", "id", "filename", "quick_name"]


def venue_of(url: str | F.Column, profile: SiteProfile = DEFAULT_PROFILE) -> F.Column:
    """The text after the first detail marker of a URL, up to '/', '?', '#' or the end; NULL if there is none."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, profile.detail_marker)
    rest = F.substring(url, at + len(profile.detail_marker), F.length(url))
    return F.when(at > 0, nonempty(F.regexp_extract(rest, "^[^/?#]*", 0)))


def finished_runs(spark: SparkSession, store: str) -> list[int]:
    runs = [int(n.removeprefix("run=")) for n in child_names(spark, f"{store}/manifest") if n.startswith("run=")]
    return sorted(n for n in runs if exists(spark, f"{store}/manifest/run={n}/_SUCCESS"))


def _with_added(spark: SparkSession, table: DataFrame, store: str, part: str, schema) -> DataFrame:
    paths = [f"{store}/{part}/run={n}" for n in finished_runs(spark, store)]
    return table.select(*schema.names).unionByName(spark.read.schema(schema).parquet(*paths)) if paths else table


def extended_manifest(spark: SparkSession, manifests: DataFrame, store: str) -> DataFrame:
    """The manifest with the entries that finished runs have added."""
    return _with_added(spark, manifests, store, "manifest", MANIFESTS)


def extended_archive(spark: SparkSession, archive: DataFrame, store: str) -> DataFrame:
    """The page archive with the pages that finished runs have added."""
    return _with_added(spark, archive, store, "pages", PAGE_ARCHIVE)


def download_new_venues(spark: SparkSession, links: DataFrame, responses: DataFrame, manifests: DataFrame, store: str,
                        profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per venue of ``links`` (crawl_id, id, url) that neither ``manifests``
    nor ``store`` holds: venue, url, attempts, status, id, filename, quick_name.

    The link with the smallest id is downloaded, with one retry. Successes get
    ids after the largest one in use, in the order of their links.
    """
    manifests = extended_manifest(spark, manifests, store)
    runs = finished_runs(spark, store)
    run = max(runs, default=0) + 1
    known = manifests.select(venue_of("url", profile).alias("venue"))
    if runs:  # a redirect may have led a link to a page with another venue's URL
        reports = spark.read.parquet(*[f"{store}/report/run={n}" for n in runs])
        known = known.union(reports.where("status = 'success'").select("venue"))
    first = (links.select(venue_of("url", profile).alias("venue"), "id", "url", "crawl_id").where(F.col("venue").isNotNull())
             .groupBy("venue").agg(F.min(F.struct("id", "url", "crawl_id")).alias("link"))
             .join(known.distinct(), "venue", "left_anti"))
    first = first.select("venue", "link.*")
    fetched = fetch_links(first, responses, "strict", profile).withColumnRenamed("id", "link_id")
    fetched.write.mode("overwrite").parquet(f"{store}/fetched/run={run}")
    fetched = spark.read.parquet(f"{store}/fetched/run={run}")

    # ids are dealt on the small columns; the page is then named after its new id
    largest = manifests.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    won = global_index(fetched.where("status = 'success'").select("link_id"), ["link_id"], "place")
    numbered = fetched.join(won.select("link_id", (F.col("place") + largest + 1).alias("id")), "link_id", "left")
    named = with_archive_names(numbered, profile).join(first.select("venue", F.col("id").alias("link_id")), "link_id")
    named.select(*REPORT_COLUMNS, "html").write.mode("overwrite").parquet(f"{store}/report/run={run}")
    report = spark.read.parquet(f"{store}/report/run={run}")

    new = report.where("status = 'success'")
    (new.select(F.concat(F.lit(NEW_FOLDER), "filename").alias("path"), F.current_timestamp().alias("modified_at"),
                F.octet_length("html").cast("long").alias("length"), F.encode("html", "UTF-8").alias("content"))
     .write.mode("overwrite").parquet(f"{store}/pages/run={run}"))
    (new.select("id", "filename", "url", "quick_name", F.lit(None).cast("string").alias("collected_at"))
     .write.mode("overwrite").parquet(f"{store}/manifest/run={run}"))
    return report.select(*REPORT_COLUMNS)
