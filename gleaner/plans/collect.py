"""Collector jobs: recorded crawls to numbered URL lists, downloads and listings.

``collect_url_list``    crawls -> kept pages -> detail links -> gap-free ids,
                        with one 'N. URL' list written per crawl.
``collect_and_download`` the same ids fetched with the strict rule, failures
                        retried once; archive, manifest and totals written.
``search_to_listing``   the fetched pages run through the listing extraction.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import archive_name, search_words
from gleaner.operators import crawl as CR
from gleaner.operators.extract import listing_fields
from gleaner.operators.fetch import fetch_with_retry, with_archive_names
from gleaner.plans.download import write_outputs
from gleaner.plans.listing import present_table, summary
from gleaner.profile import DEFAULT_PROFILE, SiteProfile
from gleaner.sources.csv import write_table_csv
from gleaner.sources.urllist import write_url_list

COLLECT_COLUMNS = ["crawl_id", "id", "url", "attempts", "final_url", "http_status",
                   "status", "error"]


def kept_pages(snapshots: DataFrame, searches: DataFrame | None,
               profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return CR.cut_crawl(CR.page_states(snapshots, profile), searches, profile)


def numbered_links(spark: SparkSession, snapshots: DataFrame, searches: DataFrame | None,
                   out_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Numbered links (crawl_id, id, url), materialised under ``out_dir``."""
    path = os.path.join(out_dir, "links")
    CR.number_urls(kept_pages(snapshots, searches, profile)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def collect_url_list(spark: SparkSession, snapshots: DataFrame, searches: DataFrame | None,
                     out_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Numbered links, plus one 'N. URL' list per crawl under ``out_dir/lists``."""
    links = numbered_links(spark, snapshots, searches, out_dir, profile)
    write_url_list(links, os.path.join(out_dir, "lists"), list_col="crawl_id")
    return links


def fetch_links(links: DataFrame, responses: DataFrame, rule: str = "strict",
                profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per link: crawl_id, id, url (final URL when the retry succeeded),
    attempts, final_url and http_status of the last attempt, status, error,
    html of the accepted body."""
    fetched = fetch_with_retry(links, responses, rule, profile, keep=("crawl_id",))
    retried = (F.col("attempts") == 2) & (F.col("status") == "success")
    return fetched.withColumn("url", F.when(retried, F.col("final_url")).otherwise(F.col("url"))).select(
        *COLLECT_COLUMNS, "html")


def collect_and_download(spark: SparkSession, snapshots: DataFrame, searches: DataFrame | None,
                         responses: DataFrame, out_dir: str,
                         profile: SiteProfile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    links = collect_url_list(spark, snapshots, searches, out_dir, profile)
    path = os.path.join(out_dir, "results")
    with_archive_names(fetch_links(links, responses, "strict", profile), profile) \
        .write.mode("overwrite").parquet(path)
    results = spark.read.parquet(path)
    out = write_outputs(spark, results, out_dir)
    out["results"] = results.select(*COLLECT_COLUMNS)
    out["fetched"] = results
    return out


def search_to_listing(spark: SparkSession, snapshots: DataFrame, searches: DataFrame | None,
                      responses: DataFrame, out_dir: str,
                      profile: SiteProfile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    """Crawls to links, downloads with one retry, then the listing table of
    the fetched pages (CSV and coverage written)."""
    out = collect_and_download(spark, snapshots, searches, responses, out_dir, profile)
    pages = out["fetched"].where(F.col("status") == "success").select(
        "id", archive_name("id", profile.file_prefix, profile.file_suffix).alias("filename"),
        "html", F.lit(None).cast("string").alias("error"))
    rows_path = os.path.join(out_dir, "listing_rows")
    listing_fields(pages, profile).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    table = present_table(rows)
    counts = summary(rows).first()
    spark.createDataFrame([counts]).write.mode("overwrite").json(os.path.join(out_dir, "summary"))
    write_table_csv(table, os.path.join(out_dir, "listing_csv"), profile.listing_labels,
                    n_rows=counts["n_rows"])
    out["table"] = table
    return out


def search_outcome(spark: SparkSession, snapshots: DataFrame, searches: DataFrame,
                   responses: DataFrame, out_dir: str,
                   profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per search: city, normalised query (lower case, white space collapsed),
    how its crawl stopped, pages kept, links and distinct venue URLs, and how
    many of its links were downloaded (strict rule, one retry) or failed.
    Searches without recorded pages keep their row with zero counts.
    """
    kept = kept_pages(snapshots, searches, profile)
    path = os.path.join(out_dir, "kept")
    kept.write.mode("overwrite").parquet(path)
    kept = spark.read.parquet(path)
    per_crawl = kept.groupBy("crawl_id").agg(
        F.max("stop_reason").alias("stop_reason"), F.count(F.lit(1)).alias("pages_kept"))
    links = CR.number_urls(kept)
    fetched = fetch_links(links, responses, "strict", profile).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_if(F.col("status") == "success").alias("n_downloaded"),
        F.count_if(F.col("status") == "error").alias("n_failed"))
    distinct = links.groupBy("crawl_id").agg(F.countDistinct("url").alias("distinct_urls"))
    out = (searches.select("crawl_id", "city", search_words("query").alias("query"))
           .join(per_crawl, "crawl_id", "left").join(fetched, "crawl_id", "left")
           .join(distinct, "crawl_id", "left"))
    counts = ["pages_kept", "n_links", "distinct_urls", "n_downloaded", "n_failed"]
    return out.select("crawl_id", "city", "query", "stop_reason",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
