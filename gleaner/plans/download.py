"""Download jobs: URL lists to fetch results, page archive and manifest.

``run_download`` replays one attempt per listed id and writes, from one
materialised result table, the archive of successful bodies, the manifest
and the totals.  ``resume_download`` does the same work in batches that are
each committed to a store, so a stopped run continues where it stopped:
stored successes are never fetched again, and the archive and manifest are
derived from the store at the end, so restarts cannot duplicate them.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gleaner.operators.fetch import fetch_pages, status_totals, with_archive_names
from gleaner.profile import DEFAULT_PROFILE, SiteProfile
from gleaner.session import exists
from gleaner.sources.archive import write_manifest, write_page_archive

DOWNLOAD_COLUMNS = ["id", "url", "final_url", "http_status", "status", "error",
                    "filename", "quick_name"]


def download_results(urls: DataFrame, responses: DataFrame, attempt: int = 1,
                     rule: str = "lenient", profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Fetch results with archive file names and quick names (html kept)."""
    return with_archive_names(fetch_pages(urls, responses, attempt, rule, profile), profile)


def write_outputs(spark: SparkSession, results: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Archive, manifest and totals from materialised fetch results."""
    write_page_archive(results, os.path.join(out_dir, "archive"))
    write_manifest(results.where(F.col("status") == "success"), os.path.join(out_dir, "manifest"))
    status_totals(results).write.mode("overwrite").json(os.path.join(out_dir, "totals"))
    return {
        "archive": spark.read.parquet(os.path.join(out_dir, "archive")),
        "manifest": spark.read.schema("id bigint, filename string, url string, quick_name string")
                         .json(os.path.join(out_dir, "manifest")),
        "totals": spark.read.json(os.path.join(out_dir, "totals")),
    }


def run_download(spark: SparkSession, urls: DataFrame, responses: DataFrame, out_dir: str,
                 profile: SiteProfile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    """Replay attempt 1 (lenient rule) for every listed id into ``out_dir``."""
    path = os.path.join(out_dir, "results")
    download_results(urls, responses, 1, "lenient", profile).write.mode("overwrite").parquet(path)
    results = spark.read.parquet(path)
    out = write_outputs(spark, results, out_dir)
    out["results"] = results.select(*DOWNLOAD_COLUMNS)
    return out


def resume_download(spark: SparkSession, urls: DataFrame, responses: DataFrame, store: str,
                    batches: int = 8, max_batches: int | None = None,
                    profile: SiteProfile = DEFAULT_PROFILE) -> dict[str, DataFrame] | None:
    """Download into ``store``, skipping ids already stored as successes.

    Pending ids are split by a hash of the URL into ``batches`` batches; each
    batch is one committed append to ``store/results``, so at most one batch
    of work is lost when the job stops.  The responses are split the same way
    first, so each body is read and moved once and not once per batch.
    ``max_batches`` ends the run early (e.g. a time-boxed run); a later call
    continues.  When every batch is done the archive, manifest and totals are
    written from the store and the final results are returned: per id its
    stored success, else its latest stored attempt.
    """
    results_path, split_path = f"{store}/results", f"{store}/responses"
    pending = urls.select("id", "url")
    if exists(spark, results_path):
        done = spark.read.parquet(results_path).where(F.col("status") == "success").select("id")
        pending = pending.join(done, "id", "left_anti")
    batch = F.pmod(F.xxhash64("url"), F.lit(batches)).cast("int")
    (responses.where(F.col("attempt") == 1).withColumn("batch", batch)
     .write.mode("overwrite").partitionBy("batch").parquet(split_path))
    split = spark.read.schema(StructType([*responses.schema, StructField("batch", IntegerType())])).parquet(split_path)
    run = time.time_ns()
    for b in range(batches):
        if max_batches is not None and b >= max_batches:
            return None
        res = download_results(pending.where(batch == b), split.where(F.col("batch") == b).drop("batch"),
                               1, "lenient", profile)
        res.withColumn("stored_seq", F.lit(run + b)).write.mode("append").parquet(results_path)
    stored = spark.read.parquet(results_path)
    # the row that counts is chosen without the page, and the page then fetched once
    best = stored.groupBy("id").agg(F.max(F.struct(
        (F.col("status") == "success").alias("ok"), "stored_seq")).alias("b")).select("id", "b.stored_seq")
    final_path = f"{store}/final"
    (stored.join(best, ["id", "stored_seq"], "left_semi").select(*DOWNLOAD_COLUMNS, "html")
     .write.mode("overwrite").parquet(f"{final_path}/results"))
    results = spark.read.parquet(f"{final_path}/results")
    out = write_outputs(spark, results, final_path)
    out["results"] = results.select(*DOWNLOAD_COLUMNS)
    return out
