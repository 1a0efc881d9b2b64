"""Repair of a page archive: damaged pages are downloaded again and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.fetch import pick_responses
from gleaner.operators.pairing import damaged_entries

# A folder name that sorts after all others, so that a repaired page is the one
# that counts among the files of its name.
REPAIRED_FOLDER = "/\U0010FFFF/repaired/"


def repair_archive(spark: SparkSession, manifests: DataFrame, archive: DataFrame, responses: DataFrame,
                   store: str) -> DataFrame:
    """id, filename, url, reason, status, attempt and html of every damaged entry.

    A page is taken from the earliest recorded attempt with a status below 400
    and a body.  ``store`` collects the repaired pages as archive rows, which
    :func:`repaired_archive` adds to the archive; existing rows are not touched.
    """
    good = (F.col("http_status") < 400) & F.col("has_body")
    bodies = pick_responses(responses, F.min_by("response_id", F.when(good, F.col("attempt"))))
    damaged = damaged_entries(manifests, archive)
    report = damaged.join(bodies.select("url", "attempt", "body"), "url", "left").select(
        "id", "filename", "url", "reason",
        F.when(F.col("body").isNotNull(), "repaired").otherwise("failed").alias("status"),
        F.col("attempt").cast("int").alias("attempt"), F.col("body").alias("html"))
    report.write.mode("overwrite").parquet(f"{store}/report")
    report = spark.read.parquet(f"{store}/report")
    content = F.encode("html", "UTF-8")
    (report.where(F.col("status") == "repaired").dropDuplicates(["filename"])
     .select(F.concat(F.lit(REPAIRED_FOLDER), "filename").alias("path"), F.current_timestamp().alias("modified_at"),
             F.octet_length("html").cast("long").alias("length"), content.alias("content"))
     .write.mode("append").parquet(f"{store}/pages"))
    return report


def repaired_archive(spark: SparkSession, archive: DataFrame, store: str) -> DataFrame:
    """The archive with the repaired pages of ``store``."""
    return archive.unionByName(spark.read.parquet(f"{store}/pages"))
