"""The listing job: archived pages plus manifest to the 11-column listing table.

Plan: parse each page once where it lies (Arrow batches), extract every field
with native expressions, join the extracted rows with the manifest, and write them.  The written rows cut the lineage:
the table, the quarantine, the CSV export and the counts are all read from
them, so no page is parsed twice and a lost executor only repeats a stage of
a written job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.extract import listing_fields
from gleaner.operators.pairing import pair_pages, split_errors
from gleaner.profile import (DEFAULT_CATEGORY, DEFAULT_PROFILE, NO_RATING, NOT_GIVEN, UNKNOWN_NAME,
                             ZERO, SiteProfile)
from gleaner.sources.csv import write_table_csv

LISTING_COLUMNS = ["id", "name", "address", "phone", "rating", "reviews", "photos",
                   "avg_check", "categories", "url", "filename"]

# Placeholder of each listing column when nothing was found.
LISTING_PLACEHOLDERS = {
    "name": UNKNOWN_NAME,
    "address": NOT_GIVEN,
    "phone": NOT_GIVEN,
    "rating": NO_RATING,
    "reviews": ZERO,
    "photos": ZERO,
    "avg_check": NOT_GIVEN,
    "categories": DEFAULT_CATEGORY,
    "url": "",
}


def listing_rows(manifests: DataFrame, archive: DataFrame,
                 profile: SiteProfile = DEFAULT_PROFILE,
                 extra: tuple[str, ...] = ("path", "modified_at")) -> DataFrame:
    """Extracted listing values (NULL = not found) of every paired page,
    quarantined pages included with their error."""
    def extract(files: DataFrame) -> DataFrame:
        return listing_fields(files, profile, keys=tuple(dict.fromkeys(("path", "filename", "error", *extra))))

    rows = pair_pages(manifests, archive, extract, "skip", extra, manifest_cols=("id", "filename"))
    return rows.select("id", *[c for c in rows.columns if c != "id"])


def present_table(rows: DataFrame, columns: list[str] | None = None,
                  placeholders: dict[str, str] | None = None) -> DataFrame:
    """Fill placeholders and order the columns of the listing table."""
    columns = columns or LISTING_COLUMNS
    placeholders = LISTING_PLACEHOLDERS if placeholders is None else placeholders
    return rows.select(*[F.coalesce(F.col(c), F.lit(placeholders[c])).alias(c)
                         if c in placeholders else F.col(c) for c in columns])


def coverage(rows: DataFrame, fields: tuple[str, ...] = ("phone", "rating", "avg_check"),
             names: tuple[str, ...] = ("with_phone", "with_rating", "with_check")) -> DataFrame:
    """n_rows and, per field, rows holding a found value (one partial and
    final aggregate)."""
    return rows.agg(F.count(F.lit(1)).alias("n_rows"),
                    *[F.count(F.col(f)).alias(n) for f, n in zip(fields, names)])


def status_counts(rows: DataFrame, status: F.Column | None = None) -> DataFrame:
    """n_success and n_error; by default a row with an error is a failure."""
    ok = F.col("error").isNull() if status is None else status
    return rows.agg(F.count_if(ok).alias("n_success"), F.count_if(~ok).alias("n_error"))


def listing_table(manifests: DataFrame, archive: DataFrame,
                  profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Listing table of the readable pages, placeholders filled (lazy)."""
    good, _bad = split_errors(listing_rows(manifests, archive, profile))
    return present_table(good)


def summary(rows: DataFrame, fields: tuple[str, ...] = ("phone", "rating", "avg_check"),
            names: tuple[str, ...] = ("with_phone", "with_rating", "with_check")) -> DataFrame:
    """Coverage of the good rows and success/error totals of all rows, in one
    aggregate: n_rows, with_<field>..., n_success, n_error."""
    good = F.col("error").isNull()
    return rows.agg(F.count_if(good).alias("n_rows"),
                    *[F.count_if(good & F.col(f).isNotNull()).alias(n) for f, n in zip(fields, names)],
                    F.count_if(good).alias("n_success"), F.count_if(~good).alias("n_error"))


def run_listing_job(spark: SparkSession, manifests: DataFrame, archive: DataFrame, out_dir: str,
                    profile: SiteProfile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    """Run the whole listing job into ``out_dir``.

    Writes ``rows`` (extracted values, Parquet), ``quarantine`` (Parquet),
    ``summary`` (coverage and success/error totals, JSON) and ``listing_csv``
    (CSV with BOM and export labels, sorted by id).  Returns the outputs read
    back.
    """
    rows_path = os.path.join(out_dir, "rows")
    listing_rows(manifests, archive, profile).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    good, bad = split_errors(rows)
    table = present_table(good)
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    counts = summary(rows).first()
    spark.createDataFrame([counts]).write.mode("overwrite").json(os.path.join(out_dir, "summary"))
    write_table_csv(table, os.path.join(out_dir, "listing_csv"), profile.listing_labels,
                    n_rows=counts["n_rows"])
    cov = ["n_rows", "with_phone", "with_rating", "with_check"]
    return {
        "rows": rows,
        "table": table,
        "quarantine": spark.read.parquet(os.path.join(out_dir, "quarantine")),
        "coverage": spark.createDataFrame([tuple(counts[c] for c in cov)],
                                          ", ".join(f"{c} bigint" for c in cov)),
        "status": spark.createDataFrame([(counts["n_success"], counts["n_error"])],
                                        "n_success bigint, n_error bigint"),
    }
