"""Profile and contact jobs: page-body fields from rule sets.

Both pair manifest and archive in 'error' mode (a listed page without a file
is quarantined), parse each page once for all rules, and write the table as
CSV (UTF-8, byte-order mark, labels, sorted by id) plus a quarantine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.fields import phone_digits, tel_anchor
from gleaner.functions.text import capture
from gleaner.operators.pairing import pair_pages, split_errors
from gleaner.operators.specs import extract_fields, read_specs
from gleaner.plans.listing import summary
from gleaner.profile import DEFAULT_CATEGORY, NO_RATING, NOT_GIVEN, ZERO
from gleaner.sources.csv import write_table_csv

PROFILE_COLUMNS = ["id", "name", "address", "phone", "rating", "reviews", "schedule", "category",
                   "avg_check", "website", "url", "filename", "collected_at"]
CONTACT_COLUMNS = ["id", "name", "email", "instagram", "about", "filename"]

# Placeholders of the profile and contact tables.
PROFILE_PLACEHOLDERS = {
    "name": NOT_GIVEN, "address": NOT_GIVEN, "phone": NOT_GIVEN, "schedule": NOT_GIVEN,
    "avg_check": NOT_GIVEN, "website": NOT_GIVEN, "rating": NO_RATING, "reviews": ZERO,
    "category": DEFAULT_CATEGORY,
}
CONTACT_PLACEHOLDERS = {"name": NOT_GIVEN, "email": NOT_GIVEN, "instagram": NOT_GIVEN,
                        "about": NOT_GIVEN}

# Export labels of the profile and contact tables, in column order.
PROFILE_LABELS = ["№", "Название", "Адрес", "Телефон", "Рейтинг", "Отзывов", "Режим работы",
                  "Категория", "Средний чек", "Веб-сайт", "URL ГорКарта", "HTML файл", "Дата сбора"]
CONTACT_LABELS = ["№", "Название", "Email", "Instagram", "Описание", "HTML файл"]

# First number of a rating text (the comma is kept) and first digit run.
RATING_NUMBER_RE = r"(?U)(\d+[.,]\d+|\d+)"
FIRST_DIGITS_RE = r"(?U)(\d+)"


def body_fields(pages: DataFrame, field_specs: DataFrame, keys=("filename", "id"),
                with_phone: bool = False, readable_only: bool = True) -> DataFrame:
    """Profile fields from rule set 'profile'; rating is the first number of
    its text and reviews the first digit run.  ``with_phone`` adds the
    profile phone from the same parse."""
    rules = read_specs(field_specs, "profile")
    nodes = {"_tel": tel_anchor(F.col("nodes"))} if with_phone else None
    extra = (lambda: [phone_digits(F.col("_tel")).alias("phone")]) if with_phone else None
    raw = extract_fields(pages, rules, keys=keys, more_tags=("a",), more_attrs=("href",),
                         extra_nodes=nodes, extra=extra, readable_only=readable_only)
    return (raw.withColumn("rating", capture(F.col("rating"), RATING_NUMBER_RE))
               .withColumn("reviews", capture(F.col("reviews"), FIRST_DIGITS_RE)))


def contact_fields(pages: DataFrame, field_specs: DataFrame, keys=("filename", "id"),
                   readable_only: bool = True) -> DataFrame:
    return extract_fields(pages, read_specs(field_specs, "contact"), keys=keys,
                          readable_only=readable_only)


def fill(rows: DataFrame, columns: list[str], placeholders: dict[str, str]) -> DataFrame:
    return rows.select(*[F.coalesce(F.col(c), F.lit(p)).alias(c) if (p := placeholders.get(c)) is not None
                         else F.col(c) for c in columns])


def profile_rows(manifests: DataFrame, archive: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Profile values (NULL = not found) of every paired page, with errors."""
    def extract(files: DataFrame) -> DataFrame:
        return body_fields(files, field_specs, keys=("path", "filename", "error"), with_phone=True,
                           readable_only=False)

    return pair_pages(manifests, archive, extract, "error",
                      manifest_cols=("id", "filename", "url", "collected_at"))


def contact_rows(manifests: DataFrame, archive: DataFrame, field_specs: DataFrame) -> DataFrame:
    def extract(files: DataFrame) -> DataFrame:
        return contact_fields(files, field_specs, keys=("path", "filename", "error"), readable_only=False)

    return pair_pages(manifests, archive, extract, "error", manifest_cols=("id", "filename"))


def run_table_job(spark: SparkSession, rows: DataFrame, out_dir: str, columns: list[str],
                  placeholders: dict[str, str], labels: list[str],
                  covered: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Materialise rows, then write quarantine, CSV and coverage from them."""
    path = os.path.join(out_dir, "rows")
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    good, bad = split_errors(rows)
    table = fill(good, columns, placeholders)
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    names = tuple(f"with_{c}" for c in covered)
    counts = summary(rows, covered, names).first()
    spark.createDataFrame([counts]).write.mode("overwrite").json(os.path.join(out_dir, "summary"))
    write_table_csv(table, os.path.join(out_dir, "csv"), labels, n_rows=counts["n_rows"])
    return {"rows": rows, "table": table, "summary": counts,
            "quarantine": spark.read.parquet(os.path.join(out_dir, "quarantine"))}


def run_profile_job(spark: SparkSession, manifests: DataFrame, archive: DataFrame,
                    field_specs: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    return run_table_job(spark, profile_rows(manifests, archive, field_specs), out_dir,
                         PROFILE_COLUMNS, PROFILE_PLACEHOLDERS, PROFILE_LABELS,
                         ("phone", "rating", "website"))


def run_contact_job(spark: SparkSession, manifests: DataFrame, archive: DataFrame,
                    field_specs: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    return run_table_job(spark, contact_rows(manifests, archive, field_specs), out_dir,
                         CONTACT_COLUMNS, CONTACT_PLACEHOLDERS, CONTACT_LABELS)


def user_field_rows(manifests: DataFrame, archive: DataFrame, field_specs: DataFrame, spec: str) -> DataFrame:
    """Values of a rule set's fields (NULL = not found) for every paired page, with errors."""
    rules = read_specs(field_specs, spec)

    def extract(files: DataFrame) -> DataFrame:
        return extract_fields(files, rules, keys=("path", "filename", "error"), readable_only=False)

    return pair_pages(manifests, archive, extract, "error", manifest_cols=("id", "filename"))


def run_user_fields_job(spark: SparkSession, manifests: DataFrame, archive: DataFrame, field_specs: DataFrame,
                        out_dir: str, spec: str = "extra") -> dict[str, DataFrame]:
    """A table of user-defined fields, with CSV and quarantine like the others."""
    rows = user_field_rows(manifests, archive, field_specs, spec)
    fields = [c for c in rows.columns if c not in ("id", "filename", "error")]
    columns = ["id", *fields, "filename"]
    return run_table_job(spark, rows, out_dir, columns, dict.fromkeys(fields, NOT_GIVEN), columns)


def directory_rows(listing: DataFrame, archive: DataFrame, manifests: DataFrame,
                   field_specs: DataFrame) -> DataFrame:
    """Listing rows with the e-mail, Instagram link and website of the same page."""
    rules = read_specs(field_specs, "contact") | read_specs(field_specs, "profile")
    rules = {f: rules[f] for f in ("email", "instagram", "website")}

    def extract(files: DataFrame) -> DataFrame:
        return extract_fields(files, rules, keys=("path", "filename", "error"), readable_only=False)

    more = pair_pages(manifests, archive, extract, "skip", manifest_cols=("id", "filename"))
    return listing.join(more.select("id", "filename", *rules), ["id", "filename"])
