"""Pairing the manifest with archive files, and quarantine of bad pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.text import clip
from gleaner.operators.html import quick_name
from gleaner.profile import DEFAULT_PROFILE, SiteProfile
from gleaner.sources.archive import (CURRENT_FILES_SQL, MISSING_FILE, current_files, decode,
                                     file_name, latest_by_name, name_id, name_rule)

ERROR_CHARS = 100


def pair_pages(manifests: DataFrame, archive: DataFrame, extract=None, on_missing: str = "skip",
               extra: tuple[str, ...] = (), manifest_cols: tuple[str, ...] = ("id", "filename", "url"),
               ) -> DataFrame:
    """Manifest rows paired with the archive file of the same name.

    With ``extract`` every file is decoded and turned into a few fields where it
    lies; only these small rows are joined with the manifest on the file name,
    so page bytes never cross the network, however many names are repeated.

    ``extract`` maps decoded files (path, filename, html, error, ``extra``)
    to one row per file that keeps path, filename and ``error``; without it the
    html itself is returned, and moved by the join.  The result has the ``manifest_cols``, the
    extracted columns, error and ``extra``.  With ``on_missing='error'`` a
    listed name without a file gives a row with error 'missing file'; with
    'skip' it gives nothing.  Unlisted files are ignored.
    """
    if on_missing not in ("skip", "error"):
        raise ValueError("on_missing must be 'skip' or 'error'")
    man = manifests.select(*manifest_cols)
    files = current_files(archive) if extract is None else archive.withColumn("filename", file_name())
    html, error = decode(F.col("content"))
    decoded = files.select("path", "filename", html.alias("html"), error.alias("error"),
                           *[c for c in extra if c != "path"])
    fields = decoded if extract is None else latest_by_name(extract(decoded))
    fields = fields.withColumn("_found", F.lit(True))
    joined = man.join(fields, "filename", "inner" if on_missing == "skip" else "left")
    out_cols = [c for c in fields.columns if c not in ("path", "filename", "error", "_found", *extra)]
    if extract is None:
        out_cols = ["html"]
    missing = F.col("_found").isNull()
    return joined.select(
        *manifest_cols, *out_cols,
        F.when(missing, F.lit(MISSING_FILE)).otherwise(F.col("error")).alias("error"),
        *extra)


def attach_pages_full(manifests: DataFrame, archive: DataFrame, on_missing: str = "skip",
                      extra: tuple[str, ...] = ("path", "modified_at"),
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """id, filename, url, html, error (+ ``extra`` archive columns and
    ``carry`` manifest columns) of paired manifest rows (see pair_pages)."""
    return pair_pages(manifests, archive, None, on_missing, extra,
                      ("id", "filename", "url", *carry))


def attach_pages(manifests: DataFrame, archive: DataFrame, on_missing: str = "skip") -> DataFrame:
    """id, filename, url, html, error of paired manifest rows."""
    return attach_pages_full(manifests, archive, on_missing, extra=()).select(
        "id", "filename", "url", "html", "error")


def split_errors(rows: DataFrame, keys: tuple[str, ...] = ("id", "filename")) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine): rows without error, and one quarantine row per row
    with an error (status 'error', message cut to 100 characters)."""
    good = rows.where(F.col("error").isNull())
    bad = rows.where(F.col("error").isNotNull()).select(
        *keys, F.lit("error").alias("status"), clip(F.col("error"), ERROR_CHARS).alias("error"))
    return good, bad


def manifest_reconcile(manifests: DataFrame, archive: DataFrame,
                       profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Mismatches between manifest and archive: filename, kind, id.

    'missing_file': a manifest row whose file name matches no file.
    'unlisted_file': a well-named file that no manifest row lists (one row per
    distinct name, id from the name).
    """
    names = archive.select(file_name().alias("filename")).distinct()
    listed = manifests.select("id", "filename")
    missing = listed.join(names, "filename", "left_anti").select(
        "filename", F.lit("missing_file").alias("kind"), "id")
    unlisted = (names.where(name_rule(F.col("filename"), profile))
                .join(listed.select("filename"), "filename", "left_anti")
                .select("filename", F.lit("unlisted_file").alias("kind"),
                        name_id(F.col("filename"), profile).alias("id")))
    return missing.unionByName(unlisted)


def validate_manifest_names(manifests: DataFrame, archive: DataFrame) -> DataFrame:
    """Manifest rows whose quick_name differs from the quick name of the page now."""
    def page_names(files: DataFrame) -> DataFrame:
        return files.select("path", "filename", "error", quick_name("html").alias("page_name"))

    named = pair_pages(manifests, archive, page_names, "skip",
                       manifest_cols=("id", "filename", "quick_name"))
    named = named.withColumnRenamed("quick_name", "manifest_name")
    return named.where(F.col("error").isNull() & ~F.col("manifest_name").eqNullSafe(F.col("page_name"))).select(
        "id", "filename", "manifest_name", "page_name")


def damaged_entries(manifests: DataFrame, archive: DataFrame) -> DataFrame:
    """id, filename, url and reason ('missing', 'undecodable' or 'empty') of the
    manifest rows whose saved page is of no use."""
    pairs = pair_pages(manifests, archive, lambda f: f.select(
        "path", "filename", "error", (F.col("html") == "").alias("is_empty")), "error")
    reason = (F.when(F.col("error") == MISSING_FILE, "missing").when(F.col("error").isNotNull(), "undecodable")
              .when(F.col("is_empty"), "empty"))
    return pairs.select("id", "filename", "url", reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_report(manifests: DataFrame, archive: DataFrame) -> DataFrame:
    """Pages each table job quarantines, by job and reason, from the pairing
    alone (no page is parsed): job ('listing', 'profile', 'contact'),
    reason ('undecodable' or 'missing_file'), n_pages.

    The listing job skips listed names without a file; the profile and
    contact jobs quarantine them.
    """
    pairs = pair_pages(manifests, archive, lambda f: f.select("path", "filename", "error"), "error",
                       manifest_cols=("id", "filename"))
    reason = F.when(F.col("error") == MISSING_FILE, F.lit("missing_file")).otherwise(F.lit("undecodable"))
    counts = (pairs.where(F.col("error").isNotNull()).groupBy(reason.alias("reason"))
              .agg(F.count(F.lit(1)).alias("n_pages")))
    jobs = F.explode(F.when(F.col("reason") == "missing_file",
                            F.array(F.lit("profile"), F.lit("contact")))
                     .otherwise(F.array(F.lit("listing"), F.lit("profile"), F.lit("contact"))))
    return counts.select(jobs.alias("job"), "reason", "n_pages")


# DuckDB SQL stating manifest_reconcile over the raw tables.
MANIFEST_RECONCILE_SQL = r"""
WITH names AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS filename FROM page_archive)
SELECT m.filename, 'missing_file' AS kind, m.id FROM manifests m
WHERE m.filename NOT IN (SELECT filename FROM names WHERE filename IS NOT NULL)
UNION ALL
SELECT n.filename, 'unlisted_file' AS kind,
       TRY_CAST(regexp_extract(n.filename, 'cafe_([0-9]+)\.html', 1) AS BIGINT) AS id
FROM names n
WHERE starts_with(n.filename, 'cafe_') AND ends_with(n.filename, '.html')
  AND regexp_matches(n.filename, 'cafe_[0-9]+\.html')
  AND n.filename NOT IN (SELECT filename FROM manifests WHERE filename IS NOT NULL)
"""

_PAIRED_SQL = CURRENT_FILES_SQL.format(where="") + r"""
, paired AS (
  SELECT m.id, m.filename, m.url, cur.html,
         CASE WHEN cur.filename IS NULL THEN 'missing file' ELSE cur.error END AS error,
         cur.filename IS NOT NULL AS found
  FROM manifests m LEFT JOIN cur ON m.filename = cur.filename
)
"""
ATTACH_PAGES_SQL = _PAIRED_SQL + "SELECT id, filename, url, html, error FROM paired WHERE found"
SPLIT_ERRORS_SQL = (_PAIRED_SQL + "SELECT id, filename, 'error' AS status, substring(error, 1, 100) "
                    "AS error FROM paired WHERE error IS NOT NULL")
EXTRACTION_STATUS_COUNTS_SQL = (
    _PAIRED_SQL + "SELECT count(*) FILTER (WHERE error IS NULL)::BIGINT AS n_success, "
    "count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS n_error FROM paired WHERE found")
QUARANTINE_REPORT_SQL = _PAIRED_SQL + r"""
, bad AS (
  SELECT CASE WHEN found THEN 'undecodable' ELSE 'missing_file' END AS reason, count(*)::BIGINT AS n
  FROM paired WHERE error IS NOT NULL GROUP BY 1
)
SELECT j.job, bad.reason, bad.n AS n_pages
FROM bad JOIN (VALUES ('listing', 'undecodable'), ('profile', 'undecodable'),
                      ('contact', 'undecodable'), ('profile', 'missing_file'),
                      ('contact', 'missing_file')) AS j(job, reason) USING (reason)
"""
