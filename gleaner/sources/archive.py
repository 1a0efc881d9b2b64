"""Page archive and manifest: readers and writers.

The archive is a table of files (path, modified_at, length, content bytes). Of
files that share a name, the one with the greatest path counts. Jobs that only
need a few fields of a page extract them where the file lies and then choose
among the small rows (:func:`latest_by_name`), so page bytes stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import archive_name
from gleaner.profile import DEFAULT_PROFILE, SiteProfile
from gleaner.sources.tables import MANIFESTS

DECODE_ERROR = "cannot decode as UTF-8: invalid byte sequence"
MISSING_FILE = "missing file"
NAME_BITS = 1 << 20


def file_name(path: str | F.Column = "path") -> F.Column:
    """Text after the last '/' of a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def name_rule(name: F.Column, profile: SiteProfile = DEFAULT_PROFILE) -> F.Column:
    """File names of archived pages: 'cafe_<ASCII digits>.html' somewhere in a
    name that starts with 'cafe_' and ends with '.html'."""
    pat = _id_pattern(profile)
    return name.startswith(profile.file_prefix) & name.endswith(profile.file_suffix) & name.rlike(pat)


def _id_pattern(profile: SiteProfile) -> str:
    import re
    return re.escape(profile.file_prefix) + "([0-9]+)" + re.escape(profile.file_suffix)


def name_id(name: F.Column, profile: SiteProfile = DEFAULT_PROFILE) -> F.Column:
    """Id written in an archive file name (the first digit run of the pattern)."""
    return F.regexp_extract(name, _id_pattern(profile), 1).try_cast("bigint")


def decode(content: F.Column) -> tuple[F.Column, F.Column]:
    """(html, error) of raw file bytes.

    Valid UTF-8 is decoded with CR LF and lone CR turned into LF and a leading
    byte-order mark kept; invalid bytes give NULL html and an error text.
    """
    text = content.cast("string")
    ok = F.is_valid_utf8(text)
    html = F.when(ok, F.regexp_replace(text, "\r\n?", "\n"))
    error = F.when(content.isNotNull() & ~ok, F.lit(DECODE_ERROR))
    return html, error


def may_be_in(names: DataFrame, name: F.Column) -> F.Column:
    """A filter that keeps every row whose ``name`` is in ``names`` (one column), and few others.

    The names become bits of a map of fixed size, which goes with the filter. So
    page bytes are neither joined nor moved, however many names there are.
    """
    slot = F.pmod(F.xxhash64(names.columns[0]), F.lit(NAME_BITS))
    rows = names.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 8).alias("byte")).agg(
        F.expr("bit_or(shiftleft(1, cast(slot % 8 as int)))").alias("bits")).collect()  # at most NAME_BITS / 8 rows
    bits = bytearray(NAME_BITS // 8)
    for r in rows:
        bits[r.byte] = r.bits
    own = F.pmod(F.xxhash64(name), F.lit(NAME_BITS))
    byte = F.substring(F.lit(bytes(bits)), (F.floor(own / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), own % 8) == 1


def latest_by_name(rows: DataFrame) -> DataFrame:
    """Of the rows of each ``filename`` the one with the greatest ``path``.

    The choice is partly made in each task, so a name with many files does not
    gather them. Meant for extracted fields, not for page text.
    """
    rest = [c for c in rows.columns if c != "filename"]
    best = rows.groupBy("filename").agg(F.max_by(F.struct(*rest), "path").alias("_row"))
    return best.select("filename", *[F.col("_row")[c].alias(c) for c in rest])


def current_files(archive: DataFrame, profile: SiteProfile | None = None) -> DataFrame:
    """Archive rows that count, content included, with a ``filename`` column.

    With a profile only well-named files are kept. The paths that a greater path
    of the same name supersedes are found on the path column alone. Removing them
    is a join, for which Spark moves page bytes only if they are too many to broadcast.
    """
    files = archive.withColumn("filename", file_name())
    if profile is not None:
        files = files.where(name_rule(F.col("filename"), profile))
    meta = files.select("filename", "path")
    latest = meta.groupBy("filename").agg(F.max("path").alias("_latest"), F.count(F.lit(1)).alias("_n"))
    superseded = (meta.join(latest.where(F.col("_n") > 1), "filename")
                  .where(F.col("path") != F.col("_latest")).select("path"))
    return files.join(superseded, "path", "left_anti")


def read_page_files(archive: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Archive files to page rows: path, filename, id, html, error.

    One row per kept file name; of files sharing a name the greatest path
    counts.  ``extra`` passes more archive columns through (e.g. modified_at).
    """
    files = current_files(archive, profile)
    html, error = decode(F.col("content"))
    return files.select("path", "filename", name_id(F.col("filename"), profile).alias("id"),
                        html.alias("html"), error.alias("error"), *extra)


def read_archive_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """An archive folder (searched recursively) as an archive table: path,
    modified_at, length, content.

    Spark's ``binaryFile`` source lists and reads the files in parallel;
    ``pattern`` filters file names (``pathGlobFilter``).  Name rules, repeated
    names and decoding are applied by :func:`read_page_files`.  Empty files are
    not listed by the source.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder))
    return files.select(F.regexp_replace("path", "^file:", "").alias("path"),
                        F.col("modificationTime").alias("modified_at"), "length", "content")


def read_manifest(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """Manifest entries under the declared schema; collected_at may be absent.

    ``layout``: 'lines' (JSON Lines, as written by :func:`write_manifest`),
    'array' (one JSON array per file) or 'parquet'.
    """
    reader = spark.read.schema(MANIFESTS)
    if layout == "parquet":
        return reader.parquet(path)
    if layout not in ("lines", "array"):
        raise ValueError("layout must be 'lines', 'array' or 'parquet'")
    return reader.option("multiLine", layout == "array").json(path)


def select_manifest(manifests: DataFrame) -> DataFrame:
    return manifests.select("id", "filename", "url", "quick_name",
                            F.col("collected_at").cast("string").alias("collected_at"))


def write_page_archive(fetches: DataFrame, path: str,
                       profile: SiteProfile = DEFAULT_PROFILE) -> None:
    """Store successful fetches as archive rows (filename, id, html).

    The write replaces the folder, so writing the same fetches twice leaves
    the same archive.
    """
    (fetches.where(F.col("status") == "success")
     .select(archive_name("id", profile.file_prefix, profile.file_suffix).alias("filename"),
             "id", "html")
     .write.mode("overwrite").parquet(path))


def write_manifest(entries: DataFrame, path: str) -> None:
    """Write manifest entries as JSON Lines sorted by id, non-ASCII kept as is."""
    (entries.select("id", "filename", "url", "quick_name")
     .orderBy("id")
     .write.mode("overwrite").json(path))


# DuckDB SQL stating read_manifest over the manifests table.
READ_MANIFEST_SQL = ("SELECT id, filename, url, quick_name, collected_at::VARCHAR AS collected_at "
                     "FROM manifests")

# DuckDB SQL: the current file of each name (greatest path), decoded.
CURRENT_FILES_SQL = r"""
WITH f AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS filename, content FROM page_archive
), w AS (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY path DESC) AS rn FROM f {where}
), cur AS (
  SELECT path, filename,
         regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS html,
         CASE WHEN try(decode(content)) IS NULL
              THEN 'cannot decode as UTF-8: invalid byte sequence' END AS error
  FROM w WHERE rn = 1
)
"""
_NAME_RULE_SQL = ("WHERE starts_with(filename, 'cafe_') AND ends_with(filename, '.html') "
                  "AND regexp_matches(filename, 'cafe_[0-9]+\\.html')")

READ_PAGE_FILES_SQL = CURRENT_FILES_SQL.format(where=_NAME_RULE_SQL) + r"""
SELECT path, filename, TRY_CAST(regexp_extract(filename, 'cafe_([0-9]+)\.html', 1) AS BIGINT) AS id,
       html, error
FROM cur
"""
