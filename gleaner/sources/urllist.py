"""Numbered URL lists: 'N. URL' text lines.

Reading keeps the lines that follow the format and quarantines the rest with
a reason; writing produces one folder of ordered text parts per list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import ustrip
from gleaner.operators.numbering import global_index, index_within

# A kept line: ASCII digits, a dot, white space, then the URL (anything).
_WS = r"[\s\x1c-\x1f]"
NO_NAME = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for an empty text
URL_LINE_RE = r"(?U)^([0-9]+)\." + _WS + r"+([^\n]+)$"


def _parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    s = ustrip(F.col(line_col))
    return lines.select(
        "*",
        s.alias("_s"),
    ).select(
        "*",
        F.col("_s").rlike(URL_LINE_RE).alias("_ok"),
        F.regexp_extract("_s", URL_LINE_RE, 1).try_cast("bigint").alias("_id"),
        F.regexp_extract("_s", URL_LINE_RE, 2).alias("_url"),
    )


def read_url_list(lines: DataFrame) -> DataFrame:
    """list_id, line_no, id, url of every well-formed line (repeats kept)."""
    p = _parsed(lines)
    return p.where(F.col("_ok") & F.col("_id").isNotNull()).select(
        "list_id", "line_no", F.col("_id").alias("id"), F.col("_url").alias("url"))


def url_list_rejects(lines: DataFrame) -> DataFrame:
    """Lines that read_url_list drops, with reason blank, comment, too_large
    or malformed."""
    p = _parsed(lines)
    reason = (F.when(F.col("_s") == "", F.lit("blank"))
              .when(F.col("_s").startswith("#"), F.lit("comment"))
              .when(F.col("_ok") & F.col("_id").isNull(), F.lit("too_large"))
              .otherwise(F.lit("malformed")))
    return p.where(~(F.col("_ok") & F.col("_id").isNotNull())).select(
        "list_id", "line_no", "line", reason.alias("reason"))


def read_url_files(spark: SparkSession, folder: str) -> DataFrame:
    """list_id, id, url from a folder of UTF-8 text files.

    A list is a file, named ``<list_id>.txt``, or the files of a folder
    ``list_id=<list_id>``, as :func:`write_url_list` makes them; percent codes in
    the names are decoded.  Lines end in a line feed, a carriage return or both.
    """
    def decoded(name: F.Column) -> F.Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    of_folder = F.regexp_extract("_metadata.file_path", r"/list_id=([^/]*)/[^/]*$", 1)
    of_file = F.regexp_replace(decoded(F.col("_metadata.file_name")), r"\.txt$", "")
    name = F.when(of_folder == NO_NAME, "").when(of_folder != "", decoded(of_folder)).otherwise(of_file)
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        decoded(name).alias("list_id"),  # Spark encodes the names once more
        F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))
    return read_url_list(lines).drop("line_no")


def write_url_list(urls: DataFrame, path: str, list_col: str = "list_id") -> None:
    """Write 'id. url' lines in id order, one folder per list.

    Rows are range-partitioned by (list, id), so a very long list is written
    by several tasks as consecutive part files of its folder.
    """
    n = urls.sparkSession.sparkContext.defaultParallelism
    (urls.select(list_col, "id", F.format_string("%d. %s", F.col("id"), F.col("url")).alias("value"))
     .repartitionByRange(n, list_col, "id").sortWithinPartitions(list_col, "id")
     .select(list_col, "value")
     .write.mode("overwrite").partitionBy(list_col).text(path))


def written_lines(spark: SparkSession, path: str, list_col: str = "list_id") -> DataFrame:
    """Lines of written lists: list_id, line_no (position in the list), id, line."""
    raw = (spark.read.schema(f"value string, {list_col} string").text(path)
           .select(list_col, F.col("value").alias("line")))
    keyed = raw.select(list_col, "line", F.regexp_extract("line", r"^([0-9]+)\.", 1)
                       .try_cast("bigint").alias("id"))
    numbered = index_within(global_index(keyed, [list_col, "id", "line"], "_g"),
                            list_col, "_g", "line_no")
    return numbered.select(list_col, F.col("line_no").cast("int").alias("line_no"), "id", "line")
