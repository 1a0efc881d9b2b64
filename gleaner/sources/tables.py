"""Declared schemas of the harvest tables and a reader for a folder of them.

A harvest folder holds one Parquet data set per table, named
``<table>.parquet``.  Every table is read with its declared schema, so a
missing or renamed column fails at once instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEARCHES = T.StructType([
    T.StructField("crawl_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("page_style", T.StringType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
])

RESULT_SNAPSHOTS = T.StructType([
    T.StructField("crawl_id", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

URL_LINES = T.StructType([
    T.StructField("list_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

PAGE_ARCHIVE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

MANIFESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("quick_name", T.StringType()),
    T.StructField("collected_at", T.StringType()),
])

FIELD_SPECS = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("spec", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attr", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("ignore_case", T.BooleanType()),
    T.StructField("value", T.StringType()),
    T.StructField("strip_prefix", T.StringType()),
    T.StructField("max_chars", T.IntegerType()),
])

SCHEMAS = {
    "searches": SEARCHES,
    "result_snapshots": RESULT_SNAPSHOTS,
    "url_lines": URL_LINES,
    "responses": RESPONSES,
    "page_archive": PAGE_ARCHIVE,
    "manifests": MANIFESTS,
    "field_specs": FIELD_SPECS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a harvest folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Harvest:
    """Lazy accessors for the tables of one harvest folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
