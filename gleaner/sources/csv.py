"""Spreadsheet-friendly CSV export.

Files are UTF-8 with a byte-order mark, a header line of export labels,
quotes only where needed (doubled inside values), no index column, and rows
in ascending id across part files (a range sort, not a single task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_table_csv(table: DataFrame, path: str, labels: list[str] | tuple[str, ...] | None = None,
                    order_by: str = "id", n_rows: int | None = None) -> bool:
    """Write ``table`` sorted by ``order_by`` as CSV under ``path``.

    ``labels`` replace the column names in the header.  Each part file starts
    with a byte-order mark, written as the first character of the first
    label.  An empty table writes nothing and returns False; ``n_rows`` may
    pass a row count already known, to skip the emptiness check.
    """
    if (n_rows == 0) if n_rows is not None else table.isEmpty():
        return False
    names = list(labels) if labels is not None else table.columns
    if len(names) != len(table.columns):
        raise ValueError("one label per column is required")
    names = [BOM + names[0]] + names[1:]
    out = table.orderBy(F.col(order_by)).select(
        *[F.col(c).cast("string").alias(n) for c, n in zip(table.columns, names)])
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return True


def read_table_csv(spark: SparkSession, path: str, columns: list[str],
                   types: dict[str, str] | None = None) -> DataFrame:
    """Read exported CSV back, taking columns by position."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema)
          .options(header="true", multiLine="true", quote='"', escape='"', encoding="UTF-8")
          .csv(path))
    types = types or {}
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in columns])
