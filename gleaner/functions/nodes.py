"""Column expressions over a page's node array.

A node array is produced once per page by :func:`gleaner.operators.html.parse_nodes`.
Every selector below is a native higher-order expression (``filter``,
``exists``) evaluated in the JVM, so selection never goes back to Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("end_pos", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
])
NODES = T.ArrayType(NODE)

Pred = Callable[[Column], Column]


def first(nodes: Column, pred: Pred) -> Column:
    """First node in document order satisfying ``pred`` (NULL if none)."""
    return F.try_element_at(F.filter(nodes, pred), F.lit(1))


def attr(n: Column, name: str) -> Column:
    """Attribute value of element ``n`` (NULL if absent)."""
    return F.try_element_at(n["attrs"], F.lit(name.lower()))


def is_element(n: Column, tag: str | None = None) -> Column:
    c = n["kind"] == F.lit("element")
    return c if tag is None else c & (n["tag"] == F.lit(tag.lower()))


def is_text(n: Column) -> Column:
    return n["tag"] == F.lit("#text")


def has_token(value: Column, token: str) -> Column:
    """True when the space-separated token list ``value`` holds ``token``."""
    return F.coalesce(F.array_contains(F.split(value, " "), F.lit(token)), F.lit(False))


def has_class(n: Column, token: str) -> Column:
    return has_token(attr(n, "class"), token)


def inside(n: Column, container: Column) -> Column:
    """Node ``n`` is a descendant of element ``container``."""
    return (n["pos"] > container["pos"]) & (n["pos"] <= container["end_pos"])
