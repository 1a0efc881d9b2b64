"""Page structure: parse pages into node arrays and read the page head.

``parse_nodes`` is the single Python pass over markup.  It runs as
``mapInArrow`` on Arrow batches, so rows cross the JVM/Python boundary in
columnar batches and the markup column is not sent back.  Everything else in
this module is native Spark expressions over the nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions import nodes as N
from gleaner.functions.markup import tokenize
from gleaner.functions.text import capture, clip, nonempty, ustrip
from gleaner.profile import H1_RE, OG_RAW_RE, TAG_RE, UNKNOWN_NAME
from gleaner.session import ship_package, spread

_ARROW_NODE = pa.struct([
    pa.field("pos", pa.int32()),
    pa.field("end_pos", pa.int32()),
    pa.field("kind", pa.string()),
    pa.field("tag", pa.string()),
    pa.field("attrs", pa.map_(pa.string(), pa.string())),
    pa.field("text", pa.string()),
])
_ARROW_NODES = pa.list_(_ARROW_NODE)
# Rows per Arrow batch sent back from a parse task; keeps string buffers small.
_CHUNK_ROWS = 256
PARSE_ERROR = "cannot parse page"


def _tokenize_batches(html_col: str, out_names: list[str], *wanted):
    def parse(html: str | None) -> tuple[list[dict] | None, str | None]:
        if html is None:
            return None, None
        try:
            return tokenize(html, *wanted), None
        except Exception as e:  # one bad page must not stop the job
            return None, f"{PARSE_ERROR}: {type(e).__name__} {e}"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK_ROWS):
                part = batch.slice(start, _CHUNK_ROWS)
                parsed = [parse(h) for h in part.column(html_col).to_pylist()]
                cols = {n: part.column(n) for n in out_names}
                failed = pa.array([e for _, e in parsed], pa.string())
                if failed.null_count < len(failed):
                    if "error" not in cols:
                        raise ValueError(next(e for _, e in parsed if e))
                    cols["error"] = pc.coalesce(failed, cols["error"].cast(pa.string()))
                cols["nodes"] = pa.array([nodes for nodes, _ in parsed], type=_ARROW_NODES)
                yield pa.RecordBatch.from_arrays(list(cols.values()), names=list(cols))

    return run


def parse_nodes(df: DataFrame, html_col: str = "html", tags: Iterable[str] | None = None,
                text: bool = True, keep_html: bool = False, attrs: Iterable[str] | None = None,
                text_classes: Iterable[str] | None = None) -> DataFrame:
    """Add a ``nodes`` array (see :mod:`gleaner.functions.markup`) to each row.

    ``tags`` limits the element kinds kept (all when None), ``text`` whether
    text pieces are kept, ``attrs`` the attributes kept (all when None) and
    ``text_classes`` the elements that get their text; asking only for what a job
    reads keeps the arrays small.  The markup column is dropped unless ``keep_html``.
    A page that cannot be parsed gets NULL nodes and the reason in ``error``; without
    such a column to tell of it, the job fails rather than lose the page.
    Filters and projections cannot pass through this step, so callers select
    and filter before it.
    """
    ship_package(df.sparkSession)
    df = spread(df)
    out_fields = [f for f in df.schema.fields if keep_html or f.name != html_col]
    out_schema = T.StructType(out_fields + [T.StructField("nodes", N.NODES)])

    def lowered(names: Iterable[str] | None) -> frozenset[str] | None:
        return None if names is None else frozenset(n.lower() for n in names)

    fn = _tokenize_batches(html_col, [f.name for f in out_fields], lowered(tags), text, lowered(attrs),
                           None if text_classes is None else frozenset(text_classes))
    return df.mapInArrow(fn, out_schema)


# ---------------------------------------------------------------------------
# Head of a page

HEAD_TAGS = ("title", "meta", "link")


def og_fallback(html: str = "html"):
    """og:description read from raw text (comments included), entities kept."""
    return capture(F.col(html), OG_RAW_RE)


HEAD_ATTRS = ("name", "property", "content", "rel", "href")


def head_nodes(nodes: str = "nodes") -> dict:
    """First title, description meta, og:description meta and canonical link
    (one node column each, so every selector scans the array once)."""
    ns = F.col(nodes)
    return {
        "_title": N.first(ns, lambda n: N.is_element(n, "title")),
        "_desc": N.first(ns, lambda n: N.is_element(n, "meta")
                         & (N.attr(n, "name") == F.lit("description"))),
        "_og": N.first(ns, lambda n: N.is_element(n, "meta")
                       & (N.attr(n, "property") == F.lit("og:description"))),
        "_canon": N.first(ns, lambda n: N.is_element(n, "link")
                          & N.has_token(N.attr(n, "rel"), "canonical")),
    }


def head_values(og_raw: str = "og_raw") -> list:
    """title, description, og_description, url from the staged head nodes.

    ``og_raw`` is the raw-text fallback computed from the markup before
    parsing (see :func:`og_fallback`).
    """
    title, desc, og, canon = (F.col(c) for c in ("_title", "_desc", "_og", "_canon"))
    og_value = F.coalesce(N.attr(og, "content"), F.lit(""))
    return [
        F.when(title.isNotNull(), ustrip(title["text"])).alias("title"),
        F.when(desc.isNotNull(), F.coalesce(N.attr(desc, "content"), F.lit(""))).alias("description"),
        F.when(og.isNotNull() & (og_value != F.lit("")), og_value)
         .otherwise(F.col(og_raw)).alias("og_description"),
        N.attr(canon, "href").alias("url"),
    ]


def quick_name(html) -> F.Column:
    """Quick venue name: the first h1 found as text, inner tags removed,
    entities left encoded; a page without h1 gives the unknown-name placeholder."""
    html = F.col(html) if isinstance(html, str) else html
    inner = F.regexp_extract(html, H1_RE, 1)
    return F.when(html.isNull(), F.lit(None)).when(
        html.rlike(H1_RE), ustrip(F.regexp_replace(inner, TAG_RE, ""))
    ).otherwise(F.lit(UNKNOWN_NAME))


def quick_names(responses: DataFrame) -> DataFrame:
    """One row per response with a body: response_id, quick_name."""
    return (responses.where(F.col("body").isNotNull())
            .select("response_id", quick_name("body").alias("quick_name"))
            .dropDuplicates(["response_id"]))


def head_fields(pages: DataFrame) -> DataFrame:
    """filename, id, title, description, og_description, url per readable page."""
    good = pages.where(F.col("html").isNotNull()).select(
        "filename", "id", "html", og_fallback().alias("og_raw"))
    parsed = parse_nodes(good, tags=HEAD_TAGS, text=False, attrs=HEAD_ATTRS)
    staged = parsed.withColumns(head_nodes())
    return staged.select("filename", "id", *head_values())


def meta_tags(pages: DataFrame, max_chars: int = 100) -> DataFrame:
    """Meta tags with a property or name, in document order, with the page's
    count of all meta tags."""
    good = pages.where(F.col("html").isNotNull()).select("filename", "id", "html")
    parsed = parse_nodes(good, tags=("meta",), text=False)
    metas = F.filter("nodes", lambda n: N.is_element(n, "meta"))
    keyed = F.filter(metas, lambda n: F.coalesce(nonempty(N.attr(n, "property")),
                                                  nonempty(N.attr(n, "name"))).isNotNull())
    out = parsed.select("filename", "id", F.size(metas).alias("n_meta"),
                        F.posexplode(keyed).alias("i", "m"))
    return out.select(
        "filename", "id", (F.col("i") + 1).cast("int").alias("pos"),
        F.coalesce(nonempty(N.attr(F.col("m"), "property")), N.attr(F.col("m"), "name")).alias("key"),
        clip(F.coalesce(N.attr(F.col("m"), "content"), F.lit("")), max_chars).alias("content"),
        F.col("n_meta").cast("int").alias("n_meta"),
    )


def meta_key_counts(tags: DataFrame) -> DataFrame:
    """Per meta key: distinct pages carrying it and number of tags."""
    return tags.groupBy("key").agg(
        F.countDistinct("filename").alias("n_pages"), F.count(F.lit(1)).alias("n_tags"))


def html_nodes(pages: DataFrame, key_cols: list[str], html_col: str = "html",
               tags: Iterable[str] | None = None, text: bool = True) -> DataFrame:
    """Flat node table: key columns plus pos, end_pos, kind, tag, attrs, text."""
    parsed = parse_nodes(pages.select(*key_cols, html_col).where(F.col(html_col).isNotNull()),
                         html_col=html_col, tags=tags, text=text)
    return parsed.select(*key_cols, F.inline("nodes"))
