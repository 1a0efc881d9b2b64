"""Crawl analysis over recorded search-result pages.

A crawl is a sequence of page visits (``seq``).  Each snapshot is parsed once
into a small page summary (detail links, first link, pager state); repeated
snapshots are removed on the summary, so page markup is never shuffled.  The
per-crawl logic (stalls, stop point, running totals) runs as windows over the
summaries, partitioned by ``crawl_id``; a crawl's rows are one small row per
visited page.  Link numbering across crawls uses a range-sorted global index
instead of a window, so the number of links per crawl does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions import nodes as N
from gleaner.functions.text import ascii_digits, ustrip
from gleaner.operators.html import parse_nodes
from gleaner.operators.numbering import global_index, index_within, running
from gleaner.profile import DEFAULT_PROFILE, SiteProfile

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _without_dots(path: Column) -> Column:
    """A URL path from '/' on, its '.' and '..' steps carried out and empty steps dropped."""
    steps = F.split(path, "/")
    kept = F.aggregate(
        F.filter(steps, lambda s: (s != "") & (s != ".")), F.array().cast("array<string>"),
        lambda done, s: F.when(s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.array_append(done, s)))
    folder = F.element_at(steps, -1).isin("", ".", "..") & (F.size(kept) > 0)
    plain = F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(folder, F.lit("/")).otherwise(F.lit("")))
    return F.when(path.rlike(r"/\.|//"), plain).otherwise(path)


def resolve_url(href: Column, base: Column) -> Column:
    """``href``, without outer spaces, made absolute against the page URL ``base``.

    Absolute hrefs stay as they are; '//host/x' takes the page's scheme;
    '/x' the page's scheme and host; '?q' and '#f' the page path; other
    relative hrefs the page's directory, from which '../' leads up.
    """
    href = F.regexp_replace(href, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    no_query = F.regexp_extract(base, r"^([^?#]*)", 1)
    no_frag = F.regexp_extract(base, r"^([^#]*)", 1)
    directory = F.when(no_query == origin, F.lit("/")).otherwise(
        F.regexp_extract(F.replace(no_query, origin, F.lit("")), r"^(.*/)", 1))
    path, rest = F.regexp_extract(href, r"^([^?#]*)", 1), F.regexp_extract(href, r"^[^?#]*(.*)$", 1)
    return (F.when(href.rlike(_SCHEME), href)
            .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .when(href.startswith("/"), F.concat(origin, _without_dots(path), rest))
            .when(href.startswith("?"), F.concat(no_query, href))
            .when(href == "", base)
            .when(href.startswith("#"), F.concat(no_frag, href))
            .otherwise(F.concat(origin, _without_dots(F.concat(directory, path)), rest)))


def page_states(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                marker: str | None = None) -> DataFrame:
    """One summary per (crawl_id, seq): url, links (absolute detail links in
    document order), first_href, ui_page, next_action, has_html.

    A NULL html is a page without links or pager: first_href NULL, ui_page 1,
    next_action 'end'.
    """
    marker = profile.detail_marker if marker is None else marker
    pre = snapshots.select("crawl_id", "seq", "url", "html")
    parsed = parse_nodes(pre, tags=None, text=False, keep_html=False,
                         attrs=("href", "class"),
                         text_classes=(profile.active_class, profile.page_link_class)).withColumn(
        "has_html", F.col("nodes").isNotNull())
    ns = F.col("nodes")
    anchors = F.filter(ns, lambda n: N.is_element(n, "a")
                       & N.attr(n, "href").contains(marker))
    links = F.transform(anchors, lambda n: resolve_url(N.attr(n, "href"), F.col("url")))
    pager = N.first(ns, lambda n: N.is_element(n) & N.has_class(n, profile.pager_class))
    staged = parsed.select(
        "crawl_id", "seq", "url", "has_html", "nodes",
        F.coalesce(links, F.array().cast("array<string>")).alias("links"),
        pager.alias("pager"))
    pg = F.col("pager")
    staged = staged.withColumns({
        "_active": ustrip(N.first(ns, lambda n: N.is_element(n) & N.inside(n, pg)
                                  & N.has_class(n, profile.active_class))["text"]),
        "_buttons": F.filter(ns, lambda n: N.is_element(n) & N.inside(n, pg)
                             & (N.has_class(n, profile.button_class)
                                | N.has_class(n, profile.disabled_button_class))),
    })
    active_text = F.col("_active")
    ui_page = F.coalesce(F.when(ascii_digits(active_text), active_text.try_cast("int")), F.lit(1))
    buttons = F.col("_buttons")
    staged = staged.withColumns({
        "ui_page": ui_page,
        "_button": F.when(F.size(buttons) == 1, F.element_at(buttons, 1)).when(
            F.size(buttons) >= 2, F.element_at(buttons, 2)),
    })
    nxt = (F.col("ui_page") + 1).cast("string")
    numbered = F.exists(ns, lambda n: N.is_element(n, "a") & N.inside(n, pg)
                        & N.has_class(n, profile.page_link_class) & (ustrip(n["text"]) == nxt))
    button = F.col("_button")
    action = (F.when(pg.isNull(), F.lit("end"))
              .when(numbered, F.lit("numbered"))
              .when(button.isNotNull(),
                    F.when(N.has_class(button, profile.disabled_button_class), F.lit("end"))
                    .otherwise(F.lit("forward")))
              .otherwise(F.lit("end")))
    out = staged.select(
        "crawl_id", "seq", "url", "links",
        F.try_element_at(F.col("links"), F.lit(1)).alias("first_href"),
        F.col("ui_page").cast("int").alias("ui_page"),
        action.alias("next_action"), "has_html")
    return out.dropDuplicates(["crawl_id", "seq"])


def harvest_links(states: DataFrame) -> DataFrame:
    """crawl_id, seq, link_pos (0-based), url of every detail link."""
    return states.select("crawl_id", "seq", F.posexplode("links").alias("link_pos", "url")).select(
        "crawl_id", "seq", F.col("link_pos").cast("int").alias("link_pos"), "url")


def listing_state(states: DataFrame) -> DataFrame:
    return states.select("crawl_id", "seq", "first_href", "ui_page", "next_action")


def top_links(links: DataFrame, k: int = 3) -> DataFrame:
    return links.where(F.col("link_pos") < k)


def detect_stalls(states: DataFrame, limit: int = DEFAULT_PROFILE.stall_limit) -> DataFrame:
    """Add repeat_count (consecutive pages repeating the previous page's first
    link) and stalled (repeat_count >= limit).

    Pages get gap-free positions in (crawl_id, seq) order, range-partitioned
    (see :func:`gleaner.operators.numbering.global_index`).  Inside each range
    partition the previous page is a ``lag`` and the start of each run of
    repeats a running maximum; the first page of a partition takes its
    previous page, and every partition its running maximum so far, from
    tables with one row per partition (broadcast).  Runs restart at every
    crawl because a crawl's first page always starts one.  No crawl is
    gathered in one task, however long it is.
    """
    pos = global_index(states, ["crawl_id", "seq"], "_i", keep_partition=True)
    w = Window.partitionBy("_pid").orderBy("_i")
    firsts = pos.groupBy("_pid").agg(F.min("_i").alias("_f"))
    edge = (pos.drop("_pid")
            .join(F.broadcast(firsts.select((F.col("_f") - 1).alias("_i"), F.col("_pid").alias("_np"))),
                  "_i")
            .select(F.col("_np").alias("_pid"), F.col("crawl_id").alias("_ec"),
                    F.col("first_href").alias("_eh")))
    step = (pos.withColumn("_lc", F.lag("crawl_id").over(w))
            .withColumn("_lh", F.lag("first_href").over(w))
            .withColumn("_rn", F.row_number().over(w))
            .join(F.broadcast(edge), "_pid", "left"))
    top = F.col("_rn") == 1
    prev_c = F.when(top, F.col("_ec")).otherwise(F.col("_lc"))
    prev_h = F.when(top, F.col("_eh")).otherwise(F.col("_lh"))
    same = F.coalesce((prev_c == F.col("crawl_id")) & F.col("first_href").isNotNull()
                      & prev_h.isNotNull() & (F.col("first_href") == prev_h), F.lit(False))
    marked = step.withColumn("_start", F.when(~same, F.col("_i")))
    totals = marked.groupBy("_pid").agg(F.max("_start").alias("_t"))
    # one row per partition; the window over it is bounded by the partition count
    carry = totals.select("_pid", F.max("_t").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    local = F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    counted = (marked.withColumn("_local", local).join(F.broadcast(carry), "_pid")
               .withColumn("repeat_count",
                           (F.col("_i") - F.greatest(F.col("_carry"), F.col("_local"))).cast("int")))
    return (counted.withColumn("stalled", F.col("repeat_count") >= limit)
            .drop("_i", "_pid", "_lc", "_lh", "_rn", "_ec", "_eh", "_start", "_local", "_carry"))


def cut_crawl(states: DataFrame, searches: DataFrame | None,
              profile: SiteProfile = DEFAULT_PROFILE, limit: int | None = None) -> DataFrame:
    """Keep each crawl's pages up to its earliest stop and name the reason.

    The stop is the first page that is stalled ('stall'), ends the results
    ('end') or reaches the crawl's cap ('cap'), in that order of precedence
    on one page.  A stalled stop page is dropped; an 'end' or 'cap' page is
    kept.  A crawl without a stop keeps every page ('exhausted').  The stop of
    each crawl is a partial aggregate (one row per crawl) joined back.
    """
    limit = profile.stall_limit if limit is None else limit
    stalls = detect_stalls(states, limit)
    if searches is not None:
        caps = searches.select("crawl_id", F.col("max_pages").alias("_cap"))
        stalls = stalls.join(caps, "crawl_id", "left")
    else:
        stalls = stalls.withColumn("_cap", F.lit(None).cast("int"))
    cap = F.coalesce(F.col("_cap"), F.lit(profile.default_max_pages))
    here = (F.when(F.col("stalled"), F.lit("stall"))
            .when(F.col("next_action") == "end", F.lit("end"))
            .when(F.col("seq") >= cap, F.lit("cap")))
    stops = (stalls.where(here.isNotNull()).groupBy("crawl_id")
             .agg(F.min(F.struct(F.col("seq").alias("s"), here.alias("r"))).alias("_stop")))
    marked = stalls.join(stops, "crawl_id", "left")
    s, r = F.col("_stop.s"), F.col("_stop.r")
    keep = F.col("_stop").isNull() | (F.col("seq") < s) | ((F.col("seq") == s) & (r != "stall"))
    return (marked.where(keep)
            .withColumn("stop_reason", F.coalesce(r, F.lit("exhausted")))
            .drop("_stop", "_cap"))


def crawl_progress(kept: DataFrame) -> DataFrame:
    """Links per kept page and the running total in visit order.

    The running total is a global running sum in (crawl_id, seq) order minus
    the sum before the crawl's first page (a per-crawl minimum, one row per
    crawl), so no crawl is gathered in one task.
    """
    n = F.size("links").cast("bigint")
    pages = kept.select("crawl_id", "seq", "ui_page", n.alias("n_links"))
    summed = running(pages, ["crawl_id", "seq"], F.col("n_links"), "sum", "_cum")
    base = summed.groupBy("crawl_id").agg(F.min(F.col("_cum") - F.col("n_links")).alias("_base"))
    return (summed.join(base, "crawl_id")
            .select("crawl_id", "seq", "ui_page", "n_links",
                    (F.col("_cum") - F.col("_base")).alias("total_links")))


def number_urls(kept: DataFrame) -> DataFrame:
    """crawl_id, id, url: gap-free ids from 1 over all kept links, ordered by
    crawl_id, seq and position on the page; duplicates kept.

    A page's first id follows the number of links on all earlier pages (a
    running sum over pages, see :func:`gleaner.operators.numbering.running`);
    its links are then numbered in place, so only page rows are sorted.
    """
    pages = kept.select("crawl_id", "seq", "links", F.size("links").cast("bigint").alias("_n"))
    before = running(pages, ["crawl_id", "seq"], F.col("_n"), "sum", "_before", inclusive=False)
    links = before.select("crawl_id", "_before", F.posexplode("links").alias("_p", "url"))
    return links.select("crawl_id", (F.col("_before") + F.col("_p") + 1).alias("id"), "url")


def crawl_timing(kept: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Time from each kept visit's predecessor to it, in microseconds, and the
    gap's rank in its crawl (1: the longest; ties: smaller seq).

    Both the predecessor and the rank come from global positions, so a crawl's
    visits are not gathered in one task.
    """
    times = snapshots.select("crawl_id", "seq", "captured_at").dropDuplicates(["crawl_id", "seq"])
    visits = global_index(kept.select("crawl_id", "seq").join(times, ["crawl_id", "seq"]), ["crawl_id", "seq"], "_i")
    before = visits.select("crawl_id", (F.col("_i") + 1).alias("_i"), F.col("seq").alias("prev_seq"),
                           F.col("captured_at").alias("_before"))
    gaps = visits.join(before, ["crawl_id", "_i"]).select(
        "crawl_id", "seq", "prev_seq", (F.unix_micros("captured_at") - F.unix_micros("_before")).alias("gap_us"))
    ordered = global_index(gaps.withColumn("_short", -F.col("gap_us")), ["crawl_id", "_short", "seq"], "_r")
    return index_within(ordered, "crawl_id", "_r", "gap_rank").select(
        "crawl_id", "seq", "prev_seq", "gap_us", F.col("gap_rank").cast("int").alias("gap_rank"))


def venue_presence(links: DataFrame, searches: DataFrame) -> DataFrame:
    """Per search (base_url) and venue URL: the first and last crawl that lists
    it, how many do, and whether the latest does.  Crawls are in order of their
    start; crawls without links or without a search don't count."""
    crawl = F.struct("started_at", "crawl_id")
    listed = links.select("crawl_id", "url").distinct().join(
        searches.select("crawl_id", "base_url", "started_at").dropDuplicates(["crawl_id"]), "crawl_id")
    latest = listed.groupBy("base_url").agg(F.max(crawl).alias("_latest")).withColumnRenamed("base_url", "_base")
    seen = listed.groupBy("base_url", "url").agg(F.min(crawl).alias("_first"), F.max(crawl).alias("_last"),
                                                 F.count(F.lit(1)).alias("n_crawls"))
    return seen.join(latest, F.col("base_url").eqNullSafe(F.col("_base"))).select(
        "base_url", "url", F.col("_first.crawl_id").alias("first_crawl"), F.col("_last.crawl_id").alias("last_crawl"),
        "n_crawls", (F.col("_last.crawl_id") == F.col("_latest.crawl_id")).alias("in_latest"))


def estimate_depth(states: DataFrame, max_pages: int = 20, low: int = 10,
                   high: int = 15) -> DataFrame:
    """Pages with listings before the first missing or empty page (at most
    ``max_pages``), and an estimate of ``low``..``high`` listings per page."""
    good = states.where((F.col("seq") >= 1) & (F.col("seq") <= max_pages)
                        & (F.size("links") > 0)).select("crawl_id", "seq")
    # at most max_pages distinct page numbers per crawl; sorted, the i-th equals
    # i exactly along the leading run of pages without a gap or an empty page
    seqs = good.groupBy("crawl_id").agg(F.array_sort(F.collect_set("seq")).alias("_s"))
    depth = seqs.select("crawl_id", F.size(F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("_s"), F.lit(1))),
        lambda i: F.try_element_at(F.col("_s"), i) == i)).alias("n_pages"))
    crawls = states.select("crawl_id").distinct()
    out = crawls.join(depth, "crawl_id", "left").select(
        "crawl_id", F.coalesce(F.col("n_pages"), F.lit(0)).cast("int").alias("n_pages"))
    return out.select("crawl_id", "n_pages",
                      (F.col("n_pages") * low).cast("bigint").alias("est_low"),
                      (F.col("n_pages") * high).cast("bigint").alias("est_high"))


def crawl_report(states: DataFrame, kept: DataFrame) -> DataFrame:
    """Per crawl: pages seen and kept, stop reason, links, distinct URLs and
    empty pages."""
    seen = states.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("pages_seen"))
    per_page = kept.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages_kept"),
        F.max("stop_reason").alias("stop_reason"),
        F.sum(F.size("links")).cast("bigint").alias("n_links"),
        F.count_if(F.size("links") == 0).alias("empty_pages"))
    distinct = (harvest_links(kept).groupBy("crawl_id")
                .agg(F.countDistinct("url").alias("distinct_urls")))
    out = seen.join(per_page, "crawl_id", "left").join(distinct, "crawl_id", "left")
    return out.select(
        "crawl_id", "pages_seen",
        F.coalesce("pages_kept", F.lit(0)).cast("bigint").alias("pages_kept"),
        "stop_reason",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("distinct_urls", F.lit(0)).cast("bigint").alias("distinct_urls"),
        F.coalesce("empty_pages", F.lit(0)).cast("bigint").alias("empty_pages"))


def plan_listing_urls(searches: DataFrame, n: int | None = None,
                      profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Result-page URLs of each search by its paging style.

    Pages are 1..n (see :func:`page_url`).  n is the argument, else the
    search's max_pages, else the default cap; other styles and n < 1 give
    nothing.
    """
    last = F.lit(n) if n is not None else F.coalesce(F.col("max_pages"), F.lit(profile.default_max_pages))
    pages = F.when(last >= 1, F.sequence(F.lit(1), last))
    planned = searches.select("crawl_id", "base_url", "page_style", F.explode(pages).alias("page"))
    url = page_url(F.col("base_url"), F.col("page_style"), F.col("page"))
    return planned.where(F.col("page_style").isin("bare", "path", "query")).select(
        "crawl_id", F.col("page").cast("int").alias("page"), url.alias("url"))


def snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Per crawl: stored rows, repeated rows, missing captures, seq gaps and
    late captures (later than the capture of some larger seq)."""
    rows = snapshots.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_rows"))
    pages = (snapshots.select("crawl_id", "seq", "captured_at", F.col("html").isNull().alias("null_html"))
             .dropDuplicates(["crawl_id", "seq"]))
    # the least (crawl_id, captured_at) over all later rows in (crawl_id, seq)
    # order: later rows of other crawls have a greater crawl_id, so the
    # minimum belongs to this crawl whenever the crawl has a later page
    later = running(pages, ["crawl_id", "seq"], F.struct("crawl_id", "captured_at"), "min",
                    "_later", descending=True, inclusive=False)
    flagged = later.withColumn(
        "_late", (F.col("_later.crawl_id") == F.col("crawl_id"))
        & (F.col("captured_at") > F.col("_later.captured_at")))
    per = flagged.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("null_html")).alias("n_null_html"),
        F.max("seq").alias("_max"),
        F.count_if((F.col("seq") >= 1)).alias("_in_range"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).alias("n_late"))
    out = rows.join(per, "crawl_id")
    return out.select(
        "crawl_id", "n_rows", (F.col("n_rows") - F.col("n_pages")).alias("n_repeated"),
        "n_null_html",
        F.greatest(F.col("_max").cast("bigint") - F.col("_in_range"), F.lit(0)).alias("n_gaps"),
        "n_late")


def page_url(base: Column, style: Column, page: Column) -> Column:
    """URL of result page ``page`` of a search: 'bare' uses the base URL for
    page 1 and '/page/N' after it, 'path' '/page/N', 'query' '?p=N-1'."""
    p = page.cast("string")
    return (F.when((style == "bare") & (page == 1), base)
            .when(style.isin("bare", "path"), F.concat(base, F.lit("/page/"), p))
            .when(style == "query", F.concat(base, F.lit("?p="), (page - 1).cast("string"))))


def crawl_frontier(states: DataFrame, searches: DataFrame) -> DataFrame:
    """Result pages of each search reached by following next-page actions
    from page 1, until a page ends the results or its successor was never
    visited.

    A 'numbered' or 'forward' action leads from page p to page p + 1, so the
    walk is a chain: the frontier stops at the first page (by number) that is
    unvisited or says 'end'.  It cannot get further than one page beyond the
    number of visited pages, so no other limit is needed.  Visits are matched to
    pages by URL.  One row per page reached: crawl_id, page, url, visited,
    next_action, last (the page where the walk stopped).
    """
    visits = (states.select("crawl_id", "url", "next_action", "seq")
              .groupBy("crawl_id", "url").agg(F.min(F.struct("seq", "next_action")).alias("v")))
    seen = visits.groupBy("crawl_id").agg(F.count(F.lit(1)).cast("int").alias("_seen"))
    planned = searches.select("crawl_id", "base_url", "page_style").join(seen, "crawl_id", "left").select(
        "crawl_id", "base_url", "page_style",
        F.explode(F.sequence(F.lit(1), F.coalesce("_seen", F.lit(0)) + 1)).alias("page"))
    planned = planned.select("crawl_id", "page",
                             page_url(F.col("base_url"), F.col("page_style"), F.col("page")).alias("url"))
    joined = planned.where(F.col("url").isNotNull()).join(visits, ["crawl_id", "url"], "left")
    stop_here = F.col("v").isNull() | (F.col("v.next_action") == "end")
    stops = joined.groupBy("crawl_id").agg(F.min(F.when(stop_here, F.col("page"))).alias("stop"))
    walk = joined.join(stops, "crawl_id").where(F.col("page") <= F.col("stop"))
    return walk.select(
        "crawl_id", F.col("page").cast("int").alias("page"), "url",
        F.col("v").isNotNull().alias("visited"),
        F.col("v.next_action").alias("next_action"),
        (F.col("page") == F.col("stop")).alias("last"))


# DuckDB SQL stating snapshot_quality over the raw table.
SNAPSHOT_QUALITY_SQL = r"""
WITH pages AS (
  SELECT crawl_id, seq, any_value(captured_at) AS captured_at, bool_or(html IS NULL) AS null_html
  FROM result_snapshots GROUP BY crawl_id, seq
), late AS (
  SELECT *, captured_at > min(captured_at) OVER (
      PARTITION BY crawl_id ORDER BY seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
  FROM pages
), per AS (
  SELECT crawl_id, count(*) AS n_pages, count(*) FILTER (WHERE null_html) AS n_null_html,
         max(seq) AS max_seq, count(*) FILTER (WHERE seq >= 1) AS in_range,
         count(*) FILTER (WHERE coalesce(is_late, false)) AS n_late
  FROM late GROUP BY crawl_id
), rows AS (
  SELECT crawl_id, count(*) AS n_rows FROM result_snapshots GROUP BY crawl_id
)
SELECT rows.crawl_id, n_rows::BIGINT AS n_rows, (n_rows - n_pages)::BIGINT AS n_repeated,
       n_null_html::BIGINT AS n_null_html, greatest(max_seq - in_range, 0)::BIGINT AS n_gaps,
       n_late::BIGINT AS n_late
FROM rows JOIN per USING (crawl_id)
"""

# DuckDB SQL stating plan_listing_urls with each search's own page cap.
PLAN_LISTING_URLS_SQL = r"""
WITH s AS (
  SELECT crawl_id, base_url, page_style, coalesce(max_pages, 500) AS n FROM searches
), p AS (
  SELECT crawl_id, base_url, page_style, unnest(
    CASE WHEN n < 1 THEN []::INTEGER[]
         WHEN page_style IN ('bare', 'path', 'query') THEN range(1, n + 1)::INTEGER[]
         ELSE []::INTEGER[] END) AS page
  FROM s
)
SELECT crawl_id, page::INTEGER AS page,
       CASE WHEN page_style = 'bare' AND page = 1 THEN base_url
            WHEN page_style IN ('bare', 'path') THEN base_url || '/page/' || page::VARCHAR
            ELSE base_url || '?p=' || (page - 1)::VARCHAR END AS url
FROM p
"""
