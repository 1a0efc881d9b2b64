"""Result pages in the course of time: ranks in repeated crawls, and the age of links.

A search's crawls and a venue's listings grow without limit, and the promoted
venue is on nearly every page. Both jobs therefore work with running values over
range-sorted rows (:mod:`gleaner.operators.numbering`), which split any such group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.operators.numbering import global_index, index_within, running


def link_ranks(links: DataFrame) -> DataFrame:
    """crawl_id, url, rank: place from 1 among the crawl's different URLs, by their smallest id."""
    firsts = links.groupBy("crawl_id", "url").agg(F.min("id").alias("_id"))
    placed = index_within(global_index(firsts, ["crawl_id", "_id"], "_i"), "crawl_id", "_i", "rank")
    return placed.select("crawl_id", "url", "rank")


def previous_crawls(links: DataFrame, searches: DataFrame) -> DataFrame:
    """base_url, crawl_id, prev_crawl: each crawl with the one just before it in the
    same search, by start and id. Crawls without links or without a search don't count."""
    counted = links.select("crawl_id").distinct().join(
        searches.select("crawl_id", "base_url", "started_at").dropDuplicates(["crawl_id"]), "crawl_id")
    crawls = global_index(counted, ["base_url", "started_at", "crawl_id"], "_i")
    before = crawls.select("base_url", (F.col("_i") + 1).alias("_i"), F.col("crawl_id").alias("prev_crawl"))
    return crawls.join(before, ["base_url", "_i"]).select("base_url", "crawl_id", "prev_crawl")


def count_passed(rows: DataFrame) -> DataFrame:
    """Adds n_passed and n_passed_by to rows of (crawl_id, prev_rank, rank, ...): how many
    other rows of the crawl each one overtook, and how many overtook it.

    Let q be a row's present place in its crawl. Of two rows, the greater q is the
    one with a 1 in the highest bit b that differs; above it they agree, so both are
    in the same block q >> (b + 1). For each bit the rows are sorted by block and
    former place. The ones before a zero in its block then are the rows it passed.
    This takes a sort of n log n small rows, and no crawl is gathered in one task.
    """
    now = index_within(global_index(rows, ["crawl_id", "rank"], "_i"), "crawl_id", "_i", "_now")
    both = index_within(global_index(now.drop("_i"), ["crawl_id", "prev_rank"], "_i"), "crawl_id", "_i", "_before")
    sizes = rows.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("_size"))
    bits = both.join(sizes, "crawl_id").select(
        "crawl_id", "_now", "_before", F.explode(F.expr("sequence(0, length(bin(_size - 1)) - 1)")).alias("_bit")).select(
        "*", F.expr("shiftright(_now - 1, _bit + 1)").alias("_block"), F.expr("shiftright(_now - 1, _bit) & 1").alias("_one"))
    summed = running(bits, ["crawl_id", "_bit", "_block", "_before"], F.col("_one"), "sum", "_ones", inclusive=False)
    starts = summed.groupBy("crawl_id", "_bit").agg(F.min("_ones").alias("_start"))
    # all blocks before a row's own are full, and half of each is ones
    ahead = F.col("_ones") - F.col("_start") - F.expr("shiftleft(_block, _bit)")
    passed = summed.join(starts, ["crawl_id", "_bit"]).groupBy("crawl_id", "_now").agg(
        F.sum(F.when(F.col("_one") == 0, ahead).otherwise(0)).alias("n_passed"))
    return both.join(passed, ["crawl_id", "_now"]).select(
        *rows.columns, "n_passed", (F.col("n_passed") + F.col("_now") - F.col("_before")).alias("n_passed_by"))


def search_rank_changes(links: DataFrame, searches: DataFrame) -> DataFrame:
    """Per crawl and URL that the search's previous crawl lists too: both ranks, and how
    many of the URLs in both crawls it passed and was passed by. ``links`` has crawl_id, id, url."""
    ranks = link_ranks(links)
    before = ranks.select(F.col("crawl_id").alias("prev_crawl"), "url", F.col("rank").alias("prev_rank"))
    in_both = ranks.join(previous_crawls(links, searches), "crawl_id").join(before, ["prev_crawl", "url"])
    return count_passed(in_both.select("base_url", "crawl_id", "url", "prev_rank", "rank"))


def link_age_at_download(states: DataFrame, snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Per URL and attempt, the result page that last listed the URL before the request,
    and the time between them in microseconds; NULL if none did.

    Pages and requests are put in one order by URL and time, pages first at equal
    times; a running maximum then carries the latest page on to the requests.
    """
    times = snapshots.select("crawl_id", "seq", "captured_at").dropDuplicates(["crawl_id", "seq"])
    pages = (states.select("crawl_id", "seq", F.explode(F.array_distinct("links")).alias("url"))
             .join(times, ["crawl_id", "seq"])
             .select("url", F.col("captured_at").alias("_at"), F.lit(None).cast("int").alias("attempt"),
                     F.lit(None).cast("boolean").alias("ok"),
                     F.struct("url", "captured_at", "crawl_id", "seq").alias("_page")))
    requests = responses.select("url", "attempt", "requested_at", "http_status").dropDuplicates(["url", "attempt"]).select(
        "url", F.col("requested_at").alias("_at"), "attempt",
        F.coalesce(F.col("http_status") < 400, F.lit(False)).alias("ok"),
        F.lit(None).cast(pages.schema["_page"].dataType).alias("_page"))
    latest = running(pages.unionByName(requests), ["url", "_at", "attempt"], F.col("_page"), "max", "_latest")
    source = F.when(F.col("_latest.url") == F.col("url"), F.col("_latest"))
    return latest.where(F.col("attempt").isNotNull()).withColumn("_source", source).select(
        "url", "attempt", "ok", F.col("_source.crawl_id").alias("crawl_id"), F.col("_source.seq").alias("seq"),
        (F.unix_micros("_at") - F.unix_micros("_source.captured_at")).alias("age_us"))
