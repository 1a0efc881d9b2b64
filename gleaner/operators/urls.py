"""Reports over saved URL lists: occurrences, distinct venues, heavy hitters.

All are grouped aggregates with map-side partial aggregation.  The promoted
venue that appears on nearly every result page is one hot key; partial
aggregation reduces it to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.text import search_words
from gleaner.profile import DEFAULT_PROFILE, SiteProfile

# DuckDB SQL over the raw tables, stating the rows read_url_list keeps.
# White space follows Python's str.isspace(); digits are ASCII only.
URL_LINES_PARSED_SQL = r"""
WITH s AS (
  SELECT list_id, line_no, line,
         regexp_replace(line, '^[\t\n\x0b\f\r\x1c-\x1f \x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f \x85\p{Z}]+$', '', 'g') AS s
  FROM url_lines
), p AS (
  SELECT *, regexp_matches(s, '^[0-9]+\.[\t\n\x0b\f\r\x1c-\x1f \x85\p{Z}]+[^\n]+$') AS ok,
         TRY_CAST(regexp_extract(s, '^([0-9]+)\.', 1) AS BIGINT) AS num,
         regexp_extract(s, '^[0-9]+\.[\t\n\x0b\f\r\x1c-\x1f \x85\p{Z}]+([^\n]+)$', 1) AS rest
  FROM s
)
"""

READ_URL_LIST_SQL = URL_LINES_PARSED_SQL + r"""
SELECT list_id, line_no, num AS id, rest AS url FROM p WHERE ok AND num IS NOT NULL
"""

URL_LIST_REJECTS_SQL = URL_LINES_PARSED_SQL + r"""
SELECT list_id, line_no, line,
       CASE WHEN s = '' THEN 'blank'
            WHEN starts_with(s, '#') THEN 'comment'
            WHEN ok AND num IS NULL THEN 'too_large'
            ELSE 'malformed' END AS reason
FROM p WHERE NOT (ok AND num IS NOT NULL)
"""

URL_OCCURRENCES_SQL = URL_LINES_PARSED_SQL + r"""
SELECT rest AS url, count(*)::BIGINT AS n_occurrences, min(num) AS first_id, max(num) AS last_id,
       count(DISTINCT list_id)::BIGINT AS n_lists
FROM p WHERE ok AND num IS NOT NULL GROUP BY rest
"""


def url_occurrences(urls: DataFrame) -> DataFrame:
    """Per exact URL: occurrences, first and last id, number of lists."""
    return urls.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.min("id").alias("first_id"),
        F.max("id").alias("last_id"), F.countDistinct("list_id").alias("n_lists"))


def approx_distinct_venues(urls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per list: exact row count and a HyperLogLog++ estimate of distinct URLs
    (bounded memory per list, however long the list)."""
    return urls.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("url", rsd).cast("double").alias("est_distinct"))


def approx_top_venues(urls: DataFrame, share: float = 0.01) -> DataFrame:
    """URLs holding at least ``share`` of all occurrences, with their counts.

    Counts are exact: a partial aggregate per task and one shuffle of (url,
    count) pairs; the total is counted first and enters as a literal.
    """
    total = urls.count()
    counts = urls.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("n") >= F.lit(share * total))
            .select("url", F.col("n").cast("double").alias("est_count")))

WRITE_URL_LIST_SQL = URL_LINES_PARSED_SQL + r"""
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY num, rest)::INTEGER AS line_no,
       num AS id, num::VARCHAR || '. ' || rest AS line
FROM p WHERE ok AND num IS NOT NULL
"""


def search_overlap(urls: DataFrame, searches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per city and pair of searches with a common venue: the venues of each and of both.

    Lists of the same words in one city are one search. Venues that the same searches
    found are counted together before pairs are formed, so a venue that every search
    finds costs no more than any other set. A set is as long as a city has searches.
    """
    venue = F.regexp_extract("url", rf"(?Us)^.*?\Q{profile.detail_marker}\E([^/?#\s\x1c-\x1f]*)", 1)
    found = (urls.select(F.col("list_id").alias("crawl_id"), venue.alias("venue")).where("venue != ''").distinct()
             .join(searches.select("crawl_id", "city", search_words("query").alias("query")), "crawl_id"))
    sets = (found.groupBy("city", "venue").agg(F.array_sort(F.collect_set("query")).alias("queries"))
            .groupBy("city", "queries").agg(F.count(F.lit(1)).alias("n")))
    sizes = sets.select("city", "n", F.explode("queries").alias("query")).groupBy("city", "query").agg(F.sum("n").alias("n"))
    pairs = (sets.select("city", "n", "queries", F.posexplode("queries").alias("i", "query_a"))
             .select("city", "n", "query_a", F.explode(F.slice("queries", F.col("i") + 2, F.size("queries"))).alias("query_b"))
             .groupBy("city", "query_a", "query_b").agg(F.sum("n").alias("n_both")))
    for side in ("a", "b"):
        own = sizes.select(F.col("city").alias("_city"), F.col("query").alias("_query"), F.col("n").alias(f"n_{side}"))
        pairs = pairs.join(own, F.col("city").eqNullSafe(F.col("_city")) & (F.col(f"query_{side}") == F.col("_query"))).drop(
            "_city", "_query")
    return pairs.select("city", "query_a", "query_b", "n_a", "n_b", "n_both")


SEARCH_OVERLAP_SQL = URL_LINES_PARSED_SQL + r"""
, v AS (
  SELECT DISTINCT city, lower(trim(regexp_replace(query, '[\t\n\x0b\f\r \x85\p{Z}]+', ' ', 'g'))) AS query,
         regexp_extract(rest, '^.*?/firm/([^/?#\t\n\x0b\f\r\x1c-\x1f \x85\p{Z}]*)', 1) AS venue
  FROM p JOIN searches ON list_id = crawl_id WHERE ok AND num IS NOT NULL
), n AS (
  SELECT city, query, count(*) AS n FROM v WHERE venue <> '' GROUP BY city, query
), b AS (
  SELECT x.city, x.query AS query_a, y.query AS query_b, count(*) AS n_both
  FROM v x JOIN v y ON x.city IS NOT DISTINCT FROM y.city AND x.venue = y.venue AND x.query < y.query
  WHERE x.venue <> '' GROUP BY ALL
)
SELECT b.city, query_a, query_b, i.n AS n_a, j.n AS n_b, n_both
FROM b JOIN n i ON b.city IS NOT DISTINCT FROM i.city AND query_a = i.query
       JOIN n j ON b.city IS NOT DISTINCT FROM j.city AND query_b = j.query
"""
