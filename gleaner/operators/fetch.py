"""Fetching listed URLs, replayed from recorded HTTP responses.

A fetch is a left join of the URL table with one recorded response per URL.
Which response counts is decided on the small columns; its body is then picked
by response id and joined once, whatever the number of attempts.  A URL listed
many times (the promoted venue) is a hot key on the URL side of that join only.
Both sides are shuffled for the join itself, so Spark can split the hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.text import archive_name, clip
from gleaner.operators.html import quick_name
from gleaner.profile import DEFAULT_PROFILE, SiteProfile

ERROR_CHARS = 100
NO_RESPONSE = "no response"
RULES = ("lenient", "strict")


def accepted(rule: str, status: F.Column, final_url: F.Column,
             profile: SiteProfile = DEFAULT_PROFILE) -> F.Column:
    """Acceptance of a recorded response.

    'lenient': any status below 400.  'strict': status 200 and a detail-page
    URL after redirects.
    """
    if rule == "lenient":
        ok = status < 400
    elif rule == "strict":
        ok = (status == 200) & final_url.contains(profile.detail_marker)
    else:
        raise ValueError(f"rule must be one of {RULES}")
    return F.coalesce(ok, F.lit(False))


def pick_responses(responses: DataFrame, picked: F.Column) -> DataFrame:
    """At most one response per URL, body included: the one with the response id
    that the aggregate ``picked`` gives for the URL's attempts.  Rows that were
    stored twice count once."""
    small = responses.select("url", "attempt", "response_id", "final_url", "http_status",
                             (F.octet_length("body") > 0).alias("has_body"))
    ids = small.groupBy("url").agg(picked.alias("response_id")).select("response_id")
    return (responses.select("url", "attempt", "response_id", "final_url", "http_status", "error", "body")
            .join(ids, "response_id", "left_semi").dropDuplicates(["response_id"]))


def id_of_attempt(attempt: int, ok: F.Column | None = None) -> F.Column:
    """Aggregate: the id of a URL's response to ``attempt``, if ``ok`` holds for it."""
    right = F.col("attempt") == attempt
    return F.min(F.when(right if ok is None else right & ok, F.col("response_id")))


def failure_text(rule_ok: F.Column, has_row: F.Column, status: F.Column,
                 final_url: F.Column, recorded: F.Column) -> F.Column:
    """Error message of a failed fetch, at most 100 characters."""
    return (F.when(rule_ok, F.lit(None).cast("string"))
            .when(~has_row, F.lit(NO_RESPONSE))
            .when(recorded.isNotNull() & (recorded != ""), clip(recorded, ERROR_CHARS))
            .when(status.isNotNull(),
                  clip(F.concat(F.lit("refused: HTTP "), status.cast("string"),
                                F.lit(" at "), F.coalesce(final_url, F.lit("?"))), ERROR_CHARS))
            .otherwise(F.lit("failed without status")))


def fetch_pages(urls: DataFrame, responses: DataFrame, attempt: int = 1, rule: str = "lenient",
                profile: SiteProfile = DEFAULT_PROFILE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fetch result per listed id for ``attempt`` judged by ``rule``:
    id, url, final_url, http_status, html, status, error, responded (whether a
    response was recorded) and the ``keep`` columns."""
    return _judged(urls, pick_responses(responses, id_of_attempt(attempt)), rule, profile, keep)


def fetch_with_retry(urls: DataFrame, responses: DataFrame, rule: str = "strict",
                     profile: SiteProfile = DEFAULT_PROFILE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`fetch_pages` for attempt 1, and for attempt 2 where the first
    was not accepted; ``attempts`` says how many were made."""
    ok = accepted(rule, F.col("http_status"), F.col("final_url"), profile)
    picked = pick_responses(responses, F.coalesce(id_of_attempt(1, ok), id_of_attempt(2)))
    return _judged(urls, picked, rule, profile, (*keep, "attempt")).withColumn(
        "attempts", F.coalesce("attempt", F.lit(2)).cast("int")).drop("attempt")


def _judged(urls: DataFrame, picked: DataFrame, rule: str, profile: SiteProfile,
            keep: tuple[str, ...]) -> DataFrame:
    j = urls.select("id", "url", *[c for c in keep if c != "attempt"]).join(picked, "url", "left")
    ok = accepted(rule, F.col("http_status"), F.col("final_url"), profile)
    has_row = F.col("response_id").isNotNull()
    return j.select(
        "id", "url", "final_url", "http_status",
        F.when(ok, F.col("body")).alias("html"),
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        failure_text(ok, has_row, F.col("http_status"), F.col("final_url"), F.col("error"))
        .alias("error"),
        has_row.alias("responded"),
        *keep,
    )


def with_archive_names(fetches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add filename and quick_name for successes (NULL for errors)."""
    ok = F.col("status") == "success"
    return fetches.withColumn(
        "filename", F.when(ok, archive_name("id", profile.file_prefix, profile.file_suffix))
    ).withColumn("quick_name", F.when(ok, quick_name("html")))


def status_totals(fetches: DataFrame) -> DataFrame:
    ok = F.col("status") == "success"
    return fetches.agg(F.count_if(ok).alias("n_success"), F.count_if(~ok).alias("n_error"))


def error_samples(fetches: DataFrame, n: int = 10, chars: int = 50) -> DataFrame:
    """The ``n`` failed fetches with the smallest id, messages cut to ``chars``."""
    return (fetches.where(F.col("status") == "error").orderBy("id").limit(n)
            .select("id", "url", clip(F.col("error"), chars).alias("error")))


def failure_reason(has_row: F.Column, status: F.Column, error: F.Column) -> F.Column:
    return (F.when(~has_row, F.lit("no_response"))
            .when(status.isNotNull(), F.concat(F.lit("http_"), status.cast("string")))
            .when(error == "timeout", F.lit("timeout"))
            .otherwise(F.lit("connection")))


def fetch_failure_report(fetches: DataFrame) -> DataFrame:
    """Failed fetches grouped by reason: no_response, http_<status>, timeout
    or connection; ids and distinct URLs per reason."""
    recorded = F.when(F.col("http_status").isNull(), F.col("error"))
    return (fetches.where(F.col("status") == "error")
            .withColumn("reason", failure_reason(F.col("responded"), F.col("http_status"), recorded))
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_ids"), F.countDistinct("url").alias("n_urls")))


def retry_queue(urls: DataFrame, responses: DataFrame, rule: str = "strict") -> DataFrame:
    """Listed ids whose first attempt did not succeed: id, url."""
    first = fetch_pages(urls, responses, 1, rule)
    return first.where(F.col("status") == "error").select("id", "url")


def merge_attempts(urls: DataFrame, responses: DataFrame, rule: str = "strict") -> DataFrame:
    """First-attempt successes plus second-attempt successes of the retry
    queue; a retried row keeps its id and takes the URL after redirects."""
    done = fetch_with_retry(urls, responses, rule).where(F.col("status") == "success")
    return done.select("id", F.col("attempts").alias("attempt"),
                       F.when(F.col("attempts") == 1, F.col("url")).otherwise(F.col("final_url")).alias("url"),
                       "http_status", "html")


def retry_yield(urls: DataFrame, responses: DataFrame, rounds: int = 3, rule: str = "lenient") -> DataFrame:
    """Per retry round and reason of the failure before it: ids requested, ids
    recovered and their share; reason 'all' sums up a round.

    Rounds are those of :func:`retry_until_settled`.  Outcomes depend on the URL
    alone, so ids are counted per URL first.
    """
    ok = accepted(rule, F.col("http_status"), F.col("final_url"))
    meta = responses.select("url", "attempt", "http_status", "final_url", "error").where(
        F.col("attempt").between(1, rounds))
    tried = meta.groupBy("url").agg(F.map_from_entries(F.array_distinct(F.collect_set(F.struct(
        "attempt", F.struct(ok.alias("ok"), failure_reason(F.lit(True), F.col("http_status"), F.col("error"))
                            .alias("reason")))))).alias("tried"))
    counts = urls.groupBy("url").agg(F.count(F.lit(1)).alias("n")).join(tried, "url", "left")

    def outcome(r: int, field: str) -> F.Column:
        return F.try_element_at("tried", F.lit(r))[field]

    def won(r: int) -> F.Column:
        return F.coalesce(outcome(r, "ok"), F.lit(False))

    steps = []
    for r in range(2, rounds + 1):
        open_ = ~won(1)
        for earlier in range(2, r):
            open_ &= ~won(earlier)
        steps.append(F.when(open_, F.struct(
            F.lit(r).alias("attempt"), F.coalesce(outcome(r - 1, "reason"), F.lit("no_response")).alias("reason"),
            won(r).alias("won"))))
    asked = counts.select("n", F.explode(F.array_compact(F.array(*steps))).alias("s")).select("n", "s.*")
    both = asked.select("n", "attempt", "won", F.explode(F.array("reason", F.lit("all"))).alias("reason"))
    return (both.groupBy("attempt", "reason")
            .agg(F.sum("n").alias("n_ids"), F.sum(F.when(F.col("won"), F.col("n")).otherwise(0)).alias("n_recovered"))
            .withColumn("recovered_share", F.col("n_recovered") / F.col("n_ids")))


def retry_until_settled(urls: DataFrame, responses: DataFrame, rounds: int = 3,
                        rule: str = "lenient") -> DataFrame:
    """Rounds 1..``rounds``: each id still without an accepted result asks for
    the response of the next attempt.

    The outcome depends only on the URL, so it is computed once per URL from
    the (small) response metadata and joined to the ids: attempts = the first
    accepted round, or ``rounds``; the last attempt's status and final URL.
    """
    meta = (responses.select("url", "attempt", "final_url", "http_status")
            .where(F.col("attempt").between(1, rounds)).dropDuplicates(["url", "attempt"]))
    ok = accepted(rule, F.col("http_status"), F.col("final_url"))
    at = lambda r, c: F.max(F.when(F.col("attempt") == r, F.col(c)))  # one row per attempt
    per_url = meta.groupBy("url").agg(
        F.min(F.when(ok, F.col("attempt"))).alias("won"),
        *[at(r, "http_status").alias(f"s{r}") for r in range(1, rounds + 1)],
        *[at(r, "final_url").alias(f"f{r}") for r in range(1, rounds + 1)])
    last = F.coalesce(F.col("won"), F.lit(rounds))

    def pick(prefix: str) -> F.Column:
        out = F.lit(None)
        for r in range(rounds, 0, -1):
            out = F.when(last == r, F.col(f"{prefix}{r}")).otherwise(out)
        return out

    outcome = per_url.select("url", "won", pick("s").cast("int").alias("http_status"),
                             pick("f").cast("string").alias("final_url"))
    j = urls.select("id", "url").join(outcome, "url", "left")
    return j.select(
        "id", "url", F.coalesce(F.col("won"), F.lit(rounds)).cast("int").alias("attempts"),
        F.when(F.col("won").isNotNull(), "success").otherwise("error").alias("status"),
        "http_status", "final_url")


# DuckDB SQL stating the replayed first attempt (lenient rule) per listed id.
FIRST_ATTEMPT_SQL = r"""
, r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url, attempt ORDER BY response_id) AS k
    FROM responses WHERE attempt = 1) WHERE k = 1
), u AS (
  SELECT num AS id, rest AS url FROM p WHERE ok AND num IS NOT NULL
), f AS (
  SELECT u.id, u.url, r.final_url, r.http_status, r.response_id IS NOT NULL AS has_row,
         coalesce(r.http_status < 400, false) AS accepted, r.error
  FROM u LEFT JOIN r ON u.url = r.url
)
"""

FETCH_STATUS_COUNTS_SQL_TAIL = r"""
SELECT count(*) FILTER (WHERE accepted)::BIGINT AS n_success,
       count(*) FILTER (WHERE NOT accepted)::BIGINT AS n_error
FROM f
"""

FETCH_FAILURE_REPORT_SQL_TAIL = r"""
SELECT CASE WHEN NOT has_row THEN 'no_response'
            WHEN http_status IS NOT NULL THEN 'http_' || http_status::VARCHAR
            WHEN error = 'timeout' THEN 'timeout'
            ELSE 'connection' END AS reason,
       count(*)::BIGINT AS n_ids, count(DISTINCT url)::BIGINT AS n_urls
FROM f WHERE NOT accepted GROUP BY 1
"""


# White space as Python's str.strip() sees it, for DuckDB (RE2) patterns.
_DUCK_WS = r"[\t\n\x0b\f\r\x1c-\x1f \x85\p{Z}]"

def quick_name_sql(b: str) -> str:
    """DuckDB SQL: the quick name of body column ``b`` (first h1 as text,
    tags removed, ends stripped; the unknown-name placeholder without h1)."""
    return ("CASE WHEN " + b + " IS NULL THEN NULL "
            "WHEN regexp_matches(" + b + ", '(?is)<h1[^>]*>.*?</h1>') THEN "
            "regexp_replace(regexp_replace(regexp_extract(" + b + ", '(?is)<h1[^>]*>(.*?)</h1>', 1), "
            "'<[^>]+>', '', 'g'), '^" + _DUCK_WS + "+|" + _DUCK_WS + "+$', '', 'g') "
            "ELSE 'Неизвестно' END")


QUICK_NAMES_SQL = ("SELECT response_id, any_value(" + quick_name_sql("body") + ") AS quick_name "
                   "FROM responses WHERE body IS NOT NULL GROUP BY response_id")

# DuckDB SQL: replayed fetch of one attempt per listed id under one rule;
# continues the CTE list of URL_LINES_PARSED_SQL.
FETCH_SQL_TEMPLATE = r"""
, r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY response_id) AS k
    FROM responses WHERE attempt = {attempt}) WHERE k = 1
), u AS (
  SELECT num AS id, rest AS url FROM p WHERE ok AND num IS NOT NULL
), f AS (
  SELECT u.id, u.url, r.final_url, r.http_status, r.body, r.response_id IS NOT NULL AS has_row,
         coalesce({rule}, false) AS accepted, r.error AS recorded
  FROM u LEFT JOIN r ON u.url = r.url
), g AS (
  SELECT id, url, final_url, http_status,
         CASE WHEN accepted THEN body END AS html,
         CASE WHEN accepted THEN 'success' ELSE 'error' END AS status,
         CASE WHEN accepted THEN NULL
              WHEN NOT has_row THEN 'no response'
              WHEN recorded IS NOT NULL AND recorded <> '' THEN substring(recorded, 1, 100)
              WHEN http_status IS NOT NULL THEN substring('refused: HTTP ' || http_status::VARCHAR
                   || ' at ' || coalesce(final_url, '?'), 1, 100)
              ELSE 'failed without status' END AS error,
         body
  FROM f
)
"""
LENIENT_SQL = "r.http_status < 400"
STRICT_SQL = "r.http_status = 200 AND contains(r.final_url, '/firm/')"

FETCH_PAGES_SQL_TAIL = "SELECT id, url, final_url, http_status, html, status, error FROM g"
RETRY_QUEUE_SQL_TAIL = "SELECT id, url FROM g WHERE status = 'error'"
ERROR_SAMPLES_SQL_TAIL = ("SELECT id, url, substring(error, 1, 50) AS error FROM g "
                          "WHERE status = 'error' ORDER BY id LIMIT 10")
DOWNLOAD_ARCHIVE_SQL_TAIL = (
    "SELECT id, url, final_url, http_status, status, error, "
    "CASE WHEN status = 'success' THEN 'cafe_' || CASE WHEN id < 10000 THEN lpad(id::VARCHAR, 4, '0') "
    "ELSE id::VARCHAR END || '.html' END AS filename, "
    "CASE WHEN status = 'success' THEN " + quick_name_sql("html") + " END AS quick_name FROM g")

RETRY_UNTIL_SETTLED_SQL_TAIL = r"""
, rr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url, attempt ORDER BY response_id) AS k
    FROM responses WHERE attempt BETWEEN 1 AND 3) WHERE k = 1
), per_url AS (
  SELECT url, min(attempt) FILTER (WHERE coalesce(http_status < 400, false)) AS won,
         max(http_status) FILTER (WHERE attempt = 1) AS s1, max(final_url) FILTER (WHERE attempt = 1) AS f1,
         max(http_status) FILTER (WHERE attempt = 2) AS s2, max(final_url) FILTER (WHERE attempt = 2) AS f2,
         max(http_status) FILTER (WHERE attempt = 3) AS s3, max(final_url) FILTER (WHERE attempt = 3) AS f3
  FROM rr GROUP BY url
)
SELECT u.id, u.url, coalesce(won, 3)::INTEGER AS attempts,
       CASE WHEN won IS NOT NULL THEN 'success' ELSE 'error' END AS status,
       CASE coalesce(won, 3) WHEN 1 THEN s1 WHEN 2 THEN s2 ELSE s3 END AS http_status,
       CASE coalesce(won, 3) WHEN 1 THEN f1 WHEN 2 THEN f2 ELSE f3 END AS final_url
FROM u LEFT JOIN per_url USING (url)
"""

_ARCHIVE_NAME_SQL = ("'cafe_' || CASE WHEN id < 10000 THEN lpad(id::VARCHAR, 4, '0') "
                     "ELSE id::VARCHAR END || '.html'")
WRITE_MANIFEST_SQL_TAIL = ("SELECT id, " + _ARCHIVE_NAME_SQL + " AS filename, url, "
                           + quick_name_sql("html") + " AS quick_name FROM g WHERE status = 'success'")
WRITE_PAGE_ARCHIVE_SQL_TAIL = ("SELECT " + _ARCHIVE_NAME_SQL + " AS filename, id, html FROM g "
                               "WHERE status = 'success'")

# Continues FETCH_SQL_TEMPLATE (attempt 1, strict rule) with the second attempt.
MERGE_ATTEMPTS_SQL_TAIL = r"""
, r2 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY response_id) AS k
    FROM responses WHERE attempt = 2) WHERE k = 1
), g2 AS (
  SELECT g.id, r2.final_url, r2.http_status, r2.body,
         coalesce(r2.http_status = 200 AND contains(r2.final_url, '/firm/'), false) AS ok
  FROM g LEFT JOIN r2 ON g.url = r2.url WHERE g.status = 'error'
)
SELECT id, 1 AS attempt, url, http_status, html FROM g WHERE status = 'success'
UNION ALL
SELECT id, 2 AS attempt, final_url AS url, http_status, body AS html FROM g2 WHERE ok
"""
