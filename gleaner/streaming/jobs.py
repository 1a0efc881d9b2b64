"""Structured Streaming versions of the harvest jobs.

Every stream runs with a checkpoint location (progress survives restarts)
and writes through ``foreachBatch`` into stores keyed by batch id or by
crawl: a replayed micro-batch overwrites exactly what it wrote before, so
restarts neither lose nor repeat rows.  Results that depend on everything
seen so far (a crawl's stop point, gap-free link ids, the best file per
name) are recomputed for the keys a batch touched, from the stores.

``trigger='available'`` processes what has arrived and stops (batch-like
runs and tests); ``trigger=None`` keeps the query running.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import crawl as CR
from gleaner.operators.numbering import index_within, running
from gleaner.operators.pairing import split_errors
from gleaner.plans.listing import listing_rows, present_table
from gleaner.profile import DEFAULT_PROFILE, SiteProfile
from gleaner.session import child_names, exists, is_file
from gleaner.sources.archive import may_be_in
from gleaner.sources.tables import SCHEMAS
from gleaner.sources.urllist import write_url_list


def stream_source(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream of table ``name`` from ``path`` (a folder of Parquet files, or
    one file, which is read through a glob that matches only it)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_stream(stream: DataFrame, handler, checkpoint: str, trigger: str | None = "available"):
    """Start ``stream`` into ``handler(batch_df, batch_id)``; with
    trigger='available' wait until everything available is processed."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger == "available":
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()


# Keys of settling passes sort after every micro-batch id.
SETTLE_BASE = 10 ** 18


def _write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    """Idempotent append: the batch's own folder is replaced on replay."""
    df.write.mode("overwrite").parquet(os.path.join(store, f"batch={batch_id}"))


def latest_batch(stored: DataFrame, key: str) -> DataFrame:
    """Rows of each key from the latest batch that wrote that key."""
    last = stored.groupBy(key).agg(F.max("batch").alias("batch"))
    return stored.join(last, [key, "batch"], "left_semi").drop("batch")


# ---- listing table from arriving archive files ----------------------------------

def stream_listing_table(spark: SparkSession, archive_path: str, manifests, out_dir: str,
                         profile: SiteProfile = DEFAULT_PROFILE, trigger: str | None = "available",
                         max_files: int | None = None) -> DataFrame:
    """Listing table kept from archive files as they arrive.

    ``manifests`` is a DataFrame, or a function returning one that is called
    for every batch so that entries added later are seen.  Each batch
    extracts the pages of its own files that pair with a manifest entry.
    Files whose entry is not there yet wait in a pending store.  Every batch
    tries the waiting files again and writes those that still wait in place of
    the version before the last, so a batch reads only its new files and the waiting
    ones, never the whole history; an available-now run ends with one more try.
    A batch that is repeated after a failure starts from the version before its
    own. Waiting files are picked by a filter on their names, which moves no page
    bytes; it may keep a few listed ones for another try.  The table holds, per id, the row of the file with the greatest path, as
    the batch job does; undecodable pages go to the quarantine.
    """
    pending = os.path.join(out_dir, "pending")
    rows = os.path.join(out_dir, "rows")
    cols = ["path", "modified_at", "length", "content"]
    name = F.substring_index("path", "/", -1)

    def process(new: DataFrame, key: int) -> None:
        man = manifests() if callable(manifests) else manifests
        batches = [int(n.removeprefix("batch=")) for n in child_names(spark, rows) if n.startswith("batch=")]
        before = max((b for b in batches if b < min(key, SETTLE_BASE)), default=None)
        if before is not None:
            new = new.unionByName(spark.read.parquet(f"{pending}/{before % 2}"))
        new = new.withColumn("_name", name)
        listed = man.join(new.select(F.col("_name").alias("filename")).distinct(), "filename", "left_semi")
        _write_batch(listing_rows(listed, new.drop("_name"), profile), rows, key)
        if key >= SETTLE_BASE:
            return  # the next run's first batch goes on from the last batch's version
        waiting = new.select(F.col("_name").alias("filename")).join(man.select("filename"), "filename", "left_anti")
        new.where(may_be_in(waiting, F.col("_name"))).select(*cols).write.mode("overwrite").parquet(f"{pending}/{key % 2}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*cols).persist()
        try:
            process(new, batch_id)
        finally:
            new.unpersist()

    run_stream(stream_source(spark, archive_path, "page_archive", max_files), handle,
               os.path.join(out_dir, "checkpoint"), trigger)
    if trigger == "available" and exists(spark, pending):
        empty = spark.createDataFrame([], SCHEMAS["page_archive"]).select(*cols)
        process(empty, SETTLE_BASE + time.time_ns() // 1000)
    return listing_from_store(spark, rows)


def listing_from_store(spark: SparkSession, rows_path: str) -> DataFrame:
    """Per id, the stored row of the greatest path; good rows presented."""
    rows = spark.read.parquet(rows_path).drop("batch")
    cols = [c for c in rows.columns if c not in ("id", "path")]
    best = rows.groupBy("id").agg(F.max(F.struct("path", *cols)).alias("b"))
    latest = best.select("id", F.col("b.path").alias("path"), *[F.col("b")[c].alias(c) for c in cols])
    good, _bad = split_errors(latest)
    return present_table(good)


# ---- running totals of recorded attempts ----------------------------------------

def stream_fetch_status(spark: SparkSession, responses_path: str, out_dir: str,
                        trigger: str | None = "available", max_files: int | None = None) -> DataFrame:
    """Per attempt: rows, successes (status below 400) and errors, with
    identical repeated rows counted once.

    A streaming ``dropDuplicates`` on (url, attempt) keeps one state entry per
    key; the totals are a streaming aggregate in complete mode written to a
    table that each batch replaces.
    """
    src = stream_source(spark, responses_path, "responses", max_files)
    ok = F.coalesce(F.col("http_status") < 400, F.lit(False))
    totals = (src.dropDuplicates(["url", "attempt"]).groupBy("attempt")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(ok).alias("n_success"),
                   F.count_if(~ok).alias("n_error")))
    out = os.path.join(out_dir, "totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    w = (totals.writeStream.outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    if trigger == "available":
        w.trigger(availableNow=True).start().awaitTermination()
    else:
        w.start()
    return spark.read.parquet(out)


# ---- crawl stop points and link numbering from arriving snapshots ---------------

def _crawl_stores(spark: SparkSession, snapshots_path: str, searches: DataFrame | None,
                  out_dir: str, profile: SiteProfile, trigger: str | None,
                  max_files: int | None, number_links: bool,
                  then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Shared stream: page summaries per batch, then the cut (and the
    per-crawl link numbering) of every crawl the batch touched. ``then`` gets
    each batch after that."""
    states = os.path.join(out_dir, "states")
    cut = os.path.join(out_dir, "cut")
    local = os.path.join(out_dir, "local_links")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(CR.page_states(batch, profile), states, batch_id)
        touched = spark.read.parquet(os.path.join(states, f"batch={batch_id}")).select("crawl_id").distinct()
        pages = (spark.read.parquet(states).drop("batch").join(touched, "crawl_id", "left_semi")
                 .dropDuplicates(["crawl_id", "seq"]))
        kept = CR.cut_crawl(pages, searches, profile)
        _write_batch(kept.select("crawl_id", "seq", "stop_reason", "links"), cut, batch_id)
        if number_links:
            kept = spark.read.parquet(os.path.join(cut, f"batch={batch_id}"))
            numbered = index_within(CR.number_urls(kept), "crawl_id", "id", "local_id")
            _write_batch(numbered.drop("id"), local, batch_id)
        if then:
            then(batch, batch_id)

    run_stream(stream_source(spark, snapshots_path, "result_snapshots", max_files), handle,
               os.path.join(out_dir, "checkpoint"), trigger)


def stream_crawl_cut(spark: SparkSession, snapshots_path: str, searches: DataFrame | None,
                     out_dir: str, profile: SiteProfile = DEFAULT_PROFILE,
                     trigger: str | None = "available", max_files: int | None = None) -> DataFrame:
    """Kept pages and stop reason of every crawl, maintained while snapshots
    arrive late, repeated or out of order."""
    _crawl_stores(spark, snapshots_path, searches, out_dir, profile, trigger, max_files, False)
    return latest_batch(spark.read.parquet(os.path.join(out_dir, "cut")), "crawl_id").select(
        "crawl_id", "seq", "stop_reason")


def stream_url_numbering(spark: SparkSession, snapshots_path: str, searches: DataFrame | None,
                         out_dir: str, profile: SiteProfile = DEFAULT_PROFILE,
                         trigger: str | None = "available", max_files: int | None = None) -> DataFrame:
    """Gap-free numbered links of all crawls, maintained while snapshots
    arrive; the lists are written once the available input is processed.

    Each crawl keeps local ids 1..n; a global id is the crawl's local id plus
    the number of links of all earlier crawls (a prefix sum over one row per
    crawl), so a late crawl only shifts offsets, not stored rows.
    """
    _crawl_stores(spark, snapshots_path, searches, out_dir, profile, trigger, max_files, True)
    # a crawl's latest batch is told by its pages: it may have left the crawl without links
    last = spark.read.parquet(os.path.join(out_dir, "cut")).groupBy("crawl_id").agg(F.max("batch").alias("batch"))
    local = (spark.read.parquet(os.path.join(out_dir, "local_links"))
             .join(last, ["crawl_id", "batch"], "left_semi").drop("batch"))
    counts = local.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n"))
    offsets = running(counts, ["crawl_id"], F.col("n"), "sum", "offset", inclusive=False)
    out = local.join(offsets.select("crawl_id", "offset"), "crawl_id").select(
        "crawl_id", (F.col("offset") + F.col("local_id")).alias("id"), "url")
    path = os.path.join(out_dir, "numbered")
    out.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    write_url_list(result, os.path.join(out_dir, "lists"), list_col="crawl_id")
    return result


def stream_silent_crawls(spark: SparkSession, snapshots_path: str, searches: DataFrame | None,
                         out_dir: str, profile: SiteProfile = DEFAULT_PROFILE,
                         trigger: str | None = "available", max_files: int | None = None,
                         minutes: int = 15) -> DataFrame:
    """Crawls that fell silent before their end, with the last page to resume from.

    A crawl is silent when the newest capture of any crawl is more than
    ``minutes`` later than its own newest one and nothing has stopped it. Every batch
    writes the alarms that then stand to ``out_dir/alarms``, so they can be read while the
    stream runs; a later visit withdraws one. The state is one row per crawl. Each
    batch writes it anew in place of the version before the last, so a repeated batch
    finds the version that it started from.
    """
    state, alarms = os.path.join(out_dir, "crawls"), os.path.join(out_dir, "alarms")
    columns = ["crawl_id", "last_seq", "last_url", "silent_since"]

    def update(batch: DataFrame, batch_id: int) -> None:
        cut = spark.read.parquet(os.path.join(out_dir, "cut", f"batch={batch_id}"))
        reasons = cut.groupBy("crawl_id").agg((F.max("stop_reason") == "exhausted").alias("going_on"))
        rows = (batch.groupBy("crawl_id").agg(F.max(F.struct("seq", "url")).alias("last"), F.max("captured_at").alias("at"))
                .join(reasons, "crawl_id").withColumn("batch", F.lit(batch_id)))
        if batch_id:
            rows = rows.unionByName(spark.read.parquet(f"{state}/{(batch_id - 1) % 2}"))
        rows.groupBy("crawl_id").agg(
            F.max("last").alias("last"), F.max("at").alias("at"), F.max_by("going_on", "batch").alias("going_on"),
            F.max("batch").alias("batch")).write.mode("overwrite").parquet(f"{state}/{batch_id % 2}")
        crawls = spark.read.parquet(f"{state}/{batch_id % 2}")
        clock = crawls.agg(F.max("at").alias("clock"))
        silent = crawls.join(F.broadcast(clock), F.col("going_on") & (
            F.col("at") < F.col("clock") - F.make_dt_interval(mins=F.lit(minutes))))
        _write_batch(silent.select("crawl_id", F.col("last.seq").alias("last_seq"), F.col("last.url").alias("last_url"),
                                   F.col("at").alias("silent_since")), alarms, batch_id)

    _crawl_stores(spark, snapshots_path, searches, out_dir, profile, trigger, max_files, False, update)
    newest = max((int(n.removeprefix("batch=")) for n in child_names(spark, alarms) if n.startswith("batch=")), default=None)
    if newest is None:
        return spark.createDataFrame([], "crawl_id string, last_seq int, last_url string, silent_since timestamp")
    return spark.read.parquet(os.path.join(alarms, f"batch={newest}")).select(*columns)


# DuckDB SQL stating the final result of stream_fetch_status.
STREAM_FETCH_STATUS_SQL = r"""
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url, attempt ORDER BY response_id) AS k
    FROM responses) WHERE k = 1
)
SELECT attempt, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE coalesce(http_status < 400, false))::BIGINT AS n_success,
       count(*) FILTER (WHERE NOT coalesce(http_status < 400, false))::BIGINT AS n_error
FROM r GROUP BY attempt
"""
