"""Named jobs over a harvest folder.

Each function takes a SparkSession and the folder holding the harvest tables
(``<table>.parquet``; see :mod:`gleaner.sources.tables`) and returns a
DataFrame.  Jobs that write files (CSV, URL lists, archives, manifests) write
into a fresh folder under the session's checkpoint root and return what they
wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import crawl as CR
from gleaner.operators import drift as DR
from gleaner.operators import extract as X
from gleaner.operators import fetch as FE
from gleaner.operators import html as H
from gleaner.operators import pairing as P
from gleaner.operators import recrawl as RC
from gleaner.operators import report as R
from gleaner.operators import specs as SP
from gleaner.operators import urls as UR
from gleaner.plans import collect as CO
from gleaner.plans import download as D
from gleaner.plans import profile as PR
from gleaner.plans import refresh as RF
from gleaner.plans import repair as RP
from gleaner.plans import listing as L
from gleaner.plans import new_venues as NV
from gleaner.profile import DEFAULT_PROFILE
from gleaner.session import stored, work_dir
from gleaner.sources import archive as A
from gleaner.sources import csv as C
from gleaner.sources import urllist as U
from gleaner.sources.tables import Harvest, read_table, table_path
from gleaner.streaming import jobs as ST


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files as page rows (read_page_files)."""
    return A.read_page_files(Harvest(spark, folder).page_archive)


def _listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted listing values of the readable paired pages (no placeholders)."""
    h = Harvest(spark, folder)
    good, _bad = P.split_errors(L.listing_rows(h.manifests, h.page_archive))
    return good


# ---- files and pairing -------------------------------------------------------

def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    return _pages(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return A.select_manifest(Harvest(spark, folder).manifests)


def attach_pages(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return P.attach_pages(h.manifests, h.page_archive, "skip")


def split_errors(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    _good, bad = P.split_errors(P.attach_pages(h.manifests, h.page_archive, "error"))
    return bad


def manifest_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return P.manifest_reconcile(h.manifests, h.page_archive)


def validate_manifest_names(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return P.validate_manifest_names(h.manifests, h.page_archive)


# ---- page structure and fields ----------------------------------------------

def head_fields(spark: SparkSession, folder: str) -> DataFrame:
    return H.head_fields(_pages(spark, folder))


def meta_tags(spark: SparkSession, folder: str) -> DataFrame:
    return H.meta_tags(_pages(spark, folder))


def meta_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return H.meta_key_counts(H.meta_tags(_pages(spark, folder)))


def quick_names(spark: SparkSession, folder: str) -> DataFrame:
    return H.quick_names(Harvest(spark, folder).responses)


def split_titles(spark: SparkSession, folder: str) -> DataFrame:
    return X.split_titles(_pages(spark, folder))


def description_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return X.description_metrics(_pages(spark, folder))


def og_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return X.og_metrics(_pages(spark, folder))


def merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return X.merge_metrics(_pages(spark, folder))


def extract_categories(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_categories(_pages(spark, folder))


def extract_phones_raw(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_phones(_pages(spark, folder), "raw")


def extract_phones_digits(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_phones(_pages(spark, folder), "digits")


# ---- the listing table and its reports ---------------------------------------

def listing_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole listing job (CSV, quarantine, counts) and return the table."""
    h = Harvest(spark, folder)
    out = L.run_listing_job(spark, h.manifests, h.page_archive, work_dir(spark, "listing"))
    return out["table"]


def present_table(spark: SparkSession, folder: str) -> DataFrame:
    return L.present_table(_listing_rows(spark, folder))


def listing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return L.coverage(_listing_rows(spark, folder))


def extraction_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    pages = P.pair_pages(h.manifests, h.page_archive, lambda f: f.select("path", "filename", "error"), "skip",
                         manifest_cols=("id", "filename"))
    return L.status_counts(pages)


def preview_listings(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    table = L.present_table(_listing_rows(spark, folder))
    return table.orderBy("id").limit(n).select("id", "name", "address", "phone", "rating")


def write_table_csv(spark: SparkSession, folder: str) -> DataFrame:
    table = L.present_table(_listing_rows(spark, folder))
    path = os.path.join(work_dir(spark, "listing-csv"), "csv")
    if not C.write_table_csv(table, path, DEFAULT_PROFILE.listing_labels):
        return spark.createDataFrame([], table.schema)
    return C.read_table_csv(spark, path, L.LISTING_COLUMNS, {"id": "bigint"})


def listing_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return R.listing_numeric(_listing_rows(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_counts(_listing_rows(spark, folder))


def category_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_rating_summary(_listing_rows(spark, folder))


def archive_folder_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return R.archive_folder_coverage(_listing_rows(spark, folder))


def venue_latest(spark: SparkSession, folder: str) -> DataFrame:
    return R.venue_latest(_listing_rows(spark, folder))


def venue_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return R.venue_occurrences(_listing_rows(spark, folder))


def approx_check_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_check_quantiles(_listing_rows(spark, folder))



# ---- URL lists -----------------------------------------------------------------

def _urls(spark: SparkSession, folder: str) -> DataFrame:
    return U.read_url_list(Harvest(spark, folder).url_lines)


def read_url_list(spark: SparkSession, folder: str) -> DataFrame:
    return _urls(spark, folder)


def url_list_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return U.url_list_rejects(Harvest(spark, folder).url_lines)


def write_url_list(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "url-lists"), "lists")
    U.write_url_list(_urls(spark, folder), path)
    return U.written_lines(spark, path)


def url_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return UR.url_occurrences(_urls(spark, folder))


def approx_distinct_venues(spark: SparkSession, folder: str) -> DataFrame:
    return UR.approx_distinct_venues(_urls(spark, folder))


def approx_top_venues(spark: SparkSession, folder: str) -> DataFrame:
    return UR.approx_top_venues(_urls(spark, folder))


# ---- fetching ------------------------------------------------------------------

FETCH_COLUMNS = ["id", "url", "final_url", "http_status", "html", "status", "error"]


def fetch_pages(spark: SparkSession, folder: str, attempt: int = 1, rule: str = "lenient") -> DataFrame:
    h = Harvest(spark, folder)
    return FE.fetch_pages(_urls(spark, folder), h.responses, attempt, rule).select(*FETCH_COLUMNS)


def download_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Run the download job (archive, manifest, totals) and return its results."""
    h = Harvest(spark, folder)
    return D.run_download(spark, _urls(spark, folder), h.responses,
                          work_dir(spark, "download"))["results"]


def resume_download(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    out = D.resume_download(spark, _urls(spark, folder), h.responses, work_dir(spark, "resume"))
    return out["results"]


def _first_attempt(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return FE.fetch_pages(_urls(spark, folder), h.responses, 1, "lenient")


def fetch_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return FE.status_totals(_first_attempt(spark, folder))


def error_samples(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return FE.error_samples(_first_attempt(spark, folder), n)


def fetch_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return FE.fetch_failure_report(_first_attempt(spark, folder))


def retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    return FE.retry_queue(_urls(spark, folder), Harvest(spark, folder).responses)


def merge_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return FE.merge_attempts(_urls(spark, folder), Harvest(spark, folder).responses)


def retry_until_settled(spark: SparkSession, folder: str) -> DataFrame:
    return FE.retry_until_settled(_urls(spark, folder), Harvest(spark, folder).responses)


def write_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "archive"), "archive")
    A.write_page_archive(_first_attempt(spark, folder), path)
    return spark.read.parquet(path)


def write_manifest(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "manifest"), "manifest")
    ok = FE.with_archive_names(_first_attempt(spark, folder)).where("status = 'success'")
    A.write_manifest(ok, path)
    return spark.read.schema("id bigint, filename string, url string, quick_name string").json(path)


# ---- crawls --------------------------------------------------------------------

def _states(spark: SparkSession, folder: str) -> DataFrame:
    return CR.page_states(Harvest(spark, folder).result_snapshots)


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return CR.cut_crawl(CR.page_states(h.result_snapshots), h.searches)


def harvest_links(spark: SparkSession, folder: str) -> DataFrame:
    return CR.harvest_links(_states(spark, folder))


def listing_state(spark: SparkSession, folder: str) -> DataFrame:
    return CR.listing_state(_states(spark, folder))


def top_links(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return CR.top_links(CR.harvest_links(_states(spark, folder)), k)


def detect_stalls(spark: SparkSession, folder: str) -> DataFrame:
    return CR.detect_stalls(_states(spark, folder)).select(
        "crawl_id", "seq", "first_href", "repeat_count", "stalled")


def cut_crawl(spark: SparkSession, folder: str) -> DataFrame:
    return _kept(spark, folder).select("crawl_id", "seq", "stop_reason")


def crawl_progress(spark: SparkSession, folder: str) -> DataFrame:
    return CR.crawl_progress(_kept(spark, folder))


def number_urls(spark: SparkSession, folder: str) -> DataFrame:
    return CR.number_urls(_kept(spark, folder))


def estimate_depth(spark: SparkSession, folder: str) -> DataFrame:
    return CR.estimate_depth(_states(spark, folder))


def crawl_report(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    states = CR.page_states(h.result_snapshots)
    path = os.path.join(work_dir(spark, "crawl-states"), "states")
    states.write.mode("overwrite").parquet(path)
    states = spark.read.parquet(path)
    return CR.crawl_report(states, CR.cut_crawl(states, h.searches))


def plan_listing_urls(spark: SparkSession, folder: str) -> DataFrame:
    return CR.plan_listing_urls(Harvest(spark, folder).searches)


def snapshot_quality(spark: SparkSession, folder: str) -> DataFrame:
    return CR.snapshot_quality(Harvest(spark, folder).result_snapshots)


def collect_url_list(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return CO.collect_url_list(spark, h.result_snapshots, h.searches, work_dir(spark, "collect"))


def collect_and_download(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return CO.collect_and_download(spark, h.result_snapshots, h.searches, h.responses,
                                   work_dir(spark, "collect-download"))["results"]


def redirect_report(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    links = CR.number_urls(CR.cut_crawl(CR.page_states(h.result_snapshots), h.searches))
    res = CO.fetch_links(links, h.responses)
    harvested = links.select("id", F.col("url").alias("requested_url"))
    ok = res.where(F.col("status") == "success").select("id", "final_url", "attempts")
    return (ok.join(harvested, "id")
            .where(~F.col("final_url").eqNullSafe(F.col("requested_url")))
            .select("id", "requested_url", "final_url", "attempts"))


def search_to_listing(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return CO.search_to_listing(spark, h.result_snapshots, h.searches, h.responses,
                                work_dir(spark, "search-listing"))["table"]


# ---- rule-driven fields ---------------------------------------------------------

def reextract_fields(spark: SparkSession, folder: str, spec: str = "extra") -> DataFrame:
    h = Harvest(spark, folder)
    return SP.extract_fields(_pages(spark, folder), SP.read_specs(h.field_specs, spec))


def body_fields(spark: SparkSession, folder: str) -> DataFrame:
    return PR.body_fields(_pages(spark, folder), Harvest(spark, folder).field_specs).select(
        "filename", "id", "name", "address", "rating", "reviews", "schedule", "website",
        "avg_check", "category")


def contact_fields(spark: SparkSession, folder: str) -> DataFrame:
    return PR.contact_fields(_pages(spark, folder), Harvest(spark, folder).field_specs).select(
        "filename", "id", "name", "email", "instagram", "about")


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return PR.run_profile_job(spark, h.manifests, h.page_archive, h.field_specs,
                              work_dir(spark, "profile"))["table"]


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    good, _bad = P.split_errors(PR.profile_rows(h.manifests, h.page_archive, h.field_specs))
    return L.coverage(good, ("phone", "rating", "website"),
                      ("with_phone", "with_rating", "with_website"))


def contact_table(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return PR.run_contact_job(spark, h.manifests, h.page_archive, h.field_specs,
                              work_dir(spark, "contact"))["table"]


def html_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Node table of archived pages and of result snapshots, tagged by source."""
    h = Harvest(spark, folder)
    pages = _pages(spark, folder).select(
        F.lit("page_archive").alias("source"), F.col("filename").alias("page"), "html")
    snaps = h.result_snapshots.dropDuplicates(["crawl_id", "seq"]).select(
        F.lit("result_snapshots").alias("source"),
        F.concat_ws("#", "crawl_id", F.col("seq").cast("string")).alias("page"), "html")
    return H.html_nodes(pages.unionByName(snaps), ["source", "page"])


# ---- streams -------------------------------------------------------------------

def stream_listing_table(spark: SparkSession, folder: str) -> DataFrame:
    return ST.stream_listing_table(spark, table_path(folder, "page_archive"),
                                   lambda: read_table(spark, folder, "manifests"),
                                   work_dir(spark, "stream-listing"))


def stream_fetch_status(spark: SparkSession, folder: str) -> DataFrame:
    return ST.stream_fetch_status(spark, table_path(folder, "responses"),
                                  work_dir(spark, "stream-fetch"))


def stream_crawl_cut(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return ST.stream_crawl_cut(spark, table_path(folder, "result_snapshots"), h.searches,
                               work_dir(spark, "stream-cut"))


def stream_url_numbering(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return ST.stream_url_numbering(spark, table_path(folder, "result_snapshots"), h.searches,
                                   work_dir(spark, "stream-numbering"))


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return CR.crawl_frontier(CR.page_states(h.result_snapshots), h.searches)


def incremental_listing_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new store twice (build, then a no-change refresh)."""
    h = Harvest(spark, folder)
    store = work_dir(spark, "listing-store")
    RF.refresh_listing(spark, h.manifests, h.page_archive, store)
    return RF.refresh_listing(spark, h.manifests, h.page_archive, store)


# ---- further reports -------------------------------------------------------------

def contact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Contact-table rows and rows with an e-mail, an Instagram link, an about text."""
    h = Harvest(spark, folder)
    good, _bad = P.split_errors(PR.contact_rows(h.manifests, h.page_archive, h.field_specs))
    return L.coverage(good, ("email", "instagram", "about"),
                      ("with_email", "with_instagram", "with_about"))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return P.quarantine_report(h.manifests, h.page_archive)


def search_outcome(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return CO.search_outcome(spark, h.result_snapshots, h.searches, h.responses,
                             work_dir(spark, "search-outcome"))


def crawl_timing(spark: SparkSession, folder: str) -> DataFrame:
    return CR.crawl_timing(_kept(spark, folder), Harvest(spark, folder).result_snapshots)


def venue_presence(spark: SparkSession, folder: str) -> DataFrame:
    return CR.venue_presence(CR.harvest_links(_kept(spark, folder)), Harvest(spark, folder).searches)


def retry_yield(spark: SparkSession, folder: str) -> DataFrame:
    return FE.retry_yield(_urls(spark, folder), Harvest(spark, folder).responses)


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    good, _bad = P.split_errors(PR.profile_rows(h.manifests, h.page_archive, h.field_specs))
    return R.profile_numeric(good)


def venue_changes(spark: SparkSession, folder: str) -> DataFrame:
    return R.venue_changes(stored(_listing_rows(spark, folder), "venue-changes"))


def business_groups(spark: SparkSession, folder: str) -> DataFrame:
    return R.business_groups(stored(_listing_rows(spark, folder), "business-groups"))


def venue_directory(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return R.venue_directory(PR.directory_rows(_listing_rows(spark, folder), h.page_archive, h.manifests,
                                               h.field_specs))


def user_fields_table(spark: SparkSession, folder: str, spec: str = "extra") -> DataFrame:
    h = Harvest(spark, folder)
    return PR.run_user_fields_job(spark, h.manifests, h.page_archive, h.field_specs,
                                  work_dir(spark, "user-fields"), spec)["table"]


def repair_archive(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return RP.repair_archive(spark, h.manifests, h.page_archive, h.responses, work_dir(spark, "repair"))


def download_new_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads what the crawls list and the manifest lacks, into a new store of additions."""
    h = Harvest(spark, folder)
    store = work_dir(spark, "new-venues")
    links = CO.numbered_links(spark, h.result_snapshots, h.searches, store)
    return NV.download_new_venues(spark, links, h.responses, h.manifests, store)


def archive_growth(spark: SparkSession, folder: str) -> DataFrame:
    return DR.archive_growth(Harvest(spark, folder).page_archive)


def layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    return DR.layout_drift(Harvest(spark, folder).page_archive)


def business_groups_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.business_groups_report(stored(_listing_rows(spark, folder), "business-groups"))


def search_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return UR.search_overlap(_urls(spark, folder), Harvest(spark, folder).searches)


def search_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    links = stored(CR.number_urls(_kept(spark, folder)), "rank-changes")
    return RC.search_rank_changes(links, Harvest(spark, folder).searches)


def link_age_at_download(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return RC.link_age_at_download(_states(spark, folder), h.result_snapshots, h.responses)


def stream_silent_crawls(spark: SparkSession, folder: str) -> DataFrame:
    return ST.stream_silent_crawls(spark, table_path(folder, "result_snapshots"), Harvest(spark, folder).searches,
                                   work_dir(spark, "stream-silent"))
