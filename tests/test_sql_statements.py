"""Jobs whose result is stated in SQL, compared with DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from gleaner.operators import crawl as CR
from gleaner.operators import fetch as FE
from gleaner.operators import pairing as PA
from gleaner.operators import urls as UR
from gleaner.plans import catalog as C
from gleaner.sources import archive as AR
from gleaner.streaming import jobs as ST

def _fetch_sql(rule: str, tail: str) -> str:
    return UR.URL_LINES_PARSED_SQL + FE.FETCH_SQL_TEMPLATE.format(attempt=1, rule=rule) + tail


STATED = {
    "read_url_list": (C.read_url_list, UR.READ_URL_LIST_SQL),
    "url_list_rejects": (C.url_list_rejects, UR.URL_LIST_REJECTS_SQL),
    "url_occurrences": (C.url_occurrences, UR.URL_OCCURRENCES_SQL),
    "fetch_status_counts": (C.fetch_status_counts,
                            UR.URL_LINES_PARSED_SQL + FE.FIRST_ATTEMPT_SQL + FE.FETCH_STATUS_COUNTS_SQL_TAIL),
    "fetch_failure_report": (C.fetch_failure_report,
                             UR.URL_LINES_PARSED_SQL + FE.FIRST_ATTEMPT_SQL + FE.FETCH_FAILURE_REPORT_SQL_TAIL),
    "search_overlap": (C.search_overlap, UR.SEARCH_OVERLAP_SQL),
    "snapshot_quality": (C.snapshot_quality, CR.SNAPSHOT_QUALITY_SQL),
    "plan_listing_urls": (C.plan_listing_urls, CR.PLAN_LISTING_URLS_SQL),
    "write_url_list": (C.write_url_list, UR.WRITE_URL_LIST_SQL),
    "quick_names": (C.quick_names, FE.QUICK_NAMES_SQL),
    "read_manifest": (C.read_manifest, AR.READ_MANIFEST_SQL),
    "manifest_reconcile": (C.manifest_reconcile, PA.MANIFEST_RECONCILE_SQL),
    "fetch_pages": (C.fetch_pages, _fetch_sql(FE.LENIENT_SQL, FE.FETCH_PAGES_SQL_TAIL)),
    "download_archive": (C.download_archive, _fetch_sql(FE.LENIENT_SQL, FE.DOWNLOAD_ARCHIVE_SQL_TAIL)),
    "error_samples": (C.error_samples, _fetch_sql(FE.LENIENT_SQL, FE.ERROR_SAMPLES_SQL_TAIL)),
    "retry_queue": (C.retry_queue, _fetch_sql(FE.STRICT_SQL, FE.RETRY_QUEUE_SQL_TAIL)),
    "retry_until_settled": (C.retry_until_settled,
                            _fetch_sql(FE.LENIENT_SQL, FE.RETRY_UNTIL_SETTLED_SQL_TAIL)),
    "write_manifest": (C.write_manifest, _fetch_sql(FE.LENIENT_SQL, FE.WRITE_MANIFEST_SQL_TAIL)),
    "write_page_archive": (C.write_page_archive,
                           _fetch_sql(FE.LENIENT_SQL, FE.WRITE_PAGE_ARCHIVE_SQL_TAIL)),
    "merge_attempts": (C.merge_attempts, _fetch_sql(FE.STRICT_SQL, FE.MERGE_ATTEMPTS_SQL_TAIL)),
    "resume_download": (C.resume_download, _fetch_sql(FE.LENIENT_SQL, FE.DOWNLOAD_ARCHIVE_SQL_TAIL)),
    "stream_fetch_status": (C.stream_fetch_status, ST.STREAM_FETCH_STATUS_SQL),
    "read_page_files": (C.read_page_files, AR.READ_PAGE_FILES_SQL),
    "attach_pages": (C.attach_pages, PA.ATTACH_PAGES_SQL),
    "split_errors": (C.split_errors, PA.SPLIT_ERRORS_SQL),
    "extraction_status_counts": (C.extraction_status_counts, PA.EXTRACTION_STATUS_COUNTS_SQL),
    "quarantine_report": (C.quarantine_report, PA.QUARANTINE_REPORT_SQL),
}


def _duck(folder):
    con = duckdb.connect()
    for t in ["searches", "result_snapshots", "url_lines", "responses", "page_archive", "manifests",
              "field_specs"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(STATED))
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, sample, name):
    folder = f"{data_dir}/{sample}"
    job, sql = STATED[name]
    ours = sorted(map(tuple, job(spark, folder).collect()), key=repr)
    theirs = sorted(map(tuple, _duck(folder).sql(sql).fetchall()), key=repr)
    assert ours == theirs
