"""The summary reports agree with the jobs they summarise."""

from __future__ import annotations

from pyspark.sql import functions as F

from gleaner.plans import catalog as C


def test_quarantine_report_matches_quarantines(spark, odd):
    report = {(r["job"], r["reason"]): r["n_pages"] for r in C.quarantine_report(spark, odd).collect()}
    listing_bad = C.extraction_status_counts(spark, odd).first()["n_error"]
    assert report.get(("listing", "undecodable"), 0) == listing_bad
    bad = C.split_errors(spark, odd)
    missing = bad.where(F.col("error") == "missing file").count()
    assert report.get(("profile", "missing_file"), 0) == missing
    assert report.get(("contact", "undecodable"), 0) + report.get(("contact", "missing_file"), 0) == bad.count()


def test_contact_coverage_counts_table_rows(spark, sf001):
    cov = C.contact_coverage(spark, sf001).first()
    table = C.contact_table(spark, sf001)
    assert cov["n_rows"] == table.count()
    assert cov["with_email"] == table.where(F.col("email") != "Не указано").count()


def test_search_outcome_is_consistent(spark, sf001):
    out = {r["crawl_id"]: r for r in C.search_outcome(spark, sf001).collect()}
    searches = C.plan_listing_urls(spark, sf001).select("crawl_id").distinct().count()
    assert len(out) >= searches
    kept = C.cut_crawl(spark, sf001).groupBy("crawl_id").count().collect()
    for r in kept:
        assert out[r["crawl_id"]]["pages_kept"] == r["count"]
    for r in out.values():
        assert r["n_downloaded"] + r["n_failed"] == r["n_links"]
        assert r["query"] == " ".join(r["query"].split()) and r["query"] == r["query"].lower()
    links = C.number_urls(spark, sf001).groupBy("crawl_id").count().collect()
    assert {r["crawl_id"]: r["count"] for r in links} == \
        {k: v["n_links"] for k, v in out.items() if v["n_links"]}
