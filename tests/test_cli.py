"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from gleaner.__main__ import jobs, main
from gleaner.plans import catalog as C


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "listing_table" in listed and "crawl_report" in listed
    assert sorted(listed) == sorted(jobs())


def test_writes_a_job_result(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "coverage")
    assert main(["listing_coverage", sf001, out]) == 0
    written = spark.read.parquet(out).collect()
    assert [tuple(r) for r in written] == [tuple(r) for r in C.listing_coverage(spark, sf001).collect()]
