"""The command line runs a job and writes or shows its result."""

import os
import tempfile

from orderlens.__main__ import job_names, main


def test_lists_jobs_and_writes_output(spark, small_dir):
    names = job_names()
    assert "discount_by_level" in names and "clean_table" in names
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "levels")
    main(["discount_by_level", small_dir, "--out", out, "--format", "csv"])
    back = spark.read.option("header", "true").csv(out)
    assert "revenue_share_pct" in back.columns and back.count() > 0
