"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from storepulse import cli
from storepulse.plans import footfall


def test_run_writes_the_result(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "late")
    assert cli.main(["run", "late_readings", "--tables", sf_small, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    direct = footfall.late_readings(spark, sf_small)
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0


def test_unknown_job_is_refused(spark, sf_small):
    assert cli.main(["run", "no_such_job", "--tables", sf_small, "--out", "unused"], spark=spark) == 2


def test_readme_lists_every_job():
    readme = open(os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md")).read()
    missing = [name for name in cli.jobs() if f"`{name}`" not in readme]
    assert not missing
