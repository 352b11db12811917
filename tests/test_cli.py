import os

import pytest
from pyspark.errors import AnalysisException

from playlake.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    jobs = available_jobs()
    assert "snapshot_audio_profile" in jobs and "listening_sessions" in jobs
    assert all(name in out for name in jobs)


def test_runs_a_job_into_a_new_folder_and_never_replaces(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "profile")
    assert main(["run", "snapshot_audio_profile", "--tables", sf001, "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(AnalysisException):
        main(["run", "snapshot_audio_profile", "--tables", sf001, "--out", out, "--master", "local[2]"])


def test_unknown_job_is_refused():
    assert main(["run", "no_such_job", "--tables", "x", "--out", "y"]) == 2
