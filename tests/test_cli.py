"""The command line lists jobs and writes a job's result."""

import tempfile

from citycams.__main__ import main
from citycams.jobs import JOBS


def test_list_names_every_job(capsys):
    main(["list"])
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_the_job_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/lane_rollup"
    main(["run", "lane_rollup", "--landing", sf0001, "--output", out])
    written = spark.read.parquet(out)
    expected = JOBS["lane_rollup"](spark, sf0001)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
