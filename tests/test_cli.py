"""The command-line runner lists jobs and runs one."""

from __future__ import annotations

import tempfile

from strata.__main__ import main


def test_list_and_run(spark, small_dir, capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "report_customers" in names and "quality_scorecard" in names
    out = tempfile.mkdtemp(prefix="cli-") + "/key_metrics"
    main(["key_metrics", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == 7
