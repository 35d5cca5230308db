"""The shared scratch folder comes from the session's checkpoint setting."""

from __future__ import annotations

from strata.session import run_dir, shared_dir


def test_shared_dir_uses_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    first, second = run_dir(spark, "x"), run_dir(spark, "x")
    assert first != second and first.startswith(configured.rstrip("/") + "/x-")
