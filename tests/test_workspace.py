"""The shared folder jobs write into."""

from __future__ import annotations

from farelens.sources.workspace import fresh_folder, shared_root


def test_fresh_folders_live_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/farelens/job-") and second.startswith(f"{root}/farelens/job-")
    assert spark.sparkContext.getCheckpointDir() is not None
