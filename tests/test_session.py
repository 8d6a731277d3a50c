"""Working folders come from the session's checkpoint folder and are fresh per run."""

from __future__ import annotations

import re

from thermograph.session import fresh_folder, join_path, local_path, run_id, work_root


def test_work_root_is_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root and root == spark.sparkContext.getCheckpointDir()


def test_fresh_folders_are_unique_and_under_the_root(spark):
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b
    assert a.startswith(work_root(spark).rstrip("/") + "/thermograph/job/")


def test_run_id_is_sortable_time_with_suffix():
    assert re.fullmatch(r"\d{4}_\d{2}_\d{2}_\d{2}_\d{2}_\d{2}_[0-9a-f]{8}", run_id())


def test_paths_keep_their_scheme():
    assert join_path("hdfs://nn/base/", "/a/", "b") == "hdfs://nn/base/a/b"
    assert local_path("file:/tmp/x") == "/tmp/x" and local_path("file:///tmp/x") == "/tmp/x"
