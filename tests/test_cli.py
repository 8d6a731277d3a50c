"""The command line runs named queries and jobs."""

from __future__ import annotations

import os

import pytest

from thermograph.__main__ import main


def test_query_command_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "survival")
    main(["query", "male_survival_vs_temp", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 12


def test_unknown_query_is_an_error(sf0001, scratch):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--tables", sf0001, "--out", os.path.join(scratch, "x")])
