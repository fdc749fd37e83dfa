"""Session helpers: the shared checkpoint folder and concurrent independent actions."""

from __future__ import annotations

import pytest

from strata.session import checkpoint_root, run_folder, run_independent


def test_run_independent_returns_results_by_name_and_raises_failures():
    assert run_independent({"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}
    assert run_independent({"only": lambda: "x"}) == {"only": "x"}
    finished = []

    def ok():
        finished.append("ok")
        return 1

    def boom():
        raise RuntimeError("boom")

    with pytest.raises(RuntimeError):
        run_independent({"bad": boom, "good": ok})
    assert finished == ["ok"]


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(f"{root}/strata/job/")
