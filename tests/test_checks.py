"""Schema validation, profiles and the refresh's stage retry, on rows built here."""

from __future__ import annotations

import pytest

from strata.operators.profiling import profile_columns, profile_shape
from strata.plans import refresh


def test_profiles_count_nulls_and_nan(spark):
    df = spark.createDataFrame([("a", 1.0, 1), (None, float("nan"), None), ("", None, 3)],
                               "s string, d double, i int")
    shape = profile_shape({"t": df}).first()
    assert (shape.table_name, shape.n_rows, shape.n_columns) == ("t", 3, 3)
    cols = {r.column_name: (r.ordinal, r.data_type, r.nullable, r.n_null)
            for r in profile_columns({"t": df}).collect()}
    assert cols == {"s": (1, "string", True, 1), "d": (2, "double", True, 2),
                    "i": (3, "int", True, 1)}


def test_a_failed_stage_is_retried_once():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("transient")

    refresh.run_stage("raw", flaky)
    assert len(calls) == 2

    def broken():
        calls.append(1)
        raise RuntimeError("permanent")

    calls.clear()
    with pytest.raises(RuntimeError):
        refresh.run_stage("raw", broken)
    assert len(calls) == 2
