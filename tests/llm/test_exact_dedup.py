"""Exact duplicates: SQL over whole tables, and odd rows with known answers."""

from __future__ import annotations

import os

import pytest

from strata.llm.exact_dedup import (EXACT_DUPLICATES_SQL, exact_duplicates,
                                    exact_duplicates_job)
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    folder = os.path.join(data_root(), folder)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder}")
    assert_same_rows(exact_duplicates_job(spark, folder), duck(folder), EXACT_DUPLICATES_SQL)


def test_odd_rows(spark):
    long = "word, " * 20_000
    rows = [(1, "a b"), (2, "a  b"), (3, "ab"), (4, None), (5, ""), (6, " \n"), (7, long),
            (8, long + "x"), (9, long.replace(" ", "\n")), (None, "ab"), (None, "lone"),
            (10, "same"), (10, "same")]
    documents = spark.createDataFrame([(i, t, i, "x") for i, t in rows],
                                      "doc_id long, text string, keep_id long, recipe string")
    found = exact_duplicates(documents).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {
        (1, 2, 4), (2, 2, 4), (3, 2, 4), (None, 2, 4), (4, 6, 3), (5, 6, 3), (6, 6, 3),
        (7, 7, 2), (9, 7, 2), (8, 8, 1), (None, None, 1), (10, 10, 2)}
    assert sorted(str(r.doc_id) for r in found if r.kept) == ["10", "2", "6", "7", "8", "None"]


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
