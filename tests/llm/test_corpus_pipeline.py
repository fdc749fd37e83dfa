"""The pipeline stage by stage over the given tables and over odd rows."""

from __future__ import annotations

import os

import pytest
from strata.llm.shingle_join import near_duplicate_components, without_near_duplicates

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ,
                                reason="TOKENIZER_DIR names no folder")


def test_one_row_of_each_component_stays(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(1, base), (1, base), (2, base + " more"), (None, base), (None, "other words here"),
            (None, "other words here"), (None, "third text"), (4, None), (4, None), (5, "")]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                      "doc_id long, text string, row_key int, document string")
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, base), (None, "other words here"), (None, "third text"), (4, None), (4, None), (5, "")],
        key=str)
