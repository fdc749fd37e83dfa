"""Line removal: SQL over whole tables, a brute-force version over odd rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm.line_dedup import (LINE_COLUMNS, REPEATED_LINES_SQL, _first_occurrences,
                                   remove_repeated_lines, repeated_lines_job)
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    folder = os.path.join(data_root(), folder)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder}")
    assert_same_rows(repeated_lines_job(spark, folder), duck(folder), REPEATED_LINES_SQL)


def brute_force(rows, min_chars, min_documents):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    return sorted(((doc_id, text if text is None else "\n".join(
        line for line in text.split("\n")
        if len(key(line)) < min_chars or len(holders[key(line)]) < min_documents
        or doc_id == max(holders[key(line)]))) for doc_id, text in rows), key=str)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    lines = [f"{'Ä' * (i % 7)}line {i}" for i in range(60)] + ["", " ", "\tthe very common line "]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)) + lines[-1:] * (i % 3)))
            for i in range(300)]
    rows += [(None, lines[-1]), (None, "\n".join(lines)), (7, lines[-1]), (400, None), (401, "")]
    rows += [(402, "\n".join(lines * 200))]
    documents = spark.createDataFrame([(i, t, "a", 1) for i, t in rows],
                                      "doc_id long, text string, row_key string, hash int")
    cleaned = remove_repeated_lines(documents, min_chars=7, min_documents=5)
    assert cleaned.columns == documents.columns
    found = sorted(((r.doc_id, r.text) for r in cleaned.collect()), key=str)
    assert found == brute_force(rows, 7, 5)


@pytest.mark.parametrize("batch_rows", [1, 2, 7, 1000])
def test_one_partition_settles_its_inner_lines(batch_rows):
    """Lines 1 to 9 with that many documents each, in batches of any size."""
    rows = [(line, 0, doc, doc, position) for line in range(1, 10)
            for doc in range(line, 0, -1) for position in range(2)]
    batches = [pa.RecordBatch.from_arrays(
        [pa.array(column) for column in zip(*rows[i:i + batch_rows])], LINE_COLUMNS)
        for i in range(0, len(rows), batch_rows)]
    out = [row for batch in _first_occurrences(5)(iter(batches)) for row in batch.to_pylist()]
    settled = {(r["hash"], r["doc"]) for r in out if r["settled"]}
    assert settled == {(line, doc) for line in range(5, 10) for doc in range(1, line)}
    assert {r["hash"] for r in out if not r["settled"]} == {1}


def test_only_texts_that_lose_lines_move(spark):
    """Rows that keep all lines stay with those they were read with, also where
    nothing is small enough to broadcast."""
    own = F.concat(F.lit("a line that only this one of the documents has, number "), F.col("id"))
    shared = F.lit("\na line that every tenth of the documents has as well")
    documents = spark.range(0, 400, numPartitions=4).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 == 0, F.concat(own, shared)).otherwise(own).alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = (remove_repeated_lines(documents)
                .select("doc_id", "text", F.spark_partition_id().alias("place")).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.doc_id for r in rows) == list(range(400))
    assert [r.doc_id for r in rows if "\n" in r.text] == [390]
    origins = defaultdict(set)
    for row in rows:
        if row.doc_id % 10:
            origins[row.place].add(row.doc_id // 100)
    assert sorted(map(list, origins.values())) == [[0], [1], [2], [3]]


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert remove_repeated_lines(empty).count() == 0
