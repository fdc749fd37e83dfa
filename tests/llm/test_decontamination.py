"""Benchmark passages against a search that compares every window with every other."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from strata.llm.decontamination import (benchmark_overlaps, contamination_job,
                                        remove_benchmark_text)
from strata.sources.tables import read_source
from tests.conftest import data_root
from tests.llm.reference_words import words_of


def brute_force(text, items, size):
    """Positions of hit words and the ids of the items found."""
    words, hit, found = words_of(text), set(), set()
    places = {}
    for n in {min(size, len(w)) for _, w in items if w}:
        for i in range(len(words) - n + 1):
            places.setdefault(tuple(words[i:i + n]), []).append(i)
    for item_id, item in items:
        n = min(size, len(item))
        for i in range(len(item) - n + 1 if item else 0):
            for at in places.get(tuple(item[i:i + n]), []):
                hit.update(range(at, at + n))
                found.add(item_id)
    return len(words), sorted(hit), found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_on_tables(spark, folder):
    folder = os.path.join(data_root(), folder)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder}")
    items = [(r.item_id, words_of(r.text)) for r in read_source(spark, folder, "benchmark").collect()]
    expected = set()
    for r in read_source(spark, folder, "documents").collect():
        n_words, hit, found = brute_force(r.text, items, 10)
        names = ",".join(sorted(map(str, found)))
        expected.add((r.doc_id, n_words, len(hit), len(found),
                      hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    found = contamination_job(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and any(r.contaminated for r in found)


@pytest.mark.parametrize("block_bytes", [10 ** 7, 60])
def test_odd_rows_in_one_and_many_blocks(spark, block_bytes):
    rng = random.Random(5)
    # Made-up texts over few words, so that windows repeat within and across items.
    def text(n):
        return " ".join(rng.choice(["a", "B", "é", "d7", "Ω"]) for _ in range(n))
    items = [(i, text(rng.randrange(0, 9))) for i in range(25)]
    items += [(3, "d7 d7 d7 d7 a"), (None, "É é a a"), (30, None), (31, "..."), (2, items[2][1])]
    rows = [(i, text(rng.randrange(0, 40))) for i in range(200)]
    rows += [(None, text(20)), (1, None), (2, ""), (5, "same é a B"), (5, "same é a B"),
             (6, "x " * 200_000 + text(30)), (7, "a\x00a,a-É\nB")]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                      "doc_id long, text string, n_words int, item_id string")
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items],
                                      "item_id long, text string, doc_id int")
    overlaps = benchmark_overlaps(documents, benchmark, window_words=4, block_bytes=block_bytes)
    split = [(i, words_of(t)) for i, t in items]
    found = [(r.doc_id, r.n_words, r.hit_words, sorted(r.item_ids)) for r in overlaps.collect()]
    expected = []
    for doc_id, value in rows:
        n_words, hit, ids = brute_force(value, split, 4)
        expected.append((doc_id, n_words, hit, sorted(ids - {None})))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_passages_are_cut_and_full_documents_go(spark):
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    rows = [(1, "Before, one (two) THREE four! After the passage.", "x"), (2, "one two three four", "x"),
            (3, "one two three", "y"), (4, None, "z"), (None, "é One two three four é x y z", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, hit_words string")
    kept = remove_benchmark_text(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "Before, ! After the passage.", "x"), *rows[2:4], (None, "é  é x y z", None)], key=str)
    untouched = remove_benchmark_text(documents, benchmark, most_share=0)
    assert {r.doc_id for r in untouched.collect()} == {3, 4}


def test_no_rows(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.hit_words for r in benchmark_overlaps(documents, items).collect()] == [[]]
    assert benchmark_overlaps(documents.limit(0), items).count() == 0
