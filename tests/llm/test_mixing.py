"""Source targets against repeated resharing; copies by what they must preserve."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pandas as pd
import pytest

from strata.llm import mixing
from strata.llm.mixing import document_copies, mixed_documents, mixture_job, source_targets
from tests.conftest import data_root


def reshared(sizes):
    """Targets by sharing, capping and sharing the excess until none is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                free.discard(s)
    return target


def test_targets(spark):
    for sizes in ({"a": 10, "b": 500, "c": 3, None: 60, "Z": 0, "é": 90, "\U0001f600": 7},
                  {"a": 5}, {"a": 0, "b": 0}, {str(i): i * i for i in range(40)}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in source_targets(rows).collect()}
        assert found == pytest.approx(reshared(sizes))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taken_words_meet_their_targets(spark, folder, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 100)     # several blocks and levels
    monkeypatch.setattr(mixing, "BLOCKS_PER_BLOCK", 4)
    folder = os.path.join(data_root(), folder)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder}")
    rows = mixture_job(spark, folder).collect()
    taken, sizes = defaultdict(int), defaultdict(list)
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        key = (r.source_size, r.target)
        taken[key] += r.taken
        sizes[key] += [r.size] if r.size else []
    for key, own in sizes.items():
        # A small document's worth, and one per cent where there are few small ones.
        assert abs(taken[key] - key[1]) <= sorted(own)[len(own) // 4] + 0.01 * key[1]
    assert sorted(map(str, rows)) == sorted(map(str, mixture_job(spark, folder).collect()))


def test_small_documents_make_up_for_large_ones():
    """Made-up sizes with one document as large as all others together."""
    for seed in range(200):
        rng = random.Random(seed)
        sizes = [5000] + [rng.randrange(1, 200) for _ in range(60)]
        block = pd.DataFrame({"size": sizes, "row_key": rng.sample(range(10 ** 9), len(sizes)),
                              "fraction": rng.choice([0.2, 0.5, 0.7])})
        expected = (block["size"] * block.fraction).sum()
        done = mixing._settle(block)
        assert (done["size"] * done.fraction).sum() == pytest.approx(expected)
        assert done.fraction.isin([0.0, 1.0]).sum() >= len(sizes) - 1
        small, fraction = sum(sizes[1:]), block.fraction[0]
        # What is left when the large one is in or out and all small ones make up for it.
        least = min(max(0, 5000 * (1 - fraction) - small * fraction),
                    max(0, 5000 * fraction - small * (1 - fraction)))
        left_over = abs((done["size"] * (done.fraction >= 0.5)).sum() - expected)
        assert left_over <= least + 20


def test_odd_rows(spark):
    rows = [(i, "w " * (i % 50), "s" if i % 3 else None, 1, "x") for i in range(300)]
    rows += [(300, None, "s", 1, "x"), (None, "no id", "t", 1, "x"), (5, "same row", "t", 1, "x"),
             (5, "same row", "t", 1, "x"), (301, "long " * 50_000, "u", 1, "x")]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, source string, copies int, row_key string")
    copies = document_copies(documents)
    assert copies.count() == len(rows)
    expected = copies.selectExpr("sum(copies * 1L) AS n").first().n
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == expected


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed_documents(empty).count() == 0
