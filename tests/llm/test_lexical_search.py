"""Ranked search against the scores of all pairs in whole numbers."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest

from strata.llm import lexical_search
from strata.llm.lexical_search import rank_documents, search_job
from strata.sources.tables import read_source
from tests.conftest import data_root
from tests.llm.reference_words import words_of


def brute_force(documents, items, best):
    counted = [(doc_id, Counter(words_of(text))) for doc_id, text in documents]
    counted = [(doc_id, terms, terms.total()) for doc_id, terms in counted if terms]
    n_all, l_all = len(counted), sum(n for _, _, n in counted)
    df = Counter(term for _, terms, _ in counted for term in terms)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(words_of(text))
    out = []
    for item_id, terms in asked.items():
        scored = []
        for doc_id, own, n in counted:
            m = 50 + 50 * n * n_all // l_all
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 20 * m)) for t in terms if t in own)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, row[3], -row[0])
                for rank, row in enumerate(sorted(scored)[:best], start=1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_on_tables(spark, folder):
    folder = os.path.join(data_root(), folder)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder}")
    documents = [(r.doc_id, r.text) for r in read_source(spark, folder, "documents").collect()]
    items = [(r.item_id, r.text) for r in read_source(spark, folder, "benchmark").collect()]
    assert sorted(map(tuple, search_job(spark, folder).collect()), key=str) == \
        brute_force(documents, items, 50)


@pytest.mark.parametrize("block_bytes,tile", [(10 ** 7, 512), (100, 7)])
def test_odd_rows_with_ties_in_any_tiling(spark, monkeypatch, block_bytes, tile):
    monkeypatch.setattr(lexical_search, "TILE_DOCUMENTS", tile)
    monkeypatch.setattr(lexical_search, "TILE_CELLS", 20 * tile)
    rng = random.Random(8)
    # Made-up texts over few words, so that many scores are equal.
    words = ["a", "B", "é", "Ω2", "rare", "x"]
    rows = [(i, " ".join(rng.choices(words, [9, 5, 3, 2, 0.2, 9], k=rng.randrange(0, 6))))
            for i in rng.sample(range(2000), 800)]
    rows += [(None, "rare é"), (5000, None), (5001, "!?"), (7, "rare"), (7, "rare"),
             (5002, "long é " * 100_000)]
    items = [(i, " ".join(rng.sample(words, 3))) for i in range(12)]
    items += [(3, "rare"), (None, "É é Ω2"), (20, None), (21, ""), (22, "absent")]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                      "doc_id long, text string, item_id int, score string")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items],
                                  "item_id long, text string, doc_id int")
    found = rank_documents(documents.repartition(3), asked, best=20, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, items, 20)


def test_no_rows(spark):
    some = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(some, items.limit(0)).count() == 0
    assert rank_documents(some.limit(0), items).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(some, items).collect()] == [(1, 1, 1)]
