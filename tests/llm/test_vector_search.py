"""Neighbour search against brute force: exact where one list holds all, recall elsewhere."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import vector_search
from strata.llm.vector_search import nearest_neighbours, nearest_neighbours_job
from strata.sources.tables import read_source
from tests.conftest import data_root


def brute_force(vectors, query_ids, k):
    """(query, rank, id) of the nearest by distance, then id, and the distances."""
    best = {}
    for query_id in query_ids:
        near = {}
        for vec_id, vector in vectors:
            if vec_id != query_id:
                gap = float(np.sqrt(((np.array(vector) - dict(vectors)[query_id]) ** 2).sum()))
                near[vec_id] = min(gap, near.get(vec_id, np.inf))
        for rank, (vec_id, gap) in enumerate(sorted(near.items(), key=lambda x: (x[1], x[0]))[:k], 1):
            best[query_id, rank] = (vec_id, gap)
    return best


def test_odd_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 7)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 2)
    rng = np.random.default_rng(2)
    good = [(i, rng.normal(size=4).tolist()) for i in range(40)]
    good += [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(50, 80)]      # many equal vectors
    odd = [(90, None), (91, [0.0] * 4), (92, [1.0, None, 1.0, 1.0]), (93, [float("nan")] * 4),
           (94, [float("inf"), 1.0, 1.0, 1.0]), (None, [1.0, 2.0, 3.0, 4.0])]
    rows = [(i, v, 1, "x") for i, v in good + odd + good[:5]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, list int, q string")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0 OR vec_id IS NULL"), k=10)
    expected = brute_force(good, [i for i, _ in good if i % 10 == 0], 10)
    result = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    assert {key: v[0] for key, v in result.items()} == {key: v[0] for key, v in expected.items()}
    assert all(v[1] == pytest.approx(expected[key][1], abs=1e-12) for key, v in result.items())
    few = vectors.where("vec_id < 3")
    assert nearest_neighbours(few, few, k=10).count() == 3 * 2


def test_recall(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = read_source(spark, folder, "embeddings").select("vec_id", "embedding").collect()
    ids, points = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in nearest_neighbours_job(spark, folder).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query_id in ids[ids % 100 == 0]:
        gaps = ((points - points[ids == query_id]) ** 2).sum(1)
        gaps[ids == query_id] = np.inf
        hits += len(found[query_id] & set(ids[np.argsort(gaps)[:10]]))
    assert set(found) == set(ids[ids % 100 == 0]) and hits >= 0.9 * 10 * len(found)


def test_recall_with_many_lists(spark, monkeypatch):
    """Random vectors hardly cluster, so the neighbours of one are spread over many lists."""
    monkeypatch.setattr(vector_search, "build_graph",
                        lambda usable, build=vector_search.build_graph: build(usable, 4_000, 10))
    points = np.random.default_rng(5).normal(size=(20_000, 32))
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(points)),
                                              "embedding": list(points)}))
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 200 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query_id in range(0, len(points), 200):
        gaps = ((points - points[query_id]) ** 2).sum(1)
        gaps[query_id] = np.inf
        hits += len(found[query_id] & set(np.argsort(gaps)[:10].tolist()))
    assert hits >= 0.9 * 10 * 100


def test_queries_in_sparse_regions_find_their_neighbours(spark):
    """Most vectors lie in tight clusters, whose neighbours any search finds; a few lie alone."""
    random = np.random.default_rng(1)
    points = random.normal(size=(20_000, 32))
    clustered = random.random(len(points)) < 0.9
    centres = 20 * random.normal(size=(100, 32))
    points[clustered] = (centres[random.integers(0, 100, clustered.sum())]
                         + 0.01 * random.normal(size=(clustered.sum(), 32)))
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(points)),
                                              "embedding": list(points)}))
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    alone = [i for i in range(0, len(points), 100) if not clustered[i]]
    hits = 0
    for query_id in alone:
        gaps = ((points - points[query_id]) ** 2).sum(1)
        gaps[query_id] = np.inf
        hits += len(found[query_id] & set(np.argsort(gaps)[:10].tolist()))
    assert len(alone) > 10 and hits >= 0.9 * 10 * len(alone)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(empty, empty).count() == 0
