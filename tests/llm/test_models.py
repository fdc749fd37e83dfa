"""Language and toxicity models: held-out accuracy, odd rows, and the pair terms."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import language_id, toxicity
from strata.sources.tables import read_source
from tests.conftest import data_root


def test_languages_of_held_out_documents(spark, sf_dir):
    truth = {r.doc_id: r.lang for r in read_source(spark, sf_dir, "documents").collect()}
    found = language_id.language_job(spark, sf_dir).collect()
    assert len(found) == len(truth) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held]) > 0.97


def test_mixed_and_odd_texts(spark, sf_dir):
    documents = read_source(spark, sf_dir, "documents")
    model = language_id.train(documents)
    long = {r.lang: r.text for r in documents.where("length(text) BETWEEN 2000 AND 4000").collect()}
    rows = [(0, None), (1, ""), (2, "123 !?"), (3, "1 ١ ½"), (4, long["en"] + long["de"]),
            (5, long["fr"]), (6, long["es"] * 50), (None, long["de"]), (7, "the")]
    texts = spark.createDataFrame([(i, t, "xx", 1) for i, t in rows],
                                  "doc_id long, text string, lang string, score int")
    found = {r.doc_id: r for r in language_id.identify_languages(texts, model).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und"] * 4
    assert set(found[4].languages) == {"en", "de"}
    assert [set(found[i].languages) for i in (5, 6, None)] == [{"fr"}, {"es"}, {"de"}]
    assert sum(found[4].languages.values()) == pytest.approx(1, abs=1e-3)


def test_texts_in_no_learned_language_go(spark, sf_dir):
    """Random letters, and a language that the model has not seen, against held-out texts."""
    documents = read_source(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    learned = documents.where("lang <> 'de'")
    model = language_id.train(learned.where(~language_id.held_out()))
    rng = np.random.default_rng(6)
    letters = [(-i - 1, "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz     "), 300)), None)
               for i in range(20)]
    texts = documents.where(language_id.held_out()).withColumn("truth", F.col("lang")) \
        .withColumn("lang", F.lit(None).cast("string")).unionByName(
            spark.createDataFrame(letters, "doc_id long, text string, truth string")
            .withColumn("lang", F.lit(None).cast("string")))
    kept = {r.doc_id: r for r in language_id.with_known_language(texts, model).collect()}
    assert not any(i in kept for i, _, _ in letters)
    stayed = {True: [], False: []}
    for r in texts.where("length(text) > 500 AND truth IS NOT NULL").collect():
        stayed[r.truth == "de"].append(r.doc_id in kept)
    assert np.mean(stayed[False]) == 1 and np.mean(stayed[True]) < 0.05
    assert np.mean([r.lang == r.truth for r in kept.values()]) > 0.97


def test_many_languages_fit_in_memory(spark):
    """Made-up languages, each with letters of its own, and labels found only once."""
    rng = np.random.default_rng(9)
    rows = [(i, " ".join("".join(chr(0x4E00 + 40 * (i % 60) + int(c)) for c in rng.integers(0, 40, 6))
                         for _ in range(60)), f"l{i % 60:02}") for i in range(600)]
    texts = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string")
    model = language_id.train(texts)
    assert len(model.languages) == 60
    found = language_id.identify_languages(texts, model).collect()
    assert len(found) == 603 and all(r.lang_pred == f"l{r.doc_id % 60:02}" for r in found)


def test_documents_stay_by_their_language(spark, sf_dir):
    texts = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "12 !", None),
                                   (4, "ein Text", None)], "doc_id long, text string, lang string")
    for learned_from in (texts, read_source(spark, sf_dir, "documents")):
        model = language_id.train(learned_from)
        kept = language_id.with_known_language(texts, model)
        assert kept.columns == texts.columns and {r.doc_id for r in kept.collect()} == {1, 4}
    told = language_id.identify_languages(texts, model).where("lang_pred <> 'und'")
    assert {r.doc_id for r in told.collect()} == {1, 4}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_toxicity_of_held_out_documents(spark, folder):
    folder = os.path.join(data_root(), folder)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder}")
    labels = {r.doc_id: r.toxic for r in read_source(spark, folder, "labels").collect()}
    found = toxicity.toxicity_job(spark, folder).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    scores = {0: [], 1: []}
    for r in found:
        if r.held_out and labels.get(r.doc_id) is not None:
            scores[labels[r.doc_id]].append(r.score)
    above = np.mean([[p > n for n in scores[0]] for p in scores[1]])
    assert above > (0.95 if folder.endswith("sf0.1") else 0.75)
    assert np.mean(np.array(scores[0]) >= 0.5) < 0.02


def test_scores_keep_the_class_share_of_all_labels(spark):
    """Made-up texts, a tenth of them positive, of which the limit leaves equal numbers."""
    rng = np.random.default_rng(3)
    rows = [(i, f"{'marked' if i % 10 == 0 and rng.random() < 0.7 else 'plain'} text", int(i % 10 == 0))
            for i in range(3000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(texts, texts, texts_per_class=200)
    scores = [r.score for r in toxicity.toxicity_scores(texts, model).collect()]
    assert np.mean(scores) == pytest.approx(0.1, abs=0.04)


def test_pairs_mean_more_than_their_parts():
    """Made-up texts, positive only where term 1 meets term 2."""
    rng = np.random.default_rng(1)
    texts = [sorted({int(t) for t in (1, 2) if rng.random() < 0.5} | set(rng.integers(10, 60, 4)))
             for _ in range(4000)]
    labels = np.array([{1, 2} <= set(t) for t in texts], float)
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    model = toxicity.fit(np.concatenate(texts).astype(np.int64), bounds, labels)
    alone, both = (model.scores(np.array(t), np.array([0, len(t)]))[0] for t in ([1], [1, 2]))
    assert alone < 0.5 < both
    assert np.mean((model.scores(np.concatenate(texts), bounds) >= 0.5) == labels) > 0.97


def test_pairs_of_terms_that_say_nothing_alone():
    """Made-up texts, positive where exactly one of terms 1 and 2 is there."""
    rng = np.random.default_rng(2)
    texts = [sorted({int(t) for t in (1, 2) if rng.random() < 0.5} | set(rng.integers(10, 400, 5).tolist()))
             for _ in range(5000)]
    labels = np.array([len({1, 2} & set(t)) == 1 for t in texts], float)
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    terms = np.concatenate(texts).astype(np.int64)
    model = toxicity.fit(terms, bounds, labels)
    assert np.mean((model.scores(terms, bounds) >= 0.5) == labels) > 0.97


def test_labels_that_no_term_tells(spark):
    """Twenty made-up texts of both classes with the same words."""
    rows = [(i, f"word text {i}", i % 2) for i in range(20)] + [(20, "long " * 200_000, 0), (3, "again", 1)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("label", F.lit("x"))
    scores = [r.score for r in toxicity.toxicity_scores(texts, toxicity.train(texts, texts)).collect()]
    assert len(scores) == 22 and all(0.2 < s < 0.8 for s in scores)


def test_no_rows_and_no_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(empty, empty)
    assert toxicity.toxicity_scores(empty, model).count() == 0
    languages = language_id.train(empty)
    assert language_id.identify_languages(empty, languages).count() == 0
    texts = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert [r.score for r in toxicity.toxicity_scores(texts, model).collect()] == [0.5, 0.5]
    assert {r.lang_pred for r in language_id.identify_languages(texts, languages).collect()} == {"und"}
