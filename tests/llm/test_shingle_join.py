"""The near-duplicate join against all pairs compared by brute force."""

from __future__ import annotations

import random

import pytest

from strata.llm import shingle_join
from strata.llm.shingle_join import near_duplicate_components


def brute_force(rows, length, percent):
    """Smallest reachable id per row, from every pair's exact similarity."""
    sets = []
    for _, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for space in "\t\n\x0b\x0c\r":
            lowered = lowered.replace(space, " ")
        words = [w for w in lowered.split(" ") if w]
        grams = {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        ids = smallest.setdefault(root(i), [])
        if doc_id is not None:
            ids.append(doc_id)
    return sorted(((doc_id, len(sets[i]), min(smallest[root(i)], default=None))
                   for i, (doc_id, _) in enumerate(rows)), key=str)


def edited_groups(seed, groups, copies):
    """Made-up texts: bases of random words, and copies with a few words replaced."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([2, 4, 9, 15, 30, 80, 250]))
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choices(vocabulary, k=rng.choice([0, 1, 1, 2]))
                copy = copy or ["w0"]
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("length,percent", [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, length, percent):
    texts = edited_groups(length, 20, 14)
    texts += [None, "", " \n\t", "One two", "one TWO\n", "É a b c", "é a b c", "solo", "solo",
              "wide word", texts[5], "long " * 3000, "long " * 2999]
    rows = list(enumerate(texts, start=10)) + [(None, texts[0]), (None, "no id"), (12, texts[2])]
    random.Random(1).shuffle(rows)
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                      "doc_id long, text string, set_id string, label int")
    found = near_duplicate_components(documents, length, percent).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(rows, length, percent)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    result = near_duplicate_components(empty)
    assert result.columns == ["doc_id", "n_shingles", "component_id"] and result.count() == 0


def test_signatures_of_all_texts_are_never_stored_at_once(spark, monkeypatch):
    """They take more room than the texts, so they would decide how much disk is needed."""
    held = []

    def counted(df, folder, name, store=shingle_join.stored):
        table = store(df, folder, name)
        if "signatures" in table.columns:
            held.append(table.selectExpr("coalesce(sum(size(signatures)), 0)").first()[0])
        return table

    monkeypatch.setattr(shingle_join, "stored", counted)
    texts = [(i, " ".join(f"w{i}x{j}" for j in range(200))) for i in range(20)]
    texts.append((20, texts[0][1] + " end"))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicate_components(documents).collect()}
    assert found == {i: i % 20 for i in range(21)}
    assert sum(held) > 1_000 and max(held) < 0.6 * sum(held)
