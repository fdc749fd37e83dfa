"""Licence notices against a word-by-word search, and expressions with known answers."""

from __future__ import annotations

import os
import re

import pytest

from strata.llm.license_scan import (BASE_PHRASES, evaluate_expression, license_notices,
                                     license_notices_job)
from strata.sources.tables import read_source
from tests.conftest import data_root


def base_places(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = sorted((i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    return (len(words), len(places), places[0][0] if places else None,
            places[-1][0] if places else None, ",".join(sorted({label for _, label in places})))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_base_places_match_a_plain_search(spark, folder):
    folder = os.path.join(data_root(), folder)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder}")
    texts = read_source(spark, folder, "documents").select("doc_id", "text").collect()
    found = license_notices_job(spark, folder).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(
        ((r.doc_id, *base_places(r.text)) for r in texts), key=str)
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in found)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
               for r in found if r.base_labels)


def test_odd_texts(spark):
    texts = [None, "", "...", "CC-BY cc by", "cc-by-cc-by", "écc by", "cc by",
             "General\nPublic, LICENSE. All rights reserved!", "ccc by", "cc by" * 3,
             "x " * 50_000 + "cc by",
             "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause\ncc by",
             "/* SPDX-License-Identifier: MIT */ x SPDX-License-Identifier: ISC AND GPL-2.0-only"]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "cc by", 0, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words int, places string")
    found = {r.doc_id: r for r in license_notices(documents).collect()}
    for doc_id, text, _, _ in rows:
        starts = [p.word for p in found[doc_id].places if p.phrase in BASE_PHRASES]
        n_words, n_base, first, last, _ = base_places(text)
        assert (n_words, n_base) == (found[doc_id].n_words, len(starts)), text
        assert (first, last) == (min(starts, default=None), max(starts, default=None)), text
    assert found[11].labels == ["bsd-3-clause", "cc-by", "gpl-2.0-only", "mit"]
    assert (found[12].labels, found[12].score) == (["gpl-2.0-only", "isc", "mit"], 0.6)


@pytest.mark.parametrize("expression,labels,value", [
    ("MIT", ["mit"], 0.1),
    ("MIT OR GPL-3.0-only", ["mit", "gpl-3.0-only"], 0.1),
    ("MIT AND GPL-3.0-only", ["mit", "gpl-3.0-only"], 0.6),
    ("MIT OR Apache-2.0 AND GPL-3.0-only", ["mit", "apache-2.0", "gpl-3.0-only"], 0.1),
    ("(MIT OR Apache-2.0) AND GPL-3.0-only", ["mit", "apache-2.0", "gpl-3.0-only"], 0.6),
    ("GPL-2.0-only WITH Classpath-exception-2.0", ["gpl-2.0-only"], 0.3),
    ("(((MIT", ["mit"], 0.1), ("MIT OR", ["mit"], 0.1), (") and", [], 0.0), ("", [], 0.0),
    ("MIT */ trailing words", ["mit"], 0.1), ("see below", [], 0.0),
    ("MIT or later", ["mit"], 0.1), ("MIT WITH pleasure", ["mit"], 0.1),
    ("LicenseRef-House-1 AND 0BSD", ["licenseref-house-1", "0bsd"], 0.5),
])
def test_expressions(expression, labels, value):
    assert evaluate_expression(expression) == (labels, pytest.approx(value))


@pytest.mark.parametrize("text,labels", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
     "of this software and associated documentation files", ["mit"]),
    ("# Redistribution and use in source and binary forms, with or without\n"
     "# modification, are permitted provided that", ["bsd"]),
    (" * Redistribution and use in source and binary forms, with or without\n"
     " * modification, are permitted provided that", ["bsd"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that the above", ["isc"]),
    ("<a href='https://creativecommons.org/licenses/by-nc-sa/4.0/'>", ["cc-by-nc-sa"]),
    ("https://creativecommons.org/publicdomain/zero/1.0/", ["cc0"]),
    ("Creative Commons Attribution-ShareAlike 4.0", ["cc-by-sa"]),
    ("CC BY-NC 4.0", ["cc-by", "cc-by-nc"]),
    ("SPDX-License-Identifier: see below", []),
    ("permission is hereby granted to redistribute the soup", []),
])
def test_notices_without_a_tag(spark, text, labels):
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert license_notices(documents).first().labels == labels


def test_no_rows(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
