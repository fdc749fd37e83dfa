"""Find licence notices and identifier tags in texts.

One Aho-Corasick automaton finds all notice phrases in a pass over a text's
words. An ``SPDX-License-Identifier`` tag it finds is followed by a licence
expression, which a shunting-yard parser evaluates: ``or`` leaves the choice of
the lighter side, ``and`` binds to the heavier one, ``with`` adds an exception.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import pieces
from strata.sources.tables import read_source

# Notice phrases and their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MORE_PHRASES = {
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "boost software license": "bsl",
    "open font license": "ofl",
    "artistic license": "artistic",
    "zlib license": "zlib",
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "isc license": "isc",
    "public domain": "public-domain",
    "creative commons": "cc",
    "creative commons zero": "cc0",
    "creativecommons org publicdomain zero": "cc0",
    "creativecommons org publicdomain mark": "public-domain",
}
# Sentences that licences without a name in their text open with.
OPENINGS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software":
        "mit",
    "permission is hereby granted free of charge to any person or organization obtaining a copy":
        "bsl",
    "redistribution and use in source and binary forms with or without modification are permitted":
        "bsd",
    "distribute this software for any purpose with or without fee is hereby granted provided that":
        "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this software is provided as is without any express or implied warranty": "zlib",
}
# Terms of Creative Commons licences: short, and in full.
CC_TERMS = {
    "by": "attribution",
    "by sa": "attribution sharealike",
    "by nd": "attribution noderivatives",
    "by nc": "attribution noncommercial",
    "by nc sa": "attribution noncommercial sharealike",
    "by nc nd": "attribution noncommercial noderivatives",
}
CC_PHRASES = {
    phrase: "cc-" + short.replace(" ", "-") for short, full in CC_TERMS.items()
    for phrase in (f"cc {short}", f"creativecommons org licenses {short}", f"creative commons {full}")}
KNOWN_PHRASES = MORE_PHRASES | OPENINGS | CC_PHRASES | BASE_PHRASES
TAG = "spdx license identifier"
# How much a licence asks of those who use the text, by the start of its label.
OBLIGATIONS = {
    "public-domain": 0.0, "unlicense": 0.0, "cc0": 0.0, "0bsd": 0.0,
    "mit": 0.1, "apache": 0.1, "bsd": 0.1, "isc": 0.1, "bsl": 0.1, "zlib": 0.1,
    "cc": 0.2, "cc-by": 0.2, "ofl": 0.2, "artistic": 0.3,
    "mpl": 0.4, "epl": 0.4, "cddl": 0.4, "lgpl": 0.4, "eupl": 0.5, "cc-by-sa": 0.5,
    "gpl": 0.6, "agpl": 0.7, "cc-by-nc": 0.8, "cc-by-nd": 0.8, "reserved": 1.0,
}
UNKNOWN_OBLIGATION = 0.5
EXCEPTION_RELIEF = 0.5

# ASCII letters in lower case, digits and every non-ASCII byte make words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
# What follows a tag, up to the next tag or the end of the line.
_TAGGED = re.compile(r"spdx-license-identifier:?((?:(?!spdx-license-identifier)[^\r\n])*)",
                     re.IGNORECASE)
_EXPRESSION_PART = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
# Identifiers that may follow a tag, by family, and the exceptions after ``with``.
_IDENTIFIER = re.compile(
    r"mit(-0)?|isc|0bsd|zlib|unlicense|x11|ncsa|postgresql|wtfpl|bsd-[1-4]-clause(-[a-z-]+)?"
    r"|(apache|artistic|bsl|cc0|cddl|epl|eupl|mpl|ofl|php|psf|python)-\d\.\d+"
    r"|[al]?gpl-\d\.\d(\+|-only|-or-later)?"
    r"|cc-by(-nc)?(-nd|-sa)?-\d\.\d(-[a-z]+)?|licenseref-[a-z0-9.-]+")
_EXCEPTION = re.compile(r"[a-z0-9.-]+-(exception|note)(-[0-9.]+)?")
_BINDING = {"or": 1, "and": 2, "with": 3}


def obligation(label: str) -> float:
    """The obligation of the longest known start of ``label``."""
    known = [start for start in OBLIGATIONS if label.startswith(start)]
    return OBLIGATIONS[max(known, key=len)] if known else UNKNOWN_OBLIGATION


def evaluate_expression(expression: str) -> tuple[list[str], float]:
    """Labels and obligation of a licence expression such as ``(MIT OR GPL-2.0) AND ISC``.

    Reading stops at the first word that is no known identifier or operator; an
    operator left without a side is ignored, an empty expression asks nothing.
    """
    labels: list[str] = []
    values: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        if operator == "(" or len(values) < 2:
            return
        right, left = values.pop(), values.pop()
        values.append(min(left, right) if operator == "or" else
                      max(left, right) if operator == "and" else left * EXCEPTION_RELIEF)

    wants_value = True
    for part in _EXPRESSION_PART.findall(expression.lower()):
        if part == "(" and wants_value:
            operators.append(part)
        elif part == ")" and not wants_value and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif part in _BINDING and not wants_value:
            while operators and _BINDING.get(operators[-1], 0) >= _BINDING[part]:
                apply()
            operators.append(part)
            wants_value = True
        elif wants_value and operators[-1:] == ["with"] and _EXCEPTION.fullmatch(part):
            values.append(0.0)
            wants_value = False
        elif wants_value and operators[-1:] != ["with"] and _IDENTIFIER.fullmatch(part):
            labels.append(part)
            values.append(obligation(part))
            wants_value = False
        else:
            break
    if wants_value and operators and operators[-1] != "(":
        operators.pop()
    while operators:
        apply()
    return labels, max(values, default=0.0)


def _scanner() -> Callable[[str], tuple]:
    automaton = ahocorasick.Automaton()
    for phrase in (*KNOWN_PHRASES, TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan(text: str) -> tuple:
        words = text.encode().translate(_WORD_BYTES).split()
        joined = b" " + b" ".join(words) + b" "
        # One character per byte keeps offsets equal; phrases are plain ASCII.
        found = [(end - len(phrase) - 1, phrase)
                 for end, phrase in automaton.iter(joined.decode("latin-1"))]
        if not found:
            return len(words), [], [], 0.0
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
        starts = np.searchsorted(spaces, [start for start, _ in found]).tolist()
        # Longer phrases end later, so the last one noted for a word is its longest.
        longest = dict(zip(starts, (phrase for _, phrase in found)))
        places = [{"phrase": phrase, "word": word} for word, (_, phrase) in zip(starts, found)
                  if phrase != TAG and (phrase in BASE_PHRASES or longest[word] == phrase)]
        labels = {KNOWN_PHRASES[place["phrase"]] for place in places}
        score = max(map(obligation, labels), default=0.0)
        if any(phrase == TAG for _, phrase in found):
            for expression in _TAGGED.findall(text):
                named, asked = evaluate_expression(expression)
                labels.update(named)
                score = max(score, asked)
        return len(words), places, sorted(labels), score
    return scan


RESULT = ("n_words long, places array<struct<phrase: string, word: long>>, "
          "labels array<string>, score double")
_PLACES = pa.list_(pa.struct([("phrase", pa.string()), ("word", pa.int64())]))


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scan = _scanner()
    for batch in batches:
        for piece in pieces(batch):
            results = [scan(text or "") for text in piece.column("text").to_pylist()]
            n_words, places, labels, score = zip(*results)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(places, _PLACES),
                 pa.array(labels, pa.list_(pa.string())), pa.array(score, pa.float64())],
                ["doc_id", "n_words", "places", "labels", "score"])


def license_notices(documents: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``places`` (each notice
    phrase and the position of its first word), ``labels`` and ``score``, the
    heaviest obligation found (0 without any). Of phrases that start at the same
    word, the longest counts, and those of ``BASE_PHRASES`` always do.

    Words are runs of ASCII letters in lower case, digits and non-ASCII
    characters. Null counts as empty. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_scanned, f"doc_id {id_type}, {RESULT}")


def license_notices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices per document: where the base phrases stand, all labels, and the score."""
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    label_of = F.create_map(*[F.lit(x) for item in BASE_PHRASES.items() for x in item])
    base = F.filter("places", lambda place: place["phrase"].isin(*BASE_PHRASES))
    found = license_notices(read_source(spark, source_dir, "documents")).withColumn("base", base)
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        joined(F.transform("base", lambda place: label_of[place["phrase"]])).alias("base_labels"),
        joined(F.col("labels")).alias("labels"), "score")
