"""Token ids and counts against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from strata.llm.bpe import byte_bpe_job, decode_documents, encode_documents, read_ranks
from strata.llm.token_counts import token_counts, token_counts_job
from strata.sources.tables import read_source

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
JSON = os.path.join(FOLDER, "byte_bpe_50k.json")
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")


def odd_texts():
    """Made-up texts of every kind of character, with special strings inside."""
    rng = random.Random(5)
    parts = ["word", "\u00dcn\u00efcode", " ", "  ", "\n", "\r\n\n", "\t ", "\u00a0", "\u2003", "\u0085",
             "\x1c", "\x1f", "\x00", "\u200b", "123", "\u0663\u0664", "\u00bd", "'s", "'LL", "can't",
             "'", "_", "\u2014", "\u65e5\u672c\u8a9e", "\ud55c\uad6d\uc5b4", "\U0001f642", "e\u0301",
             "\U0001f469\u200d\U0001f4bb", "\u01c5", "<|endoftext|>", "<|end", "|>", "a" * 50,
             "=" * 30, "\ufeff", "\U0001f1e9\U0001f1ea", "x9x", "\u3000", "\u1680", "\u2028"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(400)]
    return [None, "", " ", "\n", "<|endoftext|>", "word " * 60_000, *texts]


def library_encoding():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_documents(spark):
    texts = odd_texts()
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(None, "no id", 1, "x")]
    return rows, spark.createDataFrame(
        rows, "doc_id long, text string, n_tokens int, pre_tokens string")


def test_ids_are_the_librarys_and_decode_to_the_text(spark):
    rows, documents = odd_documents(spark)
    library = library_encoding()
    found = {r.doc_id: r for r in decode_documents(encode_documents(documents, RANKS),
                                                   RANKS).collect()}
    for doc_id, text, _, _ in rows:
        ids = library.encode_ordinary(text or "")
        row = found[doc_id]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, repr(text)[:80]
        assert row.n_tokens == len(ids) and bytes(row.decoded) == (text or "").encode()


def test_digests_of_the_documents(spark, small_dir):
    library = library_encoding()
    expected = set()
    for row in read_source(spark, small_dir, "documents").collect():
        ids = np.array(library.encode_ordinary(row.text or ""), "<u4")
        expected.add((row.doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                      hashlib.sha256((row.text or "").encode()).hexdigest()))
    assert {tuple(r) for r in byte_bpe_job(spark, small_dir).collect()} == expected


def test_counts_are_the_librarys(spark, small_dir):
    rows, documents = odd_documents(spark)
    library = Tokenizer.from_file(JSON)

    def expected(text):
        return len(library.encode(text or "", add_special_tokens=False).ids)

    assert {tuple(r) for r in token_counts(documents, JSON).collect()} == {
        (doc_id, len((text or "").encode()), expected(text)) for doc_id, text, _, _ in rows}
    texts = {r.doc_id: r.text for r in read_source(spark, small_dir, "documents").collect()}
    assert {(r.doc_id, r.n_tokens, r.over_limit)
            for r in token_counts_job(spark, small_dir).collect()} == {
        (i, expected(text), expected(text) > 1024) for i, text in texts.items()}


def test_other_kinds_of_tokenizers_are_refused(spark, small_dir):
    with pytest.raises(ValueError):
        token_counts(read_source(spark, small_dir, "documents"),
                     os.path.join(FOLDER, "word_bpe_49k.json"))


def test_rank_files_must_be_whole(tmp_path):
    path = tmp_path / "ranks"
    path.write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        read_ranks(str(path))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(empty, JSON).count() == 0
    assert decode_documents(encode_documents(empty, RANKS), RANKS).count() == 0
