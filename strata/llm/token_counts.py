"""Token counts of documents without making their tokens.

Within a batch, pieces are counted once per distinct pre-token; the counts are
joined to the documents' pre-tokens by code and summed. The join stays inside
the batch because its other side, every (document, pre-token) pair, is larger
than the texts and would have to be shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.pretokens import coded, list_pieces, pre_tokens
from strata.sources.tables import read_source

# Distinct pre-tokens tokenized in one call; bounds the memory of their encodings.
CALL_SIZE = 20_000


def _special_strings(definition: dict) -> list[str]:
    """Strings the tokenizer takes out of a text before splitting it."""
    splitter = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    if (definition["normalizer"] or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space") or not splitter.get("use_regex", True)
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return sorted((t["content"] for t in added), key=len, reverse=True)


def _counted(tokenizer_json: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        for batch in batches:
            for piece in list_pieces(batch):
                distinct, codes, bounds = coded(piece.column("pre_tokens"))
                pieces = np.fromiter(
                    (len(encoding.ids) for start in range(0, len(distinct), CALL_SIZE)
                     for encoding in tokenizer.encode_batch_fast(distinct[start:start + CALL_SIZE],
                                                                 add_special_tokens=False)),
                    np.int64, len(distinct))
                totals = np.append(0, np.cumsum(pieces[codes]))
                n_tokens = totals[bounds[1:]] - totals[bounds[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("n_bytes"),
                     pa.array(n_tokens + piece.column("n_special").to_numpy())],
                    ["doc_id", "n_bytes", "n_tokens"])
    return count


def token_counts(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts are those of the ``tokenizers`` library for the byte-level BPE file
    at ``tokenizer_path``, without added begin or end tokens; a special
    token's string inside a text counts as that token. Null counts as empty.
    Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    special = _special_strings(json.loads(tokenizer_json))
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    if special:
        parts = F.split("text", "|".join(map(re.escape, special)), -1)
        rows = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                           F.flatten(F.transform(parts, pre_tokens)).alias("pre_tokens"),
                           (F.size(parts) - 1).cast("long").alias("n_special"))
    else:
        rows = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                           pre_tokens(F.col("text")).alias("pre_tokens"),
                           F.lit(0).cast("long").alias("n_special"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_counted(tokenizer_json),
                           f"doc_id {id_type}, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, source_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens.
    The tokenizer folder defaults to the one named by ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = token_counts(read_source(spark, source_dir, "documents"),
                          os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
