"""Byte-level BPE encoding and decoding on a sentencepiece engine.

A vocabulary of byte strings and merge ranks is written out as a sentencepiece
BPE model: each byte becomes one character, a piece's score is its negative
rank (so the lowest rank merges first), and texts are taken as they are.
Distinct pre-tokens are encoded once per batch; decoding looks ids up in the
vocabulary.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from strata.llm.pretokens import coded, list_pieces, pre_tokens
from strata.sources.tables import read_source

# Byte b is written as the character U+0100 + b: a letter, never white space.
_BYTE_CHARACTERS = {byte: 0x100 + byte for byte in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in the order of their ids."""
    with open(path, "rb") as file:
        ranked = [line.split() for line in file if line.strip()]
    tokens = [base64.b64decode(token) for token, _ in sorted(ranked, key=lambda r: int(r[1]))]
    if sorted(int(rank) for _, rank in ranked) != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return tokens


def _mapped(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_CHARACTERS)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are positions in ``tokens``.

    One more piece, the unknown one that every model needs, follows at the end.
    """
    def piece(text: str, score: float, kind: int) -> bytes:
        return _block(1, _block(1, text.encode()) + b"\x15" + struct.pack("<f", score)
                      + _number(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(_mapped(token), -rank, normal) for rank, token in enumerate(tokens)]
    trainer = _number(3, bpe) + _number(4, len(tokens) + 1) + _number(40, len(tokens))
    as_is = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return (b"".join(pieces) + piece("<unk>", 0.0, unknown) + _block(2, trainer)
            + _block(3, as_is))


def _encoded(tokens: list[bytes]):
    model = sentencepiece_model(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        engine = SentencePieceProcessor(model_proto=model)
        whole = {_mapped(token): [i] for i, token in enumerate(tokens)}
        for batch in batches:
            for piece in list_pieces(batch):
                distinct, codes, bounds = coded(piece.column("pre_tokens"))
                mapped = [_mapped(token.encode()) for token in distinct]
                # A pre-token that is a piece itself is never split.
                known = [whole.get(token) for token in mapped]
                rest = iter(engine.encode([m for m, k in zip(mapped, known) if k is None],
                                          num_threads=1))
                ids = [k if k is not None else next(rest) for k in known]
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter((i for each in ids for i in each), "<u4", int(lengths.sum()))
                starts = np.cumsum(lengths) - lengths
                per_code = lengths[codes]
                ends = np.append(0, np.cumsum(per_code))
                at = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], per_code)
                packed, cuts = flat[at], ends[bounds]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.diff(cuts)),
                     pa.array([packed[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
                              pa.binary())], ["doc_id", "n_tokens", "token_ids"])
            # Freed buffers of one batch would otherwise stay with the worker during the next.
            pa.default_memory_pool().release_unused()
    return encode


def encode_documents(documents: DataFrame, ranks_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens`` and ``token_ids``, the ids
    as little-endian unsigned 32-bit integers.

    Ids follow the rank file at ``ranks_path``; strings of special tokens are
    ordinary text. Null counts as empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("doc_id"),
                            pre_tokens(text).alias("pre_tokens"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_encoded(read_ranks(ranks_path)),
                           f"doc_id {id_type}, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the bytes its ``token_ids`` stand for."""
    tokens = read_ranks(ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None
                     else b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])
                     for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(
        decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def byte_bpe_job(spark: SparkSession, source_dir: str,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.
    The tokenizer folder defaults to the one named by ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"],
                        "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_source(spark, source_dir, "documents"), path)
    return decode_documents(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
