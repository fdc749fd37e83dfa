"""Remove lines that many documents repeat, without moving the lines themselves.

Lines become 128-bit hashes, range-partitioned by hash and sorted by hash,
document and position. One pass over each partition sees a line's documents in
order and decides which occurrences go. What comes back to a document is a
compressed bitmap of the lines it keeps. Only texts that lose lines move to meet
their bitmap; the others pass through where they were read.

A very common line spans partitions. A pass settles what it can see in full;
the few lines at a partition's edges are settled from their total counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from strata.llm.stored import discard, stored
from strata.llm.words import hash_strings, pieces
from strata.session import run_folder
from strata.sources.tables import read_source

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Rows without an id count as one document before all others.
NO_ID = -2 ** 63
LINE_COLUMNS = ["hash", "hash2", "doc", "row_key", "position"]

# Bits of the table that tells which rows may lose lines. It takes 8 MB however many
# rows there are; when it fills up, more texts than necessary move.
MARK_BITS = 2 ** 26


def _line_hashes(min_chars: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                lists = pc.split_pattern(piece.column("text"), "\n")
                counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
                keys = pc.ascii_lower(pc.ascii_trim(lists.flatten(), WHITE_SPACE))
                long = pc.greater_equal(pc.utf8_length(keys), min_chars)
                chosen = np.flatnonzero(long.to_numpy(zero_copy_only=False))
                owner = np.repeat(np.arange(len(counts)), counts)[chosen]
                position = chosen - (np.cumsum(counts) - counts)[owner]
                keys, rows = keys.take(pa.array(chosen)), pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hash_strings(keys).view(np.int64)),
                     pa.array(hash_strings(keys, "second hash text").view(np.int64)),
                     piece.column("doc").take(rows), piece.column("row_key").take(rows),
                     pa.array(position.astype(np.int32))], LINE_COLUMNS)
    return hashed


def _first_occurrences(min_documents: int):
    """Stream sorted lines; pass on those that go (``settled``) and those of a
    line whose documents this partition may not hold in full."""

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = None          # the partition's first line
        held = None          # rows of the last line, while it may still stay
        repeated = None      # the last line and its first document, once it is repeated
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(name).to_numpy() for name in LINE_COLUMNS]
            if held is not None:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            first, second, doc = rows[:3]
            new_line = np.ones(len(first), bool)
            new_line[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
            new_doc = new_line.copy()
            new_doc[1:] |= doc[1:] != doc[:-1]
            starts = np.flatnonzero(new_line)
            line = np.cumsum(new_line) - 1
            n_docs = np.add.reduceat(new_doc.astype(np.int64), starts)
            first_doc = doc[starts].copy()
            if edge is None:
                edge = (first[0], second[0])
            at_edge = (first[0], second[0]) == edge
            if repeated is not None and repeated[0] == (first[0], second[0]):
                n_docs[0], first_doc[0] = min_documents, repeated[1]
            goes = (n_docs >= min_documents)[line] & (doc != first_doc[line])
            unsettled = (line == 0) & at_edge
            goes |= unsettled
            yield _decided(rows, goes, ~unsettled)
            last = line == line[-1]
            held = repeated = None
            if not unsettled[-1]:
                if n_docs[-1] >= min_documents:
                    repeated = ((first[-1], second[-1]), first_doc[-1])
                else:
                    held = [column[last] for column in rows]
        if held is not None:
            every = np.ones(len(held[0]), bool)
            yield _decided(held, every, ~every)
    return streamed


def _decided(rows: list[np.ndarray], chosen: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column[chosen]) for column in rows]
                                      + [pa.array(settled[chosen])], LINE_COLUMNS + ["settled"])


@F.pandas_udf(BinaryType())
def _keep_bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    def bitmap(count, positions):
        keep = np.ones(-(-count // 8) * 8, bool)
        keep[np.asarray(positions)] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return pd.Series([bitmap(*row) for row in zip(n_lines, dropped)], dtype=object)


@F.pandas_udf(StringType())
def _kept_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def kept(value, packed):
        if packed is None:
            return None
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))
        lines = value.split("\n")
        gone = set(np.flatnonzero(bits == 0).tolist())
        return "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return pd.Series([kept(*row) for row in zip(text, bitmap)], dtype=object)


def _row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def repeated_line_bitmaps(documents: DataFrame, min_chars: int = 40, min_documents: int = 5,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document that loses lines: ``row_key`` (the xxhash64 of id and
    text), ``n_dropped`` and ``keep_lines``, a zlib-compressed bitmap with one
    bit per line, 1 for lines that stay.

    Lines are compared without outer white space and with A-Z lower-cased. A
    line of at least ``min_chars`` characters found in at least
    ``min_documents`` documents goes, except from the document with the largest
    id. Ids are integers. Rows without an id count as one document before all
    others, rows with the same id as one document.
    """
    folder = run_folder(documents.sparkSession, "repeated_lines")
    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"),
        _row_key(id_column, text_column).alias("row_key"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    lines = stored(texts.mapInArrow(
        _line_hashes(min_chars),
        "hash long, hash2 long, doc long, row_key long, position int"), folder, "lines")
    decided = stored(
        lines.repartitionByRange("hash", "hash2", F.desc("doc"))
        .sortWithinPartitions("hash", "hash2", F.desc("doc"))
        .mapInArrow(_first_occurrences(min_documents),
                    "hash long, hash2 long, doc long, row_key long, position int, "
                    "settled boolean"), folder, "decided")

    unsettled = decided.where("NOT settled")
    # Two lines per partition at most, so broadcasting them and their totals is safe.
    edges = F.broadcast(unsettled.select("hash", "hash2").distinct())
    totals = (lines.join(edges, ["hash", "hash2"], "left_semi")
              .select("hash", "hash2", "doc").distinct().groupBy("hash", "hash2")
              .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc").alias("last_doc"))
              .where(F.col("n_docs") >= min_documents))
    dropped = (decided.where("settled").select("row_key", "position")
               .unionByName(unsettled.join(F.broadcast(totals), ["hash", "hash2"])
                            .where("doc != last_doc").select("row_key", "position")))
    positions = dropped.groupBy("row_key").agg(F.collect_set("position").alias("positions"))
    # The bitmap ends with the last line that goes; later lines stay.
    bitmaps = stored(positions.select(
        "row_key", F.size("positions").cast("long").alias("n_dropped"),
        _keep_bitmap(F.array_max("positions") + 1, "positions").alias("keep_lines")), folder, "bitmaps")
    discard(documents.sparkSession, folder, "lines", "decided")
    return bitmaps


def _mark() -> Column:
    return F.pmod("row_key", F.lit(MARK_BITS))


def _with_marks(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """``rows`` with a column ``is_marked``: true for each ``row_key`` in ``marked``,
    and for a few others that share a bit with one of them."""
    marks = (marked.groupBy(F.bitmap_bucket_number(_mark()).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(_mark())).alias("bits")))
    position = F.bitmap_bit_position(_mark())
    byte = F.substring("bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (position % 8).cast("int"))
    return (rows.withColumn("bucket", F.bitmap_bucket_number(_mark()))
            .join(F.broadcast(marks), "bucket", "left")
            .withColumn("is_marked", F.coalesce(bit == 1, F.lit(False))).drop("bucket", "bits"))


def _cleaned(documents: DataFrame, min_chars: int, min_documents: int,
             id_column: str, text_column: str) -> DataFrame:
    """Each row as a struct ``document``, with its ``kept_text`` and ``n_dropped``."""
    bitmaps = repeated_line_bitmaps(documents, min_chars, min_documents, id_column, text_column)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns])
                            .alias("document"), _row_key(id_column, text_column).alias("row_key"))
    rows = _with_marks(rows, bitmaps)
    text = F.col("document").getField(text_column)
    shortened = F.when(F.col("keep_lines").isNotNull(), text)
    none = F.lit(0).cast("long")
    # Joined by a shuffle at every size, so that disk and memory grow with the documents.
    changed = (rows.where("is_marked").join(bitmaps.hint("merge"), "row_key", "left")
               .select("document", F.coalesce("n_dropped", none).alias("n_dropped"),
                       F.coalesce(_kept_lines(shortened, "keep_lines"), text).alias("kept_text")))
    return changed.unionByName(rows.where("NOT is_marked").select(
        "document", none.alias("n_dropped"), text.alias("kept_text")))


def remove_repeated_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with the same columns and rows, without repeated lines
    (see :func:`repeated_line_bitmaps`). A null text stays null; a text whose
    lines all go becomes empty."""
    cleaned = _cleaned(documents, min_chars, min_documents, id_column, text_column)
    return cleaned.select(*[
        F.col("kept_text").alias(c) if c == text_column else F.col("document").getField(c).alias(c)
        for c in documents.columns])


def repeated_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its lines, how many of them go as repeated, and the digest
    of the text that stays (a null text counts as one empty line)."""
    cleaned = _cleaned(read_source(spark, source_dir, "documents"), 40, 5, "doc_id", "text")
    text = F.coalesce("document.text", F.lit(""))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return cleaned.select("document.doc_id", lines.cast("long").alias("n_lines"), "n_dropped",
                          F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))


# The same rule with one row per line.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
  FROM lines),
repeated AS (
  SELECT line_key, max(doc_id) AS last_doc FROM keyed
  WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (WHERE doc_id <> last_doc) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (WHERE last_doc IS NULL OR doc_id = last_doc), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (line_key)
GROUP BY doc_id
"""
