"""Draw documents that resemble a target collection.

Word runs are hashed into buckets, and each bucket gains as much as it is more
frequent in the target than in the documents. A document's weight is the gain
of all its features. Adding Gumbel noise to the weights and taking the highest
draws documents without replacement with chances in proportion to their
exponential weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.checksums import part_checksums, prefix_checksums
from strata.llm.stored import stored
from strata.llm.words import pieces, word_spans
from strata.session import run_folder
from strata.sources.tables import read_source

BUCKETS = 10_000
MOST_WORDS = 2
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
UNIT = 1000


def feature_buckets(texts: pa.Array, most_words: int = MOST_WORDS,
                    buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the text and bucket of every feature.

    Features are all runs of 1 to ``most_words`` words, joined by one space; the
    bucket is the remainder of their CRC-32.
    """
    spans = word_spans(texts)
    inside = np.append(False, spans.data != 0x20)
    # All words with exactly one space behind each.
    joined = spans.data[inside[1:] | inside[:-1]]
    lengths = spans.ends - spans.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    up_to_end, up_to_start = np.split(prefix_checksums(joined, np.append(ends, starts)), 2)
    owners = spans.owners()
    all_owners, all_buckets = [], []
    for run in range(min(most_words, len(starts))):
        first = np.flatnonzero(owners[:len(owners) - run] == owners[run:])
        sums = part_checksums(up_to_start[first], up_to_end[first + run],
                              ends[first + run] - starts[first])
        all_owners.append(owners[first])
        all_buckets.append((sums % np.uint32(buckets)).astype(np.int64))
    none = np.zeros(0, np.int64)
    return (np.diff(spans.bounds), np.concatenate(all_owners or [none]),
            np.concatenate(all_buckets or [none]))


def bucket_counts(rows: DataFrame, text_column: str = "text", most_words: int = MOST_WORDS,
                  buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch):
                totals += np.bincount(feature_buckets(piece.column("text"), most_words, buckets)[2],
                                      minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for bucket, n in (rows.select(F.col(text_column).alias("text"))
                      .mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        totals[bucket] = n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log of how much more frequent each bucket is in the target, with one
    count added to each bucket of both, in whole thousandths."""
    s_all, t_all = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(UNIT * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def target_weights(documents: DataFrame, target: DataFrame, most_words: int = MOST_WORDS,
                   buckets: int = BUCKETS, id_column: str = "doc_id", text_column: str = "text",
                   target_text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` (the xxhash64 of id and text),
    ``n_words``, ``n_features`` and ``weight``, the gain of all its features.

    Words are runs of ASCII letters, with A-Z lower-cased, digits and non-ASCII
    characters. A null text has none and weighs 0. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, text_column, most_words, buckets),
                         bucket_counts(target, target_text_column, most_words, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                n_words, owners, found = feature_buckets(piece.column("text"), most_words, buckets)
                weights = np.zeros(len(piece), np.int64)
                np.add.at(weights, owners, gains[found])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("row_key"), pa.array(n_words),
                     pa.array(np.bincount(owners, minlength=len(piece))), pa.array(weights)],
                    ["doc_id", "row_key", "n_words", "n_features", "weight"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                            _row_key(id_column, text_column).alias("row_key"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"doc_id {id_type}, row_key long, n_words long, "
                                  "n_features long, weight long")


def _row_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column), F.col(text_column))


def gumbel_noise(id_column: str, seed: int = SEED) -> Column:
    """Noise in whole thousandths that depends on seed and id only; null counts as an empty id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-UNIT * F.log(-F.log((drawn + 0.5) / 2.0 ** 32)))


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = PERCENT,
                     min_words: int = MIN_WORDS, seed: int = SEED, **options) -> DataFrame:
    """The columns of :func:`target_weights` with ``score`` (weight and noise) and
    ``rank``, from 1 for the highest score, ties by ascending id; null for documents
    that are not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, rounded down. Options as for :func:`target_weights`. Reruns agree.
    """
    folder = run_folder(documents.sparkSession, "resampling")
    weighed = target_weights(documents, target, **options)
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)),
                    folder, "scored")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Sorted over all partitions; a row's rank is its place there.
    placed = stored(scored.where(long_enough).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("part", F.spark_partition_id())
                    .withColumn("place", F.monotonically_increasing_id()), folder, "placed")
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) + 1
                                    - F.col("first")).alias("offset"))
    rank = F.col("place") + F.col("offset")
    ranked = placed.join(F.broadcast(offsets), "part").select(
        *scored.columns, F.when(rank <= drawn, rank).alias("rank"))
    return ranked.unionByName(scored.where(~long_enough)
                              .withColumn("rank", F.lit(None).cast("long")))


def documents_like_target(documents: DataFrame, target: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text", **options) -> DataFrame:
    """The rows of ``documents`` that :func:`draw_like_target` draws, in all their columns."""
    drawn = draw_like_target(documents, target, id_column=id_column, text_column=text_column,
                             **options).where("rank IS NOT NULL").select("row_key").distinct()
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns])
                            .alias("document"), _row_key(id_column, text_column).alias("row_key"))
    return rows.join(drawn, "row_key", "left_semi").select("document.*")


def resampling_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents a draw by single words towards the benchmark takes, in order."""
    drawn = draw_like_target(read_source(spark, source_dir, "documents"),
                             read_source(spark, source_dir, "benchmark"), most_words=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
