"""Find benchmark passages in training documents, and take them out.

The windows of the benchmark items, runs of consecutive words, become a hash
set that every task holds. A pass over a document looks up each of its windows
there and compares the words of every hit, so no chance collision counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.llm.items import BLOCK_BYTES, item_blocks
from strata.llm.words import mix, pieces, word_spans
from strata.sources.tables import read_source

WINDOW_WORDS = 10
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


@dataclass(frozen=True)
class WindowSet:
    """Distinct windows of one length: their hashes in ascending order, where each
    stands in the item words, and the items that have it (``items`` from
    ``bounds[i]`` to ``bounds[i + 1]``)."""

    length: int
    hashes: np.ndarray
    places: np.ndarray
    items: np.ndarray
    bounds: np.ndarray
    maybe: np.ndarray


@dataclass(frozen=True)
class BenchmarkIndex:
    vocabulary: pa.Array
    codes: np.ndarray
    words: np.ndarray
    item_ids: pa.Array
    windows: list[WindowSet]


def _same_words(left: np.ndarray, at: np.ndarray, right: np.ndarray, place: np.ndarray,
                length: int) -> np.ndarray:
    same = np.ones(len(at), bool)
    for step in range(length):
        same &= left[at + step] == right[place + step]
    return same


def _hashes(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(at), np.uint64)
    for step in range(length):
        total = total * _FACTOR + codes[at + step]
    return total ^ (total >> np.uint64(32))


def index_items(table: pa.Table, window_words: int = WINDOW_WORDS) -> BenchmarkIndex:
    """The windows of all items: ``window_words`` consecutive words, or all words
    of an item that has fewer."""
    spans = word_spans(table["text"].combine_chunks().cast(pa.string()))
    coded = spans.words().dictionary_encode()
    words = coded.indices.to_numpy().astype(np.int64)
    ids = table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    item_of = ids.indices.to_numpy()[spans.owners()]
    lengths = np.diff(spans.bounds)
    left = np.repeat(spans.bounds[1:], lengths) - np.arange(len(words))
    own_length = np.minimum(np.repeat(lengths, lengths), window_words)
    seed = 0
    while True:
        codes = mix(np.arange(len(coded.dictionary), dtype=np.uint64) + np.uint64(seed << 40))
        sets = [_window_set(words, codes, np.flatnonzero((own_length == n) & (left >= n)), n, item_of)
                for n in np.unique(own_length).tolist()]
        if None not in sets:
            return BenchmarkIndex(coded.dictionary, codes, words, ids.dictionary, sets)
        seed += 1


def _window_set(words: np.ndarray, codes: np.ndarray, at: np.ndarray, length: int,
                item_of: np.ndarray) -> WindowSet | None:
    """None if two different windows share a hash."""
    hashes = _hashes(codes[words], at, length)
    order = np.lexsort((item_of[at], hashes))
    hashes, at = hashes[order], at[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    window = np.cumsum(new) - 1
    if not _same_words(words, at, words, at[first][window], length).all():
        return None
    new_item = new | np.append(True, item_of[at][1:] != item_of[at][:-1])
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return WindowSet(length, hashes[first], at[first], item_of[at][new_item],
                     np.append(np.searchsorted(np.flatnonzero(new_item), first), new_item.sum()),
                     maybe)


def _find(texts: pa.Array, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray,
                                                          np.ndarray, np.ndarray]:
    """Words per text; texts and positions of hit words; texts and items found."""
    spans = word_spans(texts)
    coded = spans.words().dictionary_encode()
    known = pc.fill_null(pc.index_in(coded.dictionary, index.vocabulary), -1).to_numpy()
    words = known[coded.indices.to_numpy()].astype(np.int64) if len(coded) else np.zeros(0, np.int64)
    owners = spans.owners()
    # How many known words of the same text follow from here on, this one included.
    stop = np.where(words < 0, np.arange(len(words)), np.repeat(spans.bounds[1:], np.diff(spans.bounds)))
    ahead = np.minimum.accumulate(stop[::-1])[::-1] - np.arange(len(words))
    codes = index.codes[words] if len(index.codes) else np.zeros(len(words), np.uint64)
    changes = np.zeros(len(words) + 1, np.int64)
    found = [np.zeros((0, 2), np.int64)]
    for windows in index.windows:
        at = np.flatnonzero(ahead >= windows.length)
        hashes = _hashes(codes, at, windows.length)
        likely = windows.maybe[hashes >> np.uint64(64 - _FILTER_BITS)]
        at, hashes = at[likely], hashes[likely]
        window = np.minimum(np.searchsorted(windows.hashes, hashes), len(windows.hashes) - 1)
        match = windows.hashes[window] == hashes
        at, window = at[match], window[match]
        real = _same_words(words, at, index.words, windows.places[window], windows.length)
        at, window = at[real], window[real]
        changes += np.bincount(at, minlength=len(changes))
        changes -= np.bincount(at + windows.length, minlength=len(changes))
        pairs = np.unique(np.stack([owners[at], window], axis=1), axis=0)
        counts = (windows.bounds[1:] - windows.bounds[:-1])[pairs[:, 1]]
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        items = windows.items[np.repeat(windows.bounds[pairs[:, 1]], counts) + inside]
        found.append(np.stack([np.repeat(pairs[:, 0], counts), items], axis=1))
    hit = np.flatnonzero(np.cumsum(changes[:-1]) > 0)
    found = np.unique(np.concatenate(found), axis=0)
    return (np.diff(spans.bounds), owners[hit], hit - spans.bounds[owners[hit]],
            found[:, 0], found[:, 1])


def _lists(owners: np.ndarray, values: pa.Array, texts: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owners, np.arange(texts + 1)), pa.int32()), values)


def _row_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column), F.col(text_column))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame,
                       window_words: int = WINDOW_WORDS, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` (the xxhash64 of id and text),
    ``n_words``, ``hit_words`` (positions of words inside a benchmark passage, from
    0) and ``item_ids`` (the items found).

    Words are runs of ASCII letters, with A-Z lower-cased, digits and non-ASCII
    characters. A passage is ``window_words`` consecutive words of an item, or all
    of a shorter one. Null texts have no words; items without words are never
    found; an item without id marks words but is not listed. Rows with the same
    item id are one item. Other columns are ignored. A benchmark beyond
    ``block_bytes`` is searched for in blocks, each in a pass of its own.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                            _row_key(id_column, text_column).alias("row_key"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema[item_column].dataType.simpleString()
    schema = (f"doc_id {id_type}, row_key long, n_words long, hit_words array<int>, "
              f"item_ids array<{item_type}>")
    context = documents.sparkSession.sparkContext
    parts = []
    for table in item_blocks(benchmark, item_column, item_text_column, block_bytes):
        sent = context.broadcast(index_items(table, window_words))
        parts.append(rows.mapInArrow(_scan(sent), schema))
    if len(parts) == 1:
        return parts[0]
    merged = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "row_key", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.flatten(F.collect_list("item_ids")).alias("item_ids"),
        (F.count(F.lit(1)) / len(parts)).cast("int").alias("copies"))
    # Fully repeated rows were one group, whose items were then listed once for each.
    return (merged.withColumn("item_ids", F.array_distinct("item_ids"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies"))


def _scan(sent):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for batch in batches:
            for piece in pieces(batch):
                n_words, hit_texts, hits, found_texts, found = _find(piece.column("text"), index)
                named = index.item_ids.take(pa.array(found))
                real = pc.is_valid(named)
                found_texts = found_texts[real.to_numpy(zero_copy_only=False)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("row_key"), pa.array(n_words),
                     _lists(hit_texts, pa.array(hits, pa.int32()), len(piece)),
                     _lists(found_texts, named.filter(real), len(piece))],
                    ["doc_id", "row_key", "n_words", "hit_words", "item_ids"])
    return scan


@F.pandas_udf(StringType())
def _without_words(text: pd.Series, hit_words: pd.Series) -> pd.Series:
    """Cut from the first to the last word of each run of hit words."""
    def cut(value, hits):
        if hits is None:
            return value
        spans = word_spans(pa.array([value]))
        hits = np.asarray(hits)
        breaks = np.flatnonzero(np.diff(hits) > 1)
        source, kept, done = value.encode(), [], 0
        for first, last in zip(hits[np.append(0, breaks + 1)], hits[np.append(breaks, len(hits) - 1)]):
            kept.append(source[done:spans.starts[first]])
            done = spans.ends[last]
        return b"".join([*kept, source[done:]]).decode()
    return pd.Series([cut(*row) for row in zip(text, hit_words)], dtype=object)


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame, most_share: float = 0.5,
                          id_column: str = "doc_id", text_column: str = "text",
                          **options) -> DataFrame:
    """``documents`` with the same columns, without benchmark passages.

    A document goes if more than ``most_share`` of its words are in such passages;
    with 0, every document that holds one goes. From the others only the passages
    are cut. Options as for :func:`benchmark_overlaps`.
    """
    overlaps = benchmark_overlaps(documents, benchmark, id_column=id_column,
                                  text_column=text_column, **options)
    hits = (overlaps.where(F.size("hit_words") > 0)
            .groupBy("row_key").agg(F.first("hit_words").alias("hit_words"),
                                    F.first("n_words").alias("n_words")))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns])
                            .alias("document"), _row_key(id_column, text_column).alias("row_key"))
    text = F.col("document").getField(text_column)
    kept = rows.join(hits, "row_key", "left").where(
        F.col("hit_words").isNull() | (F.size("hit_words") <= F.col("n_words") * most_share))
    cut = F.when(F.col("hit_words").isNull(), text).otherwise(_without_words(
        F.when(F.col("hit_words").isNotNull(), text), "hit_words"))
    return kept.select(*[
        cut.alias(c) if c == text_column else F.col("document").getField(c).alias(c)
        for c in documents.columns])


def contamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how much of it and of which benchmark items it holds."""
    overlaps = benchmark_overlaps(read_source(spark, source_dir, "documents"),
                                  read_source(spark, source_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return overlaps.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
