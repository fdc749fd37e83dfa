"""Rank all documents for each benchmark item by the words they share.

Documents and items meet as dense matrices. A tile holds the impacts of the
item words in a few hundred documents, another the weights of those words in
the items, and their product is the scores of all pairs. Everything is a whole
number, and a tile is only as wide as keeps its sums below 2**53, so products
in double precision are exact. Each task keeps the best documents of each item
as it goes and passes on only those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.items import BLOCK_BYTES, item_blocks
from strata.llm.words import pieces, word_spans
from strata.sources.tables import read_source

BEST = 50
TILE_DOCUMENTS = 512
TILE_CELLS = 2_000_000
EXACT = 2 ** 53
# No impact exceeds it: 10**9 * tf // (1000 * tf + 20 * m).
MOST_IMPACT = 10 ** 6
# The best documents of an item are first picked in so many parts.
PICKING_PARTS = 64
_DOCUMENTS, _WORDS = -1, -2


@dataclass(frozen=True)
class ItemTerms:
    """Distinct words of the items and the pairs of item and word, by word."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray


def item_terms(table: pa.Table) -> ItemTerms:
    spans = word_spans(table["text"].combine_chunks().cast(pa.string()))
    coded = spans.words().dictionary_encode()
    ids = table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    item_of = ids.indices.to_numpy()[spans.owners()]
    pairs = np.unique(np.stack([coded.indices.to_numpy().astype(np.int64), item_of], axis=1), axis=0)
    return ItemTerms(ids.dictionary, coded.dictionary, pairs[:, 0], pairs[:, 1])


def _term_counts(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Words per text, and text, term and occurrences for each item word in a text."""
    spans = word_spans(texts)
    coded = spans.words().dictionary_encode()
    known = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy()
    terms = known[coded.indices.to_numpy()].astype(np.int64) if len(coded) else np.zeros(0, np.int64)
    keys, counts = np.unique((spans.owners() * max(1, len(vocabulary)) + terms)[terms >= 0],
                             return_counts=True)
    owners, terms = np.divmod(keys, max(1, len(vocabulary)))
    return np.diff(spans.bounds), owners, terms, counts


def _collection_counts(sent):
    """Per task: documents with words, words, and documents per item word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sent.value.vocabulary
        holding = np.zeros(len(vocabulary), np.int64)
        documents = words = 0
        for batch in batches:
            for piece in pieces(batch):
                lengths, _, terms, _ = _term_counts(piece.column("text"), vocabulary)
                holding += np.bincount(terms, minlength=len(holding))
                documents += int((lengths > 0).sum())
                words += int(lengths.sum())
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, [_DOCUMENTS, _WORDS])),
             pa.array(np.append(holding[used], [documents, words]))], ["term", "n"])
    return count


class _Best:
    """The highest-scoring documents of each item so far; equal scores by ascending id."""

    def __init__(self, items: int, best: int, id_type: pa.DataType):
        self.best = best
        self.limits = np.ones(items, np.int64)
        self.rows = pa.table({"item": pa.array([], pa.int32()), "score": pa.array([], pa.int64()),
                              "doc_id": pa.array([], id_type)})

    def candidates(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and items of a tile that may still be among the best, with all ties."""
        limits = self.limits
        if len(scores) > self.best:
            edge = len(scores) - self.best
            limits = np.maximum(limits, np.partition(scores, edge, axis=0)[edge])
        return np.nonzero(scores >= limits)

    def add(self, items: np.ndarray, scores: np.ndarray, doc_ids: pa.Array) -> None:
        new = pa.table({"item": pa.array(items, pa.int32()), "score": pa.array(scores, pa.int64()),
                        "doc_id": doc_ids})
        rows = pa.concat_tables([self.rows, new]).sort_by(
            [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
        item = rows["item"].to_numpy()
        first = np.searchsorted(item, np.arange(len(self.limits)))
        place = np.arange(len(item)) - first[item]
        self.rows = rows.filter(pa.array(place < self.best)).combine_chunks()
        full = np.flatnonzero(place == self.best - 1)
        self.limits[item[full]] = np.maximum(1, rows["score"].to_numpy()[full])


def _best_of_tasks(sent, weights, n_documents: int, n_words: int, best: int):
    """Score all documents of a task tile by tile and yield the best of each item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weight = sent.value, weights.value
        n_items = len(index.item_ids)
        width = int(max(1, min(TILE_CELLS // max(TILE_DOCUMENTS, n_items),
                               EXACT // (MOST_IMPACT * int(weight.max(initial=1))))))
        first_pair = np.searchsorted(index.terms, np.arange(len(weight) + 1))
        kept = None
        for batch in batches:
            if kept is None:
                kept = _Best(n_items, best, batch.schema.field("doc_id").type)
            for piece in pieces(batch):
                lengths, owners, terms, counts = _term_counts(piece.column("text"), index.vocabulary)
                damping = np.array([50 + 50 * n * n_documents // max(1, n_words)
                                    for n in lengths.tolist()], np.int64)
                impacts = 10 ** 9 * counts // (1000 * counts + 20 * damping[owners])
                found = [[], [], []]
                for start in range(0, len(piece), TILE_DOCUMENTS):
                    tile = slice(*np.searchsorted(owners, [start, start + TILE_DOCUMENTS]))
                    scores = np.zeros((min(TILE_DOCUMENTS, len(piece) - start), n_items), np.int64)
                    present, column = np.unique(terms[tile], return_inverse=True)
                    for left in range(0, len(present), width):
                        part = present[left:left + width]
                        inside = (column >= left) & (column < left + width)
                        impact = np.zeros((len(scores), len(part)))
                        impact[owners[tile][inside] - start, column[inside] - left] = \
                            impacts[tile][inside]
                        pairs = first_pair[part + 1] - first_pair[part]
                        rows = np.repeat(np.arange(len(part)), pairs)
                        at = np.arange(len(rows)) + np.repeat(
                            first_pair[part] - (np.cumsum(pairs) - pairs), pairs)
                        asked = np.zeros((len(part), n_items))
                        asked[rows, index.items[at]] = weight[part][rows]
                        scores += (impact @ asked).astype(np.int64)
                    rows, items = kept.candidates(scores)
                    for column_of, values in zip(found, (items, scores[rows, items], rows + start)):
                        column_of.append(values)
                if len(piece):
                    items, scores, rows = map(np.concatenate, found)
                    kept.add(items, scores, piece.column("doc_id").take(pa.array(rows)))
        if kept is not None:
            rows = kept.rows
            yield from pa.table({"item_id": index.item_ids.take(rows["item"].combine_chunks()),
                                 "doc_id": rows["doc_id"], "score": rows["score"]}).to_batches()
    return search


def rank_documents(documents: DataFrame, items: DataFrame, best: int = BEST,
                   id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``best``
    documents of each item, equal scores by ascending id (null last).

    Words are runs of ASCII letters, with A-Z lower-cased, digits and non-ASCII
    characters. Rare words weigh more, repeats in a document add less and less,
    and words in long documents count for less. Only documents that share a word
    with the item are listed. Items with the same id are one item; a document row
    that is repeated is ranked as often. Other columns are ignored. Items beyond
    ``block_bytes`` of text are searched for in blocks.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    item_type = items.schema[item_column].dataType.simpleString()
    context = documents.sparkSession.sparkContext
    parts = []
    for table in item_blocks(items, item_column, item_text_column, block_bytes):
        index = item_terms(table)
        sent = context.broadcast(index)
        # One row per item word at most.
        counts = dict(rows.select("text").mapInArrow(_collection_counts(sent), "term long, n long")
                      .groupBy("term").agg(F.sum("n")).collect())
        n_documents, n_words = counts.pop(_DOCUMENTS, 0), counts.pop(_WORDS, 0)
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2)
                                                       / (2 * counts.get(term, 0) + 1)))
                            for term in range(len(index.vocabulary))], np.int64)
        parts.append(rows.mapInArrow(
            _best_of_tasks(sent, context.broadcast(weights), n_documents, n_words, best),
            f"item_id {item_type}, doc_id {id_type}, score long"))
    found = reduce(DataFrame.unionByName, parts).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(PICKING_PARTS)))
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return found.select("item_id", "rank", "doc_id", "score")


def search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return rank_documents(read_source(spark, source_dir, "documents"),
                          read_source(spark, source_dir, "benchmark"))
