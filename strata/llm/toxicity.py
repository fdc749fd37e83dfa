"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight and a short vector; a text's score adds the weights of
its terms and the products of all pairs of their vectors. So the model learns
that two terms together (an insult and the mention of a group) mean more than
each alone, which no sum of weights can express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.llm.words import hash_strings, letters_only, pieces, split_words
from strata.session import run_folder
from strata.sources.tables import read_source

# Labelled texts of each class that a model learns from, at most.
TEXTS_PER_CLASS = 6_000
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
STEM_LETTERS = 4
FACTORS = 4
# Terms take part if at least so many training texts have them and the share of
# positive texts among those differs by so many standard deviations.
MIN_TEXTS = 3
MIN_DEVIATIONS = 3.0
# So do pairs of terms that say more together than each alone. There are many pairs,
# so both terms must be in one of so many texts, both together in so many, and the
# deviation must be larger.
PAIR_TERM_SHARE = 0.01
MIN_PAIR_TEXTS = 20
MIN_PAIR_DEVIATIONS = 6.0
PAIR_TILE = 1_000
EPOCHS = 12
BATCH_TEXTS = 64
RATE = 0.1
WEIGHT_DECAY = 2e-4


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term buckets of each text and the bounds of each text's own.

    Terms are words (runs of letters, with A-Z lower-cased) and their first
    ``STEM_LETTERS`` letters, which catch inflected forms not seen before.
    """
    words, bounds = split_words(letters_only(texts))
    coded = words.dictionary_encode()
    stems = pc.utf8_slice_codeunits(coded.dictionary, 0, STEM_LETTERS)
    buckets = np.concatenate([hash_strings(coded.dictionary), hash_strings(stems, "hash text: stems")])
    buckets = (buckets >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds)) << BUCKET_BITS
    codes = coded.indices.to_numpy()
    keys = np.concatenate([owner | buckets[codes], owner | buckets[codes + len(stems)]])
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys & (BUCKETS - 1),
            np.searchsorted(keys, np.arange(len(texts) + 1) << BUCKET_BITS))


@dataclass(frozen=True)
class FactorizationMachine:
    """Per bucket a weight and ``FACTORS`` vector components; zeros for unused buckets."""

    bias: float
    table: np.ndarray

    def scores(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each text."""
        known = self.table.any(axis=1)[terms]
        terms, bounds = terms[known], np.append(0, np.cumsum(known))[bounds]
        return _sigmoid(self.bias + _margins(self.table[terms], bounds)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margins(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of weights and pair products per text, and the summed vectors."""
    ends = np.zeros((len(rows) + 1, 2 * rows.shape[1] - 1))
    np.cumsum(np.hstack([rows, rows[:, 1:] ** 2]), axis=0, dtype=np.float64, out=ends[1:])
    sums = ends[bounds[1:]] - ends[bounds[:-1]]
    vectors, squares = sums[:, 1:rows.shape[1]], sums[:, rows.shape[1]:]
    return sums[:, 0] + 0.5 * (vectors ** 2 - squares).sum(1), vectors


def _telling(terms: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which buckets say something about the label, alone or next to another."""
    share = labels.mean()
    texts = np.bincount(terms, minlength=BUCKETS)
    positive = np.bincount(terms, np.repeat(labels, np.diff(bounds)), minlength=BUCKETS)
    surprise = np.abs(positive - texts * share)
    alone = ((texts >= MIN_TEXTS)
             & (surprise >= MIN_DEVIATIONS * np.sqrt(texts * share * (1 - share))))
    frequent = np.flatnonzero(texts >= max(MIN_PAIR_TEXTS, PAIR_TERM_SHARE * len(labels)))
    return alone | _telling_in_pairs(frequent, texts, positive, terms, bounds, labels)


def _telling_in_pairs(frequent: np.ndarray, texts: np.ndarray, positive: np.ndarray,
                      terms: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Buckets of pairs whose share of positive texts is not what both terms alone
    let expect. Counts of all pairs are products of tiles of text by term."""
    found = np.zeros(BUCKETS, bool)
    owner = np.repeat(np.arange(len(labels)), np.diff(bounds))
    place = np.full(BUCKETS, -1)
    place[frequent] = np.arange(len(frequent))
    column = place[terms]
    overall = labels.mean()

    def tile(start: int) -> np.ndarray:
        inside = (column >= start) & (column < start + PAIR_TILE)
        held = np.zeros((len(labels), min(PAIR_TILE, len(frequent) - start)), np.float32)
        held[owner[inside], column[inside] - start] = 1
        return held

    for first in range(0, len(frequent), PAIR_TILE):
        left = tile(first)
        left_terms = frequent[first:first + PAIR_TILE]
        for second in range(first, len(frequent), PAIR_TILE):
            right = left if second == first else tile(second)
            right_terms = frequent[second:second + PAIR_TILE]
            both = left.T @ right
            hits = (left * labels[:, None].astype(np.float32)).T @ right
            own, other = ((positive[t] / texts[t]) for t in (left_terms, right_terms))
            expected = np.clip(own[:, None] + other - overall, overall / 2, (1 + overall) / 2)
            telling = ((both >= MIN_PAIR_TEXTS) & (left_terms[:, None] != right_terms)
                       & (np.abs(hits - both * expected)
                          >= MIN_PAIR_DEVIATIONS * np.sqrt(both * expected * (1 - expected))))
            found[left_terms[telling.any(1)]] = True
            found[right_terms[telling.any(0)]] = True
    return found


def fit(terms: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
        class_weights: tuple[float, float] = (1.0, 1.0)) -> FactorizationMachine:
    """Fit by mini-batch gradient steps (AdaGrad) on the logistic loss, in which a
    text counts as much as ``class_weights`` has for its label. Always the same
    for the same rows."""
    table = np.zeros((BUCKETS, 1 + FACTORS), np.float32)
    if not len(labels) or labels.min() == labels.max():
        rate = (labels.sum() + 1) / (len(labels) + 2)
        return FactorizationMachine(float(np.log(rate / (1 - rate))), table)
    weights = np.where(labels == 1, class_weights[1], class_weights[0])
    random = np.random.default_rng(7)
    used = _telling(terms, bounds, labels)
    keep = used[terms]
    bounds = np.append(0, np.cumsum(keep))[bounds]
    terms = terms[keep]
    table[used, 1:] = random.normal(0, 0.01, (used.sum(), FACTORS))
    squared = np.full(table.shape, 1e-2, np.float32)
    bias, bias_squared = 0.0, 1e-2
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for batch in np.array_split(order, -(-len(order) // BATCH_TEXTS)):
            lengths = bounds[batch + 1] - bounds[batch]
            own = np.append(0, np.cumsum(lengths))
            at = np.repeat(bounds[batch] - own[:-1], lengths) + np.arange(own[-1])
            owner = np.repeat(np.arange(len(batch)), lengths)
            rows = table[terms[at]]
            margins, vectors = _margins(rows, own)
            error = (_sigmoid(bias + margins) - labels[batch]) * weights[batch] / len(batch)
            slopes = np.empty_like(rows)
            slopes[:, 0] = error[owner]
            slopes[:, 1:] = error[owner, None] * (vectors[owner] - rows[:, 1:])
            if len(at):
                distinct, where = np.unique(terms[at], return_inverse=True)
                gradient = np.stack([np.bincount(where, slopes[:, k], len(distinct))
                                     for k in range(1 + FACTORS)], axis=1)
                gradient += WEIGHT_DECAY * table[distinct]
                squared[distinct] += gradient ** 2
                table[distinct] -= RATE * gradient / np.sqrt(squared[distinct])
            bias_squared += error.sum() ** 2
            bias -= RATE * error.sum() / np.sqrt(bias_squared)
    return FactorizationMachine(float(bias), table)


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic",
          texts_per_class: int = TEXTS_PER_CLASS) -> FactorizationMachine:
    """Learn from at most ``texts_per_class`` labelled texts of each class (label
    0 or 1), chosen by a hash of their ids. They are weighted so that each class has
    its share of all labels, whatever the limit left of it. Null ids and labels are
    ignored; a document with both labels counts as 1."""
    spark = documents.sparkSession
    known = (labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).alias("label"))
             .where("doc_id IS NOT NULL AND label IN (0, 1)")
             .groupBy("doc_id").agg(F.max("label").cast("int").alias("label")))
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = {label: min(total, texts_per_class) for label, total in totals.items()}
    # The mean weight of a drawn text is 1.
    scale = sum(drawn.values()) / max(1, sum(totals.values()))
    class_weights = tuple(scale * totals[label] / drawn[label] if drawn.get(label) else 1.0
                          for label in (0, 1))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == label).orderBy(order, "doc_id").limit(texts_per_class)
              for label in (0, 1)]
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    # At most two times texts_per_class short rows, so safe to broadcast.
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                terms, bounds = hashed_terms(piece.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("label"), pa.ListArray.from_arrays(
                        pa.array(bounds, pa.int32()), pa.array(terms, pa.int32()))],
                    ["doc_id", "label", "terms"])

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [pa.Table.from_batches([batch]) for batch in batches]
        if not held:
            return
        rows = pa.concat_tables(held).sort_by("doc_id").combine_chunks()
        lists = rows["terms"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        model = fit(lists.flatten().to_numpy().astype(np.int64),
                    np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy())),
                    rows["label"].to_numpy().astype(np.float64), class_weights)
        used = np.flatnonzero(model.table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.bias]), pa.array([used.tolist()], pa.list_(pa.int32())),
             pa.array([model.table[used].tobytes()], pa.binary())], ["bias", "used", "rows"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    features = stored(sample.mapInArrow(featurize, f"doc_id {id_type}, label int, terms array<int>"),
                      run_folder(spark, "toxicity"), "features")
    # The sample is bounded, so one task can hold it.
    fitted = features.coalesce(1).mapInArrow(
        fit_sample, "bias double, used array<int>, rows binary").collect()
    table = np.zeros((BUCKETS, 1 + FACTORS), np.float32)
    if not fitted:
        return FactorizationMachine(0.0, table)
    table[fitted[0].used] = np.frombuffer(fitted[0].rows, np.float32).reshape(-1, 1 + FACTORS)
    return FactorizationMachine(fitted[0].bias, table)


def toxicity_scores(documents: DataFrame, model: FactorizationMachine, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``score``, the probability that the
    text is toxic. A text without known terms (null and empty ones too) has the
    score that says nothing beyond how common toxic texts are. Other columns
    are ignored."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"),
                     pa.array(model.scores(*hashed_terms(piece.column("text"))))],
                    ["doc_id", "score"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {id_type}, score double")


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels that are not held out."""
    documents = read_source(spark, source_dir, "documents")
    model = train(documents, read_source(spark, source_dir, "labels").where(~held_out()))
    return toxicity_scores(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
