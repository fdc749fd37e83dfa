"""Language identification for texts that may mix languages.

A text is taken as a mixture: each of its character n-grams comes from one of
the languages in proportion to their shares. Expectation-maximisation finds the
shares. More languages always fit a text a little better, so a set of languages
is only preferred to a smaller one if its likelihood outweighs a penalty. A text
that even the best mixture explains much worse than the labelled texts is in no
language that was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.llm.words import PIECE_BYTES, letters_only, pieces
from strata.session import run_folder
from strata.sources.tables import read_source

UNDETERMINED = "und"
# Labelled texts per language that a model learns from, at most.
TEXTS_PER_LANGUAGE = 2_000
# Languages that a model learns, at most: those with the most labelled texts.
MOST_LANGUAGES = 200
GRAM_CODES = 1 << 16
SMOOTHING = 0.5
ROUNDS = 8
# Log-likelihood that a further language has to add, per log of the text's n-grams.
# N-grams overlap, so it is well above the half of independent observations.
PENALTY = 6.0
HAS_LETTER = r"\p{L}"
# A text is strange if its n-grams are less likely than those of labelled texts by
# more than STRANGE times what all but one in a thousand of those deviate (at least
# LEAST_LIMIT). Deviations shrink with the root of a text's n-grams, up to STEADY_GRAMS.
STRANGE = 2.0
LEAST_LIMIT = 30.0
STEADY_GRAMS = 400


def gram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct 3-byte grams of each text: owners (ascending), codes and counts.

    Letters count in lower case; everything else is a space, and grams with
    their middle in white space are left out.
    """
    letters = letters_only(texts)
    # A space before and after each text keeps grams inside it.
    padded = pc.binary_join_element_wise("", letters, "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32)[
        padded.offset:padded.offset + len(padded) + 1].astype(np.int64)
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    mixed = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77)
             + wide[2:] * np.uint32(0xC2B2AE3D))
    codes = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))[1:-1]
    keys = ((owner << np.uint64(16)) | codes)[data[1:-1] != 0x20]
    keys.sort()
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.diff(np.append(starts, len(keys)))
    distinct = keys[starts]
    return ((distinct >> np.uint64(16)).astype(np.int64),
            (distinct & np.uint64(0xFFFF)).astype(np.int64), counts)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, per gram code, its probability in each; ``usual`` is the
    log-likelihood per n-gram of a labelled text, ``limit`` how far a text may fall
    below it (see :func:`deviations`)."""

    languages: list[str]
    probabilities: np.ndarray
    usual: float = 0.0
    limit: float = np.inf


def _chosen_ids(ids: DataFrame, texts_per_language: int) -> DataFrame:
    """At most ``texts_per_language`` rows of each language, by a hash of their ids."""
    sizes = (ids.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES))
    # Twice as many as needed get past the first look, so no task sorts a whole language.
    share = F.least(F.lit(1.0), 2.0 * texts_per_language / F.col("count") + 1e-6)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 40)) < share * (1 << 40)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    return (ids.join(F.broadcast(sizes), "lang").where(drawn)
            .withColumn("turn", F.row_number().over(order))
            .where(F.col("turn") <= texts_per_language).select("doc_id", "lang").distinct())


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
          id_column: str = "doc_id", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn gram probabilities from at most ``texts_per_language`` texts of each
    language, chosen by a hash of their ids. Rows without text, language or id
    are ignored. What a strange text is, a model of one half of them learns from
    the other."""
    texts = labelled.select(F.col(id_column).alias("doc_id"), F.col(lang_column).alias("lang"),
                            F.col(text_column).alias("text")) \
        .where("doc_id IS NOT NULL AND lang IS NOT NULL")
    # At most MOST_LANGUAGES times texts_per_language short rows, so safe to broadcast.
    chosen = F.broadcast(_chosen_ids(texts.select("doc_id", "lang"), texts_per_language))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")
    sample = stored(texts.join(chosen, ["doc_id", "lang"], "left_semi").withColumn("half", half),
                    run_folder(labelled.sparkSession, "language_id"), "sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                owner, codes, counts = gram_counts(piece.column("text"))
                owner = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("lang").take(owner), piece.column("half").take(owner),
                     pa.array(codes), pa.array(counts)], ["lang", "half", "code", "n"])

    rows = (sample.select("lang", "half", "text")
            .mapInArrow(count, "lang string, half int, code long, n long")
            .groupBy("lang", "half", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows.lang.unique())

    def probabilities(rows) -> np.ndarray:
        table = np.full((GRAM_CODES, len(languages)), SMOOTHING)
        np.add.at(table, (rows.code, np.searchsorted(languages, rows.lang)), rows.n)
        return (table / table.sum(0)).astype(np.float32)

    if not languages:
        return LanguageModel(languages, probabilities(rows))
    first = LanguageModel(languages, probabilities(rows[rows.half == 0]))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, piece_bytes=_piece_bytes(first)):
                _, _, fit, grams = proportions(piece.column("text"), first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fit[grams > 0]), pa.array(grams[grams > 0])], ["fit", "grams"])

    other = (sample.where("half = 1").select("text")
             .mapInArrow(explain, "fit double, grams double").toPandas())
    if other.empty:
        return LanguageModel(languages, probabilities(rows))
    usual = float(other.fit.median())
    far = float(np.quantile(deviations(other.fit, other.grams, usual), 0.999))
    return LanguageModel(languages, probabilities(rows), usual, max(LEAST_LIMIT, STRANGE * far))


def _piece_bytes(model: LanguageModel) -> int:
    """Text to look at in one go, so that memory does not grow with the languages."""
    return PIECE_BYTES * 4 // max(4, len(model.languages))


def deviations(fit: np.ndarray, grams: np.ndarray, usual: float) -> np.ndarray:
    """How far texts fall below the usual log-likelihood, in a measure that chance
    makes equally large for short and long ones."""
    return (usual - fit) * np.sqrt(np.minimum(grams, STEADY_GRAMS))


def _mixture(chances: np.ndarray, counts: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
             allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood."""
    shares = allowed / allowed.sum(1, keepdims=True)
    totals = np.add.reduceat(counts, starts)[:, None]
    for step in range(ROUNDS + 1):
        parts = chances * np.repeat(shares, lengths, axis=0)
        sums = parts.sum(1)
        if step == ROUNDS:
            break
        parts *= (counts / sums)[:, None]
        shares = np.add.reduceat(parts, starts, axis=0) / totals
    return shares, np.add.reduceat(np.log(sums) * counts, starts)


def proportions(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray,
                                                                np.ndarray, np.ndarray]:
    """For each text the shares of the languages in its preferred set (rows of
    zeros without letters), the shares with every language allowed, the best
    log-likelihood per n-gram, and the number of n-grams."""
    n_languages = len(model.languages)
    chosen = np.zeros((len(texts), n_languages), np.float32)
    every = np.zeros_like(chosen)
    fit, grams = np.zeros(len(texts)), np.zeros(len(texts))
    owner, codes, counts = gram_counts(texts)
    if not len(owner) or not n_languages:
        return chosen, every, fit, grams
    rows, starts = np.unique(owner, return_index=True)
    lengths = np.diff(np.append(starts, len(owner)))
    counts = counts.astype(np.float32)
    chances = model.probabilities[codes]
    free, best_possible = _mixture(chances, counts, starts, lengths,
                                   np.ones((len(rows), n_languages), np.float32))
    every[rows] = free
    grams[rows] = np.add.reduceat(counts, starts)
    fit[rows] = best_possible / grams[rows]
    alone = np.add.reduceat(np.log(chances) * counts[:, None], starts, axis=0)
    single = alone.argmax(1)
    shares = np.eye(n_languages, dtype=np.float32)[single]
    likelihood = alone[np.arange(len(rows)), single]
    price = PENALTY * np.log(np.add.reduceat(counts, starts) + 1)
    # Add languages by their free share while a text could still gain from it.
    by_share = np.argsort(-free, axis=1, kind="stable")
    still = np.flatnonzero(best_possible - likelihood > price)
    for size in range(2, n_languages + 1):
        if not len(still):
            break
        allowed = np.zeros((len(still), n_languages), np.float32)
        np.put_along_axis(allowed, by_share[still, :size], 1, axis=1)
        inside = np.concatenate([np.arange(starts[i], starts[i] + lengths[i]) for i in still])
        part_starts = np.cumsum(lengths[still]) - lengths[still]
        tried, reached = _mixture(chances[inside], counts[inside], part_starts, lengths[still],
                                  allowed)
        better = reached - likelihood[still] > price[still]
        shares[still[better]], likelihood[still[better]] = tried[better], reached[better]
        still = still[best_possible[still] - likelihood[still] > price[still]]
    chosen[rows] = shares
    return chosen, every, fit, grams


def has_letter(texts: pa.Array) -> pa.Array:
    return pc.fill_null(pc.match_substring_regex(texts, HAS_LETTER), False)


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred``, ``score``, ``languages`` and
    ``familiar``.

    ``languages`` maps each language of the preferred set to its share of the
    text, and ``lang_pred`` is the largest. ``score`` is that language's share
    when every language may take part. Texts that are null or have no letter
    are ``und`` with a score of 0. ``familiar`` is false for those and for texts
    that no mixture of the learned languages explains; without any learned
    language, every text with a letter is familiar. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, piece_bytes=_piece_bytes(model)):
                found = _predicted(piece.column("text"), model)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *found],
                                                 ["doc_id", *PREDICTION])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double, "
                                    "languages map<string, double>, familiar boolean")


PREDICTION = ["lang_pred", "score", "languages", "familiar"]


def _predicted(texts: pa.Array, model: LanguageModel) -> list[pa.Array]:
    """The columns of ``PREDICTION``."""
    chosen, every, fit, grams = proportions(texts, model)
    lettered = pc.fill_null(pc.match_substring_regex(texts, HAS_LETTER), False) \
        .to_numpy(zero_copy_only=False)
    known = lettered & (chosen.sum(1) > 0)
    names = np.array(model.languages, object)
    top = chosen.argmax(1) if len(names) else np.zeros(len(texts), int)
    rows = range(len(texts))
    found = [names[top[i]] if known[i] else UNDETERMINED for i in rows]
    score = [min(1.0, float(every[i, top[i]])) if known[i] else 0.0 for i in rows]
    shares = [[(names[j], float(chosen[i, j])) for j in np.flatnonzero(chosen[i] > 0)]
              if known[i] else [] for i in rows]
    familiar = known & (deviations(fit, grams, model.usual) <= model.limit) if len(names) else lettered
    return [pa.array(found, pa.string()), pa.array(score),
            pa.array(shares, pa.map_(pa.string(), pa.float64())), pa.array(familiar)]


def with_known_language(documents: DataFrame, model: LanguageModel, text_column: str = "text",
                        lang_column: str = "lang") -> DataFrame:
    """The rows of ``documents`` whose text is ``familiar`` (see
    :func:`identify_languages`), in all their columns. A row without a value in
    ``lang_column`` gets the language found, if a language was learned."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text_column, _piece_bytes(model)):
                found, _, _, familiar = _predicted(piece.column(text_column), model)
                if lang_column in piece.schema.names and model.languages:
                    at = piece.schema.get_field_index(lang_column)
                    given = piece.column(lang_column)
                    piece = piece.set_column(at, piece.schema.field(at),
                                             pc.coalesce(given, found.cast(given.type)))
                yield piece.filter(familiar)

    return documents.mapInArrow(keep, documents.schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from documents that are not held out."""
    documents = read_source(spark, source_dir, "documents")
    model = train(documents.where(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
