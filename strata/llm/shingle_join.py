"""Near-duplicate documents: an exact Jaccard self-join on word n-grams.

The hash of an n-gram gives all n-grams one global order. Cutting that order
into fragments cuts every document's set into segments, and both halves of
the join work on segments:

* Candidates. Two sets of similarity t differ in at most ``(1-t)/(1+t)`` of
  their summed sizes, so of one fragment more than that at least one is equal
  in both. Documents meet on equal segments. An equal segment holds several
  n-grams, so a shared passage alone rarely brings two documents together.
* Bound. Each set has a bitmap in which every n-gram flips one bit. Two bitmaps
  differ in at most as many bits as their sets differ in n-grams, so pairs whose
  bitmaps differ too much are dropped without looking at the sets.
* Verification. For each pair that is left the overlap is counted per fragment
  and summed, so no task needs a whole set of a long document.

Groups of near copies are never expanded into all of their pairs. Each shared
segment first compares its documents with one centre, the document sharing
most; what that links needs no further comparison. Only documents left outside
their centre's component are compared with the rest of the segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import discard, stored
from strata.llm.words import hash_strings, mix, pieces, split_words
from strata.operators.graph import connected_components
from strata.session import run_folder
from strata.sources.tables import read_source

# Fragments that the overlap of a candidate pair is counted in, one after the other.
OVERLAP_FRAGMENTS = 4

# Parts in which signatures are brought together, one after the other, and passes
# over the texts that make them. A pass makes the signatures of several parts.
SIGNATURE_PARTS = 4
SIGNATURE_PASSES = 2

# 64-bit words of a set's bitmap.
BITMAP_WORDS = 8


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, and the bounds of each text's own.

    A text with fewer than ``length`` words has its whole word sequence as its
    only n-gram; a text without words has none.
    """
    words, bounds = split_words(texts)
    hashes = hash_strings(words)
    counts = np.diff(bounds)
    grams = np.zeros(0, np.uint64)
    if len(hashes) >= length:
        grams = mix(hashes[length - 1:])
        for back in range(length - 2, -1, -1):
            grams = mix(hashes[back:back + len(grams)] + grams)
    per_text = np.maximum(counts - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = np.cumsum(per_text) - per_text
    values = grams[bounds[:-1][owner] + np.arange(len(owner)) - first[owner]]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i, row in enumerate(short):
            gram = np.full(1, counts[row], np.uint64)
            for word in hashes[bounds[row]:bounds[row + 1]][::-1]:
                gram = mix(gram + word)
            whole[i] = gram[0]
        owner, values = np.concatenate([owner, short]), np.concatenate([values, whole])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    if len(values):
        new = np.ones(len(values), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
        owner, values = owner[new], values[new]
    return values, np.searchsorted(owner, np.arange(len(counts) + 1))


def _levels(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size classes such that linked sets lie in the same or in neighbouring ones:
    their smallest sizes, the most elements in which two linked sets up to a
    class can differ, and the fragments to have beyond those.

    One more fragment than the differences can touch must be equal. Fragments
    that are empty in both sets are equal too but tell nothing, so there are
    spare ones for more of them than a set is likely to have.
    """
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 100 // percent)))
    starts.append(-(-starts[-1] * 100 // percent))
    starts.append(-(-starts[-1] * 100 // percent))
    sizes = np.array(starts, np.int64)
    differences = 2 * (sizes[1:] - 1) * (100 - percent) // (100 + percent)
    smallest = np.append(1, sizes[:-2])
    likely_empty = (differences + 2) * np.exp(-smallest / (differences + 2))
    return sizes[:-1], differences, 2 + np.rint(2.5 * likely_empty).astype(np.int64)


def segment_signatures(values: np.ndarray, bounds: np.ndarray,
                       percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of which two sets share one if their Jaccard similarity is at
    least ``percent`` and they are not equal; second, the owner of each."""
    sizes = np.diff(bounds)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts, differences, spare = _levels(percent, int(sizes.max()))
    own_level = np.searchsorted(starts, sizes, "right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    signatures, owners = [], []
    for level in (own_level, own_level + 1):
        # Sets that may not differ at all have no partner but their equals.
        fragments = np.where((sizes > 0) & (differences[level] > 0),
                             differences[level] + spare[level], 0)
        used = fragments[owner] > 0
        part_owner, part_values = owner[used], values[used]
        if not len(part_owner):
            continue
        fragment = ((part_values >> np.uint64(32)) * fragments[part_owner].astype(np.uint64)
                    >> np.uint64(32)).astype(np.int64)
        new = np.ones(len(part_owner), bool)
        new[1:] = (part_owner[1:] != part_owner[:-1]) | (fragment[1:] != fragment[:-1])
        at = np.flatnonzero(new)
        place = level[part_owner[at]] * (1 << 40) + fragment[at]
        signatures.append(mix(np.add.reduceat(part_values, at) + mix(place)))
        owners.append(part_owner[at])
        empty = fragments - np.bincount(part_owner[at], minlength=len(sizes))
        for row in np.flatnonzero((fragments > 0) & (empty >= spare[level])):
            held = fragment[at][part_owner[at] == row]
            missing = np.setdiff1d(np.arange(fragments[row]), held)
            signatures.append(mix(mix(level[row] * (1 << 40) + missing)))
            owners.append(np.full(len(missing), row))
    if not signatures:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(signatures), np.concatenate(owners)


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 64-bit id of each set, null for an empty one. Among n different sets,
    two share an id with a probability of about n * n / 2**65."""
    sizes = np.diff(bounds)
    full = sizes > 0
    ids = np.zeros(len(sizes), np.uint64)
    if len(values):
        ids[full] = mix(np.add.reduceat(mix(values), bounds[:-1][full])
                        + sizes[full].astype(np.uint64))
    return pa.array(ids.view(np.int64), mask=~full)


def _bitmaps(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """A bitmap of each set, in which every element flips the bit it falls on."""
    rows, bits = len(bounds) - 1, 64 * BITMAP_WORDS
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    place = owner * bits + (values % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(place, minlength=rows * bits) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(
        pa.array(np.arange(rows + 1) * BITMAP_WORDS, pa.int32()),
        pa.array(np.packbits(odd, bitorder="little").view(np.int64)))


def _lists(values: np.ndarray, owners: np.ndarray, rows: int) -> pa.ListArray:
    order = np.argsort(owners, kind="stable")
    offsets = np.searchsorted(owners[order], np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.array(values[order].view(np.int64)))


def _signed(length: int, percent: int, turn: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                values, bounds = shingle_sets(piece.column("text"), length)
                signatures, owners = segment_signatures(values, bounds, percent)
                chosen = signatures % np.uint64(SIGNATURE_PASSES) == turn
                signatures, owners = signatures[chosen], owners[chosen]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("row_key"), pa.array(np.diff(bounds)),
                     _set_ids(values, bounds), _bitmaps(values, bounds),
                     _lists(signatures, owners, piece.num_rows)],
                    ["doc_id", "row_key", "n_shingles", "set_id", "bitmap", "signatures"])
    return sign


def _segmented(length: int):
    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                values, bounds = shingle_sets(piece.column("text"), length)
                owner = np.repeat(np.arange(piece.num_rows), np.diff(bounds))
                fragment = ((values >> np.uint64(32)) * np.uint64(OVERLAP_FRAGMENTS)
                            >> np.uint64(32)).astype(np.int64)
                cell = owner * OVERLAP_FRAGMENTS + fragment
                cells, at = np.unique(cell, return_index=True)
                rows = pa.array(cells // OVERLAP_FRAGMENTS)
                offsets = pa.array(np.append(at, len(values)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [_set_ids(values, bounds).take(rows), pa.array(np.diff(bounds)).take(rows),
                     pa.array(cells % OVERLAP_FRAGMENTS),
                     pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))],
                    ["set_id", "n", "fragment", "shingles"])
    return segment


def _shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (signature, set_id), those of signatures with two or
    more sets. Repeated rows go; the first and last signature of a partition
    always stay, as they may go on in the next one."""
    previous = None      # the last row, not yet passed on
    passed = True        # whether it must be: an edge of the partition, or shared
    for batch in batches:
        signature = batch.column("signature").to_numpy()
        set_id = batch.column("set_id").to_numpy()
        if previous is not None:
            signature = np.append(previous[0], signature)
            set_id = np.append(previous[1], set_id)
        if not len(signature):
            continue
        new = np.ones(len(signature), bool)
        new[1:] = (signature[1:] != signature[:-1]) | (set_id[1:] != set_id[:-1])
        signature, set_id = signature[new], set_id[new]
        same = signature[1:] == signature[:-1]
        shared = np.append(False, same) | np.append(same, False)
        shared[0] |= passed
        if previous is None:
            shared |= signature == signature[0]
        previous, passed = (signature[-1], set_id[-1]), bool(shared[-1])
        keep = shared[:-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(signature[:-1][keep]), pa.array(set_id[:-1][keep])],
            ["signature", "set_id"])
    if previous is not None:
        yield pa.RecordBatch.from_arrays([pa.array([previous[0]]), pa.array([previous[1]])],
                                         ["signature", "set_id"])


def _overlaps(pairs: DataFrame, segments: DataFrame, folder: str, name: str) -> DataFrame:
    """Pairs (a, b) with their sets' sizes and overlap, counted per fragment and
    then summed. Pairs without any overlap are left out."""
    parts = []
    for fragment in range(OVERLAP_FRAGMENTS):
        own = segments.where(F.col("fragment") == fragment)
        left = own.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"),
                          F.col("shingles").alias("shingles_a"))
        right = own.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"),
                           F.col("shingles").alias("shingles_b"))
        counted = pairs.join(left, "a").join(right, "b").select(
            "a", "b", "n_a", "n_b",
            F.size(F.array_intersect("shingles_a", "shingles_b")).alias("overlap"))
        parts.append(stored(counted, folder, f"{name}-overlaps-{fragment}"))
    return (reduce(DataFrame.unionByName, parts).groupBy("a", "b", "n_a", "n_b")
            .agg(F.sum("overlap").alias("overlap")))


def _linked(overlaps: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the similarity."""
    union = F.col("n_a") + F.col("n_b") - F.col("overlap")
    return overlaps.where(100 * F.col("overlap") >= percent * union).select("a", "b")


def _components(links: DataFrame) -> DataFrame:
    members = links.select(F.col("a").alias("star"), F.col("b").alias("set_id"))
    centres = links.select(F.col("a").alias("star"), F.col("a").alias("set_id"))
    return connected_components(members.unionByName(centres), "set_id", "star", "label")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets, given by the aliases of their rows, can reach the similarity:
    their bitmaps and sizes bound the number of elements in which they differ."""
    flipped = sum(F.bit_count(F.col(f"{a}.bitmap")[i].bitwiseXOR(F.col(f"{b}.bitmap")[i]))
                  for i in range(BITMAP_WORDS))
    differences = F.greatest(flipped, F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")))
    return (100 + percent) * differences <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _central_pairs(members: DataFrame, centres: DataFrame, profiles: DataFrame,
                   percent: int) -> DataFrame:
    """Pairs of a segment's centre and another of its sets that may link."""
    pairs = (members.join(centres, "signature").where("set_id != centre")
             .select(F.col("centre").alias("a"), F.col("set_id").alias("b")).distinct())
    return (pairs.join(profiles.alias("p"), F.col("a") == F.col("p.set_id"))
            .join(profiles.alias("q"), F.col("b") == F.col("q.set_id"))
            .where(_may_link("p", "q", percent)).select("a", "b"))


def _left_over(members: DataFrame, centres: DataFrame, labels: DataFrame, profiles: DataFrame,
               percent: int) -> DataFrame:
    """Pairs that share a segment, may link, lie in different components and were
    not compared with each other as centre and member."""
    # With a centre and one more set, a segment has no further pair.
    labelled = (members.where("width > 2").join(labels, "set_id", "left")
                .withColumn("label", F.coalesce("label", "set_id")))
    mains = (centres.join(labels, F.col("centre") == F.col("set_id"), "left")
             .select("signature", "centre", F.coalesce("label", "centre").alias("main")))
    placed = labelled.join(mains, "signature").where(F.col("set_id") != F.col("centre"))
    open_signatures = (placed.groupBy("signature").agg(F.min("label").alias("least"), F.max("label").alias("most"))
                       .where("least != most").select("signature"))
    known = placed.join(open_signatures, "signature", "left_semi").join(profiles, "set_id")

    # Partners are found by size class, so that a probe meets only rows of a fitting size.
    def size_class(size):
        return F.floor(F.log(size) * float(1 / np.log(100 / percent)))

    least, most = F.ceil(F.col("n") * percent / 100), F.floor(F.col("n") * 100 / percent)
    p = (known.where(F.col("label") != F.col("main"))
         .withColumn("class", F.explode(F.sequence(size_class(least), size_class(most))))
         ).alias("p")
    q = known.withColumn("class", size_class(F.col("n"))).alias("q")
    fits = ((F.col("p.signature") == F.col("q.signature")) & (F.col("p.class") == F.col("q.class"))
            & (F.col("p.label") != F.col("q.label")) & _may_link("p", "q", percent))
    return p.join(q, fits).select(
        F.least("p.set_id", "q.set_id").alias("a"),
        F.greatest("p.set_id", "q.set_id").alias("b")).distinct()


def near_duplicate_components(documents: DataFrame, words_per_shingle: int = 5,
                              percent: int = 80, id_column: str = "doc_id",
                              text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of word
    n-grams (A-Z lower-cased, words between white space) is at least
    ``percent`` per cent; ``component_id`` is the smallest id reachable by
    links. No link is missed. A document without words (null, empty or blank
    text) links with nothing and is its own component. Repeated rows are
    copies of one another. A row without id takes part like any other; a
    component of such rows alone has a null id. Other columns are ignored.
    """
    return _grouped(documents, words_per_shingle, percent, id_column, text_column).select(
        "doc_id", "n_shingles", "component_id")


def without_near_duplicates(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row of each component (see
    :func:`near_duplicate_components`): the one with the smallest id, rows
    without id last. Rows without words all stay."""
    groups = _grouped(documents, words_per_shingle, percent, id_column, text_column)
    preference = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    worded = groups.where("n_shingles > 0")
    kept = (worded.groupBy("component")
            .agg(F.min(preference).getField("row_key").alias("kept_key"), F.count(F.lit(1)).alias("rows"))
            .where("rows > 1"))
    # Stored, so that Spark knows its size: while it is small, no text has to move.
    removed = stored(worded.join(kept, "component").where("row_key != kept_key")
                     .select("row_key").distinct(),
                     run_folder(documents.sparkSession, "near_duplicates"), "removed")
    repeated = (worded.groupBy("row_key").agg(F.count(F.lit(1)).alias("times"))
                .where("times > 1").select("row_key").join(removed, "row_key", "left_anti"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns])
                            .alias("document"), _row_key(id_column, text_column))
    rows = rows.join(removed, "row_key", "left_anti")
    if not repeated.isEmpty():
        # Fully repeated rows share a key: only they are compared with each other.
        rows = (rows.join(repeated, "row_key", "left_anti")
                .unionByName(rows.join(repeated, "row_key", "left_semi")
                             .dropDuplicates(["row_key"])))
    return rows.select("document.*")


def _row_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_key")


def _grouped(documents: DataFrame, words_per_shingle: int, percent: int, id_column: str,
             text_column: str) -> DataFrame:
    """Every row's ``doc_id``, ``row_key``, ``n_shingles``, ``component`` (null
    without words) and ``component_id``."""
    spark = documents.sparkSession
    folder = run_folder(spark, "near_duplicates")
    keyed = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                             _row_key(id_column, text_column))
    id_type = keyed.schema["doc_id"].dataType.simpleString()

    def in_part(part: int) -> Column:
        return F.pmod("signature", F.lit(SIGNATURE_PARTS)) == part

    # Signatures take more room than all else here, so they are made and moved in parts.
    shared_parts = []
    for turn in range(SIGNATURE_PASSES):
        signed = stored(keyed.mapInArrow(
            _signed(words_per_shingle, percent, turn),
            f"doc_id {id_type}, row_key long, n_shingles long, set_id long, "
            "bitmap array<long>, signatures array<long>"), folder, f"signed-{turn}")
        if turn == 0:
            sets = stored(signed.drop("signatures"), folder, "sets")
        signature = signed.select(F.explode("signatures").alias("signature"), "set_id")
        shared_parts += [stored(
            signature.where(in_part(part))
            .repartitionByRange("signature", "set_id").sortWithinPartitions("signature", "set_id")
            .mapInArrow(_shared_runs, "signature long, set_id long"), folder, f"shared-{part}")
            for part in range(turn, SIGNATURE_PARTS, SIGNATURE_PASSES)]
        discard(spark, folder, f"signed-{turn}")
    members = reduce(DataFrame.unionByName, shared_parts).distinct()
    shared = (members.groupBy("signature").agg(F.count(F.lit(1)).alias("width"))
              .where("width > 1"))
    members = stored(members.join(shared, "signature"), folder, "members")
    discard(spark, folder, *[f"shared-{part}" for part in range(SIGNATURE_PARTS)])

    weights = members.groupBy("set_id").agg(F.sum("width").alias("weight"))
    centres = stored(members.join(weights, "set_id").groupBy("signature")
                     .agg(F.max(F.struct("weight", "set_id")).alias("heaviest"))
                     .select("signature", F.col("heaviest.set_id").alias("centre")),
                     folder, "centres")
    # Equal sets have equal sizes and bitmaps; one row's text stands for all of them.
    profiles = stored(sets.join(members.select("set_id").distinct(), "set_id", "left_semi")
                      .groupBy("set_id", F.col("n_shingles").alias("n"), "bitmap")
                      .agg(F.min("row_key").alias("row_key")), folder, "profiles")

    def links_among(pairs: DataFrame, name: str) -> DataFrame:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        chosen = stored(profiles.join(ends, "set_id", "left_semi").select("row_key"),
                        folder, f"{name}-chosen")
        segments = stored(
            keyed.join(chosen, "row_key", "left_semi").select("text")
            .mapInArrow(_segmented(words_per_shingle),
                        "set_id long, n long, fragment long, shingles array<long>")
            .dropDuplicates(["set_id", "fragment"]), folder, f"{name}-segments")
        links = stored(_linked(_overlaps(pairs, segments, folder, name), percent), folder,
                       f"{name}-links")
        discard(spark, folder, f"{name}-segments",
                *[f"{name}-overlaps-{fragment}" for fragment in range(OVERLAP_FRAGMENTS)])
        return links

    links = links_among(stored(_central_pairs(members, centres, profiles, percent),
                               folder, "central-pairs"), "central")
    labels = stored(_components(links), folder, "labels")
    # Here every set goes to its segments with its bitmap, so this is done in parts too.
    more_pairs = reduce(DataFrame.unionByName, [stored(
        _left_over(members.where(in_part(part)), centres.where(in_part(part)), labels, profiles, percent),
        folder, f"other-pairs-{part}") for part in range(SIGNATURE_PARTS)]).distinct()
    if not more_pairs.isEmpty():
        links = links.unionByName(links_among(more_pairs, "other"))
        labels = stored(_components(links), folder, "all-labels")
    discard(spark, folder, "members", "centres", "profiles", "central-pairs",
            *[f"other-pairs-{part}" for part in range(SIGNATURE_PARTS)])
    return _with_components(sets, labels)


def _with_components(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row with the smallest id of its component."""
    label = F.coalesce("label", "set_id")
    smallest = (sets.where("set_id IS NOT NULL").groupBy("set_id")
                .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .join(labels, "set_id", "left")
                .where("label IS NOT NULL OR copies > 1").withColumn("label", label))
    components = (smallest.join(smallest.groupBy("label").agg(F.min("first_id")
                                                              .alias("component_id")), "label")
                  .select("set_id", "label", "component_id"))
    alone = F.when(F.col("placed").isNull(), F.col("doc_id"))
    return (sets.select("doc_id", "row_key", "n_shingles", "set_id")
            .join(components.withColumn("placed", F.lit(True)), "set_id", "left")
            .select("doc_id", "row_key", "n_shingles", label.alias("component"),
                    F.coalesce("component_id", alone).alias("component_id")))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their 3-word shingles."""
    return near_duplicate_components(read_source(spark, source_dir, "documents"),
                                     words_per_shingle=3, percent=90)
