"""Mix sources to target weights by repeating, keeping and leaving out documents.

Each source gets a target in words. A document's expected number of copies is
its source's target over its source's size; the whole part is certain, the
fraction a probability. Pivotal rounding settles the fractions: of two documents
the larger is drawn in or out, and the words it gained or lost move to the
smaller one, so a source's expected words never change and what is left over in
the end is as small as its smallest documents. Blocks of documents do this side
by side, each leaving its smallest documents per source open; those meet in the
blocks of the next level, up to one block.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import discard, stored
from strata.session import run_folder
from strata.sources.tables import read_source

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 20_000
BLOCKS_PER_BLOCK = 1_000
LEFT_OPEN = 10


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = SHARE, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, take ``weights`` in turn. Targets
    share ``share`` times all words by weight, but no source exceeds
    ``most_copies`` times its size; what it leaves is shared again by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so windows over all of them stay small.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    limit = (F.col("source_size") * most_copies).cast("double")
    filled = totals.withColumn("weight", weight).withColumn("limit", limit)
    # Sources reach their limits in the order of limit over weight. The level
    # that fills the rest is the highest that any source on the way sees.
    everything = Window.partitionBy(F.lit(1))
    before = (everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    spent, used = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("limit", "weight"))
    level = ((F.sum("source_size").over(everything) * share - spent)
             / (F.sum("weight").over(everything) - used))
    return (filled.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit"), F.col("level") * F.col("weight")).alias("target")))


def _settle(block: pd.DataFrame, left_open: int = 1) -> pd.DataFrame:
    """Round the fractions of one block, from large to small documents, but for the
    ``left_open`` smallest. The first of these takes over what is left, so its
    fraction may leave the range of a probability. Always the same for the same rows."""
    block = block.sort_values(["size", "row_key"], ascending=False, ignore_index=True)
    chance = random.Random(int(block.row_key.sum()))
    sizes, fractions = block["size"].tolist(), block.fraction.tolist()
    is_open = [size > 0 and fraction not in (0.0, 1.0) for size, fraction in zip(sizes, fractions)]
    last = ([i for i, value in enumerate(is_open) if value][-left_open:] or [None])[0]
    # Words that smaller documents can still take on, or give away.
    room = sum((1 - f) * size for f, size, value in zip(fractions, sizes, is_open) if value)
    stock = sum(f * size for f, size, value in zip(fractions, sizes, is_open) if value)
    moved = 0.0
    for i, (size, fraction) in enumerate(zip(sizes, fractions)):
        if not is_open[i]:
            continue
        room, stock = room - (1 - fraction) * size, stock - fraction * size
        wanted = fraction + moved / size
        if i == last:
            fractions[i] = wanted
            break
        drawn = chance.random() < wanted
        # Documents that the smaller ones cannot make good go where less is left over.
        if (wanted - drawn) * size > room or (drawn - wanted) * size > stock:
            drawn = wanted >= 0.5
        fractions[i] = float(drawn)
        moved = (wanted - drawn) * size
    return block.assign(fraction=fractions)


def _settling(left_open: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda block: _settle(block, left_open)


def document_copies(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                    share: float = SHARE, most_copies: int = MOST_COPIES,
                    id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """One row per input row: ``doc_id``, ``row_key``, ``size`` (words between
    white space), ``source_size``, ``target`` (both of its source) and ``copies``.

    Each source's taken words miss its target by little more than one of its small
    documents, as far as those can make up for large ones. Reruns agree. Null texts have no words; rows without a source form one source.
    Fully repeated rows share one ``row_key`` and one decision. Other columns
    are ignored.
    """
    folder = run_folder(documents.sparkSession, "mixing")
    size = F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = stored(documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        row_key(id_column, source_column, text_column).alias("row_key")), folder, "sizes")
    targets = stored(source_targets(rows, weights, share, most_copies), folder, "targets")

    same_source = F.col("t.source").eqNullSafe(F.col("u.source"))
    units = (rows.groupBy("source", "row_key").agg(F.sum("size").alias("size")).alias("u")
             .join(targets.alias("t"), same_source)
             .select("u.source", "row_key", "size",
                     F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("expected")))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    open_units = (units.withColumn("whole", F.floor("expected"))
                  .withColumn("fraction", F.when(F.col("size") > 0, F.col("expected") - F.col("whole"))
                              .otherwise(F.lit(0.0))).drop("expected"))
    block = F.pmod(F.xxhash64("row_key"), F.lit(blocks))
    columns = open_units.schema
    settled = None
    level = 0
    while True:
        rounded = stored(open_units.groupBy("source", block.alias("block"))
                         .applyInPandas(_settling(LEFT_OPEN if blocks > 1 else 1), columns),
                         folder, f"level-{level}")
        done = rounded.where("fraction IN (0.0, 1.0)")
        settled = done if settled is None else settled.unionByName(done)
        open_units = rounded.where("fraction NOT IN (0.0, 1.0)")
        if blocks == 1:
            break
        blocks = -(-blocks // BLOCKS_PER_BLOCK)
        block = F.pmod(F.xxhash64("row_key"), F.lit(blocks))
        level += 1
    # One small document per source is still open and goes where less is left over.
    last = open_units.withColumn("fraction", (F.col("fraction") >= 0.5).cast("double"))
    # Stored, so that Spark knows its size: while it is small, no text has to move.
    copies = stored(settled.unionByName(last)
                    .select("row_key", (F.col("whole") + F.col("fraction")).cast("int").alias("copies")),
                    folder, "copies")
    discard(documents.sparkSession, folder, *[f"level-{i}" for i in range(level + 1)])
    return (rows.alias("u").join(copies, "row_key").join(targets.alias("t"), same_source)
            .select("doc_id", "row_key", "size", "source_size", "target", "copies"))


def row_key(id_column: str, source_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column), F.col(source_column), F.col(text_column))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with each row repeated by its number of copies, or left out
    (options as for :func:`document_copies`). Rows without words have no share
    in the targets and stay as often as is certain for their source."""
    names = [options.get(f"{kind}_column", default) for kind, default in
             (("id", "doc_id"), ("source", "source"), ("text", "text"))]
    copies = (document_copies(documents, **options).where("copies > 0")
              .select("row_key", "copies").distinct())
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns])
                             .alias("document"), row_key(*names).alias("row_key"))
    return (whole.join(copies, "row_key")
            .select("document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("document.*"))


def mixture_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mixture by source takes."""
    mixed = document_copies(read_source(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
