"""Exact duplicates by content-defined chunk recipes.

Each text is cut into chunks at places its own content sets. Equal chunks get
equal identifiers, and a document becomes its recipe: the ordered list of its
chunks' identifiers. Documents are compared and grouped by recipe, so a long
text moves at most once, as distinct chunks on their way to being verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.session import run_folder
from strata.sources.tables import read_source

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A chunk ends at the first punctuation mark after 1,000 characters. Text
# without any is cut every 8,000.
CHUNK = r"(?s).{1000,7999}?[.,;:!?)\]}>。、，！？]|.{1,8000}"


def _normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _chunks(normalised: Column) -> Column:
    return F.regexp_extract_all(normalised, F.lit(CHUNK), F.lit(0))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (of the text without white space).

    Texts are equal when they are identical without white space; null counts
    as empty. Of equal texts the one with the most characters stays, then the
    one with the smallest id, rows without id last; of fully repeated rows
    exactly one stays. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "exact_duplicates")
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    # An identifier is verified when a single chunk text has it.
    chunks = texts.select(F.explode(_chunks(_normalised(F.col("text")))).alias("chunk"))
    distinct = chunks.select(F.xxhash64("chunk").alias("chunk_id"), "chunk").distinct()
    clashes = stored(distinct.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("texts"))
                     .where("texts > 1"), folder, "clashes")

    recipes = stored(
        texts.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                     _normalised(F.col("text")).alias("normalised"))
        .select("doc_id", "n_chars", F.sha2("normalised", 256).alias("text_sha256"),
                F.transform(_chunks(F.col("normalised")), lambda c: F.xxhash64(c))
                .alias("recipe"))
        .withColumn("row", F.monotonically_increasing_id()), folder, "recipes")
    # With two chunks under one identifier anywhere, equal recipes alone no
    # longer prove equal texts, and the digests must agree as well.
    same_text = ["recipe"] if clashes.isEmpty() else ["recipe", "text_sha256"]

    preference = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull(),
                          F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))
    groups = (recipes.groupBy(*same_text)
              .agg(F.count(F.lit(1)).alias("copies"), F.min(preference).alias("keep"))
              .where("copies > 1"))
    return recipes.join(groups, same_text, "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id"))
        .alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"),
        "text_sha256")


def exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents stay when only one of each text is kept."""
    return exact_duplicates(read_source(spark, source_dir, "documents"))


# The same rule over whole texts.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER same AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER same = 1 AS kept,
       sha256(normalised) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY normalised ORDER BY n_chars DESC, doc_id NULLS LAST)
"""
