"""Top-k per group with ties sharing a rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: list[str], score_col: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``k``.

    rank = 1 + the number of rows of the group with a strictly greater score
    (SQL ``RANK``), so ties may return more than ``k`` rows. NULL group values
    form their own group. Spark limits each group to its top ranks before the
    shuffle as well, so a huge group does not travel to one task.
    """
    by_group = Window.partitionBy(*group_cols).orderBy(F.col(score_col).desc())
    return (df.withColumn(rank_col, F.rank().over(by_group).cast("int"))
            .where(F.col(rank_col) <= k))
