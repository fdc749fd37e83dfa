"""Connected components of "shares a group" graphs, without materializing pairs.

Nodes are linked when they appear in the same group (products in the same
order). Instead of emitting every pair of a group, which grows with the
square of the group's size, labels flow through the membership table:
each group takes the smallest label of its members, each node the smallest
label of its groups, and a pointer jump (a node takes its label's label)
shortens long chains. Every step is a join plus a grouped min on the
membership table, so work stays linear in it per round; a hot node is one
key of a skewed join that adaptive execution splits. Iteration runs to the
exact fixed point. Groups with a single node link nothing and are left out
of the rounds; their nodes are their own components unless linked elsewhere.
Each round's labels are written as Parquet under the
shared checkpoint folder and read back: that cuts the lineage (a lost
executor recomputes one round, not all of them) and gives the next round's
planner real file sizes instead of estimates compounded over rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import run_folder


def connected_components(membership: DataFrame, node_col: str, group_col: str,
                         component_col: str = "component_id") -> DataFrame:
    """One row per node: the smallest node id of its connected component.

    ``membership`` has one row per (group, node) occurrence; NULLs are
    ignored. A node only ever alone in its groups is its own component.
    """
    spark = membership.sparkSession
    folder = run_folder(spark, "connected_components")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = (membership.select(F.col(group_col).alias("g"), F.col(node_col).alias("n"))
               .where(F.col("g").isNotNull() & F.col("n").isNotNull()).distinct())
    # Only groups with two or more distinct nodes link anything; most orders hold
    # one product, so the rounds run over a small part of the membership table.
    linking = members.groupBy("g").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    edges = materialize(members.join(linking.select("g"), "g", "left_semi"), "edges")
    labels = materialize(edges.select("n").distinct().withColumn("label", F.col("n")),
                         "labels-0")
    rounds = 0
    while True:
        rounds += 1
        group_min = edges.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        offered = edges.join(group_min, "g").groupBy("n").agg(F.min("gl").alias("offer"))
        spread = labels.join(offered, "n", "left").select(
            "n", F.col("label").alias("old"),
            F.least("label", F.coalesce("offer", "label")).alias("label"))
        parent = spread.select(F.col("n").alias("p"), F.col("label").alias("parent_label"))
        jumped = spread.join(parent, spread.label == parent.p, "left").select(
            "n", F.least("label", F.coalesce("parent_label", "label")).alias("label"), "old")
        # Each round stores whether a label moved, so the convergence test is
        # a scan of one column rather than a join of two rounds.
        stored = materialize(jumped.select("n", "label", (F.col("label") != F.col("old"))
                                           .alias("changed")), f"labels-{rounds}")
        labels = stored.select("n", "label")
        moved = stored.where(F.col("changed")).limit(1).count()
        if moved == 0:
            break
    alone = members.select("n").distinct().join(labels, "n", "left_anti") \
        .withColumn("label", F.col("n"))
    return labels.unionByName(alone).select(F.col("n").alias(node_col),
                                            F.col("label").alias(component_col))
