"""Operators against brute-force versions on small rows built here."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.dedup import customers_dedup, latest_order_records, products_dedup
from strata.operators.graph import connected_components
from strata.operators.ranking import top_k_with_ties
from strata.operators.sketches import approx_distinct, heavy_hitters
from tests.test_incremental import ORDER_DDL, _order


def test_top_k_with_ties_matches_plain_rank(spark):
    rng = random.Random(3)
    # one hot group with a third of the rows, many ties, and a NULL group
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}" if i % 11 else None, f"id{i}", rng.randint(0, 12))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id string, score int")
    got = top_k_with_ties(df, ["g"], "score", 4)
    w = Window.partitionBy("g").orderBy(F.col("score").desc())
    want = df.withColumn("rank", F.rank().over(w).cast("int")).where("rank <= 4")
    assert sorted(got.collect(), key=str) == sorted(want.select(*got.columns).collect(), key=str)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for group, nodes in pairs.items():
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    groups = {}
    # a long chain (many rounds of propagation), a hub, singletons and NULLs
    for i in range(60):
        groups[f"chain{i}"] = [f"n{i:03d}", f"n{i + 1:03d}"]
    groups["hub"] = [f"h{i:02d}" for i in range(30)] + ["n059"]
    for i in range(40):
        groups[f"r{i}"] = [f"x{rng.randint(0, 50):02d}" for _ in range(rng.randint(1, 3))]
    rows = [(g, n) for g, ns in groups.items() for n in ns] + [("r0", None), (None, "lonely")]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {r.product_id: r.component_id for r in
           connected_components(df, "product_id", "order_id").collect()}
    assert got == _union_find(groups)


def test_sketches_within_bounds(spark):
    rows = [("s1", f"u{i}") for i in range(20000)] + [("s2", f"u{i % 77}") for i in range(500)]
    df = spark.createDataFrame(rows, "state string, uid string")
    got = {r.state: r.n for r in df.groupBy("state").agg(approx_distinct("uid").alias("n")).collect()}
    assert got["s2"] == 77 and abs(got["s1"] - 20000) <= 0.05 * 20000
    items = spark.createDataFrame([(f"p{i % 40 if i % 10 else 0}",) for i in range(5000)],
                                  "product_id string")
    exact = {r.product_id: r[1] for r in items.groupBy("product_id").count().collect()}
    heavy = {r.product_id: r.approx_items for r in heavy_hitters(items, "product_id", 0.05).collect()}
    assert heavy == {p: c for p, c in exact.items() if c >= 0.05 * 5000}


def test_latest_order_records_prefers_progress_then_text(spark):
    rows = [
        _order("o1", "c1", "shipped", "2019-01-01 10:00:00", "2019-01-01 11:00:00",
               "2019-01-02 10:00:00"),
        _order("o1", "c1", "delivered", "2019-01-01 10:00:00", "2019-01-01 11:00:00",
               "2019-01-02 10:00:00", "2019-01-05 10:00:00"),
        _order("o1", "c1", "delivered", "2019-01-01 10:00:00", None, None, "junk"),
        _order("o2", "c2", "b", "2019-01-01 10:00:00"),
        _order("o2", "c2", "a", "2019-01-01 10:00:00"),
        _order("o2", None, "z", "2019-01-01 10:00:00"),
    ]
    df = spark.createDataFrame(rows, ORDER_DDL)
    got = {r.order_id: r for r in latest_order_records(df).collect()}
    assert got["o1"].order_delivered_customer_date == "2019-01-05 10:00:00"
    assert got["o2"].order_status == "b"
    again = latest_order_records(latest_order_records(df))
    assert sorted(again.collect()) == sorted(got.values())
    shuffled = latest_order_records(df.orderBy(F.rand(1)).repartition(3))
    assert sorted(shuffled.collect()) == sorted(got.values())


def test_customer_and_product_dedup_rules(spark):
    cust = spark.createDataFrame([
        ("c1", "u1", "01000", "rio", "RJ"), ("c1", "u1", "01000", "Rio", "RJ"),
        ("c1", "u1", "01000", "Rio", "RJ"), ("c2", "u2", "02000", None, "SP"),
        ("c2", "u2", "02000", "sao paulo", "SP"),
    ], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
       "customer_city string, customer_state string")
    got = {r.customer_id: r.customer_city for r in customers_dedup(cust).collect()}
    assert got == {"c1": "Rio", "c2": "sao paulo"}
    ints = ", ".join(f"{c} int" for c in ["a", "b", "c", "d", "e", "f", "g"])
    prod = spark.createDataFrame([
        ("p1", "NA", 1, 1, 1, 1, 1, 1, 1), ("p1", "toys", 2, 2, 2, 2, 2, 2, 2),
        ("p2", "  ", 1, 1, 1, 1, 1, 1, 1), ("p2", None, 1, 1, 1, 1, 1, 1, 1),
        ("p3", "b", None, 1, 1, 1, 1, 1, 1), ("p3", "b", 5, 1, 1, 1, 1, 1, 1),
    ], "product_id string, product_category_name string, " + ints).toDF(
        "product_id", "product_category_name", "product_name_length",
        "product_description_length", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm")
    got = {r.product_id: (r.product_category_name, r.product_name_length)
           for r in products_dedup(prod).collect()}
    assert got == {"p1": ("toys", 2), "p2": ("  ", 1), "p3": ("b", 5)}


def test_co_occurring_pairs_match_all_pairs_count(spark):
    from itertools import combinations

    from strata.operators.pairs import co_occurring_pairs
    rng = random.Random(11)
    groups = {f"o{i}": {f"p{rng.randint(0, 30):02d}" for _ in range(rng.randint(1, 5))}
              for i in range(300)}
    # two large groups overlapping each other and the small ones, plus a lone large group
    groups["big1"] = {f"p{i:02d}" for i in range(0, 25)}
    groups["big2"] = {f"p{i:02d}" for i in range(10, 40)}
    groups["lonely"] = {f"q{i:02d}" for i in range(40)}
    rows = [(g, i) for g, items in groups.items() for i in items] + [("o1", None), ("o1", "p01")]
    groups["o1"].add("p01")
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    counts = {}
    for items in groups.values():
        for a, b in combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    want = {k: v for k, v in counts.items() if v >= 2}
    got = {(r.item_a, r.item_b): r.n_groups for r in
           co_occurring_pairs(df, "order_id", "product_id", 2).collect()}
    assert got == want


def test_pairs_of_a_large_group_are_spread(spark, monkeypatch):
    from strata.operators import pairs
    monkeypatch.setattr(pairs, "BLOCK_ITEMS", 10, raising=False)
    df = spark.createDataFrame([(g, f"p{i:02d}") for g in ("a", "b") for i in range(40)],
                               "order_id string, product_id string")
    found = pairs.co_occurring_pairs(df, "order_id", "product_id")
    assert sorted((r.item_a, r.item_b, r.n_groups) for r in found.collect()) == [
        (f"p{i:02d}", f"p{j:02d}", 2) for i in range(40) for j in range(i + 1, 40)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan
