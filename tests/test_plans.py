"""Physical plans: pruned scans and no Python evaluation in the SQL jobs."""

from __future__ import annotations
from strata.plans.sales import payment_type_mix, seller_revenue_ranking
from strata.plans.silver import fact_orders_frame
from strata.sources.tables import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_scans_are_pruned_and_stay_in_the_jvm(spark, small_dir):
    plan = _plan(fact_orders_frame(spark, small_dir))
    assert "struct<order_id:string,customer_id:string,order_purchase_timestamp:string>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_reports_have_no_python_nodes(spark, small_dir):
    for df in (payment_type_mix(read_source(spark, small_dir, "order_payments")),
               seller_revenue_ranking(read_source(spark, small_dir, "order_items"),
                                      read_source(spark, small_dir, "sellers"))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "InPandas" not in plan
