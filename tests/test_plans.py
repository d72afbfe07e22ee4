"""Physical plans: shuffles, scans, pushdown and no Python in the hot path."""

import pytest

from saleslake import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_aggregation_has_one_shuffle_and_partial_aggregate(spark, data_dir):
    from saleslake.operators import sales as S
    from saleslake.sources.files import read_table
    df = S.revenue_by(S.priced_lines(read_table(spark, f"{data_dir}/sf0.001", "raw_sales")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = Q.revenue_by_category_decimal(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<category:string,quantity:string,unit_price:string>" in plan


@pytest.mark.parametrize("name", ["revenue_by_product", "top_products_by_revenue", "pending_items",
                                  ])
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(Q, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_limits_rows_before_the_shuffle(spark, data_dir):
    df = Q.top_products_by_revenue(spark, f"{data_dir}/sf0.001")
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_first_rows_use_a_top_n(spark, data_dir):
    df = Q.preview_first_rows(spark, f"{data_dir}/sf0.001")
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()
