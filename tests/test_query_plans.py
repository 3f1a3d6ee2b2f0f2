"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from holdfast.plans import drift, evaluation, features, portfolio


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        portfolio.recommended_actions,
        portfolio.risk_buckets,
        portfolio.top_revenue_at_risk,
    ],
)
def test_scoring_does_not_shuffle(spark, small_dir, capsys, query):
    assert "Exchange" not in operators(
        get_physical_plan(query(spark, small_dir), capsys)
    )


@pytest.mark.parametrize(
    "query",
    [portfolio.score_scenarios],
)
def test_model_udf_is_evaluated_once(spark, small_dir, capsys, query):
    assert (
        operators(get_physical_plan(query(spark, small_dir), capsys)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_physical_plan(evaluation.threshold_sweep(spark, small_dir), capsys)
    assert (
        "In(outcome" in plan
        and "LessThanOrEqual(probability" in plan
        and "customer_id" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        drift.drift_kl,
        drift.drift_chi_square,
        drift.drift_ks_approx,
        features.design_matrix,
        portfolio.attach_outcomes,
    ],
)
def test_joins_are_equi_joins(spark, small_dir, capsys, query):
    plan_operators = operators(get_physical_plan(query(spark, small_dir), capsys))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        plan_operators
    )
