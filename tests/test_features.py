import numpy as np
import pytest

from holdfast.functions import business
from holdfast.models.preparation import Preparation
from holdfast.operators import features
from holdfast.schema import FEATURES, USAGE_FEATURES
from holdfast.sources.tables import read_snapshots, read_subscribers


def evaluate(spark, expression, **columns):
    df = spark.createDataFrame(
        list(zip(*columns.values())), ", ".join(f"{name} double" for name in columns)
    )
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_zero_tenure_is_treated_as_one_month(spark):
    expression = business.account_ratio_exprs()["support_ticket_rate"]
    assert evaluate(
        spark, expression, tenure_months=[0.0, 6.0, None], support_tickets=[3.0] * 3
    ) == [3.0, 0.5, None]


def test_min_max_scale_does_not_clip_and_maps_constants_to_zero(spark):
    assert evaluate(spark, business.min_max_scale("x", 0.0, 10.0), x=[15.0, None]) == [
        1.5,
        None,
    ]
    assert evaluate(spark, business.min_max_scale("x", 3.0, 3.0), x=[7.0, None]) == [
        0.0,
        0.0,
    ]
    assert evaluate(spark, business.min_max_scale("x", None, None), x=[7.0]) == [None]


def test_engagement_score_accepts_custom_weights(spark):
    bounds = dict.fromkeys(USAGE_FEATURES, (0.0, 10.0))
    score_expr = business.engagement_score(
        bounds, {"monthly_logins": 0.5, "last_login_days_ago": 0.5}
    )
    assert evaluate(
        spark, score_expr, monthly_logins=[10.0], last_login_days_ago=[5.0]
    ) == [0.75]


def test_bucket_upper_bounds_are_inclusive(spark):
    categories = evaluate(
        spark, business.engagement_category("x"), x=[0.33, 0.67, 0.671, None]
    )
    assert categories == ["Faible", "Moyen", "Fort", None]
    buckets = evaluate(spark, business.risk_bucket("x"), x=[0.0, 0.35, 0.6, 0.61])
    assert buckets == ["Faible", "Faible", "Modéré", "Critique"]


def test_risk_levels_depend_on_threshold(spark):
    levels = evaluate(
        spark,
        business.risk_level("p", "t"),
        p=[0.34, 0.35, 0.5, 0.75, 0.75],
        t=[0.5] * 4 + [0.7],
    )
    assert levels == ["Faible", "Modéré", "Élevé", "Critique", "Élevé"]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_encoded_model_inputs_match_design_matrix(spark, request, folder):
    folder = request.getfixturevalue(folder)
    slots_df = features.fit_slots(read_subscribers(spark, folder), FEATURES)
    snapshots_df = read_snapshots(spark, folder)
    preparation, (records,) = (
        Preparation.from_rows(slots_df.collect()),
        snapshots_df.toArrow().combine_chunks().to_batches(),
    )
    index_by_id = {
        snapshot_id: index
        for index, snapshot_id in enumerate(records["snapshot_id"].to_pylist())
    }
    expected = np.zeros((len(preparation.slots), len(records)))
    for row in (
        features.design_matrix(snapshots_df, slots_df, "snapshot_id", FEATURES)
        .dropna()
        .collect()
    ):
        expected[row.slot_no, index_by_id[row.snapshot_id]] = row.slot_value
    np.testing.assert_allclose(preparation.encode(records), expected, atol=1e-12)

    selected_slots = [preparation.slots[slot_no] for slot_no in (1, 19, 22, 25)]
    for row in snapshots_df.selectExpr(
        "snapshot_id", *[preparation.raw_value(slot.slot) for slot in selected_slots]
    ).collect():
        unscaled = [
            expected[slot.slot_no, index_by_id[row[0]]] * slot.spread + slot.center
            for slot in selected_slots
        ]
        assert row[1:] == pytest.approx(unscaled, abs=1e-9)


def test_slots_are_fitted_independently_per_training_set(spark, small_dir):
    customers_df = read_subscribers(spark, small_dir).selectExpr(
        "*", "int(coalesce(age, 0) > 40) as part"
    )
    grouped_fit_df = (
        features.fit_slots(customers_df, FEATURES, per="part")
        .filter("part = 1")
        .drop("part", "quantiles")
    )
    single_fit_df = features.fit_slots(customers_df.filter("part = 1"), FEATURES).drop(
        "quantiles"
    )
    for actual, expected in zip(
        sorted(grouped_fit_df.collect()), sorted(single_fit_df.collect()), strict=True
    ):
        assert tuple(actual) == pytest.approx(tuple(expected))


def test_design_matrix_supports_high_cardinality_categories(spark, many_buckets):
    df = spark.range(20_000).selectExpr(
        "id", "double(id) as x", "format_string('c%05d', id) as name"
    )
    matrix_df = features.design_matrix(
        df, features.fit_slots(df, ["x", "name"], derived=False), "id", ["x", "name"]
    )
    assert (
        matrix_df.filter(
            "feature = 'name' and slot_no = id + 1 and slot_value = 1"
        ).count()
        == 20_000
    )
