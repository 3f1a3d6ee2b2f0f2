import pytest

from holdfast.operators import portfolio
from holdfast.plans import monitoring
from tests.helpers import assert_same_rows


def list_data_files(table_dir):
    return {path.relative_to(table_dir) for path in table_dir.rglob("*.parquet")}


def test_scenarios_replace_nulls_and_look_up_cities(spark):
    customers_df = spark.createDataFrame(
        [(None, "here", None)], "country string, city string, fee long"
    )
    scenarios = {
        "none": {},
        "uk": portfolio.build_relocation_scenario("UK"),
        "far": portfolio.build_relocation_scenario("Peru") | {"fee": 5},
    }
    assert portfolio.apply_scenarios(customers_df, scenarios).collect() == [
        ("none", None, "here", None),
        ("uk", "UK", "London", None),
        ("far", "Peru", "Peru", 5),
    ]
    with pytest.raises(ValueError, match="unknown feature 'price'"):
        portfolio.apply_scenarios(customers_df, {"typo": {"price": 1}})


def test_monitoring_history_is_incremental_and_idempotent(spark, small_dir, tmp_path):
    after_january = monitoring.monitoring_history(
        spark, small_dir, str(tmp_path), ["2024-01-01"]
    ).collect()
    after_february = monitoring.monitoring_history(
        spark, small_dir, str(tmp_path), ["2024-02-01"]
    ).collect()
    assert set(after_january) < set(after_february) and {
        row.batch_month.month for row in after_february
    } == {1, 2}
    full_history = monitoring.monitoring_history(
        spark, small_dir, str(tmp_path)
    ).collect()
    assert_same_rows(
        full_history, monitoring.monitoring_history(spark, small_dir).collect()
    )
    assert (
        spark.read.parquet(str(tmp_path / "monitoring_history"))
        .filter("measured_at is null")
        .isEmpty()
    )


def test_rescoring_a_month_overwrites_only_its_partition(spark, medium_dir, tmp_path):
    initial_result = monitoring.score_and_monitor_batches(
        spark, medium_dir, str(tmp_path)
    ).collect()
    files_before = list_data_files(tmp_path / "scored_records")
    rerun_result = monitoring.score_and_monitor_batches(
        spark, medium_dir, str(tmp_path), months=["2024-07-01"]
    ).collect()
    assert_same_rows(rerun_result, initial_result)
    assert {
        path.parent.name
        for path in files_before ^ list_data_files(tmp_path / "scored_records")
    } == {"batch_month=2024-07-01"}
    assert {
        row.snapshot_at
        for row in spark.read.parquet(str(tmp_path / "undated_records")).collect()
    } == {None}
