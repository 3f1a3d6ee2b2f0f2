"""Tests for the task count of boosting passes in a hyperparameter search, using synthetic data."""

from holdfast.models import blocks, boosting, training_sets
from holdfast.models.specs import BoostingSpec
from tests.test_histograms import make_training_sets


def test_a_few_extra_fits_on_large_training_set_do_not_increase_task_count(
    spark, monkeypatch
):
    original_total = blocks.Passes.total
    task_counts = set()

    def spy_total(passes, statistics):
        task_counts.add(passes._blocks.getNumPartitions())
        return original_total(passes, statistics)

    monkeypatch.setattr(training_sets, "MAX_SHARD_ROWS", 200)
    for name, value in {
        "_SUBTRACTING_ROWS": 800,
        "_RUN_ROWS": 400,
        "_MIN_ROWS_PER_TASK": 100,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    monkeypatch.setattr(blocks.Passes, "total", spy_total)
    sets = make_training_sets(spark)
    for num_fits in (1, 5):
        boosting.fit_boosting(
            sets, [training_sets.FitSpec(BoostingSpec(stages=1), 0)] * num_fits, None
        )
    assert task_counts == {4}
