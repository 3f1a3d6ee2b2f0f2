import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.functions import distributions
from holdfast.functions.distributions import chi_square_tail, exact_ks_tail
from holdfast.operators import drift
from holdfast.plans import drift as queries


def make_drift_inputs(spark, baseline, current, data_type="double"):
    schema = f"x {data_type}, batch int"
    dfs = (
        spark.createDataFrame([(value, 1) for value in sample], schema)
        for sample in (baseline, current)
    )
    return *dfs, ["x"], "batch"


def test_ks_and_wasserstein_on_shifted_samples(spark):
    inputs = make_drift_inputs(
        spark, [1.0, 2.0, 3.0, 4.0, None], [3.0, 4.0, 5.0, 6.0, math.nan]
    )
    exact = drift.kolmogorov_smirnov(*inputs, p_value_method="exact").first()
    assert (exact.baseline_count, exact.current_count, exact.statistic) == (4, 4, 0.5)
    assert exact.p_value == pytest.approx(0.771429, abs=1e-6)
    asymptotic = drift.kolmogorov_smirnov(*inputs, p_value_method="asymptotic").first()
    assert asymptotic.p_value == pytest.approx(0.699374, abs=1e-6)
    assert (exact.p_value_method, asymptotic.p_value_method) == ("exact", "asymptotic")
    verdict = drift.drift_verdicts(*inputs, "wasserstein").first()
    assert verdict[2:] == ("wasserstein", 2.0, None, 0.1, True)


def test_chi_square_applies_continuity_correction_for_two_categories(spark):
    result = drift.chi_square(
        *make_drift_inputs(spark, "a" * 30 + "b" * 10, "a" * 20 + "b" * 20, "string")
    ).first()
    assert (result.statistic, result.dof, result.p_value) == pytest.approx(
        (4.32, 1, 0.037667), abs=1e-6
    )


def test_kl_divergence_matches_known_value(spark):
    divergence = (
        drift.kl_divergence(*make_drift_inputs(spark, "ab", "abbb", "string"))
        .first()
        .kl_divergence
    )
    assert divergence == pytest.approx(0.143841, abs=1e-6)


def test_wasserstein_handles_more_batches_than_fit_in_one_pass(spark):
    baseline_df = spark.range(10).selectExpr("id as x")
    current_df = spark.range(400).selectExpr(
        "id % 10 + id div 10 as x", "id div 10 as batch"
    )
    distances = (
        drift.wasserstein(baseline_df, current_df, ["x"], "batch")
        .select("batch", "statistic")
        .collect()
    )
    assert dict(distances) == pytest.approx({batch: batch for batch in range(40)})


def test_rejects_unknown_drift_and_p_value_methods(spark):
    with pytest.raises(ValueError, match="Unknown drift method"):
        drift.drift_verdicts(*make_drift_inputs(spark, [1.0], [1.0]), "psi")
    with pytest.raises(ValueError, match="Unknown p-value method"):
        drift.kolmogorov_smirnov(
            *make_drift_inputs(spark, [1.0], [1.0]), p_value_method="auto"
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_ks_statistic_is_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = sorted(queries.drift_ks(spark, folder).collect())
    approximate = sorted(queries.drift_ks_approx(spark, folder).collect())
    assert [row[:4] for row in approximate] == [row[:4] for row in exact]
    assert [row.statistic for row in approximate] == pytest.approx(
        [row.statistic for row in exact], abs=0.005
    )


def test_exact_p_values_are_close_to_asymptotic_p_values(spark, small_dir):
    exact, asymptotic = (
        sorted(query(spark, small_dir).collect())
        for query in (queries.drift_ks_exact, queries.drift_ks)
    )
    assert [row[:5] for row in exact] == [
        row[:5] for row in asymptotic
    ] and exact != asymptotic
    assert [row.p_value for row in exact] == pytest.approx(
        [row.p_value for row in asymptotic], abs=0.1
    )


def test_drift_report_writes_all_verdicts_and_overwrites_on_rerun(
    spark, small_dir, tmp_path
):
    queries.drift_report(spark, small_dir, str(tmp_path), numeric_method="wasserstein")
    report = queries.drift_report(spark, small_dir, str(tmp_path)).collect()
    verdicts = spark.read.parquet(str(tmp_path / "drift_verdicts")).collect()
    assert len(verdicts) == sum(row.features_tested for row in report)
    assert {(row.method, row.threshold) for row in verdicts} == {
        ("ks", 0.05),
        ("chi_square", 0.05),
    }


@pytest.mark.parametrize(
    ("statistic", "dof", "tail"),
    [
        (3.841459, 1, 0.05),
        (9.210340, 2, 0.01),
        (11.070498, 5, 0.05),
        (124.342113, 100, 0.05),
        (1106.969, 1000, 0.01),
    ],
)
def test_chi_square_tail_matches_critical_value_tables(statistic, dof, tail):
    assert chi_square_tail(statistic, dof) == pytest.approx(tail, rel=1e-4)


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(1, 6), st.integers(1, 6), st.data())
def test_exact_ks_tail_matches_brute_force_enumeration(n, m, data):
    gaps = [
        np.abs(
            np.cumsum(np.where(np.isin(np.arange(n + m), first_sample_ranks), m, -n))
        ).max()
        for first_sample_ranks in combinations(range(n + m), n)
    ]
    gap = data.draw(st.sampled_from(gaps))
    assert exact_ks_tail(gap / (n * m), n, m) == pytest.approx(
        np.mean(np.array(gaps) >= gap)
    )


def test_small_batch_against_large_baseline_uses_exact_p_value(spark, monkeypatch):
    monkeypatch.setattr(
        queries,
        "_by_month",
        lambda *_: make_drift_inputs(spark, map(float, range(20_000)), [1_999.5]),
    )
    result = queries.drift_ks_exact(spark, "").first()
    # The single value has 20,001 possible ranks, of which 2,001 in each tail are at least as extreme.
    assert (result.p_value_method, result.p_value) == (
        "exact",
        pytest.approx(2 * 2_001 / 20_001),
    )


@pytest.mark.parametrize("steps", [200, 700, 1_100])
def test_exact_ks_tail_matches_reflection_formula_for_large_equal_size_samples(steps):
    sample_size = 50_000
    terms = np.cumprod(
        (sample_size - np.arange(sample_size))
        / (sample_size + 1 + np.arange(sample_size))
    )[steps - 1 :: steps]
    expected = 2 * (terms[::2].sum() - terms[1::2].sum())
    assert exact_ks_tail(
        steps / sample_size, sample_size, sample_size
    ) == pytest.approx(expected, rel=1e-7, abs=0)


@pytest.mark.parametrize(
    ("n", "m"), [(2_001, 2_001), (2_500, 50_000), (3_000, 3_001), (4_113, 49_871)]
)
@pytest.mark.parametrize("scaled", [0.0, 0.001, 0.3, 1.0, 3.7])
def test_exact_ks_tail_fast_path_matches_row_by_row_recurrence(n, m, scaled):
    gap = round(scaled * math.sqrt((n + m) * n * m))
    assert exact_ks_tail(gap / (n * m), n, m) == pytest.approx(
        distributions._exact_tail_probability(gap, n, m), rel=1e-8, abs=0
    )


def test_exact_ks_tail_iteration_count_is_far_below_sample_size(monkeypatch):
    original_cumsum, calls = np.cumsum, []
    monkeypatch.setattr(
        np,
        "cumsum",
        lambda values: calls.append(len(values)) or original_cumsum(values),
    )
    assert exact_ks_tail(0.006, 40_009, 499_871) == pytest.approx(0.138, abs=0.001)
    assert len(calls) < 4_000
