import json
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.operators import profile
from holdfast.operators.correlation import correlation_matrix
from holdfast.operators.summaries import SKETCH_SIZE, Sketch, summarize_numeric_columns


@pytest.mark.parametrize(("sketch_size", "partitions"), [(SKETCH_SIZE, 1), (32, 40)])
@pytest.mark.parametrize("rows", [30_000, 30_001])
def test_medians_are_exact_regardless_of_sketch_size(
    spark, rows, sketch_size, partitions
):
    rng = np.random.default_rng(rows)
    pdf = pd.DataFrame(
        {
            "smooth": rng.lognormal(size=rows),
            "hot_value": np.where(rng.random(rows) < 0.34, 0.5, rng.random(rows)),
            "two_halves": np.arange(rows) % 2 * 1e9 + rng.random(rows),
            "edge_of_a_tie": np.where(
                np.arange(rows) < rows // 2, 0.0, 1 + rng.random(rows)
            ),
            "constant": np.full(rows, 0.1),
        }
    )
    summaries = summarize_numeric_columns(
        spark.createDataFrame(pdf).repartition(partitions), list(pdf), None, sketch_size
    )
    assert {name: summaries[name,].median for name in pdf} == dict(pdf.median())
    assert {name: summaries[name,].variance for name in pdf} == pytest.approx(
        dict(pdf.var(ddof=0))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-30, 30), min_size=1, max_size=60), min_size=1, max_size=6
    ),
    st.integers(2, 12),
)
def test_compacted_sketch_bounds_contain_median(batches, size):
    sketches = [
        Sketch.merged([Sketch.of(np.array(batch, float))], size) for batch in batches
    ]
    low, high = Sketch.merged(sketches, size).middle()
    sorted_values = np.sort(np.concatenate(batches))
    assert (
        low
        <= sorted_values[(len(sorted_values) - 1) // 2]
        <= sorted_values[len(sorted_values) // 2]
        <= high
    )


def test_fill_values_for_small_and_empty_columns(spark):
    rows = [
        (1.0, None, "b", None),
        (2.0, math.nan, "a", None),
        (3.0, math.inf, None, None),
        (4.0, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "even double, absent double, tied string, unknown string"
    )
    assert profile.compute_fill_values(df, df.columns) == {
        "even": 2.5,
        "absent": 0.0,
        "tied": "a",
        "unknown": None,
    }
    assert profile.compute_fill_values(df.limit(0), ["even", "tied"]) == {
        "even": 0.0,
        "tied": None,
    }


def test_correlations_are_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"a": rng.normal(size=25_000)})
    pdf["b"] = (pdf.a + rng.normal(size=len(pdf))).mask(rng.random(len(pdf)) < 0.3)
    for num_partitions in (1, 7):
        result_df = correlation_matrix(
            spark.createDataFrame(pdf + 1e8).repartition(num_partitions), ["a", "b"]
        )
        pairs = {row[:2]: row for row in result_df.collect()}
        assert pairs["a", "b"].r == pytest.approx(pdf.a.corr(pdf.b), abs=1e-7)
        assert pairs["b", "a"].r == pytest.approx(pairs["a", "b"].r, abs=1e-15)
        assert pairs["a", "b"].pair_rows == pdf.b.count()
