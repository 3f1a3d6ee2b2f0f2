"""Table comparison helpers and naive reference implementations of the metrics."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from holdfast.schema import TABLE_SCHEMAS


def read_table_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"create view {table} as from '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11) or all(
            map(math.isnan, (actual, expected))
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((differences > 0) + 0.5 * (differences == 0)))


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def r_squared(actual, predicted) -> float:
    actual = np.asarray(actual, float)
    predicted = np.asarray(predicted, float)
    return float(1 - np.mean((actual - predicted) ** 2) / actual.var())


def macro_f1(actual, predicted) -> float:
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    scores = [
        2
        * np.sum((actual == label) & (predicted == label))
        / (np.sum(actual == label) + np.sum(predicted == label))
        for label in {*actual, *predicted}
    ]
    return float(np.mean(scores))
