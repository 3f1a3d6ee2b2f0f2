"""Time-based splits for out-of-time validation, where test records are later than the training data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from holdfast.functions.sql import quoted
from holdfast.operators.ordering import with_sorted_positions
from holdfast.operators.splits import TEST_FRACTION, to_exact_fraction
from holdfast.runtime import collect_bounded

_MICROS_PER_DAY = 24 * 3600 * 10**6


def _epoch_micros_exprs(df: DataFrame, time_col: str) -> tuple[str, str]:
    """Return SQL that converts ``time_col`` to epoch microseconds, and a template for the inverse conversion."""
    dtypes = dict(df.dtypes)
    if time_col not in dtypes:
        raise ValueError(f"There is no time column {time_col!r} among {df.columns}.")
    if dtypes[time_col] == "timestamp":
        return f"unix_micros({quoted(time_col)})", "timestamp_micros({})"
    epoch = "timestamp_ntz'1970-01-01 00:00:00'"
    return (
        f"timestampdiff(microsecond, {epoch}, cast({quoted(time_col)} as timestamp_ntz))",
        f"{epoch} + interval 1 microsecond * ({{}})",
    )


def temporal_split(
    df: DataFrame,
    time_col: str,
    key_col: str,
    test_share: float = TEST_FRACTION,
    gap_days: int = 0,
) -> DataFrame:
    """Add a ``split`` column that labels the latest ``test_share`` of rows ``test`` and earlier rows ``train``.

    ``split_with_gap`` also labels test rows within ``gap_days`` of the first test row as ``gap``. Timestamp ties
    are broken by ``key_col``, and rows with a null timestamp are dropped. Only timestamps and keys are sorted;
    the full rows are labelled by comparison with the first test row.
    """
    micros_expr, _ = _epoch_micros_exprs(df, time_col)
    timestamped_df = df.filter(f"{quoted(time_col)} is not null").selectExpr(
        "*", f"{micros_expr} as _micros"
    )
    train_fraction = 1 - to_exact_fraction(test_share)
    ranked_df = with_sorted_positions(
        timestamped_df.select("_micros", key_col), [], ["_micros", key_col]
    )
    cutoff_row = ranked_df.filter(
        f"position = group_size * {train_fraction.numerator} div {train_fraction.denominator}"
    ).first()
    is_test = in_gap = lit(False)
    if cutoff_row is not None:
        event_time = col("_micros")
        test_start = cutoff_row["_micros"]
        is_test = (event_time > test_start) | (
            (event_time == test_start) & (col(key_col) >= cutoff_row[key_col])
        )
        if gap_days > 0:
            in_gap = is_test & (event_time <= test_start + gap_days * _MICROS_PER_DAY)
    split = when(is_test, "test").otherwise("train")
    labelled_df = timestamped_df.withColumns(
        {"split": split, "split_with_gap": when(in_gap, "gap").otherwise(split)}
    )
    return labelled_df.drop("_micros")


@dataclass(frozen=True)
class WalkForward:
    """Walk-forward folds with an expanding training window. Timestamps and durations are in microseconds.

    Fold ``i`` trains on all rows up to ``first_end + i * step`` and tests on the following ``horizon``.
    """

    micros: str
    to_time: str
    first_end: int
    step: int
    horizon: int
    folds: int

    @classmethod
    def over(
        cls,
        df: DataFrame,
        time_col: str,
        train_days: int = 180,
        test_days: int = 30,
        step_days: int = 15,
    ) -> "WalkForward":
        """Create all folds whose test window fits entirely within the time range of ``df``."""
        micros_expr, timestamp_template = _epoch_micros_exprs(df, time_col)
        min_time, max_time = df.selectExpr(
            f"min({micros_expr})", f"max({micros_expr})"
        ).first()
        first_end = (min_time or 0) + train_days * _MICROS_PER_DAY
        step = step_days * _MICROS_PER_DAY
        horizon = test_days * _MICROS_PER_DAY
        num_folds = (
            0
            if min_time is None
            else max((max_time - first_end - horizon) // step + 1, 0)
        )
        return cls(micros_expr, timestamp_template, first_end, step, horizon, num_folds)

    def _train_end(self, fold: int | str) -> str:
        return f"({self.first_end}L + {fold} * {self.step}L)"

    def _first_fold_reaching(self, offset: int) -> str:
        """Return SQL for the first fold whose training end plus ``offset`` is at or after the row's timestamp."""
        elapsed_expr = f"greatest({self.micros} - ({self.first_end + offset}L), 0)"
        return f"int(least(({elapsed_expr} + {self.step - 1}L) div {self.step}L, {self.folds}))"

    def trains(self, fold: int | str) -> str:
        """Return a SQL predicate that selects the training rows of ``fold``."""
        return f"{self.micros} <= {self._train_end(fold)}"

    def tests(self, fold: int | str) -> str:
        """Return a SQL predicate that selects the test rows of ``fold``."""
        return f"{self.micros} - {self._train_end(fold)} between 1 and {self.horizon}L"

    def summary(
        self, df: DataFrame, predicates: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return ``train_end``, ``test_end``, ``train_rows`` and ``test_rows`` for each fold that has test rows.

        ``predicates`` maps a name to a SQL predicate, adding the counts ``train_<name>`` and ``test_<name>``.
        Counts are cumulative sums of deltas: each row emits one on entering the test window and one on entering
        the training window, which avoids exploding rows per fold.
        """
        predicates = {"rows": "true", **(predicates or {})}
        stack_args = f"{self._first_fold_reaching(self.horizon)}, 0, 1, {self._first_fold_reaching(0)}, 1, -1"
        row_deltas_df = df.filter(f"{self.micros} is not null").selectExpr(
            f"stack(2, {stack_args}) as (fold, train, test)",
            *[f"{predicate} as {name}" for name, predicate in predicates.items()],
        )
        count_specs = [
            (f"{split}_{name}", split, name)
            for name in predicates
            for split in ("train", "test")
        ]
        all_folds_df = df.sparkSession.range(self.folds, numPartitions=1).selectExpr(
            "int(id) as fold"
        )
        fold_deltas_df = (
            row_deltas_df.unionByName(all_folds_df, allowMissingColumns=True)
            .groupBy("fold")
            .agg(
                *[
                    expr(f"sum(if({name}, {split}, 0)) as {count_col}")
                    for count_col, split, name in count_specs
                ]
            )
        )
        totals_df = fold_deltas_df.withColumns(
            {
                count_col: F.sum(count_col).over(Window.orderBy("fold"))
                for count_col, *_ in count_specs
            }
        )
        train_end = self._train_end("fold")
        return totals_df.filter(f"fold < {self.folds} and test_rows > 0").selectExpr(
            "fold",
            f"{self.to_time.format(train_end)} as train_end",
            f"{self.to_time.format(f'{train_end} + {self.horizon}L')} as test_end",
            *[count_col for count_col, *_ in count_specs],
        )

    def with_fold_ranges(self, df: DataFrame) -> DataFrame:
        """Add ``test_from_fold`` and ``train_from_fold``, dropping rows with a null timestamp.

        A row is in the test set for folds in ``[test_from_fold, train_from_fold)``, and in the training set from
        ``train_from_fold`` onwards.
        """
        return df.filter(f"{self.micros} is not null").selectExpr(
            "*",
            f"{self._first_fold_reaching(self.horizon)} as test_from_fold",
            f"{self._first_fold_reaching(0)} as train_from_fold",
        )

    def records(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per fold that uses it, adding ``fold`` and ``role`` (``train`` or ``test``)."""
        in_range_df = self.with_fold_ranges(df).filter(f"test_from_fold < {self.folds}")
        folds_with_test_rows = [
            row.fold for row in collect_bounded(self.summary(df), self.folds, "folds")
        ]
        return (
            in_range_df.selectExpr(
                "*", f"explode(sequence(test_from_fold, {self.folds - 1})) as fold"
            )
            .filter(col("fold").isin(folds_with_test_rows))
            .selectExpr(
                "fold",
                "if(fold < train_from_fold, 'test', 'train') as role",
                *map(quoted, df.columns),
            )
        )
