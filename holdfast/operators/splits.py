"""Holdout splits, cross-validation folds and oversampling with exact sizes.

Randomness comes from a seeded hash of each row's key, so results are deterministic across row orders,
clusters and task retries.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from holdfast.functions.sql import literal, quoted
from holdfast.operators.ordering import with_random_positions
from holdfast.runtime import collect_bounded
from holdfast.schema import SEED

TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.25
EVALUATION_FOLDS = 4
TUNING_FOLDS = 3
MAX_CLASSES = 1_000


def to_exact_fraction(share: float) -> Fraction:
    """Convert a share such as 0.2 to an exact fraction, avoiding floating-point error in split sizes."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}.")
    return Fraction(share).limit_denominator(10**9)


def count_rows_per_class(df: DataFrame, columns: Sequence[str]) -> dict[tuple, int]:
    """Return the row count for each combination of values in ``columns``, in a deterministic order."""
    rows = collect_bounded(df.groupBy(*columns).count(), MAX_CLASSES, "classes")
    return {row[:-1]: row[-1] for row in sorted(rows, key=lambda row: repr(row[:-1]))}


def _class_predicate(columns: Sequence[str], class_key: tuple) -> str:
    return (
        " and ".join(
            f"{quoted(c)} <=> {literal(value)}" for c, value in zip(columns, class_key)
        )
        or "true"
    )


def _class_lookup_expr(columns: Sequence[str], lookup: Mapping[tuple, int]) -> str:
    cases = " ".join(
        f"when {_class_predicate(columns, class_key)} then {value}L"
        for class_key, value in lookup.items()
    )
    return f"case {cases} end" if cases else "bigint(null)"


def _allocate_class_quotas(
    class_counts: Mapping[tuple, int], share: float
) -> dict[tuple, int]:
    """Allocate ``share`` of all rows, rounded up, across classes using the largest remainder method."""
    total = sum(class_counts.values())
    target = math.ceil(total * to_exact_fraction(share))
    exact_quotas = {
        class_key: Fraction(count * target, total or 1)
        for class_key, count in class_counts.items()
    }
    quotas = {class_key: math.floor(quota) for class_key, quota in exact_quotas.items()}
    for class_key in sorted(exact_quotas, key=lambda k: quotas[k] - exact_quotas[k])[
        : target - sum(quotas.values())
    ]:
        quotas[class_key] += 1
    return quotas


def assign_splits(
    df: DataFrame,
    key_col: str,
    stratify: str | None = None,
    test_share: float = TEST_FRACTION,
    validation_share: float = 0.0,
    folds: Mapping[str, int] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column and one fold column per entry of ``folds``, optionally stratified by ``stratify``.

    ``split`` is ``test`` for ``test_share`` of the rows. The remaining rows are labelled ``train``, unless
    ``validation_share`` is set, in which case that share of them is ``validation`` and the rest ``fit``. Folds
    cover the non-test rows, and their sizes differ by at most one, both overall and within each class.
    """
    strata = [stratify] if stratify else []
    class_counts = count_rows_per_class(df, strata)
    test_counts = _allocate_class_quotas(class_counts, test_share)
    train_counts = {
        class_key: count - test_counts[class_key]
        for class_key, count in class_counts.items()
    }
    validation_counts = _allocate_class_quotas(train_counts, validation_share)
    # Continue the round-robin assignment across classes to keep overall fold sizes balanced.
    fold_offsets = {
        class_key: sum(list(train_counts.values())[:index])
        for index, class_key in enumerate(train_counts)
    }

    train_index = f"(position - {_class_lookup_expr(strata, test_counts)})"
    split_expr = (
        f"case when {train_index} < 0 then 'test' when {train_index} < {_class_lookup_expr(strata, validation_counts)} then 'validation' "
        f"else '{'fit' if validation_share else 'train'}' end as split"
    )
    fold_exprs = [
        f"if({train_index} < 0, null, int(({train_index} + {_class_lookup_expr(strata, fold_offsets)}) % {num_folds})) as {quoted(name)}"
        for name, num_folds in (folds or {}).items()
    ]
    shuffled_df = with_random_positions(
        df, key_col, strata, seed, sum(class_counts.values())
    )
    return shuffled_df.selectExpr(*map(quoted, df.columns), split_expr, *fold_exprs)


def assign_folds(
    df: DataFrame,
    key_col: str,
    folds: Mapping[str, int],
    stratify: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Assign all rows to folds. ``folds`` maps each output column name to its number of folds."""
    return assign_splits(
        df, key_col, stratify, test_share=0.0, folds=folds, seed=seed
    ).drop("split")


def with_oversampling_counts(
    df: DataFrame,
    key_col: str,
    label_col: str,
    group_cols: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add ``copies``, each row's count after oversampling every class to the size of its group's majority class.

    All rows are kept, and extra samples are drawn uniformly with replacement. Samples are aggregated by position
    before the join, and majority-class rows are not shuffled.
    """
    class_cols = [*group_cols, label_col]
    class_counts = count_rows_per_class(df, class_cols)
    deficits = {
        class_key: max(
            count
            for other_key, count in class_counts.items()
            if other_key[:-1] == class_key[:-1]
        )
        - class_counts[class_key]
        for class_key in class_counts
    }
    minority_ids = {
        class_key: class_id
        for class_id, class_key in enumerate(class_counts)
        if deficits[class_key]
    }
    if not minority_ids:
        return df.selectExpr("*", "1L as copies")

    sample_dfs = [
        df.sparkSession.range(deficits[class_key]).selectExpr(
            f"{class_id}L as _class",
            f"pmod(xxhash64({seed}, {class_id}, id), {class_counts[class_key]}L) as position",
        )
        for class_key, class_id in minority_ids.items()
    ]
    extra_counts_df = (
        reduce(DataFrame.union, sample_dfs)
        .groupBy("_class", "position")
        .agg(F.count("*").alias("_extra"))
    )
    tagged_df = df.selectExpr(
        "*", f"{_class_lookup_expr(class_cols, minority_ids)} as _class"
    )
    input_cols = list(map(quoted, df.columns))
    minority_df = (
        with_random_positions(
            tagged_df.filter("_class is not null"),
            key_col,
            ["_class"],
            seed,
            sum(map(class_counts.get, minority_ids)),
        )
        .join(extra_counts_df, ["_class", "position"], "left")
        .selectExpr(*input_cols, "1 + coalesce(_extra, 0) as copies")
    )
    return (
        tagged_df.filter("_class is null")
        .selectExpr(*input_cols, "1L as copies")
        .union(minority_df)
    )


def repeat_rows(
    df: DataFrame, count_col: str = "copies", chunk: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times. Counts above ``chunk`` are split across tasks to avoid skew."""
    chunk_expr = f"explode(transform(sequence(0L, {count_col} - 1, {chunk}L), done -> least({count_col} - done, {chunk})))"
    chunked_df = df.filter(f"{count_col} > {chunk}").withColumn(
        count_col, expr(chunk_expr)
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    bounded_df = df.filter(f"{count_col} <= {chunk}").unionByName(
        chunked_df.repartition(num_partitions)
    )
    return bounded_df.withColumn(
        count_col, expr(f"explode(array_repeat(0, int({count_col})))")
    ).drop(count_col)
