"""Feature engineering and preparation: derive, fill, standardise and encode.

What is learned from training data is kept as a *slot table*, one row per model input. A number has one slot;
a text has one per training category. A slot's value is ``(raw - center) / spread``, with ``fill`` as the raw
value where the feature is missing.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from holdfast.functions import business
from holdfast.functions.business import ENGAGEMENT_WEIGHTS, Bounds
from holdfast.functions.sql import finite, literal, quoted, string_array
from holdfast.operators.ordering import with_sorted_positions
from holdfast.operators.profile import (
    category_counts,
    split_columns_by_type,
    summarize_text_columns,
)
from holdfast.operators.summaries import (
    MAX_SUMMARIES,
    NumericSummary,
    summarize_numeric_columns,
)
from holdfast.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    create_small_df,
)
from holdfast.schema import (
    DERIVED_FEATURES,
    FEATURE_GROUPS,
    TABLE_SCHEMAS,
    USAGE_FEATURES,
)

_RANGE_EPSILON = 1e-9
_LOW_CARDINALITY_LIMIT = 10_000


def _compute_bounds_by_group(
    frame: DataFrame, by: Sequence[str]
) -> dict[tuple, Bounds]:
    ranges = [
        expr(f"array(min({finite(name)}), max({finite(name)})) as {name}")
        for name in USAGE_FEATURES
    ]
    rows = collect_bounded(
        frame.groupBy(*by).agg(*ranges), MAX_SUMMARIES, "training sets"
    )
    return {
        row[: len(by)]: {name: tuple(row[name]) for name in USAGE_FEATURES}
        for row in rows
    }


def compute_usage_bounds(training: DataFrame) -> Bounds:
    """The smallest and largest present value of each usage feature."""
    return _compute_bounds_by_group(training, [])[()]


def with_business_features(
    records: DataFrame,
    bounds: Bounds,
    weights: Mapping[str, float] = ENGAGEMENT_WEIGHTS,
) -> DataFrame:
    """Add the three account ratios, each usage feature as ``<name>_norm``, and ``engagement_score``."""
    return records.selectExpr(
        "*",
        *[
            f"{formula} as {name}"
            for name, formula in business.account_ratio_exprs().items()
        ],
        *[
            f"{business.min_max_scale(name, *bounds[name])} as {name}_norm"
            for name in USAGE_FEATURES
        ],
        f"{business.engagement_score(bounds, weights)} as engagement_score",
    )


def with_engagement(customers: DataFrame) -> DataFrame:
    """Add ``engagement_score``, in [0, 1] relative to this very table, and its ``category``."""
    score = business.engagement_score(
        compute_usage_bounds(customers), zero_range=_RANGE_EPSILON
    )
    scored = customers.selectExpr("*", f"{score} as engagement_score")
    return scored.selectExpr(
        "*", f"{business.engagement_category('engagement_score')} as category"
    )


def fill_missing(
    records: DataFrame, defaults: Mapping[str, float | str | None]
) -> DataFrame:
    """Replace missing values of the columns in ``defaults``; numeric ones become doubles."""
    numeric, text = split_columns_by_type(records, list(defaults))
    present = {name: finite(name) for name in numeric} | {
        name: quoted(name) for name in text
    }
    return records.withColumns(
        {
            name: expr(f"coalesce({value}, {literal(defaults[name])})")
            for name, value in present.items()
        }
    )


def _with_derived_features(
    training: DataFrame, by: Sequence[str], weights: Mapping[str, float]
) -> DataFrame:
    """Add the derived features, scaling usage with the bounds of each row's own training set."""
    scores = {
        key: business.engagement_score(bounds, weights)
        for key, bounds in _compute_bounds_by_group(training, by).items()
    }
    if by:
        cases = " ".join(
            f"when {literal(key[0])} then {score}" for key, score in scores.items()
        )
        engagement = f"case {by[0]} {cases} end"
    else:
        engagement = scores[()]
    formulas = business.account_ratio_exprs() | {"engagement_score": engagement}
    return training.withColumns(
        {name: expr(formula) for name, formula in formulas.items()}
    )


def _build_numeric_slot(feature: str, summary: NumericSummary) -> dict:
    """The slot of a number, standardised as the column stands after its gaps are filled with the median."""
    center, deviation = summary.median, 0.0
    if summary.low != summary.high:
        filled = 1 - summary.present / summary.rows
        shift = summary.median - summary.mean
        center = summary.mean + filled * shift
        deviation = math.sqrt(
            (1 - filled) * (summary.variance + filled * shift * shift)
        )
    return {
        "slot": feature,
        "feature": feature,
        "feature_group": FEATURE_GROUPS.get(feature, ""),
        "kind": "number",
        "category": "",
        "fill": summary.median,
        "center": center,
        "spread": deviation or 1.0,
        "low": summary.low,
        "high": summary.high,
        "quantiles": summary.quantiles,
    }


def _build_numeric_slots(
    training: DataFrame, numeric: list[str], by: Sequence[str]
) -> DataFrame:
    rows = [
        dict(zip(by, key))
        | {"slot_no": numeric.index(feature)}
        | _build_numeric_slot(feature, summary)
        for (*key, feature), summary in summarize_numeric_columns(
            training, numeric, *by
        ).items()
    ]
    fields = StructType.fromDDL(
        TABLE_SCHEMAS["model_slots"] + ", quantiles array<double>"
    ).fields
    return create_small_df(
        training.sparkSession,
        rows,
        StructType([training.schema[c] for c in by] + fields),
    )


def _index_categories(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each category's ``position`` in its training set, and a ``fill`` of 1 if it is its feature's mode.

    Numbering across the cluster takes several jobs, so the usual few dozen categories are numbered here.
    """
    few = counts.limit(_LOW_CARDINALITY_LIMIT + 1).collect()
    if len(few) > _LOW_CARDINALITY_LIMIT:
        counts = materialize(counts)
        modes = summarize_text_columns(counts, by).selectExpr(
            *by, "feature", "mode as category", "1D as fill"
        )
        return with_sorted_positions(counts, by, ["place", "category"]).join(
            modes, [*by, "feature", "category"], "left"
        )
    rows = []
    positions = defaultdict(itertools.count)
    modes = {}
    for row in sorted(few, key=lambda row: (-row["count"], row.category)):
        modes.setdefault((*row[: len(by)], row.feature), row)
    for row in sorted(few, key=lambda row: (row.place, row.category)):
        is_mode = modes[*row[: len(by)], row.feature] is row
        rows.append(
            row.asDict()
            | {"position": next(positions[row[: len(by)]]), "fill": float(is_mode)}
        )
    return create_small_df(
        counts.sparkSession,
        rows,
        counts.selectExpr("*", "0 as position", "0D as fill").schema,
    )


def _build_categorical_slots(
    training: DataFrame, text: list[str], first_slot: int, by: Sequence[str]
) -> DataFrame:
    names = string_array(text)
    groups = string_array(FEATURE_GROUPS.get(name, "") for name in text)
    place = expr(f"int(array_position({names}, feature))")
    return _index_categories(
        category_counts(training, text, by).withColumn("place", place), by
    ).selectExpr(
        *by,
        "concat(feature, '_', category) as slot",
        f"int({first_slot} + position) as slot_no",
        "feature",
        f"element_at({groups}, place) as feature_group",
        "'category' as kind",
        "category",
        "coalesce(fill, 0D) as fill",
        "0D as center",
        "1D as spread",
        "0D as low",
        "1D as high",
    )


def fit_slots(
    training: DataFrame,
    features: Sequence[str],
    derived: bool = True,
    per: str | None = None,
    usage_weights: Mapping[str, float] = ENGAGEMENT_WEIGHTS,
) -> DataFrame:
    """Learn the slot table: numbers first, then the derived features, then categories in code point order.

    With ``per``, every value of that column is a training set of its own, and all are learned in the same
    scans. Number slots also carry evenly spaced ``quantiles``, from which tree models take their cuts.
    """
    by = [per] if per else []
    numeric, text = split_columns_by_type(training, features)
    numeric += DERIVED_FEATURES if derived else ()

    def number_slots() -> DataFrame:
        return _build_numeric_slots(
            (
                _with_derived_features(training, by, usage_weights)
                if derived
                else training
            ),
            numeric,
            by,
        )

    if not text:
        return number_slots()
    numbers, categories = run_concurrently(
        training.sparkSession,
        number_slots,
        lambda: _build_categorical_slots(training, text, len(numeric), by),
    )
    return numbers.unionByName(categories, allowMissingColumns=True)


def design_matrix(
    records: DataFrame, slots: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Model inputs in long form: per record and feature, the ``slot_no`` it sets and the ``slot_value``.

    An unseen category has no slot and the value 0. Categories are matched by a join, so their number is
    not limited.
    """
    anchors = slots.filter("kind = 'number' or fill = 1").select(
        "feature", "category", "low", "high"
    )
    anchors = {
        row.feature: row for row in collect_bounded(anchors, MAX_SUMMARIES, "features")
    }
    numeric, text = split_columns_by_type(records, features)
    if "engagement_score" in anchors:
        numeric += DERIVED_FEATURES
        records = with_business_features(
            records, {name: anchors[name][2:] for name in USAGE_FEATURES}
        )
    records = fill_missing(
        records, {name: anchors[name].category for name in text if name in anchors}
    )

    categories = [literal("")] * len(numeric) + list(map(quoted, text))
    cells = records.selectExpr(
        key,
        f"array({', '.join(map(finite, numeric))}) as numbers",
        f"array({', '.join(categories)}) as categories",
    ).selectExpr(key, "numbers", "posexplode(categories) as (place, category)")
    cells = cells.selectExpr(
        key,
        f"{string_array(numeric + text)}[place] as feature",
        "category",
        f"if(place < {len(numeric)}, get(numbers, place), 1D) as raw",
    )
    return cells.join(slots, ["feature", "category"], "left").selectExpr(
        key,
        "feature",
        "slot_no",
        "coalesce((coalesce(raw, fill) - center) / spread, 0D) as slot_value",
    )
