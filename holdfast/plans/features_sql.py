"""DuckDB SQL for the feature engineering queries."""

from holdfast.plans.shared_sql import (
    FILL_VALUES_CTES,
    SNAPSHOTS_CTE,
    derived_features,
    numbers_of,
    present,
    texts_of,
)
from holdfast.schema import (
    DERIVED_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    USAGE_FEATURES,
)

_BOUNDS_CTE = f"""bounds as (
    select feature, min(x) as low, max(x) as high from {numbers_of("subscribers", "churn")} group by all)"""
_USAGE_NORM_TEMPLATE = f"(select if(high = low, 0, ({present('{0}')} - low) / (high - low)) from bounds where feature = '{{0}}')"
_ENGAGEMENT_NORM_TEMPLATE = f"(select ({present('{0}')} - low) / if(high = low, 1e-9, high - low) from bounds where feature = '{{0}}')"
_NUMERIC_COLUMNS = [*NUMERIC_FEATURES, *DERIVED_FEATURES]


def _impute_expr(feature: str) -> str:
    value_expr, fill_cte = (
        (feature, "modes")
        if feature in TEXT_FEATURES
        else (present(feature), "medians")
    )
    return f"coalesce({value_expr}, (select fill from {fill_cte} where feature = '{feature}')) as {feature}"


BUSINESS_FEATURES = f"""
with {SNAPSHOTS_CTE}, {_BOUNDS_CTE}
select snapshot_id, support_ticket_rate, revenue_per_month, payment_risk_index,
    {", ".join(f"{_USAGE_NORM_TEMPLATE.format(name)} as {name}_norm" for name in USAGE_FEATURES)}, engagement_score
from (select *, {derived_features(_USAGE_NORM_TEMPLATE)} from snapshots)"""

ENGAGEMENT_CATEGORY = f"""
with {_BOUNDS_CTE}
select customer_id, engagement_score,
    case when engagement_score <= 0.33 then 'Faible' when engagement_score <= 0.67 then 'Moyen'
        when engagement_score > 0.67 then 'Fort' end as category
from (select customer_id, {derived_features(_ENGAGEMENT_NORM_TEMPLATE)} from subscribers)"""

IMPUTE_MISSING = f"with {SNAPSHOTS_CTE}, {FILL_VALUES_CTES} select snapshot_id, {', '.join(map(_impute_expr, FEATURES))} from snapshots"

DESIGN_MATRIX = f"""
with {SNAPSHOTS_CTE}, {_BOUNDS_CTE}, {FILL_VALUES_CTES},
training as (select *, {derived_features(_USAGE_NORM_TEMPLATE)} from subscribers),
records as (select *, {derived_features(_USAGE_NORM_TEMPLATE)} from snapshots),
scales as (
    select feature, fill, avg(coalesce(x, fill)) as center, stddev_pop(coalesce(x, fill)) as spread
    from (select *, coalesce(median(x) over (partition by feature), 0) as fill
        from {numbers_of("training", "churn", _NUMERIC_COLUMNS)})
    group by all),
categories as (
    select feature, x as category,
        row_number() over (order by list_position({list(TEXT_FEATURES)}, feature), x) + {len(_NUMERIC_COLUMNS) - 1} as slot_no
    from (select distinct feature, x from {texts_of("subscribers", "churn")} where x is not null))
select snapshot_id, feature, (list_position({_NUMERIC_COLUMNS}, feature) - 1)::int as slot_no,
    (coalesce(x, fill) - center) / if(spread = 0, 1, spread) as slot_value
from {numbers_of("records", "snapshot_id", _NUMERIC_COLUMNS)} join scales using (feature)
union all
select snapshot_id, feature, slot_no::int, (slot_no is not null)::double
from (select snapshot_id, feature, coalesce(x, fill) as category
        from {texts_of("snapshots", "snapshot_id")} left join modes using (feature))
    left join categories using (feature, category)"""
