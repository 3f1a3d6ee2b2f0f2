"""DuckDB SQL for the data profiling queries."""

from holdfast.plans.shared_sql import FILL_VALUES_CTES, numbers_of, texts_of

_NUMERIC_VALUES_SUBQUERY = numbers_of("subscribers", "customer_id, churn")
_TEXT_VALUES_SUBQUERY = texts_of("subscribers", "churn")

DATASET_SUMMARY = f"""
select count(*) as row_count, 32 as column_count,
    (select count(*) from {_NUMERIC_VALUES_SUBQUERY} where x is null) + (select count(*) from {_TEXT_VALUES_SUBQUERY} where x is null)
    as missing_cells
from subscribers"""

CLASS_BALANCE = """
select churn, count(*) as customers, customers / sum(customers) over () as share,
    sum(customers) over () / (count(*) over () * customers) as class_weight
from subscribers group by churn"""

CHURN_RATE_BY_CATEGORY = f"""
select feature, x as category, count(*) as customers, sum(churn)::bigint as churners,
    churners / customers as churn_rate,
    row_number() over (partition by feature order by churn_rate desc, x)::int as rate_rank
from {_TEXT_VALUES_SUBQUERY} where x is not null group by feature, x"""

CORRELATION_MATRIX = f"""
with pairs as (
    select a.feature as feature_a, b.feature as feature_b, a.x + 0 * b.x as x, b.x + 0 * a.x as y
    from {_NUMERIC_VALUES_SUBQUERY} as a join {_NUMERIC_VALUES_SUBQUERY} as b using (customer_id))
select feature_a, feature_b, count(x) as pair_rows, if(min(x) < max(x) and min(y) < max(y), corr(x, y), null) as r
from pairs group by all"""

TOP_TARGET_CORRELATIONS = f"""
select feature, row_number() over (order by abs_r desc, feature)::int as feature_rank, abs_r
from (select feature, abs(corr(x, churn)) as abs_r from {_NUMERIC_VALUES_SUBQUERY} where x is not null
    group by feature having min(x) < max(x) and min(churn) < max(churn))
qualify feature_rank <= 10"""

SCHEMA_PROFILE = f"""
with {FILL_VALUES_CTES}, profiles as (
    select feature, count(*) - count(x) as missing_count, coalesce(min(x), 0) as min_value,
        coalesce(max(x), 0) as max_value, any_value(fill) as default_number
    from {_NUMERIC_VALUES_SUBQUERY} join medians using (feature) group by feature
    union all by name
    select feature, count(*) - count(x) as missing_count, count(distinct x) as category_count,
        any_value(fill) as default_text
    from {_TEXT_VALUES_SUBQUERY} left join modes using (feature) group by feature)
select feature, kind, feature_group, profiles.* exclude (feature) from profiles join feature_catalog using (feature)"""
