"""DuckDB SQL reference implementations of the evaluation queries."""

from holdfast.plans.shared_sql import (
    CONFUSION_COUNT_COLUMNS,
    OUTCOMES_CTE,
    RATE_COLUMNS,
    SCORED_CTES,
    binary_metrics_sql,
)

BINARY_METRICS = f"""
with {OUTCOMES_CTE}
select *, (tp + tn) / (tp + tn + fp + fn) as accuracy, {RATE_COLUMNS}
from (select model_release, threshold, {CONFUSION_COUNT_COLUMNS} from outcomes group by all)"""

CONFUSION_MATRIX = f"""
select model_release, unnest([0, 1]) as actual, unnest([tn, fn]) as predicted_0, unnest([fp, tp]) as predicted_1
from ({BINARY_METRICS})"""

RANKING_METRICS = f"""
with {OUTCOMES_CTE}
select model_release, positives, negatives, roc_auc, pr_auc from {binary_metrics_sql("outcomes", "model_release")}"""

PR_CURVE = f"""
with {OUTCOMES_CTE}
select distinct model_release, p as threshold, (sum(y) over above)::bigint as tp, (sum(1 - y) over above)::bigint as fp,
    tp / (tp + fp) as "precision", coalesce(tp / nullif(sum(y) over (partition by model_release), 0), 0) as recall
from outcomes window above as (partition by model_release order by p desc)"""

BEST_F1_THRESHOLD = f"""
select model_release, threshold, "precision", recall, 2 * "precision" * recall / ("precision" + recall + 1e-9) as f1
from ({PR_CURVE}) qualify row_number() over (partition by model_release order by f1 desc, threshold) = 1"""

THRESHOLD_SWEEP = f"""
with {OUTCOMES_CTE}, tried as (
    select *, step * 0.01::double as threshold
    from (select model_release, y, p, unnest(range(101))::int as step from outcomes))
select *, {RATE_COLUMNS}, coalesce(tn / nullif(tn + fp, 0), 0) as specificity, recall as sensitivity
from (select model_release, step, threshold, {CONFUSION_COUNT_COLUMNS} from tried group by all)"""

GRID_THRESHOLDS = f"""
select * from (
    select model_release, unnest(['f1', 'youden']) as criterion, step, threshold,
        unnest([f1, sensitivity + specificity - 1]) as best_score
    from ({THRESHOLD_SWEEP}))
qualify row_number() over (partition by model_release, criterion order by round(best_score, 13) desc, step) = 1"""

REGRESSION_METRICS = """
select task, model_name, count(*) as estimates, sqrt(avg(error * error)) as rmse, avg(abs(error)) as mae,
    case when count(*) = 1 then null when min(actual_value) = max(actual_value) then (mae = 0)::double
        else 1 - avg(error * error) / var_pop(actual_value) end as r2
from (select distinct *, predicted_value - actual_value as error from estimate_log)
where isfinite(actual_value) and isfinite(predicted_value) group by task, model_name"""

MULTICLASS_METRICS = """
with estimates as (select distinct * from estimate_log where actual_class is not null and predicted_class is not null),
classes as (select distinct task, model_name, unnest([actual_class, predicted_class]) as class from estimates),
per_class as (
    select task, model_name, class, count(*) as estimates, avg((actual_class = predicted_class)::int) as accuracy,
        2 * count(*) filter (actual_class = class and predicted_class = class)
        / (count(*) filter (actual_class = class) + count(*) filter (predicted_class = class)) as f1
    from estimates join classes using (task, model_name) group by all)
select task, model_name, max(estimates) as estimates, count(*)::int as classes, max(accuracy) as accuracy,
    avg(f1) as f1_macro
from per_class group by all"""

SELECT_BEST_MODEL = f"""
with recursive records as (
    select bundle || ' ' || customer_id as id, *, churn as y
    from (select *, unnest((select list(bundle) from model_bundles where bundle != 'final')) as bundle
        from subscribers)),
{SCORED_CTES}, ranked as (
    select *, row_number() over (order by coalesce(pr_auc, 0) desc, f1 desc, recall desc, bundle)::int as model_rank
    from {binary_metrics_sql("scored", "bundle")})
select bundle, unnest(['pr_auc', 'f1', 'recall']) as metric, unnest([coalesce(pr_auc, 0), f1, recall]) as score,
    model_rank, model_rank = 1 as selected
from ranked"""
