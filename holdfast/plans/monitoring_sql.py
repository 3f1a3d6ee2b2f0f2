"""DuckDB SQL for the model monitoring queries."""

from holdfast.plans.shared_sql import (
    OUTCOMES_CTE,
    SCORED_CTES,
    SNAPSHOTS_CTE,
    binary_metrics_sql,
)

_BASELINE_COMPARISON_CTES = f"""{OUTCOMES_CTE}, monthly as {binary_metrics_sql("outcomes", "model_release, batch_month")},
compared as (
    select *, (baseline_value - current_value) / nullif(baseline_value, 0) * 100 as degradation_pct,
        coalesce(degradation_pct > 10, false) as degraded
    from (select model_release, batch_month, unnest(['f1', 'precision', 'recall', 'roc_auc']) as metric,
            unnest([baseline_f1, baseline_precision, baseline_recall, baseline_roc_auc]) as baseline_value,
            unnest([f1, "precision", recall, roc_auc]) as current_value
        from monthly join monitor_settings using (model_release))
    where isfinite(baseline_value) and current_value is not null)"""

PERFORMANCE_DRIFT = f"with {_BASELINE_COMPARISON_CTES} from compared"

MONITORING_HISTORY = f"""
with {_BASELINE_COMPARISON_CTES}
select model_release, batch_month, positives + negatives as scores, roc_auc, f1, recall, "precision",
    count(metric) > 0 as drift_detected, coalesce(string_agg(metric, ',' order by metric), '') as drift_degraded_metrics
from monthly left join (from compared where degraded) using (model_release, batch_month) group by all"""

_ANY_METRIC_DEGRADED = " or ".join(
    f"""(select (baseline."{metric}" - monthly."{metric}") / nullif(baseline."{metric}", 0) * 100 > 10 from baseline)"""
    for metric in ("roc_auc", "f1", "recall", "precision")
)

SCORE_AND_MONITOR_BATCHES = f"""
with recursive {SNAPSHOTS_CTE}, records as (
    select 'snapshot ' || snapshot_id as id, 'final' as bundle, *, churn as y
    from snapshots where batch_month is not null
    union all by name
    select 'customer ' || customer_id as id, 'final' as bundle, *, churn as y from subscribers),
{SCORED_CTES}, labelled as (from scored where y in (0, 1)),
measured as {binary_metrics_sql("labelled", "batch_month")},
baseline as (from measured where batch_month is null),
sizes as (
    select batch_month, count(*) as scored_rows, count(*) filter (p >= threshold) as flagged_rows,
        count(*) filter (y in (0, 1)) as labelled_rows
    from scored where batch_month is not null group by all)
select sizes.*, roc_auc, f1, recall, "precision", coalesce({_ANY_METRIC_DEGRADED}, false) as drift_detected
from sizes left join measured as monthly using (batch_month)"""
