"""DuckDB reference queries that compute the expected output of the monitoring streams from the full tables."""

from holdfast.plans.drift_sql import chi_square_sql
from holdfast.plans.shared_sql import (
    CONFUSION_COUNT_COLUMNS,
    OUTCOMES_CTE,
    RATE_COLUMNS,
)

DAILY_METRICS = f"""
with {OUTCOMES_CTE}, daily as (
    select *, {RATE_COLUMNS} from (select model_release, scored_at::date as batch_day, {CONFUSION_COUNT_COLUMNS} from outcomes group by all))
select daily.*, coalesce(isfinite(baseline_f1) and (baseline_f1 - f1) / nullif(baseline_f1, 0) * 100 > 10, false)
    as f1_degraded
from daily left join monitor_settings using (model_release)"""

WEEKLY_CATEGORY_DRIFT = f"""
with snapshots as (select distinct *, date_trunc('week', snapshot_at)::date as batch_week from subscriber_snapshots)
select * exclude (baseline_count) from {chi_square_sql("batch_week")}"""
