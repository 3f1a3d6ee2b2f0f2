"""DuckDB SQL for the temporal splits. Random splits are omitted because they have no unique expected result."""

from holdfast.plans.shared_sql import SNAPSHOTS_CTE

TEMPORAL_SPLIT = f"""
with {SNAPSHOTS_CTE}, ordered as (
    select snapshot_id, snapshot_at,
        if(row_number() over (order by snapshot_at, snapshot_id) <= 4 * count(*) over () // 5, 'train', 'test') as split
    from snapshots where snapshot_at is not null)
select *,
    if(split = 'test' and snapshot_at <= min(snapshot_at) over (partition by split) + interval 7 day, 'gap', split)
    as split_with_gap
from ordered"""

WALK_FORWARD_FOLDS = f"""
with {SNAPSHOTS_CTE}, span as (select min(snapshot_at) as earliest, max(snapshot_at) as latest from snapshots),
folds as (
    select fold::int as fold, earliest + to_days((180 + 15 * fold)::int) as train_end,
        train_end + interval 30 day as test_end
    from (select *, unnest(range(date_diff('day', earliest, latest) // 15 + 1)) as fold from span)
    where test_end <= latest)
select fold, train_end, test_end,
    count(*) filter (snapshot_at <= train_end) as train_rows,
    count(*) filter (snapshot_at > train_end) as test_rows,
    count(*) filter (snapshot_at <= train_end and churn = 1) as train_churners,
    count(*) filter (snapshot_at > train_end and churn = 1) as test_churners
from folds join snapshots on snapshot_at <= test_end
group by all having test_rows > 0"""

WALK_FORWARD_RECORDS = f"""
select distinct fold, if(snapshot_at <= train_end, 'train', 'test') as role, records.* exclude (loaded_at)
from ({WALK_FORWARD_FOLDS}) join subscriber_snapshots as records on snapshot_at <= test_end"""
