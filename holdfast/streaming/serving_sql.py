"""DuckDB reference queries that compute the expected output of the serving streams from the full tables."""

from holdfast.plans.intake_sql import RESPONSE_COLUMNS, VALIDATED_CTES
from holdfast.plans.shared_sql import EXPOSURE_COLUMNS, SCORED_CTES

PREDICTION_RESPONSES = f"""
with recursive {VALIDATED_CTES}, {SCORED_CTES}
select request_id, if(status = 'valid', 'scored', status) as status, {RESPONSE_COLUMNS}
from validated left join scored on id = request_id"""

CURRENT_PORTFOLIO = f"""
with recursive records as (
    select customer_id as id, 'final' as bundle, *
    from (from subscribers
        union all by name
        from subscriber_snapshots where customer_id is not null and snapshot_at is not null)
    qualify row_number() over (partition by customer_id order by snapshot_at desc nulls last, snapshot_id desc) = 1),
{SCORED_CTES}
select customer_id, snapshot_id, snapshot_at, {EXPOSURE_COLUMNS} from scored"""
