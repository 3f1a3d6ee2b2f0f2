"""DuckDB SQL for the portfolio queries and the dashboard KPIs."""

from holdfast.plans.shared_sql import (
    ACTION_EXPR,
    CONFUSION_COUNT_COLUMNS,
    EXPOSURE_COLUMNS,
    RISK_LEVEL_EXPR,
    SCORED_CTES,
    SCORED_CUSTOMERS_CTES,
)

SCORE_PORTFOLIO = f"""
with recursive {SCORED_CUSTOMERS_CTES}
select customer_id, customer_segment, contract_type, monthly_fee, total_revenue, support_tickets,
    payment_failures, nps_score, churn, {EXPOSURE_COLUMNS}
from scored"""

RECOMMENDED_ACTIONS = f"""
with recursive {SCORED_CUSTOMERS_CTES}
select customer_id, p as churn_probability, {RISK_LEVEL_EXPR} as risk_level, {ACTION_EXPR} as recommended_action from scored"""

RISK_BUCKETS = f"""
with recursive {SCORED_CUSTOMERS_CTES}
select customer_id, customer_segment, contract_type, total_revenue, p as churn_probability,
    case when p <= 0.35 then 'Faible' when p <= 0.6 then 'Modéré' else 'Critique' end as risk_bucket,
    total_revenue * p as expected_revenue_at_risk
from scored"""

TOP_REVENUE_AT_RISK = f"""
with recursive {SCORED_CUSTOMERS_CTES}
select customer_id, row_number() over (order by total_revenue * p desc nulls last, customer_id)::int as risk_rank,
    contract_type, monthly_fee, total_revenue, p as churn_probability, total_revenue * p as expected_revenue_at_risk
from scored qualify risk_rank <= 12"""

SCORE_SCENARIOS = f"""
with recursive changed as (
    select 'unchanged' as scenario, * from subscribers
    union all select 'low_fee', * replace (10 as monthly_fee) from subscribers
    union all select 'no_payment_failures', * replace (0 as payment_failures) from subscribers
    union all select 'annual_discount', * replace ('Annual' as contract_type, 'Yes' as discount_applied)
        from subscribers
    union all select 'relocated', * replace ('Tessandy' as country, 'Tessavale' as city) from subscribers),
records as (select scenario || ' ' || customer_id as id, 'final' as bundle, * from changed), {SCORED_CTES}
select * exclude (expected_revenue_at_risk) from (select scenario, customer_id, {EXPOSURE_COLUMNS} from scored)"""

HEADLINE_FIGURES = f"""
with recursive {SCORED_CUSTOMERS_CTES}
select customers, observed_churn_rate, tp + fp as flagged_customers, expected_monthly_loss_total,
    expected_revenue_at_risk_total, tp, fp, fn, tn
from (select count(*) as customers, avg(y) as observed_churn_rate, {CONFUSION_COUNT_COLUMNS},
        coalesce(sum(monthly_fee * p), 0) as expected_monthly_loss_total,
        coalesce(sum(total_revenue * p), 0) as expected_revenue_at_risk_total
    from (select *, churn as y from scored))"""

ATTACH_OUTCOMES = """
with latest as (
    select *, count(*) over (partition by model_release, customer_id) as times_scored
    from (select distinct * from score_log where probability between 0 and 1)
    qualify row_number() over (partition by model_release, customer_id order by scored_at desc, score_id desc) = 1)
select model_release, customer_id, times_scored, score_id, probability,
    (probability >= coalesce(threshold, 0.5))::int as predicted_churn, churn as actual_churn,
    monthly_fee * probability as expected_monthly_loss
from latest join subscribers using (customer_id) left join monitor_settings using (model_release)"""

TOP_SCORING_ERRORS = f"""
select model_release, if(actual_churn = 1, 'false_negative', 'false_positive') as error_type,
    row_number() over (partition by model_release, actual_churn
        order by if(actual_churn = 1, expected_monthly_loss, probability) desc nulls last, customer_id
        )::int as error_rank,
    customer_id, probability, expected_monthly_loss
from ({ATTACH_OUTCOMES}) where actual_churn != predicted_churn qualify error_rank <= 10"""
