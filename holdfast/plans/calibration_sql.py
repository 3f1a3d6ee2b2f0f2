"""DuckDB SQL reference implementations of the calibration metrics."""

from holdfast.plans.shared_sql import OUTCOMES_CTE

RELIABILITY_CURVE = f"""
with {OUTCOMES_CTE}
select model_release, len([edge for edge in range(1, 10) if edge * 0.1::double < p])::int as bin,
    count(*) as scores, avg(p) as prob_pred, avg(y) as prob_true
from outcomes group by all"""

CALIBRATION_REPORT = f"""
with {OUTCOMES_CTE}, gaps as (
    select model_release, avg(abs(prob_true - prob_pred)) as ece, max(abs(prob_true - prob_pred)) as mce
    from ({RELIABILITY_CURVE}) group by all)
select model_release, count(*) as scores, ece, mce, avg((p - y) ^ 2) as brier_score,
    avg(-ln(least(greatest(if(y = 1, p, 1 - p), pow(2, -52)), 1 - pow(2, -52)))) as log_loss
from outcomes join gaps using (model_release) group by all"""

SCORE_HISTOGRAM = f"""
with {OUTCOMES_CTE}
select *, scores / sum(scores) over (partition by model_release, outcome) as share
from (select model_release, y as outcome, least(floor(40 * p), 39)::int as bin, count(*) as scores
    from outcomes group by all)"""
