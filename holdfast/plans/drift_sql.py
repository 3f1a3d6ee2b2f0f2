"""DuckDB SQL reference implementations of the drift tests. The baseline is replicated for each batch."""

from holdfast.plans.shared_sql import SNAPSHOTS_CTE, numbers_of, texts_of


def _value_counts_sql(unpivot_fn, batch_col: str = "batch_month") -> str:
    """Return SQL for baseline count ``b``, current count ``c`` and their totals, per batch, feature and value ``x``."""
    return f"""(with observed as (from {unpivot_fn("snapshots", batch_col)} where x is not null and {batch_col} is not null),
        expected as (
            select feature, x, count(*) as b from {unpivot_fn("subscribers", "churn")} where x is not null group by all),
        sides as (
            select {batch_col}, feature, x, 0 as b, 1 as c from observed
            union all
            select {batch_col}, feature, x, b, 0
            from expected join (select distinct {batch_col}, feature from observed) using (feature))
        select {batch_col}, feature, x, sum(b)::double as b, sum(c)::double as c,
            (sum(sum(b)) over test)::bigint as baseline_count, (sum(sum(c)) over test)::bigint as current_count
        from sides group by {batch_col}, feature, x
        window test as (partition by {batch_col}, feature) qualify baseline_count > 0)"""


_CDF_GAPS_CTES = f"""{SNAPSHOTS_CTE}, gaps as (
    select *, abs(sum(b) over below / baseline_count - sum(c) over below / current_count) as gap,
        lead(x) over below - x as width
    from {_value_counts_sql(numbers_of)} window below as (partition by batch_month, feature order by x))"""

_TEST_RESULT_COLUMNS = (
    "if(tail < 1e-12, 0, least(tail, 1)) as p_value, tail < 0.05 as drift_detected"
)


def chi_square_sql(batch_col: str) -> str:
    """Return SQL for chi-square tests on a preceding ``snapshots`` CTE. P-values use the incomplete gamma series."""
    return f"""(with cells as (
        select *, (b + c) / (baseline_count + current_count) as share,
            if(count(*) over (partition by {batch_col}, feature) = 2, 0.5, 0) as correction
        from {_value_counts_sql(texts_of, batch_col)}),
    tests as (
        select {batch_col}, feature, baseline_count, current_count, sum(if(b = 0, c, 0))::bigint as unseen_count,
            sum(greatest(abs(b - share * baseline_count) - correction, 0) ^ 2 / (share * baseline_count)
                + greatest(abs(c - share * current_count) - correction, 0) ^ 2 / (share * current_count)) as statistic,
            (count(*) - 1)::int as dof
        from cells group by all),
    tails as (
        select *, case when dof = 0 or statistic = 0 then 1 when statistic > dof + 12 * sqrt(dof) + 60 then 0
            else 1 - list_sum([exp((dof / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + k + 1))
                for k in range(2000)]) end as tail
        from tests)
    select * exclude (tail), {_TEST_RESULT_COLUMNS} from tails)"""


DRIFT_KS = f"""
with {_CDF_GAPS_CTES}, tests as (
    select batch_month, feature, baseline_count, current_count, max(gap) as statistic from gaps group by all),
tails as (
    select *, statistic ^ 2 * baseline_count * current_count / (baseline_count + current_count) as square,
        if(square < 1e-4, 1, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * square) for k in range(1, 1000)])) as tail
    from tests)
select * exclude (square, tail), {_TEST_RESULT_COLUMNS} from tails"""

DRIFT_WASSERSTEIN = f"""
with {_CDF_GAPS_CTES}
select batch_month, feature, baseline_count, current_count, coalesce(sum(gap * width), 0) as statistic,
    statistic > 0.1 as drift_detected
from gaps group by batch_month, feature, baseline_count, current_count"""

DRIFT_CHI_SQUARE = f"with {SNAPSHOTS_CTE} select * exclude (unseen_count) from {chi_square_sql('batch_month')}"

DRIFT_KL = f"""
with {SNAPSHOTS_CTE}, numbers as (
    select *, min(x) filter (b > 0) over (partition by feature) as low,
        max(x) filter (b > 0) over (partition by feature) as high
    from {_value_counts_sql(numbers_of)}),
binned as (
    select batch_month, feature,
        if(low = high, 0, least(9, greatest(0, floor(10 * (x - low) / (high - low)))))::int as x, b, c
    from numbers
    union all
    select distinct batch_month, feature, unnest(range(10)), 0, 0 from numbers),
cells as (
    select batch_month, feature, sum(b) + 1e-10 as b, sum(c) + 1e-10 as c from binned group by batch_month, feature, x
    union all
    select batch_month, feature, b + 1e-10, c + 1e-10 from {_value_counts_sql(texts_of)})
select batch_month, feature, sum(p * (ln(p) - ln(q))) as kl_divergence
from (select *, b / sum(b) over test as p, c / sum(c) over test as q
    from cells window test as (partition by batch_month, feature))
group by all"""

DRIFT_REPORT = f"""
with {SNAPSHOTS_CTE}, verdicts as (from ({DRIFT_KS}) union all by name from ({DRIFT_CHI_SQUARE}))
select batch_month, batch_rows, count(feature)::int as features_tested,
    (count(*) filter (p_value < 0.05))::int as features_drifted,
    coalesce(string_agg(feature, ',' order by feature) filter (p_value < 0.05), '') as drifted_features,
    features_drifted > 0 as drift_detected
from (select batch_month, count(*) as batch_rows from snapshots where batch_month is not null group by all)
    left join verdicts using (batch_month)
group by batch_month, batch_rows"""
