"""CTEs and SQL expressions shared by the DuckDB queries.

These are reference implementations: they follow the definitions as literally as possible and are not meant to scale.
"""

from collections.abc import Sequence

from holdfast.schema import DERIVED_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

OUTCOMES_CTE = """outcomes as (
    select distinct score_id, model_release, scored_at, date_trunc('month', scored_at)::date as batch_month,
        outcome as y, probability as p, coalesce(threshold, 0.5) as threshold
    from score_log left join monitor_settings using (model_release)
    where outcome in (0, 1) and probability between 0 and 1)"""

SNAPSHOTS_CTE = """snapshots as (
    select distinct *, date_trunc('month', snapshot_at)::date as batch_month from subscriber_snapshots)"""

CONFUSION_COUNT_COLUMNS = """count(*) filter (y = 0 and p < threshold) as tn, count(*) filter (y = 0 and p >= threshold) as fp,
    count(*) filter (y = 1 and p < threshold) as fn, count(*) filter (y = 1 and p >= threshold) as tp"""

RATE_COLUMNS = """coalesce(tp / nullif(tp + fp, 0), 0) as "precision", coalesce(tp / nullif(tp + fn, 0), 0) as recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) as f1"""

RISK_LEVEL_EXPR = """case when p >= greatest(0.75, threshold + 0.1) then 'Critique' when p >= threshold then 'Élevé'
    when p >= greatest(0.35, 0.7 * threshold) then 'Modéré' else 'Faible' end"""

ACTION_EXPR = f"""case {RISK_LEVEL_EXPR}
    when 'Critique' then case when payment_failures >= 2 then 'payment_outreach'
        when support_tickets >= 3 then 'premium_support' else 'campaign_24h' end
    when 'Élevé' then 'crm_follow_up'
    else if(nps_score < 0 or (isfinite(csat_score) and csat_score <= 2), 'watch_account', 'standard') end"""


def present(column: str) -> str:
    """Build an expression that casts ``column`` to double and replaces non-finite values with null."""
    return f"if(isfinite({column}::double), {column}::double, null)"


def numbers_of(
    table: str, keys: str, features: Sequence[str] = NUMERIC_FEATURES
) -> str:
    """Build a subquery that unpivots numeric features into ``keys``, ``feature`` and ``x`` (null if missing)."""
    value_exprs = ", ".join(map(present, features))
    return f"(select {keys}, unnest({list(features)}) as feature, unnest([{value_exprs}]) as x from {table})"


def texts_of(table: str, keys: str) -> str:
    """Build a subquery that unpivots text features into ``keys``, ``feature`` and ``x``."""
    value_exprs = ", ".join(TEXT_FEATURES)
    return f"(select {keys}, unnest({list(TEXT_FEATURES)}) as feature, unnest([{value_exprs}]) as x from {table})"


FILL_VALUES_CTES = f"""medians as (
    select feature, coalesce(median(x), 0) as fill from {numbers_of("subscribers", "churn")} group by feature),
modes as (
    select feature, first(x order by n desc, x) as fill
    from (select feature, x, count(*) as n from {texts_of("subscribers", "churn")} where x is not null group by all)
    group by feature)"""


def derived_features(norm_template: str) -> str:
    """Build the select expressions for the four derived features.

    ``norm_template`` is a SQL template that normalises a usage feature, with ``{0}`` as the feature name.
    """
    tenure_divisor = "if(tenure_months = 0, 1, tenure_months)"
    return f"""support_tickets / {tenure_divisor} as support_ticket_rate, total_revenue / {tenure_divisor} as revenue_per_month,
        payment_failures::double * monthly_fee as payment_risk_index,
        0.25 * {norm_template.format("monthly_logins")} + 0.20 * {norm_template.format("weekly_active_days")}
        + 0.20 * {norm_template.format("avg_session_time")} + 0.15 * {norm_template.format("features_used")}
        + 0.10 * {norm_template.format("usage_growth_rate")} + 0.10 * (1 - {norm_template.format("last_login_days_ago")})
        as engagement_score"""


def binary_metrics_sql(table: str, keys: str) -> str:
    """Build a subquery that computes binary classification metrics grouped by ``keys``.

    ``table`` must have the columns ``y`` (label), ``p`` (probability) and ``threshold``.
    """
    return f"""(select *, {RATE_COLUMNS} from (
        select {keys}, {CONFUSION_COUNT_COLUMNS}, sum(y)::bigint as positives, sum(1 - y)::bigint as negatives,
            (sum(y * middle_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) as roc_auc,
            avg(precision_here) filter (y = 1) as pr_auc
        from (select *, avg(y) over (partition by {keys} order by p desc) as precision_here,
                rank() over (partition by {keys} order by p)
                + (count(*) over (partition by {keys}, p) - 1) / 2 as middle_rank
            from {table})
        group by {keys}))"""


_SLOT_USAGE_NORM_TEMPLATE = (
    "(select ({0} - low) / (high - low) from model_slots where slot = '{0}')"
)
_NUMERIC_SLOTS = (*NUMERIC_FEATURES, *DERIVED_FEATURES)

# Scores a preceding ``records`` CTE, which must have a unique ``id``, a ``bundle`` name and the feature columns.
SCORED_CTES = f"""derived as (select *, {derived_features(_SLOT_USAGE_NORM_TEMPLATE)} from records),
slot_values as (
    select id, slot, slot_no, (coalesce(x, fill) - center) / spread as slot_value
    from {numbers_of("derived", "id", _NUMERIC_SLOTS)} join model_slots using (feature)
    union all
    select id, slot, slot_no, (coalesce((x = category)::double, fill) - center) / spread
    from {texts_of("records", "id")} join model_slots using (feature)),
vectors as (
    select id, bundle, list(slot_value order by slot_no) as inputs
    from slot_values join records using (id) group by all),
walk(id, bundle, tree_no, node_no) as (
    select id, bundle, tree_no, 1::bigint from records join model_nodes using (bundle) where node_no = 1
    union all
    select id, bundle, tree_no, 2 * node_no + (slot_value > cut)::int
    from walk join model_nodes using (bundle, tree_no, node_no) join slot_values using (id, slot)
    where not is_leaf),
layers(id, bundle, layer_no, outputs) as (
    select id, bundle, 0, inputs from vectors
    union all
    select id, bundle, units.layer_no, list(bias + list_dot_product(weights, active) order by unit_no)
    from (select *, if(layer_no = 0, outputs, [greatest(x, 0) for x in outputs]) as active from layers) as below
        join model_units as units using (bundle)
    where units.layer_no = below.layer_no + 1
    group by id, bundle, units.layer_no),
totals as (
    select id, list_sum(list(leaf_value order by tree_no)) as total, count(*) as trees
    from walk join model_nodes using (bundle, tree_no, node_no) where is_leaf group by id
    union all
    select id, arg_max(outputs[1], layer_no), 0 from layers where layer_no > 0 group by id),
scored as (
    select records.*, model_name, model_label, threshold, total + if(kind = 'boosting', base_margin, 0) as z,
        if(kind = 'forest', total / trees, 1 / (1 + exp(-z))) as p
    from records join totals using (id) join model_bundles using (bundle))"""

SCORED_CUSTOMERS_CTES = f"records as (select customer_id as id, 'final' as bundle, * from subscribers), {SCORED_CTES}"

EXPOSURE_COLUMNS = """p as churn_probability, (p >= threshold)::int as predicted_churn,
    monthly_fee * p as expected_monthly_loss, total_revenue * p as expected_revenue_at_risk"""
