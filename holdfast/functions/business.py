"""Business rules as SQL expressions: derived features, engagement, risk levels and recommended actions."""

from collections.abc import Mapping

from holdfast.functions.sql import finite, literal

Bounds = Mapping[str, tuple[float | None, float | None]]

# Weight of each normalised usage feature in the engagement score.
ENGAGEMENT_WEIGHTS = {
    "monthly_logins": 0.25,
    "weekly_active_days": 0.20,
    "avg_session_time": 0.20,
    "features_used": 0.15,
    "usage_growth_rate": 0.10,
    "last_login_days_ago": 0.10,
}
# The only usage feature where a higher value means lower engagement.
INACTIVITY_FEATURE = "last_login_days_ago"
# Engagement categories from low to high, and the inclusive upper bounds of the first two.
ENGAGEMENT_CATEGORIES = ("Faible", "Moyen", "Fort")
ENGAGEMENT_THRESHOLDS = (0.33, 0.67)


def account_ratio_exprs() -> dict[str, str]:
    """Return expressions for tickets and revenue per month of tenure, and for fee-weighted payment failures.

    A tenure of 0 is treated as 1 month.
    """
    months = f"if(tenure_months = 0, 1D, {finite('tenure_months')})"
    return {
        "support_ticket_rate": f"{finite('support_tickets')} / {months}",
        "revenue_per_month": f"{finite('total_revenue')} / {months}",
        "payment_risk_index": f"{finite('payment_failures')} * {finite('monthly_fee')}",
    }


def min_max_scale(
    column: str, low: float | None, high: float | None, zero_range: float | None = None
) -> str:
    """Min-max scale a column without clipping. Equal bounds give 0 unless ``zero_range`` provides a fallback range."""
    if low is None or high is None:
        return "double(null)"
    value_range = (high - low) or zero_range
    if value_range is None:
        return "0D"
    return f"(({finite(column)} - {literal(low)}) / {literal(value_range)})"


def engagement_score(
    bounds: Bounds,
    weights: Mapping[str, float] = ENGAGEMENT_WEIGHTS,
    zero_range: float | None = None,
) -> str:
    """Return the weighted sum of the usage features, each min-max scaled with its ``bounds``."""
    terms = []
    for column, weight in weights.items():
        scaled = min_max_scale(column, *bounds[column], zero_range)
        terms.append(
            f"{literal(weight)} * "
            + (f"(1 - {scaled})" if column == INACTIVITY_FEATURE else scaled)
        )
    return "(" + " + ".join(terms) + ")"


def engagement_category(score: str) -> str:
    """Map an engagement score to its category, or to null if the score is null."""
    low, medium, high = map(literal, ENGAGEMENT_CATEGORIES)
    low_max, medium_max = map(literal, ENGAGEMENT_THRESHOLDS)
    return (
        f"case when {score} <= {low_max} then {low} when {score} <= {medium_max} then {medium} "
        f"when {score} > {medium_max} then {high} end"
    )


def risk_level(probability: str, threshold: str) -> str:
    """Map a probability to one of four risk levels, relative to the model's decision threshold."""
    return f"""case
        when {probability} >= greatest(0.75D, {threshold} + 0.10D) then 'Critique'
        when {probability} >= {threshold} then 'Élevé'
        when {probability} >= greatest(0.35D, 0.70D * {threshold}) then 'Modéré'
        when {probability} is not null then 'Faible' end"""


def recommended_action(level: str) -> str:
    """Select an account's next action from its risk level and its payment, support and satisfaction data."""
    return f"""case
        when {level} = 'Critique' and {finite("payment_failures")} >= 2 then 'payment_outreach'
        when {level} = 'Critique' and {finite("support_tickets")} >= 3 then 'premium_support'
        when {level} = 'Critique' then 'campaign_24h'
        when {level} = 'Élevé' then 'crm_follow_up'
        when {level} is null then null
        when {finite("nps_score")} < 0 or {finite("csat_score")} <= 2 then 'watch_account'
        else 'standard' end"""


def risk_bucket(probability: str) -> str:
    """Map a probability to one of three fixed risk buckets for portfolio views.

    The buckets ignore the decision threshold, so they are comparable across models.
    """
    return f"""case
        when {probability} <= 0.35D then 'Faible'
        when {probability} <= 0.60D then 'Modéré'
        when {probability} > 0.60D then 'Critique' end"""
