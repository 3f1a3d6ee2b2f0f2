"""Business outputs based on ``churn_probability``: expected losses, risk levels, customer rankings and scenarios."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, expr, struct

from holdfast.functions import business
from holdfast.functions.sql import literal, quoted, string_array
from holdfast.operators.ordering import top_n_per_group
from holdfast.schema import ID_COLUMN, LABEL_COLUMN

Scenarios = Mapping[str, Mapping[str, str | int | float | None]]

EXPOSURE_TYPES = {
    "churn_probability": "double",
    "predicted_churn": "int",
    "expected_monthly_loss": "double",
    "expected_revenue_at_risk": "double",
}
PORTFOLIO_COLUMNS = (
    ID_COLUMN,
    "customer_segment",
    "contract_type",
    "monthly_fee",
    "total_revenue",
    "support_tickets",
    "payment_failures",
    "nps_score",
    LABEL_COLUMN,
    *EXPOSURE_TYPES,
)
EXPOSURE_AGGREGATES = (
    f"avg({LABEL_COLUMN}) as observed_churn_rate",
    "count_if(predicted_churn = 1) as flagged_customers",
    "coalesce(sum(expected_monthly_loss), 0D) as expected_monthly_loss_total",
    "coalesce(sum(expected_revenue_at_risk), 0D) as expected_revenue_at_risk_total",
)
# Default city for each country in relocation scenarios.
COUNTRY_CITIES = {
    "Australia": "Sydney",
    "Bangladesh": "Dhaka",
    "Canada": "Toronto",
    "Germany": "Berlin",
    "India": "Delhi",
    "UK": "London",
    "USA": "New York",
}


def with_exposure(scored_df: DataFrame, threshold_expr: str = "threshold") -> DataFrame:
    """Add the 0/1 flag ``predicted_churn`` and the probability-weighted fee and revenue."""
    return scored_df.selectExpr(
        "*",
        f"int(churn_probability >= {threshold_expr}) as predicted_churn",
        "monthly_fee * churn_probability as expected_monthly_loss",
        "total_revenue * churn_probability as expected_revenue_at_risk",
    )


def with_actions(scored_df: DataFrame, threshold_expr: str = "threshold") -> DataFrame:
    """Add ``risk_level`` and ``recommended_action``."""
    risk_df = scored_df.selectExpr(
        "*", f"{business.risk_level('churn_probability', threshold_expr)} as risk_level"
    )
    return risk_df.selectExpr(
        "*", f"{business.recommended_action('risk_level')} as recommended_action"
    )


def to_outcomes(portfolio_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return labelled customers with the ``label`` and ``score`` columns that the binary metrics expect."""
    labelled_df = portfolio_df.filter(f"{LABEL_COLUMN} in (0, 1)")
    return labelled_df.selectExpr(
        *extra_cols, f"{LABEL_COLUMN} as label", "churn_probability as score"
    )


def headline_figures(portfolio_df: DataFrame) -> DataFrame:
    """Return one row of KPIs: customer count, churn rate, flagged customers, total exposure and confusion counts."""
    return portfolio_df.selectExpr(
        "count(*) as customers",
        *EXPOSURE_AGGREGATES,
        f"count_if(predicted_churn = 1 and {LABEL_COLUMN} = 1) as tp",
        f"count_if(predicted_churn = 1 and {LABEL_COLUMN} = 0) as fp",
        f"count_if(predicted_churn = 0 and {LABEL_COLUMN} = 1) as fn",
        f"count_if(predicted_churn = 0 and {LABEL_COLUMN} = 0) as tn",
    )


def risk_buckets(portfolio_df: DataFrame) -> DataFrame:
    """Return each customer's risk bucket, based on fixed cutoffs, and expected revenue at risk."""
    return portfolio_df.selectExpr(
        ID_COLUMN,
        "customer_segment",
        "contract_type",
        "total_revenue",
        "churn_probability",
        f"{business.risk_bucket('churn_probability')} as risk_bucket",
        "expected_revenue_at_risk",
    )


def top_customers_by_revenue_at_risk(portfolio_df: DataFrame, n: int = 12) -> DataFrame:
    """Return the ``n`` customers with the highest expected revenue at risk, with their ``risk_rank``."""
    return top_n_per_group(
        portfolio_df,
        [desc_nulls_last("expected_revenue_at_risk"), ID_COLUMN],
        n,
        "risk_rank",
    )


def top_misclassifications(
    portfolio_df: DataFrame, group_cols: Sequence[str] = (), n: int = 10
) -> DataFrame:
    """Return each group's top ``n`` false negatives by expected loss and top ``n`` false positives by probability."""
    errors_df = portfolio_df.filter(f"predicted_churn != {LABEL_COLUMN}").selectExpr(
        "*",
        f"if({LABEL_COLUMN} = 1, 'false_negative', 'false_positive') as error_type",
        f"if({LABEL_COLUMN} = 1, expected_monthly_loss, churn_probability) as severity",
    )
    ranked_df = top_n_per_group(
        errors_df,
        [desc_nulls_last("severity"), ID_COLUMN],
        n,
        "error_rank",
        [*group_cols, "error_type"],
    )
    return ranked_df.select(
        *group_cols,
        "error_type",
        "error_rank",
        ID_COLUMN,
        "churn_probability",
        "expected_monthly_loss",
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``recency_cols``, and add the key's row count as ``versions``.

    This uses an aggregation, so skewed keys are reduced on the map side. Nulls sort as oldest.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *recency_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*recency_cols, *value_cols)).alias("row"),
        count("*").alias("versions"),
    )
    return latest_df.select(*key_cols, "row.*", "versions").select(
        *df.columns, "versions"
    )


def build_relocation_scenario(country: str) -> dict[str, str]:
    """Build a scenario that moves customers to ``country``. The city falls back to the country name if unmapped."""
    return {"country": country, "city": COUNTRY_CITIES.get(country, country)}


def apply_scenarios(customers_df: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Return one row per customer and ``scenario``, with that scenario's feature overrides applied."""
    dtypes = dict(customers_df.dtypes)
    clauses_by_feature: dict[str, list[str]] = {}
    for scenario, overrides in scenarios.items():
        for feature, value in overrides.items():
            if feature not in dtypes:
                raise ValueError(
                    f"Scenario {scenario!r} sets the unknown feature {feature!r}."
                )
            when_clause = f"when {literal(scenario)} then cast({literal(value)} as {dtypes[feature]})"
            clauses_by_feature.setdefault(feature, []).append(when_clause)
    exploded_df = customers_df.selectExpr(
        f"explode({string_array(scenarios)}) as scenario", "*"
    )
    return exploded_df.withColumns(
        {
            name: expr(f"case scenario {' '.join(clauses)} else {quoted(name)} end")
            for name, clauses in clauses_by_feature.items()
        }
    )
