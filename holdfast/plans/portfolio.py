"""Batch score the customer portfolio with the deployed model and build retention reports from the scores.

``model_dir`` is the path to a model store, such as the output of a training job. It defaults to ``data_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.scoring import score_customers
from holdfast.operators import portfolio
from holdfast.operators.monitoring import with_thresholds
from holdfast.runtime import resolve_output_dir, spread
from holdfast.schema import ID_COLUMN, LABEL_COLUMN
from holdfast.sources.model_store import load_bundle
from holdfast.sources.sinks import write_csv
from holdfast.sources.tables import (
    VALID_PROBABILITY_FILTER,
    deduplicate_by_key,
    read_subscribers,
    read_table,
)

STANDARD_SCENARIOS = {
    "unchanged": {},
    "low_fee": {"monthly_fee": 10},
    "no_payment_failures": {"payment_failures": 0},
    "annual_discount": {"contract_type": "Annual", "discount_applied": "Yes"},
    "relocated": {"country": "Tessandy", "city": "Tessavale"},
}
TOP_RISK_COLUMNS = (
    ID_COLUMN,
    "risk_rank",
    "contract_type",
    "monthly_fee",
    "total_revenue",
    "churn_probability",
    "expected_revenue_at_risk",
)


def _score_subscribers(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    return score_customers(
        read_subscribers(spark, data_dir), load_bundle(spark, model_dir or data_dir)
    )


def score_portfolio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each customer's churn probability and expected losses to the CSV table ``scored_customers``."""
    scored = _score_subscribers(spark, data_dir, model_dir).select(
        *portfolio.PORTFOLIO_COLUMNS
    )
    return write_csv(
        scored,
        f"{resolve_output_dir(spark, 'score_portfolio', output_dir)}/scored_customers",
    )


def recommended_actions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each customer a risk level and a recommended action."""
    recommendations = portfolio.with_actions(
        _score_subscribers(spark, data_dir, model_dir)
    )
    return recommendations.select(
        ID_COLUMN, "churn_probability", "risk_level", "recommended_action"
    )


def risk_buckets(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each customer to a fixed risk bucket and report their expected revenue at risk."""
    return portfolio.risk_buckets(_score_subscribers(spark, data_dir, model_dir))


def top_revenue_at_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the top 12 customers by expected revenue at risk."""
    return portfolio.top_customers_by_revenue_at_risk(
        _score_subscribers(spark, data_dir, model_dir)
    ).select(*TOP_RISK_COLUMNS)


def score_scenarios(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    scenarios: portfolio.Scenarios = STANDARD_SCENARIOS,
    relocate_to: Sequence[str] = (),
) -> DataFrame:
    """Rescore all customers under each what-if scenario to compare churn risk and expected loss.

    Each country in ``relocate_to`` adds a scenario that relocates all customers to that country's main city.
    """
    scenarios = {
        **scenarios,
        **{
            f"in {country}": portfolio.build_relocation_scenario(country)
            for country in relocate_to
        },
    }
    scenario_records = portfolio.apply_scenarios(
        spread(read_subscribers(spark, data_dir)), scenarios
    )
    scored = score_customers(
        scenario_records, load_bundle(spark, model_dir or data_dir)
    )
    return scored.select(
        "scenario",
        ID_COLUMN,
        "churn_probability",
        "predicted_churn",
        "expected_monthly_loss",
    )


def _read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score per release and known customer, with subscriber and exposure columns.

    The log is reduced to one row per release and customer before the join to avoid skew on frequently scored customers.
    """
    score_log = read_table(spark, data_dir, "score_log").filter(
        f"{VALID_PROBABILITY_FILTER} and {ID_COLUMN} is not null"
    )
    scores = deduplicate_by_key(
        score_log,
        "score_id",
        ["model_release", ID_COLUMN, "scored_at", "probability as churn_probability"],
    )
    latest_scores = portfolio.latest_per_key(
        scores, ["model_release", ID_COLUMN], ["scored_at", "score_id"]
    )
    scores_with_thresholds = with_thresholds(
        latest_scores, read_table(spark, data_dir, "monitor_settings")
    )
    return portfolio.with_exposure(
        scores_with_thresholds.join(read_subscribers(spark, data_dir), ID_COLUMN)
    )


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer's latest logged score per release to their actual churn label."""
    return _read_latest_scores(spark, data_dir).selectExpr(
        "model_release",
        ID_COLUMN,
        "versions as times_scored",
        "score_id",
        "churn_probability as probability",
        "predicted_churn",
        f"{LABEL_COLUMN} as actual_churn",
        "expected_monthly_loss",
    )


def top_scoring_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's top 10 false negatives by expected loss and top 10 false positives by probability."""
    errors = portfolio.top_misclassifications(
        _read_latest_scores(spark, data_dir), ["model_release"]
    )
    return errors.withColumnRenamed("churn_probability", "probability")
