"""Build the tables for the portfolio dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.explain.trees import tree_attributions
from holdfast.models.scoring import score_customers
from holdfast.operators import correlation, portfolio
from holdfast.operators.calibration import score_histogram
from holdfast.plans.portfolio import TOP_RISK_COLUMNS
from holdfast.runtime import run_concurrently, resolve_output_dir
from holdfast.schema import ID_COLUMN, LABEL_COLUMN, NUMERIC_FEATURES
from holdfast.sources.model_store import load_bundle
from holdfast.sources.sinks import write_parquet
from holdfast.sources.tables import read_subscribers


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the portfolio once, rebuild all dashboard tables and return the headline metrics."""
    output_path = resolve_output_dir(spark, "dashboard_refresh", output_dir)
    customers_df = read_subscribers(spark, data_dir)
    bundle = load_bundle(spark, model_dir or data_dir)
    scores_df = score_customers(customers_df, bundle).select(
        *portfolio.PORTFOLIO_COLUMNS
    )
    saved_scores_df = write_parquet(scores_df, f"{output_path}/scored_customers")
    tables = {
        "headline_figures": portfolio.headline_figures(saved_scores_df),
        "risk_buckets": portfolio.risk_buckets(saved_scores_df),
        "top_revenue_at_risk": portfolio.top_customers_by_revenue_at_risk(
            saved_scores_df
        ).select(*TOP_RISK_COLUMNS),
        "score_histogram": score_histogram(
            portfolio.to_outcomes(saved_scores_df)
        ).withColumnRenamed("label", LABEL_COLUMN),
        "top_errors": portfolio.top_misclassifications(saved_scores_df),
        "correlation_matrix": correlation.correlation_matrix(
            customers_df, NUMERIC_FEATURES
        ),
        "churn_correlations": correlation.top_target_correlations(
            customers_df, NUMERIC_FEATURES, LABEL_COLUMN
        ),
        "top_inputs": tree_attributions(customers_df, bundle.model, ID_COLUMN)
        .top_players()
        .withColumnRenamed("player", "input"),
    }
    headline_df, *_ = run_concurrently(
        spark,
        *[
            partial(write_parquet, df, f"{output_path}/{name}")
            for name, df in tables.items()
        ],
    )
    return headline_df
