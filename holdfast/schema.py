"""Column names, feature metadata and declared schemas of the input tables."""

from collections.abc import Mapping

ID_COLUMN = "customer_id"
LABEL_COLUMN = "churn"
SEED = 42

# Customer features in column order: kind, business group, and inclusive min/max bounds for request validation.
_FEATURE_SPECS = {
    "gender": ("text", "Profil", None, None),
    "age": ("integer", "Profil", 18, 90),
    "country": ("text", "Profil", None, None),
    "city": ("text", "Profil", None, None),
    "customer_segment": ("text", "Profil", None, None),
    "tenure_months": ("integer", "Marketing", 1, None),
    "signup_channel": ("text", "Profil", None, None),
    "contract_type": ("text", "Profil", None, None),
    "monthly_logins": ("integer", "Usage", 0, None),
    "weekly_active_days": ("integer", "Usage", 0, 7),
    "avg_session_time": ("real", "Usage", 0, None),
    "features_used": ("integer", "Usage", 0, None),
    "usage_growth_rate": ("real", "Usage", None, None),
    "last_login_days_ago": ("integer", "Usage", 0, None),
    "monthly_fee": ("integer", "Finance", 0, None),
    "total_revenue": ("integer", "Finance", 0, None),
    "payment_method": ("text", "Finance", None, None),
    "payment_failures": ("integer", "Finance", 0, None),
    "discount_applied": ("text", "Finance", None, None),
    "price_increase_last_3m": ("text", "Finance", None, None),
    "support_tickets": ("integer", "Support", 0, None),
    "avg_resolution_time": ("real", "Support", 0, None),
    "complaint_type": ("text", "Support", None, None),
    "csat_score": ("real", "Support", 1, 5),
    "escalations": ("integer", "Support", 0, None),
    "email_open_rate": ("real", "Marketing", 0, 1),
    "marketing_click_rate": ("real", "Marketing", 0, 1),
    "nps_score": ("integer", "Marketing", -100, 100),
    "survey_response": ("text", "Marketing", None, None),
    "referral_count": ("integer", "Marketing", 0, None),
}
_SPARK_TYPES = {"text": "string", "integer": "bigint", "real": "double"}

# Features derived from the ones above, mapped to their reporting group.
_DERIVED_FEATURE_GROUPS = {
    "support_ticket_rate": "Support",
    "revenue_per_month": "Finance",
    "payment_risk_index": "Finance",
    "engagement_score": "Usage",
}

STANDARD_CATALOG = tuple(
    dict(
        zip(
            (
                "feature",
                "feature_no",
                "kind",
                "feature_group",
                "min_allowed",
                "max_allowed",
            ),
            (name, feature_no, *spec),
        )
    )
    for feature_no, (name, spec) in enumerate(_FEATURE_SPECS.items(), start=1)
)
FEATURE_TYPES = {row["feature"]: _SPARK_TYPES[row["kind"]] for row in STANDARD_CATALOG}
FEATURE_GROUPS = {
    row["feature"]: row["feature_group"] for row in STANDARD_CATALOG
} | _DERIVED_FEATURE_GROUPS
FEATURES = tuple(_FEATURE_SPECS)
TEXT_FEATURES = tuple(name for name in FEATURES if FEATURE_TYPES[name] == "string")
NUMERIC_FEATURES = tuple(name for name in FEATURES if FEATURE_TYPES[name] != "string")
USAGE_FEATURES = tuple(name for name in FEATURES if FEATURE_GROUPS[name] == "Usage")
DERIVED_FEATURES = tuple(_DERIVED_FEATURE_GROUPS)
CUSTOMER_TYPES = {ID_COLUMN: "string", **FEATURE_TYPES, LABEL_COLUMN: "bigint"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column name to Spark type."""
    return ", ".join(
        f"{name} {spark_type}" for name, spark_type in column_types.items()
    )


TABLE_SCHEMAS = {
    "subscribers": to_ddl(CUSTOMER_TYPES),
    "subscriber_snapshots": (
        "snapshot_id bigint, customer_id string, snapshot_at timestamp_ntz, loaded_at timestamp_ntz, "
        f"{to_ddl(FEATURE_TYPES)}, churn bigint"
    ),
    "export_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "predict_requests": "request_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, body string",
    "score_log": (
        "score_id bigint, customer_id string, model_release string, scored_at timestamp_ntz, "
        "logged_at timestamp_ntz, probability double, outcome bigint"
    ),
    "estimate_log": (
        "estimate_id bigint, customer_id string, task string, model_name string, actual_value double, "
        "predicted_value double, actual_class string, predicted_class string"
    ),
    "feature_catalog": (
        "feature string, feature_no int, kind string, feature_group string, min_allowed double, "
        "max_allowed double"
    ),
    "monitor_settings": (
        "model_release string, threshold double, baseline_roc_auc double, baseline_f1 double, "
        "baseline_recall double, baseline_precision double"
    ),
    "model_bundles": (
        "bundle string, model_name string, model_label string, kind string, threshold double, "
        "base_margin double"
    ),
    "model_slots": (
        "slot string, slot_no int, feature string, feature_group string, kind string, category string, "
        "fill double, center double, spread double, low double, high double"
    ),
    "model_nodes": (
        "node_id bigint, bundle string, tree_no int, node_no int, is_leaf boolean, slot string, cut double, "
        "leaf_value double, cover bigint"
    ),
    "model_units": (
        "unit_id bigint, bundle string, layer_no int, unit_no int, bias double, weights array<double>"
    ),
}
