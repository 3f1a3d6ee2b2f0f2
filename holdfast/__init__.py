"""Customer-churn analytics on Apache Spark: profile, train, score, explain and monitor."""

__version__ = "0.1.0"
