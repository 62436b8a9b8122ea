"""Retention analytics on Spark: data-quality audits, per-customer churn features,
usage trends, segments and quartiles, churn model training and risk scoring."""

DEFAULT_AS_OF = "2027-01-01"
