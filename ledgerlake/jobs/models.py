"""Jobs for the learned scores: flag-risk classifier, anomaly scores and customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.common import clean_source, clean_sources
from ledgerlake.operators import models
from ledgerlake.operators.risk import risk_features
from ledgerlake.plans.refresh import DEFAULT_AS_OF


def flag_risk_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a high or critical flag in the half-year after 2024-06-30, per customer."""
    accounts, transactions, flags, summaries = clean_sources(spark, source_dir)
    return models.flag_risk_classifier(accounts, transactions, flags, summaries)


def transaction_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusualness of each transaction against its own account's history."""
    return models.transaction_anomaly_scores(
        clean_source(spark, source_dir, "transactions"),
        clean_source(spark, source_dir, "customer_accounts"),
    )


def customer_feature_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five customer segments over the standardised risk features."""
    accounts, transactions, flags, summaries = clean_sources(spark, source_dir)
    features = risk_features(accounts, transactions, flags, summaries, DEFAULT_AS_OF)
    return models.customer_clusters(features)
