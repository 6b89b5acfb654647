import math
import os
from datetime import date

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlake.jobs import models
from ledgerlake.jobs.common import clean_source, clean_sources
from ledgerlake.operators.models import (
    CLUSTER_FEATURES,
    customer_clusters,
    flag_risk_features,
    standardise,
    transaction_anomaly_scores,
)
from ledgerlake.operators.risk import risk_features
from ledgerlake.plans.refresh import DEFAULT_AS_OF


@pytest.fixture(scope="module")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_classifier_scores_every_customer_and_beats_chance(spark, medium_dir):
    scored = models.flag_risk_classifier(spark, medium_dir)
    rows = scored.collect()
    assert rows and all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert len({r["customer_id"] for r in rows}) == len(rows)
    holdout = scored.where("in_holdout")
    positives = holdout.where("label = 1").count()
    if positives < 200:
        pytest.skip(f"holdout has {positives} positives; quality is judged from 200")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        holdout.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.60


def test_clusters_are_a_fixed_point(spark, data_dir):
    result = models.customer_feature_clusters(spark, data_dir)
    accounts, transactions, flags, summaries = clean_sources(spark, data_dir)
    feats = standardise(
        risk_features(accounts, transactions, flags, summaries, DEFAULT_AS_OF), CLUSTER_FEATURES
    )
    zcols = [f"z_{c}" for c in CLUSTER_FEATURES]
    joined = result.join(feats.select("customer_id", *zcols), "customer_id").collect()
    members = {}
    for r in joined:
        members.setdefault(r["cluster"], []).append([r[c] for c in zcols])
    assert len(members) == 5
    centres = {k: [sum(col) / len(v) for col in zip(*v)] for k, v in members.items()}
    for r in joined:
        point = [r[c] for c in zcols]
        dist = {k: math.dist(point, c) for k, c in centres.items()}
        assert dist[r["cluster"]] <= min(dist.values()) + 1e-6
        assert abs(dist[r["cluster"]] - r["distance"]) <= 1e-6


def test_clustering_works_features_out_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    features = [(F.col("id") * n % 7).alias(c) for n, c in enumerate(CLUSTER_FEATURES)]
    numbers = spark.range(60).select(F.col("id").cast("string").alias("customer_id"), *features)
    assert customer_clusters(numbers.mapInArrow(counted, numbers.schema)).count() == 60
    assert read.value == 60


def test_anomaly_scores_flag_planted_outliers_and_few_others(spark, medium_dir):
    transactions, accounts = (clean_source(spark, medium_dir, t) for t in ("transactions", "customer_accounts"))
    # Made up for the test: a payment far above what any account spends.
    planted = transactions.limit(1).withColumn("transaction_id", F.lit("planted")).withColumn("amount", F.lit(-9e8))
    scored = transaction_anomaly_scores(transactions.unionByName(planted), accounts)
    assert scored.count() == transactions.count() + 1
    assert scored.where("transaction_id = 'planted'").first()["needs_review"]
    share = scored.agg(F.avg(F.col("needs_review").cast("int"))).first()[0]
    assert 0.004 < share < 0.006


def test_flag_resolved_after_the_cutoff_counts_as_open(spark, data_dir):
    accounts, transactions, flags, summaries = clean_sources(spark, data_dir)
    customer = accounts.first()["customer_id"]
    # Made up for the test: the same flag, resolved before and after the cutoff, and on no date.
    dates = [date(2024, 5, 1), date(2024, 8, 1), None]
    own = spark.createDataFrame(
        [(str(n), customer, date(2024, 4, 1), "low", True, day) for n, day in enumerate(dates)],
        "flag_id string, customer_id string, flag_date date, severity string, resolved boolean, resolved_date date",
    )
    found = flag_risk_features(accounts, transactions, own, summaries, date(2024, 6, 30))
    assert found.where(F.col("customer_id") == customer).first()["open_flags"] == 2
