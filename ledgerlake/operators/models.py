"""Learned scores over the clean tables: a flag-risk classifier, transaction anomaly scores and
customer segments. Training and scoring run on Spark MLlib, so features, fitting and scoring
are distributed; only model coefficients and cluster centres (a handful of numbers) reach the
driver.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.risk import risk_features, severity_score

CLASSIFIER_FEATURES = (
    "total_balance",
    "num_accounts",
    "days_since_last_transaction",
    "transaction_count_90d",
    "total_spend_90d",
    "num_risk_flags",
    "has_unresolved_flag",
    "max_flag_severity",
    "avg_monthly_debits",
    "credit_utilisation_ratio",
    "open_flags",
    "severe_flags",
    "recent_flags",
)


def flag_risk_features(
    accounts: DataFrame,
    transactions: DataFrame,
    flags: DataFrame,
    summaries: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Per customer: risk features and flag history known at `cutoff`.

    A flag resolved later, or on an unknown date, was open at the cutoff.
    """
    known_tx = transactions.where(F.col("transaction_date") <= F.lit(cutoff))
    resolved = F.col("resolved") & F.coalesce(F.col("resolved_date") <= F.lit(cutoff), F.lit(False))
    known_flags = flags.where(F.col("flag_date") <= F.lit(cutoff)).withColumn("resolved", resolved)
    base = risk_features(accounts, known_tx, known_flags, summaries, cutoff)
    score = severity_score(F.col("severity"))
    history = known_flags.groupBy("customer_id").agg(
        F.count_if(~F.col("resolved")).alias("open_flags"),
        F.count_if(score >= 3).alias("severe_flags"),
        F.count_if(F.col("flag_date") > F.date_sub(F.lit(cutoff), 180)).alias("recent_flags"),
    )
    return base.join(history, "customer_id", "left").fillna(
        0, subset=["open_flags", "severe_flags", "recent_flags"]
    )


def flag_labels(flags: DataFrame, start: date, end: date) -> DataFrame:
    """Customers with a flag of severity exactly 'high' or 'critical' raised in [start, end]."""
    return (
        flags.where(
            F.col("severity").isin("high", "critical")
            & F.col("flag_date").between(F.lit(start), F.lit(end))
        )
        .select("customer_id")
        .distinct()
        .withColumn("label", F.lit(1))
    )


def flag_risk_classifier(
    accounts: DataFrame,
    transactions: DataFrame,
    flags: DataFrame,
    summaries: DataFrame,
    cutoff: date = date(2024, 6, 30),
    horizon_end: date = date(2024, 12, 31),
) -> DataFrame:
    """Score each customer's chance of a high or critical flag in the half-year after `cutoff`.

    Features use only data known at the cutoff. Customers whose id ends in 8 or 9 are held out;
    the logistic regression is trained on the others and scores everyone.
    """
    feats = flag_risk_features(accounts, transactions, flags, summaries, cutoff)
    labels = flag_labels(flags, cutoff + timedelta(days=1), horizon_end)
    data = (
        feats.join(labels, "customer_id", "left")
        .withColumn("label", F.coalesce("label", F.lit(0)).cast("int"))
        .withColumn("in_holdout", F.col("customer_id").rlike("[89]$"))
        .withColumn("has_unresolved_flag", F.col("has_unresolved_flag").cast("double"))
    )
    for c in CLASSIFIER_FEATURES:
        data = data.withColumn(c, F.col(c).cast("double"))
    # Scaling, fitting and scoring all read these rows.
    data = data.checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="__features", labelCol="label", maxIter=100, regParam=0.01
            ),
        ]
    )
    model = pipeline.fit(data.where(~F.col("in_holdout")))
    scaler, logistic = model.stages[1], model.stages[2]
    # Score with the fitted numbers as plain column arithmetic: a few coefficients reach the
    # driver, and scoring stays inside generated code with no model object in the tasks.
    means, stds = scaler.mean.toArray(), scaler.std.toArray()
    weights = logistic.coefficients.toArray()
    margin = F.lit(float(logistic.intercept))
    for c, m, sd, w in zip(CLASSIFIER_FEATURES, means, stds, weights):
        if sd > 0:
            margin = margin + F.lit(float(w)) * (F.col(c) - F.lit(float(m))) / F.lit(float(sd))
    return data.select(
        "customer_id",
        "label",
        "in_holdout",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("score"),
    )


# Weight of the account type's habits, in transactions, against an account's own.
PRIOR_TRANSACTIONS = 20
# A busy account's transactions are spread over so many tasks when they meet its statistics.
SALTS = 16
# Share of the transactions, the least usual ones, that reviewers get to see.
REVIEWED_SHARE = 0.005


def _location_and_spread(sizes: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Median and normal-equivalent spread (from the quartiles) of `size` per group, and its count."""
    quartiles = sizes.groupBy(*keys).agg(
        F.percentile_approx("size", [0.25, 0.5, 0.75], 1000).alias("q"), F.count(F.lit(1)).alias(f"{prefix}n")
    )
    return quartiles.select(
        *keys,
        f"{prefix}n",
        F.col("q")[1].alias(f"{prefix}median"),
        ((F.col("q")[2] - F.col("q")[0]) / 1.349).alias(f"{prefix}spread"),
    )


def transaction_anomaly_scores(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """How unusual each transaction's size is for its account, apart for money in and money out.

    The score is the distance of log(1 + |amount|) from the account's median in robust standard
    deviations. Median and spread are blended with those of the account's type, which count as much as
    PRIOR_TRANSACTIONS transactions; an account with few transactions thus follows its type. The
    REVIEWED_SHARE with the highest scores need review.
    """
    amount = F.coalesce(F.nanvl(F.col("amount"), F.lit(0.0)), F.lit(0.0))
    tx = transactions.select("transaction_id", "account_id", "transaction_date", amount.alias("amount"))
    tx = tx.withColumn("outgoing", F.col("amount") < 0).withColumn("size", F.log1p(F.abs("amount")))
    tx = tx.checkpoint(eager=True)
    own = _location_and_spread(tx, ["account_id", "outgoing"], "own_").join(
        accounts.select("account_id", "account_type"), "account_id", "left"
    )
    own = own.withColumn("account_type", F.coalesce("account_type", F.lit("unmatched")))
    # A type's habits are those of its typical account, so a very busy account does not set them.
    of_type = own.groupBy("account_type", "outgoing").agg(
        F.percentile_approx("own_median", 0.5, 1000).alias("type_median"),
        F.percentile_approx(F.when(F.col("own_n") > 3, F.col("own_spread")), 0.5, 1000).alias("type_spread"),
    )
    weight = F.col("own_n") / (F.col("own_n") + PRIOR_TRANSACTIONS)

    def blend(name: str):
        own_value = F.col(f"own_{name}")
        return weight * own_value + (1 - weight) * F.coalesce(F.col(f"type_{name}"), own_value)

    habits = own.join(of_type, ["account_type", "outgoing"]).select(
        "account_id",
        "outgoing",
        "account_type",
        F.col("own_n").alias("account_transactions"),
        blend("median").alias("typical_size"),
        F.greatest(blend("spread"), F.lit(0.01)).alias("spread"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    salted = tx.withColumn("salt", F.pmod(F.hash("transaction_id"), F.lit(SALTS)))
    score = F.abs(F.col("size") - F.col("typical_size")) / F.col("spread")
    scored = salted.join(habits, ["account_id", "outgoing", "salt"]).select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        "account_type",
        "account_transactions",
        (F.expm1("typical_size") * F.when(F.col("outgoing"), -1).otherwise(1)).alias("typical_amount"),
        score.alias("anomaly_score"),
    )
    scored = scored.checkpoint(eager=True)
    least = scored.agg(F.percentile_approx("anomaly_score", 1 - REVIEWED_SHARE, 10_000)).scalar()
    return scored.withColumn("needs_review", F.col("anomaly_score") >= least)


CLUSTER_FEATURES = (
    "total_balance",
    "days_since_last_transaction",
    "transaction_count_90d",
    "total_spend_90d",
    "num_risk_flags",
    "max_flag_severity",
    "avg_monthly_debits",
    "credit_utilisation_ratio",
)


def standardise(df: DataFrame, columns) -> DataFrame:
    """Mean 0 and population standard deviation 1 per column; a constant column becomes 0."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns],
    )
    row = stats.first()  # one row of 2 x len(columns) numbers
    out = df
    for c in columns:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)
        out = out.withColumn(f"z_{c}", z)
    return out


def customer_clusters(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Segment customers by k-means on standardised features, refined to a fixed point.

    MLlib's k-means gives the starting centres; Lloyd rounds (assign to the nearest centre,
    move each centre to its members' mean) then run until no centre moves, so every customer
    sits in a nearest centre and every centre is its members' mean. A centre without members starts
    again at the customer farthest from their centre, so there are k segments unless fewer customers
    differ. Centres are k small vectors; assignments and means are distributed.
    """
    zcols = [f"z_{c}" for c in CLUSTER_FEATURES]
    # Standardising reads the features twice, and working them out takes far longer than all rounds.
    features = features.select("customer_id", *CLUSTER_FEATURES).checkpoint(eager=True)
    data = standardise(features, CLUSTER_FEATURES).select("customer_id", *zcols)
    # Cut the lineage once: every Lloyd round rereads the standardised features.
    data = data.checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=zcols, outputCol="__v").transform(data)
    model = KMeans(k=k, seed=seed, featuresCol="__v", maxIter=100, tol=0.0).fit(assembled)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = _assign(data, zcols, centres)
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zcols]).orderBy("cluster").collect()
        moved = means
        if len(means) < k:
            farthest = assigned.where("distance > 0").orderBy(F.desc("distance"), "customer_id")
            moved = means + farthest.limit(k - len(means)).collect()
        moved = [[float(row[c]) for c in zcols] for row in moved]
        # Sums depend on the order of rows in their last digits.
        if len(moved) == len(centres) and all(math.dist(a, b) < 1e-9 for a, b in zip(moved, centres)):
            return assigned.select("customer_id", "cluster", "distance")
        centres = moved


def _assign(data: DataFrame, zcols, centres) -> DataFrame:
    """Nearest centre (lowest index on ties) and the distance to it."""
    dists = [
        F.sqrt(sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(zcols, centre)))
        for centre in centres
    ]
    candidates = [F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)]
    nearest = F.least(*candidates) if len(candidates) > 1 else candidates[0]
    return data.withColumn("__n", nearest).select(
        "customer_id",
        *zcols,
        F.col("__n.i").cast("int").alias("cluster"),
        F.col("__n.d").alias("distance"),
    )
