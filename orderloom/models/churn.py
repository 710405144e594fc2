"""Predict which customers will place no order in the next 90 days.

A logistic regression is trained on historical customer snapshots whose 90-day outcomes are already known.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.orders import is_returned
from orderloom.models.features import logistic, logit, smoothed_mean
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import keep

HORIZON_DAYS = 90
_SEGMENT_PRIOR_STRENGTH = 50


def build_customer_snapshots(
    facts: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute each customer's features and ``churned`` label as of each snapshot date, in a single pass."""

    def build_snapshot(as_of: date) -> Column:
        age = F.datediff(F.lit(as_of), "order_date")
        past_age = F.when(age >= 0, age)
        return F.struct(
            F.lit(as_of).alias("as_of"),
            F.min(past_age).alias("recency_days"),
            F.max(past_age).alias("tenure_days"),
            F.count(past_age).alias("orders"),
            F.count_if(past_age < HORIZON_DAYS).alias("recent_orders"),
            F.count_if(past_age < 3 * HORIZON_DAYS).alias("season_orders"),
            F.count_if((age >= 0) & is_returned()).alias("returns"),
            (F.count_if(age.between(-HORIZON_DAYS, -1)) == 0).alias("churned"),
        )

    per_customer = facts.groupBy("customer_id").agg(
        F.array(*map(build_snapshot, snapshot_dates)).alias("snapshots")
    )
    return per_customer.select("customer_id", F.inline("snapshots")).filter(
        F.col("orders") > 0
    )


def _orders_per_day() -> Column:
    return F.col("orders") / (F.col("tenure_days") + HORIZON_DAYS)


def _features() -> list[Column]:
    count_columns = (
        "recency_days",
        "tenure_days",
        "orders",
        "recent_orders",
        "season_orders",
    )
    return [
        *map(F.log1p, count_columns),
        F.sqrt("recency_days"),
        F.log1p(_orders_per_day() * F.col("recency_days")),
        F.col("returns") / (F.col("orders") + 1),
        logit(F.col("segment_rate")),
    ]


def _fit_churn_model(
    examples: DataFrame, churned_count: int, example_count: int
) -> Column:
    """Fit the model and return the churn probability as a column expression, so that scoring is a projection.

    Smaller training sets are regularised more strongly. With only one class, fall back to the smoothed churn rate.
    """
    if churned_count in (0, example_count):
        return F.lit((churned_count + 1) / (example_count + 2))
    features = _features()
    label = F.col("churned").cast("double").alias("label")
    training = examples.select(
        array_to_vector(F.array(*features)).alias("features"), label
    )
    model = LogisticRegression(
        regParam=0.003 + 2 / example_count, maxIter=50, tol=1e-4
    ).fit(training)
    return logistic(
        sum(
            map(mul, features, model.coefficients.toArray().tolist()),
            F.lit(model.intercept),
        )
    )


def score_churn_risk(
    facts: DataFrame, customers: DataFrame, cutoff: date, training_periods: int = 2
) -> DataFrame:
    """Score every customer who had ordered by the cutoff. The returned ``churned`` label is held out from training.

    Training labels come from the last ``training_periods`` 90-day periods that end by the cutoff. The features cover
    all earlier orders and include each segment's churn rate, shrunk toward the overall rate.
    """
    snapshot_dates = [
        cutoff - timedelta(days=HORIZON_DAYS * offset)
        for offset in range(training_periods + 1)
    ]
    segments = customers.select("customer_id", "segment")
    snapshots = keep(
        build_customer_snapshots(facts, snapshot_dates)
        .join(segments, "customer_id", "left")
        .fillna({"segment": ""})
    )
    is_training = F.col("as_of") < cutoff
    label_counts = (F.count_if("churned"), F.count("*"))
    churned_count, example_count = (
        snapshots.filter(is_training).agg(*label_counts).first()
    )
    base_rate = (churned_count + 1) / (example_count + 2)
    segment_rate = smoothed_mean(
        *label_counts, base_rate, _SEGMENT_PRIOR_STRENGTH
    ).alias("segment_rate")
    segment_rates = keep(
        snapshots.filter(is_training).groupBy("segment").agg(segment_rate)
    )
    snapshots = lookup(snapshots, segment_rates, "segment").fillna(
        {"segment_rate": base_rate}
    )
    probability = _fit_churn_model(
        snapshots.filter(is_training), churned_count, example_count
    ).alias("churn_probability")
    return snapshots.filter(~is_training).select(
        "customer_id", "recency_days", "churned", probability
    )
