"""Estimate each customer's residual lifetime value.

Time is split into 30-day periods. In each period, a customer who is still alive has an individual probability of
ordering and another of churning permanently (Fader, Hardie and Shang, Marketing Science 2010). The joint distribution
of these probabilities is fitted on a grid. The fit needs only the customer count for each pattern of age, last active
period and active periods; Spark computes those counts, and the length of the history bounds the number of patterns.
The value of a period is the customer's own revenue and profit, net of returns, shrunk toward the segment mean.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.orders import (
    is_completed,
    is_returned,
    signed_revenue,
    total_cost,
)
from orderloom.models.features import smoothed_mean
from orderloom.operators.joins import lookup
from orderloom.plans.reports import net_revenue
from orderloom.sources.scratch import keep
from orderloom.sources.tables import StarSchema

PERIOD_DAYS = 30
_PERIODS_PER_YEAR = 365.25 / PERIOD_DAYS
_PATTERN_COLUMNS = ("age", "last_active", "repeats")
_ORDER_PROBABILITIES = (0.02, 0.06, 0.12, 0.2, 0.3, 0.45, 0.6, 0.8, 0.98)
_CHURN_PROBABILITIES = (0.005, 0.02, 0.05, 0.1, 0.25, 0.6)
_FIT_ITERATIONS = 200
_SEGMENT_PRIOR_STRENGTH = 3


def _build_customer_histories(star: StarSchema, as_of: date) -> DataFrame:
    periods_ago = F.floor(F.datediff(F.lit(as_of), "order_date") / PERIOD_DAYS).alias(
        "periods_ago"
    )
    margin = signed_revenue() - F.when(is_completed(), total_cost()).when(
        is_returned(), -total_cost()
    )
    costs = star.products.select("product_id", "unit_cost")
    tenure = F.max("periods_ago")
    recency = F.min("periods_ago")
    return (
        lookup(star.orders.filter(F.col("order_date") <= as_of), costs, "product_id")
        .select(
            "customer_id",
            periods_ago,
            signed_revenue().alias("net"),
            margin.alias("margin"),
        )
        .groupBy("customer_id")
        .agg(
            tenure.alias("age"),
            (tenure - recency).alias("last_active"),
            (F.count_distinct("periods_ago") - 1).alias("repeats"),
            F.sum("net").cast("double").alias("net"),
            F.sum(F.when(F.col("margin").isNotNull(), F.col("net")))
            .cast("double")
            .alias("costed_net"),
            F.sum("margin").cast("double").alias("margin"),
        )
        .fillna({"costed_net": 0, "margin": 0})
        .join(star.customers.select("customer_id", "segment"), "customer_id", "left")
    )


def _predict_activity(
    patterns: pa.Table, discount_rate: float, horizon: int | None
) -> pa.Table:
    """Estimate each pattern's probability of being alive and its discounted number of future active periods."""
    age, last_active, repeats, customer_counts = (
        patterns[name].to_numpy()[:, None] for name in (*_PATTERN_COLUMNS, "count")
    )
    p_order, p_churn = (
        grid.ravel() for grid in np.meshgrid(_ORDER_PROBABILITIES, _CHURN_PROBABILITIES)
    )
    p_idle = (1 - p_churn) * (1 - p_order)
    p_alive_no_orders = p_idle ** (age - last_active)
    p_no_orders = p_alive_no_orders + p_churn * (1 - p_alive_no_orders) / (1 - p_idle)
    log_likelihood = (
        repeats * np.log(p_order / (1 - p_order))
        + last_active * np.log(p_idle)
        + np.log(p_no_orders)
    )
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))

    mixture_weights = np.ones(len(p_order))
    for _ in range(_FIT_ITERATIONS):
        posterior = (
            likelihood * mixture_weights / (likelihood @ mixture_weights)[:, None]
        )
        mixture_weights = (customer_counts * posterior).sum(axis=0) + 1 / len(p_order)

    p_alive = posterior * p_alive_no_orders / p_no_orders
    decay = (1 - p_churn) / (1 + discount_rate)
    periods = (
        p_order * decay * (1 - (0 if horizon is None else decay**horizon)) / (1 - decay)
    )
    columns = {name: patterns[name] for name in _PATTERN_COLUMNS}
    return pa.table(
        {
            **columns,
            "alive_probability": p_alive.sum(axis=1).clip(0, 1),
            "expected_periods": p_alive @ periods,
        }
    )


def estimate_lifetime_value(
    star: StarSchema,
    as_of: date,
    annual_discount: float = 0.1,
    horizon: int | None = None,
) -> DataFrame:
    """Return each customer's past net revenue, and the discounted net revenue and profit expected after ``as_of``.

    ``horizon`` limits the number of periods projected. Orders with no cost use their segment's margin.
    """
    histories = keep(
        _build_customer_histories(star, as_of).withColumn(
            "peers", F.coalesce("segment", F.lit(""))
        )
    )
    discount_rate = (1 + annual_discount) ** (1 / _PERIODS_PER_YEAR) - 1
    predictions = histories.sparkSession.createDataFrame(
        _predict_activity(
            histories.groupBy(*_PATTERN_COLUMNS).count().toArrow(),
            discount_rate,
            horizon,
        )
    )
    active_periods = F.col("repeats") + 1
    net = F.col("net")
    # With these weights, shrinkage preserves each segment's total (Bühlmann and Straub's credibility model).
    weight = active_periods / (active_periods + _SEGMENT_PRIOR_STRENGTH)
    segment_priors = histories.groupBy("peers").agg(
        (F.sum(weight * net / active_periods) / F.sum(weight)).alias("peer_net"),
        F.coalesce(
            F.try_divide(F.sum("margin"), F.sum("costed_net")), F.lit(0.0)
        ).alias("peer_margin"),
    )
    profit = F.col("margin") + (net - F.col("costed_net")) * F.col("peer_margin")
    net_per_period = smoothed_mean(
        net, active_periods, F.col("peer_net"), _SEGMENT_PRIOR_STRENGTH
    )
    profit_per_period = smoothed_mean(
        profit,
        active_periods,
        F.col("peer_net") * F.col("peer_margin"),
        _SEGMENT_PRIOR_STRENGTH,
    )
    pattern_key = F.concat_ws("/", *_PATTERN_COLUMNS)
    return (
        lookup(histories, segment_priors, "peers")
        .withColumn("pattern", pattern_key)
        .transform(
            lookup,
            predictions.withColumn("pattern", pattern_key).drop(*_PATTERN_COLUMNS),
            "pattern",
        )
        .select(
            "customer_id",
            "segment",
            net.alias("past_net_revenue"),
            "alive_probability",
            F.col("expected_periods").alias("expected_active_periods"),
            F.round(F.col("expected_periods") * net_per_period, 2).alias(
                "future_net_revenue"
            ),
            F.round(F.col("expected_periods") * profit_per_period, 2).alias(
                "future_profit"
            ),
        )
    )


def backtest(star: StarSchema, as_of: date, periods: int) -> DataFrame:
    """Compare projected and actual net revenue per segment over the given number of periods after ``as_of``."""
    projected = estimate_lifetime_value(star, as_of, annual_discount=0, horizon=periods)
    holdout_orders = star.orders.filter(
        F.datediff("order_date", F.lit(as_of)).between(1, periods * PERIOD_DAYS)
    )
    actual_revenue = F.coalesce("net_revenue", F.lit(0))
    projected_revenue = F.col("future_net_revenue")
    return (
        projected.join(
            holdout_orders.groupBy("customer_id").agg(net_revenue()),
            "customer_id",
            "left",
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.round(F.sum(projected_revenue), 2).alias("projected_net_revenue"),
            F.sum(actual_revenue).cast("double").alias("actual_net_revenue"),
            F.round(F.avg(F.abs(projected_revenue - actual_revenue)), 2).alias(
                "mean_absolute_error"
            ),
        )
    )
