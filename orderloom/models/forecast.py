"""Forecast daily net revenue per category.

A forecast is the category's recent level multiplied by a weekday factor and a seasonal factor. A single category's
daily series is too noisy to estimate these factors, so both are pooled across categories. The full history is used:
older days are down-weighted, and seasonality gains weight as earlier years provide evidence for it.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_null_safe
from orderloom.plans.trends import daily_category_revenue

HORIZON_DAYS = 28
_DAYS_PER_WEEK = 7
# Use whole weeks so that dates one year apart fall on the same weekday.
_WEEKS_PER_YEAR = 52
_LEVEL_HALF_LIFE_WEEKS = 3
_SHARE_HALF_LIFE_DAYS = 91


def _forecast_order_volume(
    facts: DataFrame, cutoff: date, horizon: int
) -> tuple[list[float], float]:
    """Return the daily order forecast and the historical order count, weighted with the same decay as category shares."""
    age = F.datediff(F.lit(cutoff), "order_date").alias("age")
    counts_by_age = dict(
        facts.select(age).filter(F.col("age") >= 0).groupBy("age").count().collect()
    )
    ages = np.arange(
        (max(counts_by_age, default=0) // _DAYS_PER_WEEK + 1) * _DAYS_PER_WEEK
    )[::-1]
    daily_orders = np.array([counts_by_age.get(age, 0) for age in ages], float)

    by_week = daily_orders.reshape(-1, _DAYS_PER_WEEK)
    # Clip outliers so that a single promotion does not inflate a weekday factor.
    clipped = np.minimum(by_week, 3 * np.median(by_week, axis=1, keepdims=True) + 3)
    weekday_factors = (clipped.sum(axis=0) + 1) / (clipped.sum(axis=0) + 1).mean()
    weekly_means = clipped.mean(axis=1)
    level = np.average(weekly_means, weights=_level_weights(len(weekly_means)))
    expected_orders = (
        level
        * np.resize(weekday_factors, horizon)
        * _estimate_seasonality(weekly_means, horizon)
    )
    return expected_orders.tolist(), float(
        daily_orders @ 0.5 ** (ages / _SHARE_HALF_LIFE_DAYS)
    )


def _level_weights(num_weeks: int) -> np.ndarray:
    return 0.5 ** (np.arange(num_weeks)[::-1] / _LEVEL_HALF_LIFE_WEEKS)


def _estimate_seasonality(weekly_means: np.ndarray, horizon: int) -> np.ndarray:
    """Estimate seasonal factors from the same weeks in all earlier years, shrinking noisy estimates toward 1.

    Each year is weighted by the weeks preceding its anniversary of the cutoff, so the first year phases in gradually.
    """
    weeks_ahead = np.arange(horizon) // _DAYS_PER_WEEK % _WEEKS_PER_YEAR
    # Start from a prior of one week with no seasonal effect.
    baseline_total = seasonal_totals = weekly_means.mean() + 1
    for anniversary in range(len(weekly_means) - _WEEKS_PER_YEAR, 0, -_WEEKS_PER_YEAR):
        weights = _level_weights(anniversary)
        baseline_total = baseline_total + weights @ weekly_means[:anniversary]
        seasonal_totals = (
            seasonal_totals + weights.sum() * weekly_means[anniversary + weeks_ahead]
        )
    relative_change = seasonal_totals / baseline_total - 1
    noise_variance = 4 / (baseline_total * _DAYS_PER_WEEK)
    return 1 + relative_change * relative_change**2 / (
        relative_change**2 + noise_variance
    )


def forecast_revenue(
    facts: DataFrame, products: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily net revenue per category from orders up to the cutoff, and return it alongside the actuals."""
    expected_orders, weighted_orders = _forecast_order_volume(facts, cutoff, horizon)
    daily_revenue = daily_category_revenue(facts, products)
    weight = F.pow(0.5, F.datediff(F.lit(cutoff), "order_date") / _SHARE_HALF_LIFE_DAYS)
    weighted_revenue = F.sum(F.col("net_revenue") * weight)
    forecast = (
        daily_revenue.filter(F.col("order_date") <= cutoff)
        .groupBy("category")
        .agg((weighted_revenue / max(weighted_orders, 1)).alias("share"))
        .select(
            "category",
            "share",
            F.posexplode(F.lit(expected_orders)).alias("step", "orders"),
        )
        .withColumn("order_date", F.date_add(F.lit(cutoff), F.col("step") + 1))
    )
    actual = daily_revenue.filter(F.col("order_date") > cutoff)
    return join_null_safe(forecast, actual, ["category", "order_date"], "left").select(
        "category",
        "order_date",
        F.coalesce("net_revenue", F.lit(0)).cast("double").alias("actual_net_revenue"),
        (F.col("share") * F.col("orders")).alias("forecast_net_revenue"),
    )
