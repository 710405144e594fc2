"""Feature engineering helpers shared by the models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def days_before_latest(facts: DataFrame, days: int) -> date:
    """Return the date ``days`` days before the latest order, or before today if there are no orders."""
    latest = facts.agg(F.max("order_date")).first()[0]
    return (latest or date.today()) - timedelta(days=days)


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, strength: Column | float
) -> Column:
    """Return the mean of ``count`` observations, shrunk toward ``prior`` by ``strength`` pseudo-observations."""
    return (total + prior * strength) / (count + strength)


def logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
