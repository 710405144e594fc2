"""Ingestion lag and late-arriving event metrics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    written_date,
)
from orderloom.operators.dedup import first_arrival
from orderloom.operators.quantiles import MEDIAN, exact_quantiles
from orderloom.sources.scratch import keep

LATE_THRESHOLD_SECONDS = 2 * SECONDS_PER_HOUR


def profile_arrival_lags(events: DataFrame) -> DataFrame:
    """Compute early and late event counts and exact lag percentiles per order date.

    Lag is the number of seconds from event time to first ingestion.
    """
    lag = F.col("lag")

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    event_lags = events.dropna(subset="event_id").select(
        "seq",
        "event_id",
        written_date(F.col("event_time")).alias("order_date"),
        (
            epoch_seconds(F.col("ingested_at")) - epoch_seconds(F.col("event_time"))
        ).alias("lag"),
    )
    histogram = keep(
        first_arrival(event_lags, "event_id")
        .dropna(subset="lag")
        .groupBy("order_date", "lag")
        .count()
    )
    totals = histogram.groupBy("order_date").agg(
        F.sum("count").alias("event_count"),
        count_events_if(lag < 0).alias("early_events"),
        count_events_if(lag > LATE_THRESHOLD_SECONDS).alias("late_events"),
        count_events_if(lag > SECONDS_PER_DAY).alias("over_a_day"),
        F.max(lag).alias("max_lag_s"),
    )
    percentiles = {"median_lag_s": MEDIAN, "p99_lag_s": Fraction(99, 100)}
    profile = totals.join(
        exact_quantiles(histogram, ["order_date"], "lag", percentiles), "order_date"
    )
    return profile.select(*totals.columns[:-1], *percentiles, "max_lag_s")
