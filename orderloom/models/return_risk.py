"""Predict which orders will be returned.

The log odds of a return are the baseline log odds plus a product effect and a customer effect. Each rate is shrunk
toward its category or segment rate, with the prior strength estimated from the data (empirical Bayes). Training thus
takes only a few aggregations, and the model is stored as two tables that can scale with the number of customers.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.orders import is_completed, is_returned
from orderloom.models.features import logistic, logit, smoothed_mean
from orderloom.operators.joins import lookup
from orderloom.parallel import run_concurrently
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Snapshot, TableStore, Transaction
from orderloom.sources.tables import StarSchema

_BASE_RATE_METADATA_KEY = "base_return_rate"
_GROUP_PRIOR_STRENGTH = 50
_KEY_PRIOR_STRENGTH_RANGE = (5, 2_000)
_MAX_LOG_ODDS = 20


def filter_labelled_orders(facts: DataFrame) -> DataFrame:
    """Keep only completed or returned orders."""
    return facts.filter(is_completed() | is_returned())


def train(star: StarSchema, cutoff: date, model: TableStore) -> None:
    """Train on orders up to and including ``cutoff``, and save the model."""
    history = filter_labelled_orders(star.orders).filter(F.col("order_date") <= cutoff)
    order_count, return_count = history.agg(
        F.count("*"), F.count_if(is_returned())
    ).first()
    with model.begin() as txn:
        txn.notes.update(
            {
                _BASE_RATE_METADATA_KEY: (return_count + 1) / (order_count + 2),
                "trained_until": cutoff.isoformat(),
            }
        )
        run_concurrently(
            model.spark,
            partial(
                _save_effects, txn, history, star.products, "product_id", "category"
            ),
            partial(
                _save_effects, txn, history, star.customers, "customer_id", "segment"
            ),
        )


def score(orders: DataFrame, model: Snapshot) -> DataFrame:
    """Add ``return_probability`` from a saved model. An unknown product or customer has no effect."""
    log_odds = logit(F.lit(model.notes[_BASE_RATE_METADATA_KEY]))
    scored = orders
    for key in ("product_id", "customer_id"):
        effects = model.read(f"{key}_effects").withColumnRenamed(
            "effect", f"{key}_effect"
        )
        scored = lookup(scored, effects, key, probe=orders)
        log_odds += F.coalesce(f"{key}_effect", F.lit(0.0))
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    return scored.select(
        *orders.columns, logistic(clipped_log_odds).alias("return_probability")
    )


def _save_effects(
    model: Transaction, history: DataFrame, dimension: DataFrame, key: str, group: str
) -> None:
    base_rate = model.notes[_BASE_RATE_METADATA_KEY]
    order_count = F.col("orders")
    return_count = F.col("returns")
    counts = history.groupBy(key).agg(
        F.count("*").alias("orders"), F.count_if(is_returned()).alias("returns")
    )
    with ScratchSpace(model.spark) as scratch:
        key_stats = scratch.keep(
            counts.join(dimension.select(key, group), key, "full").fillna(
                {"orders": 0, "returns": 0, group: ""}
            )
        )
        group_rate = smoothed_mean(
            F.sum(return_count), F.sum(order_count), base_rate, _GROUP_PRIOR_STRENGTH
        ).alias("group_rate")
        key_stats = lookup(key_stats, key_stats.groupBy(group).agg(group_rate), group)
        rate = smoothed_mean(
            return_count,
            order_count,
            F.col("group_rate"),
            _estimate_prior_strength(key_stats),
        )
        model.replace(
            f"{key}_effects",
            key_stats.select(
                key, (logit(rate) - logit(F.lit(base_rate))).alias("effect")
            ),
        )


def _estimate_prior_strength(key_stats: DataFrame) -> float:
    """Estimate the group rate's prior strength, in orders, from the overdispersion of per-key return rates."""
    order_count = F.col("orders")
    rate = F.col("group_rate")
    bernoulli_variance = rate * (1 - rate)
    excess_variance = (
        F.pow(F.col("returns") - order_count * rate, 2) / order_count
        - bernoulli_variance
    )
    excess, exposure = (
        key_stats.filter(order_count > 1)
        .agg(F.sum(excess_variance), F.sum((order_count - 1) * bernoulli_variance))
        .first()
    )
    min_strength, max_strength = _KEY_PRIOR_STRENGTH_RANGE
    return (
        min(max(exposure / excess - 1, min_strength), max_strength)
        if excess and excess > 0
        else max_strength
    )
