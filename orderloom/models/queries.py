"""Queries that train and apply the models on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import money_as_double
from orderloom.functions.orders import is_returned
from orderloom.models import churn, clusters, forecast, lifetime_value, return_risk
from orderloom.models.features import days_before_latest
from orderloom.sources.scratch import new_folder
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_star_schema, read_table, read_tables

_RECENT_DAYS = 90
_BACKTEST_PERIODS = 6


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a return risk model on all but the last 90 days, then score the held-out orders."""
    star = read_star_schema(spark, data_dir)
    model_store = TableStore(spark, new_folder(spark))
    cutoff = days_before_latest(star.orders, _RECENT_DAYS)
    return_risk.train(star, cutoff, model_store)
    holdout_orders = return_risk.filter_labelled_orders(star.orders).filter(
        F.col("order_date") > cutoff
    )
    scored = return_risk.score(holdout_orders, model_store.snapshot())
    return scored.select(
        "order_id", is_returned().alias("returned"), "return_probability"
    )


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn risk as of 90 days before the latest order, alongside the actual outcome."""
    facts, customers = read_tables(spark, data_dir, "fact_orders", "dim_customer")
    return churn.score_churn_risk(
        facts, customers, days_before_latest(facts, churn.HORIZON_DAYS)
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's last four weeks of net revenue from earlier orders, alongside the actuals."""
    facts, products = read_tables(spark, data_dir, "fact_orders", "dim_product")
    return forecast.forecast_revenue(
        facts, products, days_before_latest(facts, forecast.HORIZON_DAYS)
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five clusters based on recency, frequency and spend."""
    return money_as_double(
        clusters.cluster_customers(read_table(spark, data_dir, "fact_orders"))
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's future net revenue and profit, accounting for churn and returns."""
    star = read_star_schema(spark, data_dir)
    return lifetime_value.estimate_lifetime_value(
        star, days_before_latest(star.orders, 0)
    )


def lifetime_value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the lifetime value model against each segment's net revenue over the last six months."""
    star = read_star_schema(spark, data_dir)
    as_of = days_before_latest(
        star.orders, _BACKTEST_PERIODS * lifetime_value.PERIOD_DAYS
    )
    return lifetime_value.backtest(star, as_of, _BACKTEST_PERIODS)
