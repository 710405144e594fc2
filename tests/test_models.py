"""Evaluate the models on holdout periods and against simple baselines."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest

from orderloom.models import queries
from orderloom.models.features import days_before_latest
from orderloom.models.forecast import forecast_revenue
from orderloom.models.lifetime_value import PERIOD_DAYS, estimate_lifetime_value
from orderloom.sources.tables import read_star_schema
from tests.support import connect_duckdb

NET_REVENUE_SQL = "sum(CASE status WHEN 'completed' THEN revenue WHEN 'returned' THEN -revenue ELSE 0 END)::DOUBLE"
LATEST_ORDER_DATE_SQL = "(SELECT max(order_date) FROM fact_orders)"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def fetch(data_dir, sql):
    cursor = connect_duckdb(data_dir).execute(sql)
    return pd.DataFrame(
        cursor.fetchall(), columns=[column[0] for column in cursor.description]
    )


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def error(actual, predicted):
    return math.sqrt(((actual - predicted) ** 2).mean())


def test_return_risk_outperforms_category_rate_baseline(spark, data_dir):
    orders = fetch(
        data_dir,
        f"""SELECT order_id, coalesce(category, '') AS category, status = 'returned' AS truth,
                   order_date <= {LATEST_ORDER_DATE_SQL} - 90 AS past
            FROM fact_orders LEFT JOIN dim_product USING (product_id) WHERE status IN ('completed', 'returned')""",
    )
    train = orders[orders.past]
    scored = (
        queries.return_risk_model(spark, data_dir)
        .toPandas()
        .merge(orders[~orders.past], how="outer")
    )
    assert (scored.returned == scored.truth).all()
    baseline_scores = scored.category.map(
        train.groupby("category").truth.mean()
    ).fillna(train.truth.mean())
    assert roc_auc(scored.returned, scored.return_probability) > roc_auc(
        scored.returned, baseline_scores
    )
    assert log_loss(scored.returned, scored.return_probability) < log_loss(
        scored.returned, train.truth.mean()
    )


def test_churn_outperforms_recency_baseline_and_is_calibrated(spark, data_dir):
    scored = queries.customer_churn_model(spark, data_dir).toPandas()
    expected = fetch(
        data_dir,
        f"""SELECT customer_id, min(age) FILTER (age >= 0) AS recency_days, min(age) >= 0 AS churned
            FROM (SELECT *, {LATEST_ORDER_DATE_SQL} - 90 - order_date AS age FROM fact_orders) GROUP BY 1 HAVING max(age) >= 0""",
    )
    assert len(scored) == len(expected) == len(scored.merge(expected))
    baseline_auc = roc_auc(scored.churned, scored.recency_days)
    assert roc_auc(scored.churned, scored.churn_probability) > baseline_auc
    assert abs(scored.churn_probability.mean() - scored.churned.mean()) < 0.1


@pytest.mark.parametrize("days_back", [28, 90, 130, 500])
def test_forecast_outperforms_weekday_mean_baseline(spark, data_dir, days_back):
    orders_df, _, products_df = read_star_schema(spark, data_dir)
    cutoff = days_before_latest(orders_df, days_back)
    forecast = forecast_revenue(orders_df, products_df, cutoff).toPandas()
    baseline = fetch(
        data_dir,
        f"""SELECT category, isodow(order_date) AS weekday, {NET_REVENUE_SQL} / 8 AS baseline
            FROM fact_orders JOIN dim_product USING (product_id)
            WHERE DATE '{cutoff}' - order_date BETWEEN 0 AND 55 GROUP BY ALL""",
    )
    forecast = forecast.assign(
        weekday=[day.isoweekday() for day in forecast.order_date]
    ).merge(baseline, how="left")
    assert set(forecast.groupby("category", dropna=False).size()) == {28}
    actual = forecast.actual_net_revenue
    assert error(actual, forecast.forecast_net_revenue) < error(
        actual, forecast.baseline.fillna(0)
    )


def test_clusters_are_compact_and_ordered_by_spend(spark, data_dir):
    customers = queries.customer_clusters(spark, data_dir).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.monetary.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == customers.cluster_id).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), customers.cluster_id].sum()
        <= 0.4 * (points**2).to_numpy().sum()
    )


def test_lifetime_value_predicts_next_year_revenue(spark, data_dir):
    star = read_star_schema(spark, data_dir)
    periods = 12
    as_of = days_before_latest(star.orders, periods * PERIOD_DAYS)
    projected = estimate_lifetime_value(
        star, as_of, annual_discount=0, horizon=periods
    ).toPandas()
    actual = fetch(
        data_dir,
        f"SELECT customer_id, {NET_REVENUE_SQL} AS actual FROM fact_orders WHERE order_date > '{as_of}' GROUP BY 1",
    )
    merged = projected.merge(actual, how="left").fillna({"actual": 0})
    assert merged.future_net_revenue.sum() == pytest.approx(
        merged.actual.sum(), rel=0.25
    )
    assert error(merged.actual, merged.future_net_revenue) < error(
        merged.actual, merged.actual.mean()
    )
    assert (merged.actual - merged.future_net_revenue).abs().mean() < (
        merged.actual - merged.past_net_revenue
    ).abs().mean()
    assert 0 < merged.future_profit.sum() < merged.future_net_revenue.sum()


def test_backtest_compares_same_customers_and_date_range(spark, data_dir):
    backtest = queries.lifetime_value_backtest(spark, data_dir).toPandas()
    cohort_sql = f"SELECT customer_id FROM fact_orders WHERE order_date <= {LATEST_ORDER_DATE_SQL} - 180"
    holdout_sql = f"SELECT {NET_REVENUE_SQL} AS net FROM fact_orders WHERE order_date > {LATEST_ORDER_DATE_SQL} - 180 AND customer_id IN ({cohort_sql})"
    assert backtest.actual_net_revenue.sum() == pytest.approx(
        fetch(data_dir, holdout_sql).net[0]
    )
    assert backtest.projected_net_revenue.sum() == pytest.approx(
        backtest.actual_net_revenue.sum(), rel=0.25
    )


@pytest.mark.parametrize(
    ("query", "held_out_days", "key", "prediction"),
    [
        (queries.return_risk_model, 90, ["order_id"], "return_probability"),
        (queries.customer_churn_model, 90, ["customer_id"], "churn_probability"),
        (
            queries.revenue_forecast,
            28,
            ["category", "order_date"],
            "forecast_net_revenue",
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, data_root, tmp_path, query, held_out_days, key, prediction
):
    data_dir = f"{data_root}/sf0.01"
    for name in ("dim_customer", "dim_product"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    train_filter = f"order_date <= {LATEST_ORDER_DATE_SQL} - {held_out_days}"
    connect_duckdb(data_dir).execute(f"""
        COPY (SELECT * REPLACE (if({train_filter}, status, 'returned') AS status) FROM fact_orders
              WHERE {train_filter} OR order_date = {LATEST_ORDER_DATE_SQL} OR hash(order_id) % 2 = 0) TO '{tmp_path}/fact_orders.parquet'
    """)
    merged = (
        query(spark, data_dir)
        .toPandas()
        .merge(query(spark, str(tmp_path)).toPandas(), on=key)
    )
    assert len(merged) > 100
    np.testing.assert_allclose(
        merged[f"{prediction}_x"], merged[f"{prediction}_y"], rtol=1e-6
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.return_risk_model,
        queries.customer_churn_model,
        queries.revenue_forecast,
        queries.customer_clusters,
        queries.customer_lifetime_value,
        queries.lifetime_value_backtest,
    ],
)
def test_models_handle_edge_cases_and_empty_tables(
    spark, odd_dir, empty_dir, no_broadcast, query
):
    numeric_output = query(spark, odd_dir).toPandas().select_dtypes("number")
    assert len(numeric_output) and np.isfinite(numeric_output.to_numpy(float)).all()
    assert query(spark, empty_dir).isEmpty()
