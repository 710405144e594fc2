"""Entry points that run each report or analysis on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import money_as_double
from orderloom.plans import (
    cube,
    customers,
    history,
    products,
    reports,
    sketches,
    trends,
)
from orderloom.sources.scratch import new_folder
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_star_schema, read_table, read_tables


def report_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily orders, returns, net revenue and average order value."""
    return money_as_double(
        reports.daily_sales(read_table(spark, data_dir, "fact_orders"))
    )


def report_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product categories ranked by net revenue, with their return rates."""
    return money_as_double(
        reports.category_performance(
            *read_tables(spark, data_dir, "fact_orders", "dim_product")
        )
    )


def report_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active customers and net revenue by segment and region."""
    return money_as_double(
        reports.customer_segments(
            *read_tables(spark, data_dir, "fact_orders", "dim_customer")
        )
    )


def report_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly net revenue and month-over-month growth."""
    return money_as_double(
        reports.monthly_growth(read_table(spark, data_dir, "fact_orders"))
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime net revenue."""
    return money_as_double(
        reports.value_per_customer(
            *read_tables(spark, data_dir, "fact_orders", "dim_customer")
        )
    )


def net_to_gross_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the marts' gross revenue with the reports' net revenue for each month."""
    return money_as_double(
        reports.revenue_bridge(read_table(spark, data_dir, "fact_orders"))
    )


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net revenue per category with rolling and month-to-date totals."""
    return money_as_double(
        trends.rolling_totals(
            *read_tables(spark, data_dir, "fact_orders", "dim_product")
        )
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order volume with its day-of-week baseline."""
    return trends.volume_alerts(read_table(spark, data_dir, "fact_orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly cohort's retention rate in each subsequent month."""
    return money_as_double(
        customers.monthly_cohorts(read_table(spark, data_dir, "fact_orders"))
    )


def customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed buyers per month."""
    return customers.monthly_customer_movement(
        read_table(spark, data_dir, "fact_orders")
    )


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyer counts and days between purchases per segment."""
    return money_as_double(
        customers.purchase_gaps(
            *read_tables(spark, data_dir, "fact_orders", "dim_customer")
        )
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5."""
    return money_as_double(
        customers.rfm_scores(read_table(spark, data_dir, "fact_orders"))
    )


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by net revenue, with their cumulative revenue share and ABC class."""
    return money_as_double(
        customers.revenue_concentration(read_table(spark, data_dir, "fact_orders"))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net revenue for each category and month."""
    return money_as_double(
        products.best_sellers(
            *read_tables(spark, data_dir, "fact_orders", "dim_product")
        )
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products, ranked by shared customers."""
    return products.bought_together(read_table(spark, data_dir, "fact_orders"))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded orders with outlier unit prices, which suggest data entry errors."""
    return money_as_double(
        products.price_outliers(read_table(spark, data_dir, "fact_orders"))
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer feed as an SCD Type 2 dimension and return it."""
    versions = history.build_customer_scd2(read_table(spark, data_dir, "customer_feed"))
    return TableStore(spark, new_folder(spark)).publish("customer_history", versions)


def segment_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net revenue by customer segment as of the order date."""
    facts, feed = read_tables(spark, data_dir, "fact_orders", "customer_feed")
    return money_as_double(history.point_in_time_segment_sales(facts, feed))


def profit_at_historical_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly profit per category, using unit costs as of the order date."""
    facts, feed = read_tables(spark, data_dir, "fact_orders", "product_feed")
    return money_as_double(history.point_in_time_profit(facts, feed))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the sales cube by month, category and segment, including all subtotals."""
    cells = cube.build_sales_cube(read_star_schema(spark, data_dir))
    return money_as_double(
        TableStore(spark, new_folder(spark)).publish("dashboard_cube", cells)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer sketches per month and category, and use them to estimate distinct customers at every level."""
    cells = sketches.customer_sketches(
        *read_tables(spark, data_dir, "fact_orders", "dim_product")
    )
    return sketches.estimate_active_customers(
        TableStore(spark, new_folder(spark)).publish("customer_sketches", cells)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per category."""
    return sketches.order_value_quantiles(
        *read_tables(spark, data_dir, "fact_orders", "dim_product")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer and product keys in the event feed."""
    return sketches.find_hot_keys(
        read_table(spark, data_dir, "order_events"), ["customer_id", "product_id"]
    )
