"""Product analyses: best sellers, product affinity and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import price_per_unit
from orderloom.functions.orders import is_completed
from orderloom.operators.cooccurrence import top_cooccurring_items
from orderloom.operators.joins import materialise_for_lookup, lookup
from orderloom.operators.quantiles import MEDIAN, exact_quantiles
from orderloom.operators.sizing import coalesce_if_tiny
from orderloom.plans.reports import (
    net_revenue,
    order_count,
    order_month,
    with_month_label,
)
from orderloom.sources.scratch import keep


def best_sellers(facts: DataFrame, products: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` products by net revenue for each month and category."""
    totals = facts.groupBy(order_month(), "product_id").agg(
        order_count(), net_revenue()
    )
    rank = F.row_number().over(
        Window.partitionBy("month", "category").orderBy(
            F.desc("net_revenue"), "product_id"
        )
    )
    ranked = totals.join(products, "product_id").select(
        "month",
        "category",
        rank.alias("revenue_rank"),
        "product_id",
        "orders",
        "net_revenue",
    )
    return with_month_label(ranked.filter(F.col("revenue_rank") <= limit))


def bought_together(
    facts: DataFrame, limit: int = 5, min_shared_customers: int = 2
) -> DataFrame:
    """Return each product's top co-purchased products, ranked by shared customers, with their ``lift``."""
    purchases = keep(
        facts.filter(is_completed()).select("customer_id", "product_id").distinct()
    )
    products, customers = (
        coalesce_if_tiny(purchases.select(key)) for key in ("product_id", "customer_id")
    )
    buyer_counts = products.groupBy("product_id").agg(F.count("*").alias("buyers"))
    item_index = keep(
        buyer_counts.orderBy("product_id").withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    other_items = item_index.toDF("other_product_id", "other_buyers", "partner")
    baskets = lookup(purchases, item_index, "product_id", "inner").select(
        F.col("customer_id").alias("basket"), "item"
    )
    top_pairs = top_cooccurring_items(keep(baskets), limit, min_shared_customers)
    total_buyers = customers.agg(
        F.count_distinct("customer_id").cast("double")
    ).scalar()
    lift = (
        F.col("shared")
        * total_buyers
        / (F.col("buyers").cast("double") * F.col("other_buyers"))
    )
    return (
        lookup(
            materialise_for_lookup(top_pairs, [other_items]),
            other_items,
            "partner",
            "inner",
        )
        .join(item_index, "item")
        .select(
            "product_id",
            F.col("rank").alias("affinity_rank"),
            "other_product_id",
            F.col("shared").alias("shared_customers"),
            lift.alias("lift"),
        )
    )


def price_outliers(facts: DataFrame, factor: int = 5, min_orders: int = 5) -> DataFrame:
    """Return orders whose unit price is more than ``factor`` times above or below their product's exact median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    unit_prices = facts.filter((F.col("revenue") > 0) & (F.col("quantity") > 0)).select(
        "order_id",
        "product_id",
        price_per_unit(F.col("revenue"), F.col("quantity")).alias("unit_price"),
    )
    histogram = unit_prices.groupBy("product_id", "unit_price").count()
    medians = exact_quantiles(
        histogram, ["product_id"], "unit_price", {"median_price": MEDIAN}, size="orders"
    )
    baselines = keep(medians.filter(F.col("orders") >= min_orders))
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup(unit_prices, baselines, "product_id", "inner")
        .select("order_id", "product_id", price, median, direction.alias("direction"))
        .dropna(subset="direction")
    )
