"""DuckDB reference queries over the input tables, used to cross-check the modelled layer's Spark jobs."""

from orderloom.functions.sql import (
    KNOWN_CUSTOMER,
    KNOWN_PRODUCT,
    double,
    parse_integer,
    key_exists,
    parse_money,
    ratio,
    parse_iso_date,
)

_ORDERS = f"""(
    SELECT order_id, event_id, customer_id, product_id, {parse_iso_date("trim(order_date, ' ')")} AS order_date,
           lower(trim(status, ' ')) AS order_status, {parse_money("revenue")} AS revenue, {parse_integer("quantity")} AS quantity
    FROM order_export
)"""

CSV_READ_INFERRED = f"""
SELECT nullif(COLUMNS('_id$'), ''), order_date, nullif(status, '') AS status, {double("revenue")} AS revenue,
       quantity::BIGINT AS quantity
FROM fact_orders
"""

STG_ORDERS = f"SELECT * REPLACE ({double('revenue')} AS revenue) FROM {_ORDERS}"

STG_CUSTOMERS = """
SELECT customer_id, trim(region, ' ') AS region, trim(segment, ' ') AS customer_segment FROM customer_feed
"""

STG_PRODUCTS = f"""
SELECT product_id, trim(category, ' ') AS category, {double(parse_money("unit_cost"))} AS unit_cost FROM product_feed
"""

_MODELS = {
    "stg_orders": _ORDERS,
    "stg_customers": "customer_feed",
    "stg_products": "product_feed",
}
_KEYS = {
    "stg_orders": "order_id",
    "stg_customers": "customer_id",
    "stg_products": "product_id",
}
_REQUIRED_COLUMNS = ("customer_id", "product_id", "order_date", "revenue", "quantity")
_NOT_NULL_COLUMNS = [
    *_KEYS.items(),
    *[("stg_orders", name) for name in _REQUIRED_COLUMNS],
]


def _build_test_sql(model: str, test: str, column: str, failure_clause: str) -> str:
    return f"""
SELECT '{model}' AS model, '{test}' AS test, '{column}' AS column_name, count(*) AS failures, count(*) = 0 AS passed
FROM (SELECT {column} FROM {_MODELS[model]} WHERE {failure_clause})
"""


MODELLED_STAGING_TESTS = " UNION ALL ".join(
    [
        *[
            _build_test_sql(
                model,
                "unique",
                key,
                f"{key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1",
            )
            for model, key in _KEYS.items()
        ],
        *[
            _build_test_sql(model, "not_null", column, f"{column} IS NULL")
            for model, column in _NOT_NULL_COLUMNS
        ],
        *[
            _build_test_sql(
                "stg_orders",
                "relationships",
                key,
                f"{key} IS NOT NULL AND NOT {key_exists(key, parent)}",
            )
            for key, parent in {
                "customer_id": "customer_feed",
                "product_id": "product_feed",
            }.items()
        ],
    ]
)

_SALES = f"""(
    SELECT order_id, event_id, order_date, order_status, customer_id, trim(region, ' ') AS region,
           trim(segment, ' ') AS customer_segment, product_id, trim(category, ' ') AS category, quantity, revenue,
           unit_cost, quantity * unit_cost::DECIMAL(28, 2) AS cost, revenue - cost AS profit
    FROM {_ORDERS} LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_product USING (product_id)
)"""

FCT_SALES = f"""
SELECT * EXCLUDE (revenue, unit_cost, cost, profit), {double("revenue")} AS revenue, {double("unit_cost")} AS unit_cost,
       {double("cost")} AS total_cost, {double("profit")} AS estimated_profit
FROM {_SALES}
"""

_REVENUE = f"{double('sum(revenue)')} AS total_revenue"
_COST = f"{double('sum(cost)')} AS total_cost"
_PROFIT = f"{double('sum(profit)')} AS estimated_profit"
_AVERAGE_ORDER_VALUE = (
    f"{ratio('sum(revenue)', 'count(revenue)')} AS average_order_value"
)

MART_DAILY_SALES = f"""
SELECT order_date, count(*) AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
       {_REVENUE}, {_COST}, {_PROFIT}, {_AVERAGE_ORDER_VALUE}
FROM {_SALES} GROUP BY 1
"""

MART_CATEGORY_PERFORMANCE = f"""
SELECT category, count(*) AS total_orders, sum(quantity)::BIGINT AS units_sold, {_REVENUE}, {_COST}, {_PROFIT},
       {ratio("100 * sum(profit)", "sum(revenue)")} AS estimated_profit_margin_pct
FROM {_SALES} GROUP BY 1
"""

MART_CUSTOMER_SEGMENTS = f"""
SELECT customer_segment, count(DISTINCT customer_id) AS total_customers, count(*) AS total_orders,
       sum(quantity)::BIGINT AS total_units_sold, {_REVENUE}, {_PROFIT}, {_AVERAGE_ORDER_VALUE},
       {ratio("sum(revenue)", "count(DISTINCT customer_id)")} AS revenue_per_customer
FROM {_SALES} GROUP BY 1
"""

MODELLED_BUILD = f"""
WITH sales AS (FROM fact_orders LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_product USING (product_id)),
tested AS (SELECT NOT EXISTS (FROM fact_orders WHERE NOT ({KNOWN_CUSTOMER} AND {KNOWN_PRODUCT}))),
models (model, built, row_count, revenue) AS (
    SELECT 'stg_orders', true, count(*), sum(revenue) FROM fact_orders
    UNION ALL SELECT 'stg_customers', true, count(*), NULL FROM dim_customer
    UNION ALL SELECT 'stg_products', true, count(*), NULL FROM dim_product
    UNION ALL SELECT 'fct_sales', (FROM tested), count(*), sum(revenue) FROM sales
    UNION ALL SELECT 'mart_daily_sales', (FROM tested), count(DISTINCT order_date), sum(revenue) FROM sales
    UNION ALL SELECT 'mart_category_performance', (FROM tested), count(DISTINCT [trim(category, ' ')]), sum(revenue)
    FROM sales
    UNION ALL SELECT 'mart_customer_segments', (FROM tested), count(DISTINCT [trim(segment, ' ')]), sum(revenue)
    FROM sales
)
SELECT model, if(built, 'built', 'skipped') AS status, if(built, row_count, NULL) AS row_count,
       if(built, {double("revenue")}, NULL) AS total_revenue
FROM models
"""
