"""DuckDB reference queries over the input tables, used to cross-check the medallion Spark jobs."""

from orderloom.functions.sql import (
    EVENT_DATE,
    KNOWN_CUSTOMER,
    KNOWN_PRODUCT,
    VALID_QUANTITY,
    VALID_REVENUE,
    round_to_cents,
    double,
    parse_integer,
    key_exists,
)
from orderloom.schemas import EVENT_TEXT_FIELDS
from orderloom.sources.sql import (
    OBJECT_LINES,
    json_number,
    json_string,
    json_strings,
    json_text,
    json_whole_number,
)
from orderloom.warehouse.sql import TYPED_PRODUCT_FEED

BRONZE_READ_JSON_LINES = rf"""
SELECT line_no, doc IS NULL AS malformed, {json_strings(*EVENT_TEXT_FIELDS)}, {json_number("revenue")} AS revenue,
       {json_whole_number("quantity", "BIGINT")} AS quantity
FROM {OBJECT_LINES} WHERE NOT regexp_full_match(line, '[ \t]*')
"""

BRONZE_READ_CSV = """
SELECT seq, nullif(customer_id, '') AS customer_id, nullif(region, '') AS region, nullif(segment, '') AS segment
FROM customer_feed
"""

BRONZE_PREVIEW = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, count(*) AS row_count, min(seq) AS first_seq, first({key} ORDER BY seq) AS first_id
        FROM {table}"""
    for table, key in {
        "order_events": "event_id",
        "customer_feed": "customer_id",
        "product_feed": "product_id",
    }.items()
)


def _first_event_per_order(events: str = "order_events") -> str:
    return f"(FROM {events} WHERE order_id <> '' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)"


def clean_orders(
    events: str = "order_events",
    customers: str = "dim_customer",
    products: str = "dim_product",
) -> str:
    return f"""
SELECT order_id, event_id, customer_id, product_id, event_time, ingested_at, status, revenue,
       TRY_CAST(quantity AS INTEGER) AS quantity
FROM {_first_event_per_order(events)}
WHERE {VALID_REVENUE} AND {VALID_QUANTITY} AND {key_exists("customer_id", customers)} AND {key_exists("product_id", products)}
"""


SILVER_ORDERS = clean_orders()


def _raw_json_field(field: str) -> str:
    """Return SQL for a field's JSON text. Numbers are extracted from the raw line because DuckDB reformats them."""
    raw_number = rf"""regexp_extract(doc, '"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)"""
    return (
        f"if({json_number(field)} IS NULL, {json_text(field)}, {raw_number}) AS {field}"
    )


SILVER_FROM_JSON_LINES = clean_orders(f"""(
    SELECT seq, {json_strings("order_id", "customer_id", "product_id")},
           {", ".join(map(_raw_json_field, ("event_id", "event_time", "ingested_at", "status")))},
           coalesce({json_number("revenue")}, TRY_CAST({json_string("revenue")} AS DOUBLE)) AS revenue,
           coalesce(trunc({json_number("quantity")}), {parse_integer(json_string("quantity"), "BIGINT")}) AS quantity
    FROM {OBJECT_LINES}
)""")

SILVER_REJECTED_EVENTS = f"""
SELECT seq, event_id, order_id, 'missing order id' AS reason FROM order_events WHERE coalesce(order_id, '') = ''
UNION ALL
SELECT * FROM (
    SELECT seq, event_id, order_id,
           CASE WHEN NOT {VALID_REVENUE} THEN 'invalid revenue' WHEN NOT {VALID_QUANTITY} THEN 'invalid quantity'
                WHEN NOT {KNOWN_CUSTOMER} THEN 'unknown customer' WHEN NOT {KNOWN_PRODUCT} THEN 'unknown product'
           END AS reason
    FROM {_first_event_per_order()}
) WHERE reason IS NOT NULL
"""

QUARANTINE_REPROCESS = f"""
SELECT order_id, event_id, customer_id, product_id,
       CASE WHEN NOT ({KNOWN_CUSTOMER} OR {key_exists("customer_id", "customer_feed")}) THEN 'unknown customer'
            WHEN NOT ({KNOWN_PRODUCT} OR {key_exists("product_id", "product_feed")}) THEN 'unknown product'
            ELSE 'released' END AS outcome
FROM {_first_event_per_order()} WHERE {VALID_REVENUE} AND {VALID_QUANTITY} AND NOT ({KNOWN_CUSTOMER} AND {KNOWN_PRODUCT})
"""


def gold_rows(
    silver_sql: str = SILVER_ORDERS,
    customers: str = "dim_customer",
    products: str = "dim_product",
) -> str:
    cost = "quantity * unit_cost::DECIMAL(28, 2)"
    return f"""(
    SELECT order_id, event_id, {EVENT_DATE} AS order_date, status AS order_status, customer_id, region,
           segment AS customer_segment, product_id, category, quantity, {round_to_cents("revenue")} AS amount, unit_cost,
           {cost} AS cost, {round_to_cents("revenue")} - {cost} AS profit,
           region IS NULL OR segment IS NULL OR category IS NULL OR unit_cost IS NULL AS incomplete,
           event_time IS NOT NULL AND {EVENT_DATE} IS NULL AS undated
    FROM ({silver_sql}) LEFT JOIN {customers} USING (customer_id) LEFT JOIN {products} USING (product_id)
)"""


GOLD_SALES = f"""
SELECT * EXCLUDE (amount, unit_cost, cost, profit, incomplete, undated), {double("amount")} AS revenue,
       {double("unit_cost")} AS unit_cost, {double("cost")} AS total_cost, {double("profit")} AS estimated_profit
FROM {gold_rows()}
"""


def _mart_sql(group_column: str) -> str:
    return f"""
SELECT {group_column}, count(*) AS total_orders, {double("sum(amount)")} AS total_revenue,
       {double("sum(profit)")} AS estimated_profit
FROM {gold_rows()} GROUP BY 1
"""


GOLD_DAILY_SALES = _mart_sql("order_date")
GOLD_CATEGORY_PERFORMANCE = _mart_sql("category")
GOLD_CUSTOMER_SEGMENTS = _mart_sql("customer_segment")


def _quality_gate_sql(source: str, gold_sql: str) -> str:
    return f"""
SELECT '{source}' AS source, (SELECT count(*) FROM ({SILVER_ORDERS})) AS silver_rows, count(*) AS gold_rows,
       count(*) - count(DISTINCT order_id) AS duplicate_orders, count(*) FILTER (incomplete) AS missing_attributes
FROM {gold_sql}
"""


GOLD_QUALITY_GATE = f"""
SELECT *, CASE WHEN silver_rows <> gold_rows THEN 'row_count' WHEN duplicate_orders > 0 THEN 'duplicate_orders'
               WHEN missing_attributes > 0 THEN 'missing_attributes' WHEN gold_rows = 0 THEN 'reconciliation'
          END AS first_failure
FROM (
    {_quality_gate_sql("dimensions", gold_rows())}
    UNION ALL {_quality_gate_sql("feeds", gold_rows(SILVER_ORDERS, "customer_feed", TYPED_PRODUCT_FEED))}
)
"""


def lake_run_sql(customers: str, products: str) -> str:
    """Return SQL summarising the datasets that one run of the medallion job publishes to an empty lake."""
    silver_sql = clean_orders("order_events", customers, products)
    grain_columns = {
        "fct_sales": "order_id",
        "mart_daily_sales": "order_date",
        "mart_category_performance": "category",
        "mart_customer_segments": "customer_segment",
    }
    gold_datasets = " UNION ALL ".join(
        f"SELECT '{name}', (FROM gate), count(DISTINCT [{column}]), sum(amount), sum(profit) FROM gold"
        for name, column in grain_columns.items()
    )
    return f"""
WITH gold AS {gold_rows(silver_sql, customers, products)},
gate AS (SELECT coalesce(NOT bool_or(incomplete OR undated) AND count(*) = count(DISTINCT order_id), false) FROM gold),
datasets (dataset, published, row_count, revenue, profit) AS (
    SELECT 'clean_orders', true, count(*), coalesce(sum({round_to_cents("revenue")}), 0), NULL FROM ({silver_sql})
    UNION ALL {gold_datasets}
)
SELECT dataset, published, if(published, row_count, NULL) AS row_count,
       if(published, {double("revenue")}, NULL) AS total_revenue,
       if(published, {double("profit")}, NULL) AS estimated_profit
FROM datasets
"""


MEDALLION_JOB = lake_run_sql("dim_customer", "dim_product")
