"""Schema definitions for incoming events and stored tables."""

EVENT_TEXT_FIELDS = (
    "event_id",
    "order_id",
    "customer_id",
    "product_id",
    "event_time",
    "ingested_at",
    "status",
)
EVENT_FIELDS = (*EVENT_TEXT_FIELDS, "revenue", "quantity")
CUSTOMER_COLUMNS = ("customer_id", "region", "segment")
PRODUCT_COLUMNS = ("product_id", "category", "unit_cost")
FACT_COLUMNS = (
    "order_id",
    "event_id",
    "customer_id",
    "product_id",
    "order_date",
    "status",
    "revenue",
    "quantity",
)

ORDER_EVENTS = (
    "seq bigint, event_id string, order_id string, customer_id string, product_id string, "
    "event_time string, ingested_at string, status string, revenue double, quantity bigint"
)
CUSTOMER_FEED = (
    "seq bigint, delivered_on date, customer_id string, region string, segment string"
)

_STAR_TABLES = {
    "fact_orders": (
        "order_id string, event_id string, customer_id string, product_id string, "
        "order_date date, status string, revenue decimal(18,2), quantity int"
    ),
    "dim_customer": "customer_id string, region string, segment string",
    "dim_product": "product_id string, category string, unit_cost decimal(18,2)",
}

INPUT_TABLES = {
    "order_events": ORDER_EVENTS,
    "event_lines": "seq bigint, batch_no int, line string",
    "partner_lines": "seq bigint, batch_no int, line string",
    "order_export": ", ".join(f"{name} string" for name in FACT_COLUMNS),
    "customer_feed": CUSTOMER_FEED,
    "product_feed": "seq bigint, delivered_on date, product_id string, category string, unit_cost string",
    **_STAR_TABLES,
}

WAREHOUSE_TABLES = {
    **_STAR_TABLES,
    "raw_events": "event_id string, seq bigint, ingested_at string, payload string",
    "rejected_events": "event_id string, reason string, payload string",
    "pipeline_runs": (
        "run_id bigint, processed_at timestamp, batch_no int, received bigint, "
        "inserted bigint, duplicates bigint, rejected bigint, fact_orders bigint, archived_events bigint"
    ),
}
