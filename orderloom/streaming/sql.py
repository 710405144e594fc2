"""Batch DuckDB SQL that computes each stream's expected final output from the input tables."""

from orderloom.functions.sql import (
    KNOWN_CUSTOMER,
    KNOWN_PRODUCT,
    VALID_STATUS,
    VALID_QUANTITY,
    VALID_REVENUE,
    epoch_seconds,
)
from orderloom.medallion.sql import SILVER_ORDERS
from orderloom.plans.sql import daily_sales_sql
from orderloom.warehouse.sql import VALID_EVENTS, WAREHOUSE_LOAD

STREAM_INCREMENTAL_LOAD = WAREHOUSE_LOAD

STREAM_SILVER_ORDERS = SILVER_ORDERS

STREAM_DAILY_SALES = daily_sales_sql(
    f"(FROM {VALID_EVENTS} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)"
)

STREAM_DIMENSION_UPSERT = """
SELECT customer_id, region, segment, seq AS last_seq FROM (FROM dim_customer UNION ALL BY NAME FROM customer_feed)
WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC NULLS LAST) = 1
"""

STREAM_FEED_HEALTH = f"""
SELECT strftime(make_timestamp(1000000 * {epoch_seconds("ingested_at")}), '%Y-%m-%dT%H') AS ingest_hour,
       count(*) AS received,
       count(*) FILTER (coalesce(event_id, '') = '' OR coalesce(order_id, '') = '') AS missing_ids,
       count(*) FILTER (NOT ({VALID_REVENUE} AND {VALID_QUANTITY})) AS bad_measures,
       count(*) FILTER (NOT {VALID_STATUS}) AS bad_status, count(*) FILTER (NOT keys_known) AS unknown_keys
FROM (SELECT *, {KNOWN_CUSTOMER} AND {KNOWN_PRODUCT} AS keys_known FROM order_events) GROUP BY 1
"""

STREAM_RETURN_MATCHING = f"""
WITH firsts AS (
    FROM (SELECT *, {epoch_seconds("event_time")} AS moment FROM order_events)
    WHERE order_id <> '' AND moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY seq) = 1
)
SELECT order_id, sale.seq AS sale_seq, back.seq AS return_seq, back.moment - sale.moment AS seconds_to_return
FROM firsts sale JOIN firsts back USING (order_id)
WHERE sale.status = 'completed' AND back.status = 'returned' AND back.moment - sale.moment BETWEEN 0 AND 2592000
"""
