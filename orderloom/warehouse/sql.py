"""DuckDB reference queries over the input tables, used to cross-check the Spark warehouse jobs."""

from orderloom.functions.sql import (
    EVENT_DATE,
    KNOWN_CUSTOMER,
    KNOWN_PRODUCT,
    VALID_STATUS,
    NET_REVENUE,
    VALID_ORDER,
    round_to_cents,
    double,
    is_plain_decimal,
    key_exists,
    parse_money,
    ratio,
)
from orderloom.plans import sql as reports
from orderloom.schemas import EVENT_TEXT_FIELDS
from orderloom.sources.sql import (
    OBJECT_LINES,
    json_number,
    json_strings,
    json_text,
    json_whole_number,
)

_FACT_SELECT_LIST = f"order_id, event_id, customer_id, product_id, order_date, status, {double('revenue')} AS revenue, quantity"


def _invalid_field_clause(field: str, value_expr: str | None = None) -> str:
    reason = f"if({json_text(field)} IS NULL, 'missing field: {field}', 'invalid type: {field}')"
    return f"WHEN {value_expr or field} IS NULL THEN {reason}"


def classified_lines_sql(arrival_order: str = "seq") -> str:
    """Build a subquery returning each line's typed fields, ``outcome``, first ``failure`` and ``archived`` flag."""
    return f"""(
WITH typed AS (
    SELECT seq, batch_no, line, line_no, doc, {json_strings(*EVENT_TEXT_FIELDS)}, {json_number("revenue")} AS amount,
           {json_whole_number("quantity", "INTEGER")} AS quantity
    FROM {OBJECT_LINES}
), checked AS (
    SELECT *, {round_to_cents("amount")} AS revenue, {EVENT_DATE} AS order_date,
           event_id IS NOT NULL AND count(ingested_at) OVER (
               PARTITION BY event_id ORDER BY {arrival_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) > 0 AS seen,
           CASE WHEN doc IS NULL THEN 'malformed json' {_invalid_field_clause("event_id")} {_invalid_field_clause("ingested_at")}
                {_invalid_field_clause("revenue", round_to_cents("amount"))} WHEN amount < 0 THEN 'invalid measure or status'
                {_invalid_field_clause("quantity")} WHEN quantity < 1 THEN 'invalid measure or status'
                {_invalid_field_clause("status")} WHEN NOT {VALID_STATUS} THEN 'invalid measure or status'
                {_invalid_field_clause("customer_id")} WHEN NOT {key_exists("customer_id", "customer_feed")} THEN 'unknown customer'
                {_invalid_field_clause("product_id")} WHEN NOT {key_exists("product_id", "product_feed")} THEN 'unknown product'
                {_invalid_field_clause("order_id")} {_invalid_field_clause("event_time", EVENT_DATE)}
           END AS failure
    FROM typed
)
SELECT *, CASE WHEN seen THEN 'duplicate' WHEN failure IS NULL THEN 'inserted' ELSE 'rejected' END AS outcome,
       NOT seen AND event_id IS NOT NULL AND ingested_at IS NOT NULL AS archived
FROM checked
)"""


OUTCOME_COUNTS = """count(*) AS received, count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'duplicate') AS duplicates, count(*) FILTER (outcome = 'rejected') AS rejected"""

WAREHOUSE_LOAD = f"""
WITH facts AS (SELECT {_FACT_SELECT_LIST} FROM {classified_lines_sql()} WHERE outcome = 'inserted')
SELECT * FROM facts WHERE (SELECT count(*) = count(DISTINCT order_id) FROM facts)
"""

WAREHOUSE_END_TO_END = f"""
WITH facts AS (SELECT status, {round_to_cents("revenue")} AS revenue FROM ({WAREHOUSE_LOAD}))
SELECT {OUTCOME_COUNTS}, (SELECT count(*) FROM facts) AS fact_orders,
       (SELECT {double(f"coalesce(sum({NET_REVENUE}), 0)")} FROM facts) AS net_revenue, EXISTS (FROM facts) AS checks_passed
FROM {classified_lines_sql()}
"""

# Assumes that no run fails on a duplicate order id.
WAREHOUSE_INCREMENTAL_RUNS = f"""
SELECT row_number() OVER (ORDER BY batch_no) AS run_id, *,
       (sum(inserted) OVER (ORDER BY batch_no))::BIGINT AS fact_orders
FROM (SELECT batch_no, {OUTCOME_COUNTS} FROM {classified_lines_sql("batch_no, seq")} GROUP BY batch_no)
"""

WAREHOUSE_LINE_OUTCOMES = f"SELECT seq, event_id, outcome, if(seen, NULL, failure) AS reason FROM {classified_lines_sql()}"

WAREHOUSE_REJECTION_RATES = f"""
SELECT batch_no, failure AS reason, count(*) AS rejected, min(seq) AS first_seq, received,
       {ratio("100 * count(*)", "received")} AS rejected_pct
FROM (SELECT *, count(*) OVER (PARTITION BY batch_no) AS received FROM {classified_lines_sql()})
WHERE outcome = 'rejected' GROUP BY batch_no, failure, received
"""

WAREHOUSE_QUARANTINE = f"""
SELECT coalesce(event_id, 'line-' || line_no) AS event_id, arg_max(failure, seq) AS reason,
       arg_max(line, seq) AS payload
FROM {classified_lines_sql()} WHERE outcome = 'rejected' GROUP BY 1
"""

WAREHOUSE_RAW_ARCHIVE = f"SELECT event_id, seq, ingested_at, line AS payload FROM {classified_lines_sql()} WHERE archived"


def _upsert_sql(
    target: str, source: str, key: str, first_column: str, second_column: str
) -> str:
    return f"""
WITH sent AS (
    SELECT * FROM {source} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1
)
SELECT {key}, if(seq IS NULL, kept.{first_column}, sent.{first_column}) AS {first_column},
       if(seq IS NULL, kept.{second_column}, sent.{second_column}) AS {second_column},
       CASE WHEN kept.{key} IS NULL THEN 'inserted' WHEN seq IS NULL THEN 'unchanged'
            WHEN kept.{first_column} IS DISTINCT FROM sent.{first_column} OR kept.{second_column} IS DISTINCT FROM sent.{second_column}
                THEN 'updated'
            ELSE 'unchanged' END AS action
FROM {target} kept FULL JOIN sent USING ({key})
"""


TYPED_PRODUCT_FEED = (
    f"(SELECT * REPLACE ({parse_money('unit_cost')} AS unit_cost) FROM product_feed)"
)

UPSERT_DIM_CUSTOMER = _upsert_sql(
    "dim_customer", "customer_feed", "customer_id", "region", "segment"
)

UPSERT_DIM_PRODUCT = f"""
SELECT * REPLACE ({double("unit_cost")} AS unit_cost)
FROM ({_upsert_sql("dim_product", TYPED_PRODUCT_FEED, "product_id", "category", "unit_cost")})
"""

_EXPORTS = {
    "01_daily_sales": reports.REPORT_DAILY_SALES,
    "02_category_performance": reports.REPORT_CATEGORY_PERFORMANCE,
    "03_customer_segments": reports.REPORT_CUSTOMER_SEGMENTS,
    "04_monthly_growth": reports.REPORT_MONTHLY_GROWTH,
}

WAREHOUSE_REPORT_EXPORT = " UNION ALL ".join(f"""
SELECT '{name}' AS report, (SELECT string_agg(column_name, ',') FROM (DESCRIBE {report})) AS header,
       count(*) AS row_count, {double(f"coalesce(sum({round_to_cents('net_revenue')}), 0)")} AS net_revenue
FROM ({report})
""" for name, report in _EXPORTS.items())


def _quality_checks_sql(source: str) -> str:
    is_negative = (
        f"{is_plain_decimal('revenue::VARCHAR')} AND TRY_CAST(revenue AS DOUBLE) < 0"
    )
    return f"""
SELECT '{source}' AS source, count(*) - count(DISTINCT order_id) AS unique_order_ids,
       count(*) FILTER ({is_negative}) AS nonnegative_revenue, count(*) FILTER (NOT customer_known) AS valid_customer_fk,
       count(*) FILTER (NOT product_known) AS valid_product_fk, (count(*) = 0)::BIGINT AS has_rows
FROM (SELECT *, {KNOWN_CUSTOMER} AS customer_known, {KNOWN_PRODUCT} AS product_known FROM {source})
"""


WAREHOUSE_QUALITY_REPORT = f"""
WITH counts AS ({_quality_checks_sql("fact_orders")} UNION ALL {_quality_checks_sql("order_export")})
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE source) INTO NAME check_name VALUE violations)
"""

IS_LOADABLE = f"({VALID_ORDER} AND {VALID_STATUS} AND order_id IS NOT NULL AND {EVENT_DATE} IS NOT NULL)"

VALID_EVENTS = f"""(
    SELECT seq, order_id, event_id, customer_id, product_id, {EVENT_DATE} AS order_date, status,
           {round_to_cents("revenue")} AS revenue, TRY_CAST(quantity AS INTEGER) AS quantity
    FROM (
        SELECT * FROM order_events WHERE event_id IS NOT NULL AND ingested_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
    ) WHERE {IS_LOADABLE}
)"""

_NEW_EVENTS = (
    f"(SELECT * FROM {VALID_EVENTS} WHERE NOT {key_exists('event_id', 'fact_orders')})"
)

_NEW_ORDERS = f"""(
    SELECT * FROM {_NEW_EVENTS} WHERE NOT {key_exists("order_id", "fact_orders")}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
)"""

ORDER_KEY_CONFLICTS = f"""
SELECT * FROM (
    SELECT order_id, count(*) AS new_events, {key_exists("order_id", "fact_orders")} AS already_stored,
           arg_min(event_id, seq) AS first_event_id, arg_max(event_id, seq) AS last_event_id
    FROM {_NEW_EVENTS} GROUP BY order_id
) WHERE already_stored OR new_events > 1
"""

FACT_APPEND_NEW_EVENTS = f"SELECT {_FACT_SELECT_LIST} FROM {_NEW_ORDERS}"

MERGE_ORDER_CORRECTIONS = f"""
WITH states AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq NULLS FIRST) AS step
    FROM (SELECT * FROM fact_orders UNION ALL BY NAME SELECT * FROM {_NEW_EVENTS})
)
SELECT order_id, last(event_id ORDER BY step) AS event_id, first(customer_id ORDER BY step) AS customer_id,
       first(product_id ORDER BY step) AS product_id, first(order_date ORDER BY step) AS order_date,
       last(status ORDER BY step) AS status, {double("last(revenue ORDER BY step)")} AS revenue,
       last(quantity ORDER BY step) AS quantity,
       CASE count(seq) WHEN count(*) THEN 'inserted' WHEN 0 THEN 'kept' ELSE 'updated' END AS action
FROM states GROUP BY order_id
"""

REVENUE_LEDGER = f"""
WITH states AS (
    SELECT *, if(status = 'completed', revenue, 0) AS balance
    FROM (SELECT * FROM fact_orders UNION ALL BY NAME SELECT * FROM {_NEW_EVENTS})
), changes AS (
    SELECT *, balance - lag(balance, 1, 0) OVER so_far AS amount, max(order_date) OVER so_far AS posted_on
    FROM states WINDOW so_far AS (PARTITION BY order_id ORDER BY seq NULLS FIRST)
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY seq NULLS FIRST) AS entry_no, event_id, status,
       posted_on, {double("amount")} AS amount, {double("balance")} AS balance
FROM changes WHERE changes.amount <> 0
"""

DAILY_SALES_LATE_REFRESH = f"""
SELECT order_date, count(*) AS orders, count(seq) AS added_orders, {double(f"sum({NET_REVENUE})")} AS net_revenue,
       CASE count(seq) WHEN 0 THEN 'kept' WHEN count(*) THEN 'new' ELSE 'restated' END AS state
FROM (SELECT * FROM fact_orders UNION ALL BY NAME SELECT * FROM {_NEW_ORDERS}) GROUP BY order_date
"""
