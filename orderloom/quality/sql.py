"""DuckDB SQL equivalents of the diagnostics, run on the input tables to cross-check the Spark plans."""

from orderloom.functions.sql import (
    EVENT_DATE,
    VALID_ORDER,
    round_to_cents,
    double,
    epoch_seconds,
    parse_integer,
    is_plain_decimal,
    key_exists,
    parse_iso_date,
)
from orderloom.schemas import (
    CUSTOMER_COLUMNS,
    EVENT_TEXT_FIELDS,
    FACT_COLUMNS,
    PRODUCT_COLUMNS,
)
from orderloom.sources.sql import OBJECT_LINES
from orderloom.warehouse.sql import IS_LOADABLE

_TABLE_COLUMNS = {
    "order_export": FACT_COLUMNS,
    "customer_feed": CUSTOMER_COLUMNS,
    "product_feed": PRODUCT_COLUMNS,
}

DUPLICATE_KEYS = " UNION ALL ".join(f"""
SELECT '{table}' AS source, {key} AS key_value, count(*) AS occurrences, count(DISTINCT [{", ".join(value_cols)}]) AS variants
FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
""" for table, (key, *value_cols) in _TABLE_COLUMNS.items())

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS source, '{key}' AS column_name, {key} AS key_value, count(*) AS orphan_rows
FROM {table} WHERE NOT {key_exists(key, dimension)} GROUP BY {key}
"""
    for table in ("order_events", "order_export")
    for key, dimension in {
        "customer_id": "dim_customer",
        "product_id": "dim_product",
    }.items()
)


def _value_classes(table: str, column: str) -> str:
    count_exprs = ", ".join(
        f"count(*) FILTER (kind = '{kind}') AS {kind}"
        for kind in ("blanks", "integers", "decimals", "dates", "others")
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {count_exprs} FROM (
    SELECT CASE WHEN coalesce(text, '') = '' THEN 'blanks' WHEN {parse_integer("text", "BIGINT")} IS NOT NULL THEN 'integers'
                WHEN {is_plain_decimal("text")} THEN 'decimals' WHEN {parse_iso_date("text")} IS NOT NULL THEN 'dates'
                ELSE 'others' END AS kind
    FROM (SELECT trim({column}::VARCHAR, ' ') AS text FROM {table})
)"""


_ALL_CLASSES = " UNION ALL ".join(
    _value_classes(table, column)
    for table, columns in _TABLE_COLUMNS.items()
    for column in (
        columns if table == "order_export" else ("seq", "delivered_on", *columns)
    )
)

CSV_TYPE_INFERENCE = f"""
SELECT *, CASE WHEN integers > 0 AND decimals + dates + others = 0 THEN 'bigint'
               WHEN decimals > 0 AND dates + others = 0 THEN 'double'
               WHEN dates > 0 AND integers + decimals + others = 0 THEN 'date' ELSE 'string' END AS inferred_type
FROM ({_ALL_CLASSES})
"""

EVENT_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{column}' AS column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count, count(value) AS distinct_count,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count, max(length(value))::INTEGER AS max_length
FROM (SELECT {column} AS value, count(*) AS n FROM order_events GROUP BY 1)
""" for column in EVENT_TEXT_FIELDS)

JSON_SCHEMA_DRIFT = f"""
WITH members AS (
    SELECT seq, batch_no, member.key AS field_name, arg_max(member.type, member.id) AS kind
    FROM {OBJECT_LINES}, json_each(doc) member GROUP BY ALL
), counts AS (
    SELECT batch_no, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS line_count
    FROM members GROUP BY ALL
)
SELECT *, batch_no = min(batch_no) OVER (PARTITION BY field_name, json_type) AS is_new FROM counts
"""

DEDUP_EVENT_ID = """
SELECT event_id, seq, order_id, customer_id, product_id, status, count(*) OVER (PARTITION BY event_id) - 1 AS duplicates
FROM order_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
"""

_CONTENT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "event_time",
    "status",
    "revenue",
    "quantity",
)
_CHANGED_FIELDS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _CONTENT_COLUMNS
)

CONFLICTING_REDELIVERIES = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT row({", ".join(_CONTENT_COLUMNS)})) AS variants, min(seq) AS first_seq,
       concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
FROM order_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING variants > 1
"""

LOST_CORRECTIONS = f"""
WITH checked AS (SELECT *, {VALID_ORDER} AS sound FROM order_events WHERE order_id <> ''),
firsts AS (FROM checked QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
repairs AS (FROM checked WHERE sound QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
SELECT order_id, firsts.seq AS first_seq, repairs.seq AS corrected_seq,
       {double(round_to_cents("repairs.revenue"))} AS lost_revenue,
       coalesce(firsts.event_id = repairs.event_id, false) AS same_event_id
FROM firsts JOIN repairs USING (order_id) WHERE NOT firsts.sound
"""

VALIDATOR_DISAGREEMENT = f"""
SELECT warehouse_outcome, silver_outcome, count(*) AS event_count FROM (
    SELECT CASE WHEN event_id IS NULL THEN 'rejected'
                WHEN seq > min(seq) FILTER (ingested_at IS NOT NULL) OVER (PARTITION BY event_id) THEN 'duplicate'
                WHEN ingested_at IS NOT NULL AND {IS_LOADABLE} THEN 'accepted' ELSE 'rejected' END AS warehouse_outcome,
           CASE WHEN coalesce(order_id, '') = '' THEN 'rejected'
                WHEN seq > min(seq) OVER (PARTITION BY order_id) THEN 'duplicate'
                WHEN {VALID_ORDER} THEN 'accepted' ELSE 'rejected' END AS silver_outcome
    FROM order_events
) GROUP BY ALL
"""

LINKED_EVENT_GROUPS = """
WITH RECURSIVE named AS (FROM order_events WHERE event_id <> '' AND order_id <> ''),
pairs AS (SELECT DISTINCT event_id, order_id, min(order_id) OVER (PARTITION BY event_id) AS hub FROM named),
links AS (SELECT order_id, hub AS other FROM pairs UNION SELECT hub, order_id FROM pairs),
reach AS (
    SELECT order_id, order_id AS origin FROM links GROUP BY order_id HAVING min(other) >= order_id
    UNION SELECT other, origin FROM reach JOIN links USING (order_id) WHERE other > origin
)
SELECT min(seq) AS first_seq, count(*) AS row_count, count(DISTINCT event_id) AS event_ids,
       count(DISTINCT order_id) AS order_ids, min(order_id) AS min_order_id
FROM named JOIN (SELECT order_id, min(origin) AS component FROM reach GROUP BY 1) USING (order_id)
GROUP BY component HAVING event_ids > 1 OR order_ids > 1
"""

LATE_ARRIVAL_PROFILE = f"""
WITH lags AS (
    SELECT {EVENT_DATE} AS order_date, {epoch_seconds("ingested_at")} - {epoch_seconds("event_time")} AS lag
    FROM order_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT order_date, count(*) AS event_count, count(*) FILTER (lag < 0) AS early_events,
       count(*) FILTER (lag > 7200) AS late_events, count(*) FILTER (lag > 86400) AS over_a_day,
       list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag_s,
       list_sort(list(lag))[(99 * count(*) + 99) // 100] AS p99_lag_s, max(lag) AS max_lag_s
FROM lags WHERE lag IS NOT NULL GROUP BY order_date
"""
