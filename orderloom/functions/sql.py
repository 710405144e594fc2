"""DuckDB equivalents of the column expressions. Each package's ``sql`` module builds its cross-checks from these."""

NET_REVENUE = (
    "CASE status WHEN 'completed' THEN revenue WHEN 'returned' THEN -revenue ELSE 0 END"
)
ORDER_MONTH = "strftime(order_date, '%Y-%m')"
VALID_STATUS = "coalesce(status IN ('completed', 'returned', 'cancelled'), false)"
VALID_REVENUE = "coalesce(revenue >= 0 AND revenue < 1e16, false)"
VALID_QUANTITY = "coalesce(quantity BETWEEN 1 AND 2147483647, false)"


def key_exists(key: str, table: str) -> str:
    return f"coalesce({key} IN (SELECT {key} FROM {table}), false)"


KNOWN_CUSTOMER = key_exists("customer_id", "dim_customer")
KNOWN_PRODUCT = key_exists("product_id", "dim_product")
VALID_ORDER = (
    f"({VALID_REVENUE} AND {VALID_QUANTITY} AND {KNOWN_CUSTOMER} AND {KNOWN_PRODUCT})"
)


def round_to_cents(number: str) -> str:
    """Build SQL that rounds a double to cents via its string representation, half away from zero."""
    return f"TRY_CAST(CAST({number} AS VARCHAR) AS DECIMAL(18, 2))"


def double(amount: str) -> str:
    """Build SQL that casts a decimal of any size to the nearest double."""
    return f"CAST(CAST({amount} AS VARCHAR) AS DOUBLE)"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL that divides to two decimal places using integer arithmetic, rounding half away from zero."""
    num, denom = (
        f"CAST(CAST({operand} AS DECIMAL(36, 2)) * 100 AS HUGEINT)"
        for operand in (numerator, denominator)
    )
    hundredths = f"sign({num}) * sign({denom}) * ((200 * abs({num}) + abs({denom})) // nullif(2 * abs({denom}), 0))"
    return f"CAST(({hundredths}) || 'e-2' AS DOUBLE)"


def is_plain_decimal(text: str) -> str:
    return rf"regexp_full_match(trim({text}, ' '), '[+-]?[0-9]+(\.[0-9]+)?')"


def parse_money(text: str) -> str:
    return f"CASE WHEN {is_plain_decimal(text)} THEN TRY_CAST(trim({text}, ' ') AS DECIMAL(18, 2)) END"


def parse_integer(text: str, integer_type: str = "INTEGER") -> str:
    trimmed = f"trim({text}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS {integer_type}) END"


def parse_iso_date(text: str) -> str:
    has_valid_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {has_valid_format} THEN TRY_CAST({text} AS DATE) END"


EVENT_DATE = parse_iso_date("left(event_time, 10)")


def epoch_seconds(text: str) -> str:
    hour_minute_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]"
    has_valid_format = rf"regexp_full_match(substr({text}, 11), 'T{hour_minute_pattern}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{hour_minute_pattern})?')"
    local_seconds = f"epoch(({parse_iso_date(f'left({text}, 10)')}) + TRY_CAST(substr({text}, 12, 8) AS TIME))"
    abs_offset = f"epoch(TRY_CAST(right({text}, 5) || ':00' AS TIME))"
    utc_offset = f"CASE left(right({text}, 6), 1) WHEN '+' THEN {abs_offset} WHEN '-' THEN -{abs_offset} ELSE 0 END"
    return f"CASE WHEN {has_valid_format} THEN CAST({local_seconds} - {utc_offset} AS BIGINT) END"
