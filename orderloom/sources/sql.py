"""DuckDB equivalent of the JSON Lines parsing, used to cross-check the jobs that read ``event_lines``."""

# DuckDB also accepts NaN, Infinity and trailing commas, so reject them explicitly outside string literals.
OBJECT_LINES = r"""(
    SELECT *, row_number() OVER (ORDER BY seq) AS line_no,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
                THEN line END AS doc
    FROM event_lines
)"""


def json_text(field: str) -> str:
    return f"json_extract_string(doc, '$.{field}')"


def json_string(field: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN {json_text(field)} END"
    )


def json_number(field: str) -> str:
    is_number = f"json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({json_text(field)} AS DOUBLE) END"


def json_whole_number(field: str, integer_type: str) -> str:
    return f"CASE WHEN ({json_number(field)}) % 1 = 0 THEN TRY_CAST({json_text(field)} AS {integer_type}) END"


def json_strings(*fields: str) -> str:
    return ", ".join(f"{json_string(field)} AS {field}" for field in fields)
