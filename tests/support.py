"""Helpers for building small tables and comparing results. All rows are made up for the tests."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import INPUT_TABLES
from orderloom.sources.landing import DeliveryPaths

ABSENT = object()
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_same_rows(
    result: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result`` has the same column names and rows as the SQL query, ignoring row order."""
    cursor = connection.execute(sql)
    assert result.column_names == [column[0] for column in cursor.description]
    actual = Counter(zip(*[column.to_pylist() for column in result.columns]))
    expected = Counter(cursor.fetchall())
    unexpected = sorted(actual - expected, key=repr)[:3]
    missing = sorted(expected - actual, key=repr)[:3]
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"


def table(spark: SparkSession, name: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(INPUT_TABLES[name], rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def event(number: int, **overrides) -> dict:
    """Build a valid event with IDs derived from ``number``, then apply overrides. ``ABSENT`` removes a field."""
    defaults = {
        "event_id": f"E{number}",
        "order_id": f"O{number}",
        "customer_id": "C1",
        "product_id": "P1",
        "event_time": "2026-04-01T10:00:00+00:00",
        "ingested_at": "2026-04-01T10:30:00+00:00",
        "status": "completed",
        "revenue": 50.0,
        "quantity": 2,
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def line(number: int, **overrides) -> str:
    return json.dumps(event(number, **overrides), ensure_ascii=False)


def add_sequence_numbers(records: Iterable[dict]) -> list[dict]:
    return [{"seq": seq, **record} for seq, record in enumerate(records, 1)]


def fact(
    number: int,
    order_date: str,
    revenue="10.00",
    status="completed",
    customer="C1",
    product="P1",
    quantity=1,
) -> tuple:
    return (
        f"O{number}",
        f"E{number}",
        customer,
        product,
        date.fromisoformat(order_date),
        status,
        Decimal(revenue),
        quantity,
    )


def dimensions(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    customers = table(
        spark, "dim_customer", [("C1", "Coast", "Trade"), ("C2", "Lakes", "Household")]
    )
    return customers, table(
        spark,
        "dim_product",
        [("P1", "Tools", Decimal("12.50")), ("P2", "Toys", Decimal("4.00"))],
    )


def write_delivery(
    output_dir: Path, lines: Iterable[str], customers: str = "", products: str = ""
) -> DeliveryPaths:
    """Write the events file and dimension CSVs, appending any extra CSV rows to those in :func:`dimensions`."""
    output_dir.mkdir(parents=True, exist_ok=True)
    (output_dir / "events.jsonl").write_text("".join(f"{text}\n" for text in lines))
    (output_dir / "customers.csv").write_text(
        f"customer_id,region,segment\nC1,Coast,Trade\nC2,Lakes,Household\n{customers}"
    )
    (output_dir / "products.csv").write_text(
        f"product_id,category,unit_cost\nP1,Tools,12.50\nP2,Toys,4\n{products}"
    )
    return DeliveryPaths.in_folder(str(output_dir))
