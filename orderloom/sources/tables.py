"""Read and write input tables, each stored in a data directory as a file or directory named ``<table>.parquet``."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.schemas import INPUT_TABLES

# Dictionary encoding only adds overhead for high-cardinality columns.
_HIGH_CARDINALITY_COLUMNS = (
    "seq",
    "event_id",
    "order_id",
    "event_time",
    "ingested_at",
    "line",
    "payload",
)
_PARQUET_OPTIONS = {
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}
# Parquet's delta encodings store only the difference between consecutive IDs or timestamps.
DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


class StarSchema(NamedTuple):
    """An orders fact table with its customer and product dimensions."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_star_schema(
    spark: SparkSession, data_dir: str, orders_table: str = "fact_orders"
) -> StarSchema:
    """Read the given orders table with the customer and product dimensions."""
    return StarSchema(
        *read_tables(spark, data_dir, orders_table, "dim_customer", "dim_product")
    )


def write_parquet(
    frame: DataFrame, path: str, *partition_by: str, **options: str
) -> None:
    """Write a new Snappy Parquet directory. ``_SUCCESS`` is omitted, as readers only get the path after the write."""
    frame.write.options(**_PARQUET_OPTIONS | options).parquet(
        path, partitionBy=list(partition_by) or None
    )


def records_to_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from a few records (e.g. run metrics) without a Python worker. Missing fields are null."""
    rows = F.from_json(
        F.lit(json.dumps(records, default=str)), f"array<struct<{schema}>>"
    )
    df = spark.range(1, numPartitions=1).select(F.inline(rows))
    return df if records else df.limit(0)
