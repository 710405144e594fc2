"""Column profiling, type inference and schema drift detection over all rows of a feed, without sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.json_values import explode_field_types
from orderloom.functions.text import is_plain_decimal, read_date, read_integer
from orderloom.operators.grouping import aggregate_high_cardinality
from orderloom.sources.tables import records_to_dataframe

_VALUE_CLASSES = ("blanks", "integers", "decimals", "dates", "others")


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, empty and exact distinct counts, most frequent value and maximum length."""
    value, count = F.col("value"), F.col("count")
    values = df.unpivot([], list(columns), "column_name", "value")
    counts = aggregate_high_cardinality(
        values, values.columns, [F.count("*").alias("count")], df.count() * len(columns)
    )
    # Seed each column with a null count of zero so it gets a result row even when the table is empty.
    seed_records = [{"column_name": name, "count": 0} for name in columns]
    seeds = records_to_dataframe(
        df.sparkSession, seed_records, "column_name string, value string, count bigint"
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("negated_count"), value))
    )
    return (
        counts.unionByName(seeds)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["negated_count"]).alias("top_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def _classify_value() -> Column:
    value = F.col("text")
    return (
        F.when(value.isNull() | (value == ""), "blanks")
        .when(
            is_plain_decimal(value),
            F.when(read_integer(value, "bigint").isNull(), "decimals").otherwise(
                "integers"
            ),
        )
        .when(read_date(value).isNotNull(), "dates")
        .otherwise("others")
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Count each column's values by the type they parse as, and infer the narrowest type that fits them all."""
    trimmed = df.select(
        *[F.trim(df[name].cast("string")).alias(name) for name in df.columns]
    )
    classified = trimmed.unpivot([], None, "column_name", "text").select(
        "column_name", _classify_value().alias("kind")
    )
    # Seed each column with a null kind so it gets a result row even when the table is empty.
    seeds = records_to_dataframe(
        df.sparkSession,
        [{"column_name": name} for name in df.columns],
        "column_name string",
    )
    count_exprs = [
        F.count_if(F.col("kind") == kind).alias(kind) for kind in _VALUE_CLASSES
    ]
    counts = (
        classified.unionByName(seeds, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*count_exprs)
    )
    has_integers, has_decimals, has_dates, has_others = (
        F.col(kind) > 0 for kind in _VALUE_CLASSES[1:]
    )
    inferred_type = (
        F.when(has_others | (has_dates & (has_integers | has_decimals)), "string")
        .when(has_dates, "date")
        .when(has_decimals, "double")
        .when(has_integers, "bigint")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns, such as those read from CSV, to their inferred types. Supports arbitrary column names."""
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    types = dict(
        infer_column_types(positional_df)
        .select("column_name", "inferred_type")
        .collect()
    )
    cast_exprs = {
        name: F.trim(name).try_cast(data_type)
        for name, data_type in types.items()
        if data_type != "string"
    }
    return positional_df.withColumns(cast_exprs).toDF(*df.columns)


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count lines per batch, JSON field and type, flagging field/type pairs not seen in any earlier batch."""
    fields = explode_field_types(lines.select("batch_no", "line"))
    first_batch = F.min("batch_no").over(Window.partitionBy("field_name", "json_type"))
    counts = fields.groupBy("batch_no", "field_name", "json_type").agg(
        F.count("*").alias("line_count")
    )
    return counts.withColumn("is_new", F.col("batch_no") == first_batch)
