"""Read and write CSV files with headers. Parsing is consistent regardless of file size or input splits.

A field that starts with a quote extends to the closing quote, escapes quotes by doubling them, and may contain commas
and line breaks. Quotes elsewhere are literal. Records end in LF or CRLF, and blank lines between records are skipped.
An empty field is null, while a quoted empty field is an empty string. A record with the wrong number of fields, or
an unclosed quote, fails the read.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.sizing import task_count, coalesce_if_tiny
from orderloom.sources.scratch import keep
from orderloom.sources.text_files import scan_raw_lines, strip_carriage_return

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_SPLIT_COLUMNS = ("file", "split_start")
_POSITION_COLUMNS = (*_SPLIT_COLUMNS, "row")


class MissingColumnsError(ValueError):
    """Raised when a CSV header is missing required columns or differs between files of the same dataset."""


def read_csv(spark: SparkSession, path: str, columns: Sequence[str] = ()) -> DataFrame:
    """Read the given columns (all by default) as strings. Every file must start with the same single-line header."""
    return _parse_csv(spark, path, columns)


def read_csv_in_order(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read like :func:`read_csv`, adding a ``seq`` column that sorts in file order."""
    return _parse_csv(spark, path, columns, F.struct(*_POSITION_COLUMNS).alias("seq"))


def empty_as_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, for sources that quote every field, including missing values."""
    indexed_df = df.toDF(*map(str, range(len(df.columns))))
    return indexed_df.select(
        *[F.nullif(name, F.lit("")) for name in indexed_df.columns]
    ).toDF(*df.columns)


def write_csv(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write a new directory of UTF-8 CSV files, each with a header. Nulls are written as empty fields.

    With LF, row order is preserved. Spark's writer would also apply any other line separator inside values, so in
    that case records are formatted here and shuffled into the same partition as their file's header.
    """
    if line_sep == "\n":
        df.write.options(**_WRITE_OPTIONS).csv(path)
        return
    num_files = task_count(df)
    record = _format_record(df[name].cast("string") for name in df.columns)
    header = _format_record(map(F.lit, df.columns))
    headers = df.sparkSession.range(num_files).select(
        F.col("id").cast("int"), F.lit(-1), header
    )
    records = df.select(
        F.spark_partition_id() % num_files, F.monotonically_increasing_id(), record
    )
    lines = (
        headers.union(records)
        .toDF("file", "place", "line")
        .repartitionById(num_files, "file")
    )
    lines.sortWithinPartitions("place").select("line").write.options(
        lineSep=line_sep, maxRecordsPerFile=0
    ).text(path)


def _format_record(values: Iterable[Column]) -> Column:
    def format_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(
            F.when(value.rlike(r'[",\r\n]|\A\z'), quoted), value, F.lit("")
        )

    return F.concat_ws(",", *map(format_field, values))


def _parse_csv(
    spark: SparkSession, path: str, columns: Sequence[str], *extra: Column
) -> DataFrame:
    lines = scan_raw_lines(spark, path)
    line = F.col("line")
    first_row = (
        lines.filter((F.col("split_start") == 0) & _is_non_blank(line))
        .select(strip_carriage_return(line))
        .first()
    )
    header = first_row[0] if first_row else ""
    names = next(csv.reader([header]))
    if missing := [name for name in columns if name not in names]:
        raise MissingColumnsError(
            f"{path} has no column {', '.join(missing)}; its header is {names}"
        )

    records = _assemble_records(
        lines.withColumn("row", F.monotonically_increasing_id()), header
    )
    # Use explode so that Spark splits each record only once, however often the fields are referenced downstream.
    parsed = records.withColumn(
        "fields", F.explode(F.array(_fields(strip_carriage_return(line))))
    )
    message = F.concat(
        F.lit(f"a CSV record lacks or exceeds the {len(names)} fields of "),
        "file",
        F.lit(": "),
        line,
    )
    valid = parsed.filter(
        F.assert_true(
            F.size("fields") == len(names), F.left(message, F.lit(1000))
        ).isNull()
    )
    return valid.select(
        *[
            _value(F.get("fields", names.index(name))).alias(name)
            for name in columns or names
        ],
        *extra,
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"[^ \t\r]")


def _ends_in_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)


def _fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _value(field: Column) -> Column:
    content, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _assemble_records(lines: DataFrame, header: str) -> DataFrame:
    """Return the records after each file's header in ``line``. An initial scan selects the cheapest parsing path."""
    line = F.col("line")
    is_header = strip_carriage_return(line) == header
    non_blank_lines = lines.filter(_is_non_blank(line))
    by_file = coalesce_if_tiny(non_blank_lines).groupBy("file")
    file_stats = by_file.agg(
        F.min_by(is_header, F.when(F.col("split_start") == 0, F.col("row"))).alias(
            "conforms"
        ),
        ((F.count_if(is_header) == 1) & ~F.bool_or(_ends_in_quotes(line))).alias(
            "plain"
        ),
        (F.max("split_start") == 0).alias("unsplit"),
    )
    invalid_file = F.min(F.when(~F.col("conforms"), F.col("file")))
    invalid_file, is_simple, is_unsplit = file_stats.agg(
        invalid_file, F.bool_and("plain"), F.bool_and("unsplit")
    ).first()
    if invalid_file:
        raise MissingColumnsError(
            f"the CSV header does not conform to {header!r} in {invalid_file}"
        )
    if is_simple is not False:
        return non_blank_lines.filter(~is_header)

    transitions = {
        "if_closed": _ends_in_quotes(line),
        "if_open": _ends_in_quotes(F.concat(F.lit('"'), line)),
    }
    first_non_blank = F.min(F.when(_is_non_blank(line), F.col("row"))).over(
        _file_order_window(_SPLIT_COLUMNS)
    )
    lines = _propagate_quote_state(
        coalesce_if_tiny(lines).withColumns(
            transitions | {"header_row": first_non_blank}
        ),
        _file_order_window(_SPLIT_COLUMNS),
    )
    records = (
        _merge_lines_within_splits(lines.withColumn("starts_open", F.lit(False)))
        if is_unsplit
        else _merge_lines_across_splits(keep(lines))
    )
    unclosed_quote_error = F.raise_error(
        F.concat(F.lit("a quote is never closed in "), "file")
    )
    return records.withColumn(
        "line", F.when(F.col("open"), unclosed_quote_error).otherwise(line)
    )


def _merge_lines_within_splits(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record that fall within the same input split."""
    is_open = F.when(F.col("starts_open"), F.col("if_open")).otherwise(
        F.col("if_closed")
    )
    is_continuation = F.coalesce(
        F.lag(is_open).over(_file_order_window(_SPLIT_COLUMNS)), "starts_open"
    )
    fragments = lines.withColumns(
        {"open": is_open, "continues": is_continuation}
    ).filter("NOT row <=> header_row")
    return _merge_continuations(fragments, _SPLIT_COLUMNS).filter(
        F.col("continues") | _is_non_blank(F.col("line"))
    )


def _merge_lines_across_splits(lines: DataFrame) -> DataFrame:
    """Merge multiline records that may span input splits, using one task per split.

    A split may start inside quotes, so both cases are precomputed and resolved here from one summary row per split.
    Only fragments of records that cross a split boundary are shuffled to a single task per file.
    """
    file_window = Window.partitionBy("file").orderBy("split_start")
    end_states = [
        F.max_by(name, "row").alias(name)
        for name in ("if_closed", "if_open", "header_row")
    ]
    start_states = _propagate_quote_state(
        lines.groupBy(*_SPLIT_COLUMNS).agg(*end_states), file_window
    ).select(
        *_SPLIT_COLUMNS,
        F.lag("if_closed", 1, False).over(file_window).alias("starts_open"),
        F.when(F.count("header_row").over(file_window) == 1, F.col("header_row")).alias(
            "header_row"
        ),
    )
    records = _merge_lines_within_splits(
        lines.drop("header_row").join(start_states, list(_SPLIT_COLUMNS))
    )
    is_complete = ~F.col("open") & ~F.col("continues")
    return records.filter(is_complete).union(
        _merge_continuations(records.filter(~is_complete), ["file"])
    )


def _file_order_window(partition_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(
        *_POSITION_COLUMNS[len(partition_by) :]
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-row quote state transitions into cumulative transitions over ``window``.

    ``if_closed`` and ``if_open`` say whether a row ends inside quotes for each starting state. A row preserves, toggles
    or resets the state, so the result is the last reset value combined with the parity of the toggles since then.
    """
    toggle_parity = (
        F.count_if(F.col("if_closed") & ~F.col("if_open")).over(window) % 2 == 1
    )
    reset_to = F.when(
        F.col("if_closed") == F.col("if_open"), F.col("if_open") != F.col("flipped")
    )
    states = df.withColumn("flipped", toggle_parity).withColumn(
        "set", F.last(reset_to, ignorenulls=True).over(window)
    )
    initial_states = {"if_closed": False, "if_open": True}
    end_states = {
        name: F.coalesce("set", F.lit(state)) != F.col("flipped")
        for name, state in initial_states.items()
    }
    return states.withColumns(end_states).drop("flipped", "set")


def _merge_continuations(
    fragments: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Append each fragment flagged as ``continues`` to the preceding fragment."""
    record_id = F.count_if(~F.col("continues")).over(_file_order_window(partition_by))
    parts = F.sort_array(
        F.collect_list(F.struct("split_start", "row", "continues", "open", "line"))
    ).alias("parts")
    records = (
        fragments.withColumn("record", record_id)
        .groupBy(*partition_by, "record")
        .agg(parts)
    )
    start_columns = [
        F.col("parts")[0][name].alias(name)
        for name in ("split_start", "row", "continues")
    ]
    line = F.array_join("parts.line", "\n").alias("line")
    return records.select(
        "file", *start_columns, F.element_at("parts.open", -1).alias("open"), line
    )
