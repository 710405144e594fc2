"""Read text files in parallel while preserving line order.

Files are ordered by path, or by arrival time when streaming. At most one row per file or file split is collected to
the driver, which is metadata that Spark already needs to plan the scan.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.sizing import fits_broadcast, coalesce_if_tiny
from orderloom.sources.files import Location
from orderloom.sources.scratch import ScratchSpace

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_SCHEME = "^[a-zA-Z0-9+.-]+:/+"
# Part files written by the same Spark job share that job's id.
_PART_FILE = re.compile(r"/part-[0-9]+-([0-9a-f-]{36})[^/]*$")
_MAX_INLINED_KEYS = 32


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def scan_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-delimited ``line`` of a file or folder, with its source ``file`` and ``split_start``."""
    return _with_file_metadata(
        spark.read.options(**_READ_OPTIONS).text(Location(spark, path).require())
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`scan_raw_lines`, but also handle CRLF line endings."""
    return scan_raw_lines(spark, path).withColumn(
        "line", strip_carriage_return(F.col("line"))
    )


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream a folder's files like :func:`scan_lines`, adding each file's modification time as ``arrived``.

    Each micro-batch reads the ``max_files`` oldest files and defers the rest. Spark selects them by modification time
    only, so when a limit is set, order-sensitive files must have ascending modification times.
    """
    limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
    text_df = spark.readStream.options(**_READ_OPTIONS, **limit_options).text(
        Location(spark, folder).require()
    )
    lines = _with_file_metadata(
        text_df, F.unix_micros("_metadata.file_modification_time").alias("arrived")
    )
    return lines.withColumn("line", strip_carriage_return(F.col("line")))


def _with_file_metadata(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    file = F.col("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    return text_df.select(
        F.col("value").alias("line"),
        file.alias("file"),
        split_start.alias("split_start"),
        *extra_columns,
    )


def with_file_order_seq(scan_df: DataFrame) -> DataFrame:
    """Replace ``file`` and ``split_start`` with a three-field ``seq`` struct that sorts in file order, in one pass."""
    files = sorted(re.sub(_SCHEME, "", file) for file in scan_df.inputFiles())
    indexed_df = scan_df.withColumn("_row", F.monotonically_increasing_id())
    path = F.btrim(F.substr("file", F.instr("file", ":") + 1), F.lit("/"))
    ranked_df = _with_lookup_columns(
        indexed_df,
        path,
        {file: {"_rank": rank} for rank, file in enumerate(files or [""])},
    )
    rank = F.coalesce(
        "_rank",
        F.raise_error(F.concat(F.lit("read a file that was not listed: "), "file")),
    )
    position = F.struct(rank.alias("file"), "split_start", F.col("_row").alias("row"))
    return ranked_df.withColumn("seq", position).drop(
        "file", "split_start", "_rank", "_row"
    )


def with_row_numbers(scan_df: DataFrame) -> DataFrame:
    """Replace ``file`` and ``split_start`` with ``seq``, a 1-based row number."""
    return with_source_line_numbers(scan_df, ScratchSpace(scan_df.sparkSession)).drop(
        "source", "line_no"
    )


def with_source_line_numbers(scan_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Materialize a scan, or a one-row-per-line projection of it, and add ``seq``, ``source`` and ``line_no``.

    ``seq`` numbers all rows from 1, and ``line_no`` numbers them within a source: a single file, or all part files
    written by one Spark job. Part files can finish in any order, so they share the latest arrival time and are ordered
    by path. The text is read once, and the lines are not shuffled.
    """
    is_stream = "arrived" in scan_df.columns
    metadata_columns = ["file", "split_start", "arrived"]
    timestamped_df = scan_df if is_stream else scan_df.withColumn("arrived", F.lit(0))
    split_id = F.xxhash64("file", "split_start")
    indexed_df = scratch.keep(
        timestamped_df.withColumns(
            {"_split": split_id, "_row": F.monotonically_increasing_id()}
        )
    )
    by_split = coalesce_if_tiny(
        indexed_df.select(*metadata_columns, "_split", "_row")
    ).groupBy(*metadata_columns, "_split")
    splits = by_split.agg(
        F.min("_row").alias("first"), F.count("*").alias("size")
    ).collect()

    source_by_file = {
        row.file: _PART_FILE.sub(r"/part-*-\1*", row.file) for row in splits
    }
    arrival_times = defaultdict(int)
    for row in splits:
        arrival_times[source_by_file[row.file]] = max(
            arrival_times[source_by_file[row.file]], row.arrived
        )
    offsets = {}
    total_rows = 0
    rows_per_source = Counter()
    for row in sorted(
        splits,
        key=lambda row: (
            arrival_times[source_by_file[row.file]],
            row.file,
            row.split_start,
        ),
    ):
        source = source_by_file[row.file]
        offset = 1 - row.first
        offsets[row["_split"]] = {
            "source": source,
            "seq": total_rows + offset,
            "line_no": rows_per_source[source] + offset,
        }
        total_rows += row.size
        rows_per_source[source] += row.size

    offset_df = _with_lookup_columns(
        indexed_df,
        F.col("_split"),
        offsets or {0: {"source": "", "seq": 0, "line_no": 0}},
    )
    seq, line_no = (
        (F.col("_row") + F.col(name)).alias(name) for name in ("seq", "line_no")
    )
    return offset_df.select(
        seq,
        *[name for name in scan_df.columns if name not in metadata_columns],
        "source",
        line_no,
    )


def _with_lookup_columns(
    df: DataFrame, key: Column, records_by_key: Mapping[str | int, Mapping]
) -> DataFrame:
    """Add columns by looking up each row's key in ``records_by_key``. Small mappings are inlined to avoid a join."""
    if len(records_by_key) <= _MAX_INLINED_KEYS:
        column_names = next(iter(records_by_key.values()))
        cases = {
            name: [
                F.when(key == lookup_key, record[name])
                for lookup_key, record in records_by_key.items()
            ]
            for name in column_names
        }
        return df.withColumns(
            {name: F.coalesce(*branches) for name, branches in cases.items()}
        )
    arrow_table = pa.Table.from_pylist(
        [
            {"_key": lookup_key, **record}
            for lookup_key, record in records_by_key.items()
        ]
    )
    lookup_df = df.sparkSession.createDataFrame(arrow_table)
    return df.join(
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df,
        key == F.col("_key"),
        "left",
    ).drop("_key")
