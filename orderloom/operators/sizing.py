"""Size-based partitioning and broadcast decisions. Sizes are optimiser estimates, so they trigger no Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import shuffle_partitions

_MIN_TASK_BYTES = 128 * 1024
_SMALL_BYTES_PER_CORE = 2 * 1024 * 1024
_TINY_BYTES = 1024 * 1024


def estimated_bytes(frame: DataFrame) -> int:
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def split_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether a frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def task_count(frame: DataFrame) -> int:
    """Return the task count for stages that Spark cannot coalesce at run time.

    The count scales with input size up to the number of shuffle partitions, but is at least one per core.
    """
    spark = frame.sparkSession
    tasks_by_size = min(
        estimated_bytes(frame) // split_bytes(spark), shuffle_partitions(spark)
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split, before expensive per-row work. Large inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    is_small = 2 * _MIN_TASK_BYTES <= size_bytes < cores * _SMALL_BYTES_PER_CORE
    return df.repartition(min(cores, size_bytes // _MIN_TASK_BYTES)) if is_small else df


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a broadcastable input of at most 1 MiB to one partition, so that grouping it needs no shuffle."""
    return (
        df.coalesce(1)
        if estimated_bytes(df) <= _TINY_BYTES and fits_broadcast(df)
        else df
    )
