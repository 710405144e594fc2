"""Replay a stored table through a streaming job, simulating the file deliveries of a live feed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import batched, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.parallel import run_concurrently
from orderloom.sources.files import Location
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.tables import write_parquet

_LOWEST_SEQ, _HIGHEST_SEQ = -(2**63), 2**63 - 1


def stream_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the Parquet files under a folder using the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def backfill(
    df: DataFrame,
    build_writer: Callable[[str], DataStreamWriter],
    write_delivery: Callable[[DataFrame, str], None] = write_parquet,
    num_deliveries: int = 3,
    deliveries_per_run: int = 2,
) -> None:
    """Deliver rows in ``seq`` order to the folder passed to ``build_writer``, waiting for each delivery to be processed.

    ``write_delivery`` stages a delivery's files, which are then published with a single rename so that they are never
    split across micro-batches. The query stops after every ``deliveries_per_run`` deliveries and resumes from its
    checkpoint, like a scheduled job.
    """
    spark = df.sparkSession
    with ScratchSpace(spark) as staging, ScratchSpace(spark) as landing:
        chunks = {
            f"{index:06d}": chunk
            for index, chunk in enumerate(_split_by_seq(df, num_deliveries))
        }
        run_concurrently(
            spark,
            *[
                partial(write_delivery, chunk, f"{staging.root}/{name}")
                for name, chunk in chunks.items()
            ],
        )
        for names in batched(chunks, deliveries_per_run):
            query = build_writer(landing.root).start()
            try:
                for name in names:
                    Location(spark, f"{staging.root}/{name}").rename_to(
                        Location(spark, f"{landing.root}/{name}")
                    )
                    _wait_for_batch(query)
            finally:
                query.stop()


def _split_by_seq(df: DataFrame, num_chunks: int) -> list[DataFrame]:
    quantiles = df.approxQuantile(
        "seq", [step / num_chunks for step in range(1, num_chunks)], 0.01
    )
    bounds = [
        _LOWEST_SEQ - 1,
        *sorted(
            {min(int(bound), _HIGHEST_SEQ) for bound in quantiles} | {_HIGHEST_SEQ}
        ),
    ]
    return [
        df.filter(F.col("seq").between(low + 1, high)) for low, high in pairwise(bounds)
    ]


def _wait_for_batch(query: StreamingQuery) -> None:
    # Wait twice: the first call may return based on a file listing that started before the delivery landed.
    query.processAllAvailable()
    query.processAllAvailable()
