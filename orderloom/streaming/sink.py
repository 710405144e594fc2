"""An exactly-once sink that writes each micro-batch to a table store in a single commit."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from orderloom.sources.store import TableStore, Transaction

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class BatchRejectedError(Exception):
    """Raised by a batch function to abort the batch's transaction without stopping the stream."""


def commit_each_batch(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[Transaction, DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer, ready to ``start``, that commits each micro-batch and checkpoints under the store's root.

    The batch id is committed atomically with the batch's writes. If the stream fails between that commit and its own
    checkpoint, Spark replays the batch and the sink skips it.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        # Key by query id: a new checkpoint resets the batch ids and also generates a new query id.
        last_batch_key = (
            f"stream.{store.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}"
        )
        txn = store.begin()
        if batch_id <= txn.notes.get(last_batch_key, -1):
            # Consume the batch anyway: a stateful stream only saves state for batches that have been read.
            batch_df.write.format("noop").mode("append").save()
            return
        txn.notes[last_batch_key] = batch_id
        with suppress(BatchRejectedError), txn:
            process_batch(txn, batch_df, batch_id)

    return stream.writeStream.foreachBatch(commit_once).option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )
