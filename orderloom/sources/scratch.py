"""Scratch storage in the cluster's shared checkpoint directory. Data written there survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import TemporaryFolder
from orderloom.sources.tables import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session can do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch files created in the block on exit. Write or collect job results inside the block."""
    with ExitStack() as stack:
        stack.callback(_SCOPE.reset, _SCOPE.set(stack))
        yield


class ScratchSpace:
    """A new scratch directory, deleted when its ``with`` block, its scratch scope or the application exits."""

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(
            spark, f"{get_checkpoint_dir(spark)}/orderloom-{uuid.uuid4().hex}"
        )
        self.root = self._folder.path
        if scope := _SCOPE.get():
            scope.push(self)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def keep(self, frame: DataFrame, **options: str) -> DataFrame:
        """Materialize a DataFrame as Parquet using ``options`` and read it back, with no lineage and a known size."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        write_parquet(frame, path, **options)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)


def new_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the :func:`scratch_scope` or the application exits."""
    return ScratchSpace(spark).root


def keep(frame: DataFrame) -> DataFrame:
    """Materialize with :meth:`ScratchSpace.keep`, retaining the files so the caller's lazy result can read them."""
    return ScratchSpace(frame.sparkSession).keep(frame)
