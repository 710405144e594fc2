"""Export CSV reports, JSON run records and directories to fixed paths for users and downstream tools."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.sizing import estimated_bytes, split_bytes
from orderloom.sources.csv_files import write_csv
from orderloom.sources.files import Location
from orderloom.sources.scratch import ScratchSpace


class StagedFolder(Location):
    """A staging directory that replaces ``<root>/<name>`` after it has been written.

    Nothing is deleted. The previous output is moved under ``<root>/_replaced`` for the owner to restore or expire.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        root, version = root.rstrip("/"), uuid.uuid4().hex
        super().__init__(spark, f"{root}/_staged/{version}")
        self.target = Location(spark, f"{root}/{name}")
        self._replaced = Location(spark, f"{root}/_replaced/{version}/{name}")

    def move_into_place(self) -> None:
        if self.target.exists():
            self.target.rename_to(self._replaced)
        self.rename_to(self.target)


def export_csv(report: DataFrame, path: str) -> None:
    """Write an aggregated report to one CSV file, preserving order. Only the final rows are coalesced to one task."""
    _write_single_file(
        report.withColumn("_place", F.monotonically_increasing_id()), path
    )


def export_csv_of_any_size(report: DataFrame, path: str) -> None:
    """Export like :func:`export_csv`, but write a directory of ordered part files if too large for one task."""
    spark = report.sparkSession
    staged = StagedFolder(spark, *path.rsplit("/", 1))
    with ScratchSpace(spark) as scratch:
        indexed_df = scratch.keep(
            report.withColumn("_place", F.monotonically_increasing_id())
        )
        if estimated_bytes(indexed_df) <= split_bytes(spark):
            _write_single_file(indexed_df, staged.path)
        else:
            write_csv(indexed_df.orderBy("_place").drop("_place"), staged.path)
    staged.move_into_place()


def _write_single_file(indexed_df: DataFrame, path: str) -> None:
    spark = indexed_df.sparkSession
    with ScratchSpace(spark) as scratch:
        temp_dir = f"{scratch.root}/report"
        write_csv(
            indexed_df.coalesce(1).sortWithinPartitions("_place").drop("_place"),
            temp_dir,
        )
        (part_file,) = Location(spark, temp_dir).names("part-*")
        Location(spark, f"{temp_dir}/{part_file}").copy_to(Location(spark, path))


def export_json(spark: SparkSession, record: Mapping[str, Any], path: str) -> None:
    Location(spark, path).write_text(json.dumps(record, indent=2, default=str) + "\n")
