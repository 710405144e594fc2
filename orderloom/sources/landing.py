"""Write tables as landing files for the pipelines to read. Rows are unchanged and written in ``seq`` order."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.parallel import run_concurrently
from orderloom.schemas import CUSTOMER_COLUMNS, EVENT_FIELDS, PRODUCT_COLUMNS
from orderloom.session import shuffle_partitions
from orderloom.sources.csv_files import write_csv
from orderloom.sources.files import Location

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in partition order.
_MAX_FILES = 100_000
# Gzip files are not splittable, so limit the number of records per file.
_GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}


@dataclass(frozen=True)
class DeliveryPaths:
    """Input paths for a pipeline. Each path is a file or a directory of files."""

    events: str
    customers: str
    products: str

    @classmethod
    def in_folder(cls, directory: str) -> DeliveryPaths:
        return cls(
            f"{directory}/events.jsonl",
            f"{directory}/customers.csv",
            f"{directory}/products.csv",
        )


def sort_by_arrival(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Sort globally by ``leading_columns``, then ``seq``. Return ``df`` unchanged if it has no ``seq`` column."""
    if "seq" not in df.columns:
        return df
    if shuffle_partitions(df.sparkSession) > _MAX_FILES:
        return df.repartitionByRange(
            _MAX_FILES, *leading_columns, "seq"
        ).sortWithinPartitions(*leading_columns, "seq")
    return df.orderBy(*leading_columns, "seq")


def to_json_lines(events: DataFrame) -> DataFrame:
    """Serialize typed events as JSON Lines in arrival order."""
    return sort_by_arrival(events).select(
        F.to_json(F.struct(*EVENT_FIELDS)).alias("line")
    )


def land_lines(lines: DataFrame, path: str, compressed: bool = False) -> None:
    sort_by_arrival(lines).select("line").write.options(
        **(_GZIP_WRITE_OPTIONS if compressed else {})
    ).text(path)


def land_batches(lines: DataFrame, path: str) -> dict[int, str]:
    """Write lines partitioned by ``batch_no`` and return each batch's directory in ascending batch order."""
    sort_by_arrival(lines, "batch_no").select("batch_no", "line").write.partitionBy(
        "batch_no"
    ).text(path)
    partition_dirs = Location(lines.sparkSession, path).names("batch_no=*")
    return dict(
        sorted(
            (int(name.removeprefix("batch_no=")), f"{path}/{name}")
            for name in partition_dirs
        )
    )


def land_dimensions(
    customers: DataFrame, products: DataFrame, paths: DeliveryPaths
) -> None:
    run_concurrently(
        customers.sparkSession,
        lambda: write_csv(
            sort_by_arrival(customers).select(*CUSTOMER_COLUMNS), paths.customers
        ),
        lambda: write_csv(
            sort_by_arrival(products).select(*PRODUCT_COLUMNS), paths.products
        ),
    )


def land_delivery(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    landing_dir: str,
    compressed: bool = False,
) -> DeliveryPaths:
    """Write event lines (optionally gzipped) and both dimensions to ``landing_dir``. Fail if any already exist."""
    paths = DeliveryPaths.in_folder(landing_dir)
    for path in astuple(paths):
        if Location(lines.sparkSession, path).exists():
            raise FileExistsError(f"{path} already exists")
    run_concurrently(
        lines.sparkSession,
        lambda: land_lines(lines, paths.events, compressed),
        lambda: land_dimensions(customers, products, paths),
    )
    return paths
