"""Data lake layout and helpers for inspecting Bronze files before processing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.parallel import run_concurrently
from orderloom.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from orderloom.sources.csv_files import read_csv
from orderloom.sources.files import Location
from orderloom.sources.landing import DeliveryPaths
from orderloom.sources.store import TableStore
from orderloom.sources.tables import DELTA_ENCODING_OPTIONS


class Lake:
    """A data lake rooted at a path or URI, with ``bronze``, ``silver`` and ``gold`` folders."""

    def __init__(
        self, spark: SparkSession, root: str, bronze: DeliveryPaths | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = bronze or DeliveryPaths.in_folder(self.path("bronze"))
        self.silver = TableStore(spark, self.path("silver"), **DELTA_ENCODING_OPTIONS)
        self.gold = TableStore(spark, self.path("gold"), **DELTA_ENCODING_OPTIONS)
        self.manifests = TableStore(spark, self.path("manifests"))

    def path(self, layer: str, dataset: str | None = None) -> str:
        return f"{self.root}/{layer}/{dataset}" if dataset else f"{self.root}/{layer}"

    def read_csv(self, layer: str, dataset: str, columns: Sequence[str]) -> DataFrame:
        return read_csv(self.spark, self.path(layer, f"{dataset}.csv"), columns)

    def read_dimensions(self) -> list[DataFrame]:
        """Read the Bronze customer and product dimensions with all columns as strings."""
        return run_concurrently(
            self.spark,
            lambda: read_csv(self.spark, self.bronze.customers, CUSTOMER_COLUMNS),
            lambda: read_csv(self.spark, self.bronze.products, PRODUCT_COLUMNS),
        )

    def list_files(self, layer: str) -> DataFrame:
        """Recursively list the ``path`` and ``size`` of a layer's non-empty, non-hidden files without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files = reader.load(Location(self.spark, self.path(layer)).require())
        return files.select("path", F.col("length").alias("size")).filter(
            F.col("size") > 0
        )

    def publish_manifest(self, layer: str) -> DataFrame:
        return self.manifests.publish(f"{layer}_files", self.list_files(layer))


def preview(df: DataFrame, id_column: str) -> DataFrame:
    """Return the row count and the ``seq`` and id of the first record in file order, in a single pass."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.min("seq").alias("first_seq"),
        F.min_by(id_column, "seq").alias("first_id"),
    )
