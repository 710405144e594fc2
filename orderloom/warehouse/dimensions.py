"""Upsert the customer and product feeds into their dimension tables."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import read_money
from orderloom.operators.upsert import upsert
from orderloom.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from orderloom.sources.csv_files import read_csv_in_order
from orderloom.sources.files import Location
from orderloom.sources.store import Transaction


@dataclass(frozen=True)
class Dimension:
    table: str
    key: str
    columns: tuple[str, ...]
    money_columns: tuple[str, ...] = ()

    def typed(self, feed: DataFrame) -> DataFrame:
        """Parse the feed's money columns from strings. Unparseable amounts become null."""
        return feed.withColumns(
            {name: read_money(F.col(name)) for name in self.money_columns}
        )

    def merge(self, txn: Transaction, feed: DataFrame) -> DataFrame:
        """Upsert the feed and overwrite the table. Return the merged rows, each with its ``action``."""
        merged_df = upsert(txn.read(self.table), self.typed(feed), self.key)
        return txn.replace(self.table, merged_df, audit_columns=["action"])

    def merge_files(self, txn: Transaction, path: str) -> None:
        """Upsert CSV files, skipping the merge if neither they nor the table have changed since they were applied."""
        location = Location(txn.spark, path)
        location.require()
        fingerprint_key = f"{self.table}.files"
        fingerprint = hashlib.sha256(
            repr(location.file_versions()).encode()
        ).hexdigest()
        if txn.notes.get(fingerprint_key) != [fingerprint, txn.folders(self.table)]:
            self.merge(txn, read_csv_in_order(txn.spark, path, self.columns))
            txn.notes[fingerprint_key] = [fingerprint, txn.folders(self.table)]


CUSTOMERS = Dimension("dim_customer", "customer_id", CUSTOMER_COLUMNS)
PRODUCTS = Dimension(
    "dim_product", "product_id", PRODUCT_COLUMNS, money_columns=("unit_cost",)
)
