"""Load CSV seed files into typed tables using schema inference."""

from __future__ import annotations

from functools import partial

from orderloom.parallel import run_concurrently
from orderloom.quality.profiling import with_inferred_types
from orderloom.sources.csv_files import empty_as_null, read_csv
from orderloom.sources.files import Location
from orderloom.sources.store import TableStore, Transaction


def load_seeds(store: TableStore, seed_dir: str) -> list[str]:
    """Overwrite one table per ``<name>.csv`` in ``seed_dir`` in a single commit, and return the table names.

    Column types are inferred from all values, without sampling. Empty strings become null.
    """
    files = Location(store.spark, Location(store.spark, seed_dir).require()).names(
        "*.csv"
    )
    table_names = [file.removesuffix(".csv") for file in files]
    with store.begin() as txn:
        run_concurrently(
            store.spark,
            *[
                partial(_load_seed, txn, name, f"{seed_dir}/{name}.csv")
                for name in table_names
            ],
        )
    return table_names


def _load_seed(change: Transaction, name: str, path: str) -> None:
    change.replace(
        name, with_inferred_types(empty_as_null(read_csv(change.spark, path)))
    )
