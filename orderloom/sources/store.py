"""A Parquet table store with atomic multi-table commits.

Each write goes to a new directory, ``<root>/<table>/<write id>``. A commit is a manifest, ``<root>/_commits/N.json``,
that lists the directories of every table and is published by a rename. Readers use the latest commit, so a failed job
leaves no visible changes and needs no recovery. Data is never modified or deleted in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.dedup import keep_last_arrival
from orderloom.sources.files import Location, MissingDatasetError
from orderloom.sources.tables import records_to_dataframe, write_parquet


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer committed first. The job can be retried."""


class TableStore:
    """A set of tables under one root directory. A table declared in ``schemas`` reads as empty until first written.

    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str] | None = None,
        **options: str,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or {})
        self.options = options

    def declaring(self, schemas: Mapping[str, str]) -> TableStore:
        """Return a view of this store in which the tables in ``schemas`` also read as empty until first written."""
        return TableStore(
            self.spark, self.root, {**schemas, **self.schemas}, **self.options
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self, self._latest_commit())

    def begin(self) -> Transaction:
        return Transaction(self, self._latest_commit())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return the stored rows."""
        with self.begin() as transaction:
            return transaction.replace(name, df)

    def _latest_commit(self) -> dict[str, Any]:
        filename = Location(self.spark, f"{self.root}/_commits").last_name("*.json")
        if filename is None:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(
            Location(self.spark, f"{self.root}/_commits/{filename}").read_text()
        )


class Snapshot:
    """A consistent view of a store at one version. ``notes`` holds small metadata values committed with the tables."""

    def __init__(self, store: TableStore, commit: dict[str, Any]):
        self.store = store
        self.spark = store.spark
        self.version: int = commit["version"]
        self.notes: dict[str, Any] = commit["notes"]
        self._tables: dict[str, dict[str, Any]] = commit["tables"]

    def names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def read(
        self, name: str, periods: Collection[str | None] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the partitions in ``periods``."""
        if self._keys(name):
            return self._latest(name).drop(*self._tables[name]["hidden"])
        return self.history(name, periods)

    def history(
        self, name: str, periods: Collection[str | None] | None = None
    ) -> DataFrame:
        """Read like :meth:`read`, including hidden columns and all row versions upserted since the last compaction."""
        if self.has(name):
            parts = [
                part
                for part in self._parts(name)
                if periods is None or part.get("period") in periods
            ]
            return self._scan(parts, self._tables[name]["schema"])
        if name in self.store.schemas:
            return self._scan([], self.store.schemas[name])
        raise MissingDatasetError(
            f"no table {name} has been published under {self.store.root}"
        )

    def periods(self, name: str) -> set[str | None]:
        """Return a table's period partition values. ``None`` represents unpartitioned rows."""
        return {part.get("period") for part in self._parts(name)}

    def written_rows(self, name: str) -> list[int | None]:
        """Return the row count of each write in a table, or ``None`` where no count was recorded."""
        return [part.get("rows") for part in self._parts(name)]

    def row_count(self, name: str) -> int:
        """Return a table's row count, using the counts recorded at write time when possible."""
        counts = self.written_rows(name)
        return (
            self.read(name).count()
            if None in counts or self._keys(name)
            else sum(counts)
        )

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet data, for external tools to read."""
        return [self._path(part) for part in self._parts(name)]

    def unused_folders(self) -> list[str]:
        """List the directories of replaced or uncommitted writes up to this version, for the owner to expire."""
        used = {
            "/".join(part.get("folder", "").split("/")[:2])
            for name in self._tables
            for part in self._parts(name)
        }
        writes = [
            (table, write_id)
            for table in Location(self.spark, self.store.root).names("[!_]*")
            for write_id in Location(self.spark, f"{self.store.root}/{table}").names(
                "v[0-9]*-*"
            )
        ]
        candidates = [
            f"{table}/{write_id}"
            for table, write_id in writes
            if int(write_id[1:].split("-")[0]) <= self.version
        ]
        return [
            f"{self.store.root}/{write_dir}"
            for write_dir in candidates
            if write_dir not in used
        ]

    def _keys(self, name: str) -> list[str]:
        return self._tables.get(name, {}).get("keys", [])

    def _latest(self, name: str) -> DataFrame:
        history_df = self.history(name)
        sequenced_df = history_df.withColumn(
            "seq", F.struct(*self._tables[name]["order"])
        )
        return keep_last_arrival(sequenced_df, *self._keys(name)).select(
            *history_df.columns
        )

    def _parts(self, name: str) -> list[dict[str, Any]]:
        return self._tables[name]["parts"] if self.has(name) else []

    def _path(self, part: dict[str, Any]) -> str:
        return part.get("external") or f"{self.store.root}/{part['folder']}"

    def _scan(self, parts: Sequence[dict[str, Any]], schema: str) -> DataFrame:
        if not parts:
            return records_to_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._path, parts))


class Transaction(Snapshot):
    """A pending version of a store. It reads its own writes; other readers see them only after :meth:`commit`.

    A ``with`` block commits if it exits without an exception. Different tables may be written from different threads.
    """

    def __init__(self, store: TableStore, commit: dict[str, Any]):
        super().__init__(store, commit)
        self.version += 1

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def append(
        self, name: str, df: DataFrame, audit_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows and return them as stored. ``audit_columns`` describe this write; later reads exclude them."""
        return self._write(name, df, self._parts(name), audit_columns)

    def replace(
        self, name: str, df: DataFrame, audit_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Write like :meth:`append`, but overwrite all existing rows."""
        return self._write(name, df, [], audit_columns)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hidden: Sequence[str] = (),
    ) -> None:
        """Upsert with merge-on-read: readers see the latest row per key by ``order_by``, without ``hidden`` columns."""
        self.append(name, df)
        self._tables[name] |= {
            "keys": list(keys),
            "order": list(order_by),
            "hidden": list(hidden),
        }

    def replace_periods(
        self,
        name: str,
        df: DataFrame,
        period: Column,
        audit_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the period partitions (e.g. months) present in ``df``, along with any unpartitioned rows.

        Other partitions are left untouched. Spark splits large partitions across tasks. Returns the rows as stored.
        """
        write_dir = self._new_folder(name)
        path = f"{self.store.root}/{write_dir}"
        write_parquet(
            df.withColumn("period", period).hint("rebalance", "period"),
            path,
            "period",
            **self.store.options,
        )
        periods = [
            child.removeprefix("period=")
            for child in Location(self.spark, path).names("period=*")
        ]
        retained_parts = [
            part
            for part in self._parts(name)
            if part.get("period") not in (None, *periods)
        ]
        new_parts = [
            {"folder": f"{write_dir}/period={value}", "period": value}
            for value in periods
        ]
        self._tables[name] = {
            "schema": _schema_ddl(df, audit_columns),
            "parts": retained_parts + new_parts,
        }
        return self.spark.read.schema(_schema_ddl(df)).parquet(
            path, recursiveFileLookup=True
        )

    def compact(self, name: str) -> None:
        """Compact small files and drop rows superseded by upserts. Period-partitioned tables need no compaction."""
        if self._keys(name):
            metadata = self._tables[name]
            self.replace(name, self._latest(name))
            self._tables[name] = metadata | self._tables[name]
        elif self.periods(name) <= {None}:
            self.replace(name, self.read(name).hint("rebalance"))

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet data as a table without copying it. The source data is never modified."""
        self._tables[name] = {
            "schema": _schema_ddl(self.spark.read.parquet(path)),
            "parts": [{"external": path}],
        }

    def commit(self) -> None:
        manifest = {
            "version": self.version,
            "tables": self._tables,
            "notes": self.notes,
        }
        temp_file = Location(
            self.spark, f"{self.store.root}/_commits/{uuid.uuid4().hex}.draft"
        )
        temp_file.write_text(json.dumps(manifest, indent=1))
        try:
            temp_file.rename_to(
                Location(
                    self.spark, f"{self.store.root}/_commits/{self.version:012d}.json"
                )
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {self.version} of {self.store.root} already exists"
            ) from error

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self.version:06d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_parts: list,
        audit_columns: Sequence[str],
    ) -> DataFrame:
        part = {"folder": self._new_folder(name)}
        observation = Observation()
        write_parquet(
            df.observe(observation, F.count("*").alias("rows")),
            self._path(part),
            **self.store.options,
        )
        part["rows"] = observation.get["rows"]
        self._tables[name] = {
            "schema": _schema_ddl(df, audit_columns),
            "parts": [*retained_parts, part],
        }
        return self._scan([part], _schema_ddl(df))


def _schema_ddl(df: DataFrame, exclude: Sequence[str] = ()) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in df.dtypes if name not in exclude
    )
