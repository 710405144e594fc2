from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderloom.parallel import run_concurrently
from orderloom.sources.exports import export_csv_of_any_size
from orderloom.sources.files import MissingDatasetError
from orderloom.sources.scratch import (
    ScratchSpace,
    new_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from orderloom.sources.store import ConcurrentCommitError, TableStore
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"file:{tmp_path}/a store", {"declared": "id bigint"})


def test_only_declared_tables_are_readable_before_first_write(store):
    assert (
        store.read("declared").dtypes == [("id", "bigint")]
        and store.read("declared").isEmpty()
    )
    with pytest.raises(MissingDatasetError):
        store.read("other")


def test_commit_is_atomic_and_preserves_snapshot_isolation(spark, store):
    store.publish("first", spark.range(1))
    old_snapshot = store.snapshot()
    with store.begin() as txn:
        txn.replace("first", spark.range(5, 7))
        txn.append("second", spark.range(3))
        assert txn.row_count("first") == 2
        assert store.snapshot().names() == ["first"]
    assert (
        collect_sorted_rows(store.read("first")) == [(5,), (6,)]
        and store.read("second").count() == 3
    )
    assert collect_sorted_rows(old_snapshot.read("first")) == [(0,)]
    assert store.snapshot().unused_folders() == old_snapshot.folders("first")


def test_exception_aborts_transaction(spark, store):
    with pytest.raises(ZeroDivisionError), store.begin() as txn:
        txn.append("declared", spark.range(3))
        txn.notes["ratio"] = 1 / 0
    assert store.snapshot().version == 0 and store.read("declared").isEmpty()


def test_second_concurrent_commit_is_rejected(spark, store):
    stale_txn = store.begin()
    stale_txn.append("declared", spark.range(9))
    assert store.snapshot().unused_folders() == []
    store.publish("declared", spark.range(2))
    with pytest.raises(ConcurrentCommitError):
        stale_txn.commit()
    assert store.read("declared").count() == 2


def test_replace_periods_does_not_rewrite_other_partitions(spark, store):
    def overwrite_partitions(rows):
        with store.begin() as txn:
            txn.replace_periods(
                "report",
                make_df(spark, "month string, amount int", rows),
                F.col("month"),
            )
        return store.snapshot().folders("report")

    january_dir, _ = overwrite_partitions([("2026-01", 1), ("2026-02", 2)])
    assert overwrite_partitions([("2026-02", 20), ("2026-03", 3)])[0] == january_dir
    assert collect_sorted_rows(store.read("report")) == [
        ("2026-01", 1),
        ("2026-02", 20),
        ("2026-03", 3),
    ]


def test_compaction_merges_all_rows_into_one_directory(spark, store):
    for start in range(3):
        with store.begin() as txn:
            txn.append("declared", spark.range(start, start + 1))
    with store.begin() as txn:
        txn.compact("declared")
    assert len(store.snapshot().folders("declared")) == 1 and collect_sorted_rows(
        store.read("declared")
    ) == [(0,), (1,), (2,)]


def test_registered_external_data_is_read_in_place(spark, store, tmp_path):
    source_dir = tmp_path / "source"
    spark.range(4).write.parquet(str(source_dir))
    files = sorted(source_dir.iterdir())
    with store.begin() as txn:
        txn.adopt("declared", str(source_dir))
        txn.append("declared", spark.range(4, 6))
    assert (
        store.snapshot().row_count("declared") == 6
        and sorted(source_dir.iterdir()) == files
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    with ScratchSpace(spark) as other_scratch:
        with ScratchSpace(spark) as scratch:
            assert (
                scratch.root.startswith(f"{checkpoint_dir}/")
                and scratch.keep(spark.range(3)).count() == 3
            )
        assert not Path(scratch.root.removeprefix("file:")).exists()
        assert Path(other_scratch.root.removeprefix("file:")).exists()


def test_scratch_scope_removes_only_directories_created_by_its_jobs(spark):
    existing_dir = new_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            new_folder(spark),
            *run_concurrently(spark, lambda: new_folder(spark)),
        ]
    dirs_exist = [
        Path(path.removeprefix("file:")).exists()
        for path in (existing_dir, *scoped_dirs, new_folder(spark))
    ]
    assert dirs_exist == [True, False, False, True]


def test_large_report_is_exported_as_ordered_part_files(spark, configure, tmp_path):
    export_csv_of_any_size(spark.range(2), f"{tmp_path}/report.csv")
    assert (tmp_path / "report.csv").read_text() == "id\n0\n1\n"
    configure("spark.sql.files.maxPartitionBytes", "5000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    export_csv_of_any_size(spark.range(3000), f"{tmp_path}/report.csv")
    parts = [
        part.read_text().split()[1:]
        for part in sorted((tmp_path / "report.csv").glob("*.csv"))
    ]
    assert len(parts) > 1 and sum(parts, []) == list(map(str, range(3000)))
