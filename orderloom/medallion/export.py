"""Export published datasets to fixed paths, where a standard Parquet reader sees only the latest version."""

from __future__ import annotations

from functools import partial

from orderloom.medallion.gold import FACT, MARTS
from orderloom.medallion.lake import Lake
from orderloom.medallion.silver import CLEAN_ORDERS
from orderloom.parallel import run_concurrently
from orderloom.sources.exports import StagedFolder
from orderloom.sources.files import Location
from orderloom.sources.store import Snapshot
from orderloom.sources.tables import write_parquet

# Maps each export path to its source layer and dataset.
EXPORTS = {
    f"{layer}/{name}.parquet": (layer, name)
    for layer, names in {"silver": [CLEAN_ORDERS], "gold": [FACT, *MARTS]}.items()
    for name in names
}
_ORIGIN_FILE = "_origin"


def export_lake(lake: Lake, target_root: str) -> list[str]:
    """Refresh the :data:`EXPORTS` under ``target_root`` (a path or URI) and return the paths that changed.

    Datasets that are unpublished, or have not been republished since their last export, are skipped. All exports are
    staged before any is moved into place.
    """
    snapshots = {"silver": lake.silver.snapshot(), "gold": lake.gold.snapshot()}
    export_tasks = [
        partial(_stage_export, snapshots[layer], name, target_root, path)
        for path, (layer, name) in EXPORTS.items()
    ]
    staged = {
        path: folder
        for path, folder in zip(EXPORTS, run_concurrently(lake.spark, *export_tasks))
        if folder
    }
    for folder in staged.values():
        folder.move_into_place()
    return list(staged)


def _stage_export(
    layer: Snapshot, name: str, target_root: str, path: str
) -> StagedFolder | None:
    folder = StagedFolder(layer.spark, target_root, path)
    origin = "\n".join(layer.folders(name))
    origin_file = Location(layer.spark, f"{folder.target.path}/{_ORIGIN_FILE}")
    if not layer.has(name) or (
        origin_file.exists() and origin_file.read_text() == origin
    ):
        return None
    write_parquet(layer.read(name), folder.path, **layer.store.options)
    Location(layer.spark, f"{folder.path}/{_ORIGIN_FILE}").write_text(origin)
    return folder
