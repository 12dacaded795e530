"""A Parquet table that supports atomic merges by key without requiring a table format."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lexigrade.runtime.storage import NewTable, create_marker, glob_paths

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table of versioned change batches, reduced to one row per key by ``combine``.

    ``combine`` must be an aggregation that can be reapplied to its own output, such as a sum or the latest
    row per key. Each merge writes only its changes, to a new directory that becomes visible once its commit
    marker exists, so an interrupted write leaves the previous version readable. Every ``snapshot_every``
    merges the table is compacted into a full snapshot, so a read never scans more than that many directories.

    On each snapshot, this instance deletes its own directories that the previous snapshot had already superseded,
    which gives readers a full snapshot cycle to finish. Directories written by other runs are never deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 32
    _written: dict[int, NewTable] = field(default_factory=dict, init=False, repr=False)

    def merge(self, changes: DataFrame, version: int | None = None) -> bool:
        """Commit ``changes`` as a new version, or return False if the table is already at or past ``version``."""
        live_folders = self._live_folders()
        latest_version = max(live_folders, default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return False
        commit_type = "changes"
        if len(live_folders) >= self.snapshot_every:
            commit_type = "snapshot"
            changes = changes.unionByName(self._load(live_folders))
        folder = f"{self.path}/{version}.{uuid.uuid4().hex[:8]}.{commit_type}"
        self._written[version] = NewTable(self.combine(changes), folder)
        create_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")
        if commit_type == "snapshot":
            for expired_version in [v for v in self._written if v < min(live_folders)]:
                self._written.pop(expired_version).delete()
        return True

    def read(self) -> DataFrame:
        live_folders = self._live_folders()
        return (
            self.combine(self._load(live_folders))
            if len(live_folders) > 1
            else self._load(live_folders)
        )

    def _load(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders.values())

    def _live_folders(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and all later commits, keyed by version."""
        markers = glob_paths(self.spark, f"{self.path}/*/{_COMMIT_MARKER}")
        folders = (marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers)
        committed = {
            int(folder.rsplit("/", 1)[1].split(".")[0]): folder for folder in folders
        }
        snapshot_version = max(
            (
                version
                for version, folder in committed.items()
                if folder.endswith(".snapshot")
            ),
            default=0,
        )
        return {
            version: folder
            for version, folder in committed.items()
            if version >= snapshot_version
        }
