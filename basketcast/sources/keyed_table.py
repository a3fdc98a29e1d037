"""A Parquet table with upsert support, for clusters without a table format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import regexp_extract, row_number

from basketcast.sources.files import Folder

VERSIONS_PER_SNAPSHOT = 16


class KeyedTable:
    """A merge-on-read table with a unique key, stored as versioned change directories.

    An upsert writes only the changed rows, to a directory that becomes visible once committed.
    Upserts are therefore atomic and idempotent per version. Reads return the latest row per key,
    and periodic snapshots limit the number of directories to scan.

    Nothing is deleted. Directories older than the latest snapshot are left to a retention policy.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        snapshots: int = VERSIONS_PER_SNAPSHOT,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.snapshots = snapshots

    def versions(self) -> list[int]:
        """List the active versions: the latest snapshot and all subsequent changes."""
        return [version for version, _ in self._live_folders()]

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Write new and updated rows, one per key. `version` must exceed all previous versions."""
        (self.folder / f"changes/version={version}").store_once(changes)
        active_versions = self.versions()
        if len(active_versions) > self.snapshots:
            (self.folder / f"snapshots/version={active_versions[-1]}").store_once(
                self.read()
            )

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the latest row per key, optionally selecting only the keys and `columns`."""
        paths = [folder.path for _, folder in self._live_folders()]
        if not paths:
            raise ValueError(f"nothing has been stored in {self.folder.path}")
        base = self.folder.spark.read.parquet(paths[0])
        output_cols = base.columns if columns is None else [*self.keys, *columns]
        if len(paths) == 1:
            return base.select(*output_cols)

        # Each key has at most one row per version, so the window has no data skew.
        version = regexp_extract("_metadata.file_path", r"/version=(\d+)/[^/]*$", 1)
        window = Window.partitionBy(*self.keys).orderBy(version.cast("bigint").desc())
        changes = self.folder.spark.read.schema(base.schema).parquet(*paths[1:])
        latest = changes.withColumn("_age", row_number().over(window)).filter(
            "_age = 1"
        )
        # When few keys have changed, Spark broadcasts them and avoids shuffling the base table.
        join_cond = [base[key].eqNullSafe(changes[key]) for key in self.keys]
        return (
            base.join(changes, join_cond, "anti")
            .select(*output_cols)
            .union(latest.select(*output_cols))
        )

    def _live_folders(self) -> list[tuple[int, Folder]]:
        snapshot = (self.folder / "snapshots").finished_parts("version")[-1:]
        snapshot_version = snapshot[0][0] if snapshot else -1
        return snapshot + (self.folder / "changes").finished_parts(
            "version", snapshot_version
        )
