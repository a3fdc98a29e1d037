"""Metadata files and commit markers on any file system configured for Spark."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

DONE_MARKER = "_DONE"


class Folder:
    """A directory on HDFS, an object store or local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding markers and hidden files."""
        fs, path = self._locate("")
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def own(self) -> str:
        """Reserve and return the output path, raising if it exists and is not owned by this package.

        A hidden marker in the parent directory records ownership. Only marked directories are
        overwritten, so a misconfigured output path cannot destroy an input table.
        """
        parent_path, _, name = self.path.rpartition("/")
        parent = Folder(self.spark, parent_path)
        marker = f".basketcast.{name}"
        if not parent.has(marker):
            if parent.has(name):
                raise FileExistsError(
                    f"{self.path} exists and is not a result of this package"
                )
            parent._touch(marker)
        return self.path

    def is_done(self) -> bool:
        """Return whether the commit marker exists, indicating a completed write."""
        return self.has(DONE_MARKER)

    def finished_parts(self, key: str, after: int = -1) -> list[tuple[int, "Folder"]]:
        """List committed `<key>=<number>` partitions numbered above `after`, in ascending order."""
        names = [name for name in self.names() if name.startswith(f"{key}=")]
        numbers = sorted(int(name.partition("=")[2]) for name in names)
        partitions = [
            (number, self / f"{key}={number}") for number in numbers if number > after
        ]
        return [
            (number, partition)
            for number, partition in partitions
            if partition.is_done()
        ]

    def fill_once(self, write_fn: Callable[[str], None]) -> "Folder":
        """Call `write_fn(path)` and create the commit marker, unless already committed."""
        if not self.is_done():
            write_fn(self.own())
            self._touch(DONE_MARKER)
        return self

    def store_once(self, df: DataFrame) -> "Folder":
        """Write a DataFrame to this directory as Parquet, unless already committed."""
        return self.fill_once(lambda path: df.write.parquet(path, mode="overwrite"))

    def rows(self) -> DataFrame:
        """Read the directory as a Parquet table."""
        return self.spark.read.parquet(self.path)

    def write_json(self, name: str, value: Any) -> None:
        """Create a small JSON file via a temp file and rename, so it is never partially written."""
        fs, target_path = self._locate(name)
        if fs.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        _, temp_path = self._locate(f"_{name}.draft")
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.rename(f"_{name}.draft", name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a newly written file to its final name."""
        fs, path = self._locate(name)
        if not fs.rename(path, self._locate(new_name)[1]):
            raise OSError(f"could not write {self.path}/{new_name}")

    def read_json(self, name: str) -> Any:
        """Read a file written by `write_json`."""
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def json_once(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        """Return the value cached in a JSON file, computing and writing it first if missing."""
        if not self.has(name):
            self.write_json(name, compute_fn())
        return self.read_json(name)

    def claim(self, settings: dict[str, Any]) -> None:
        """Record the job settings and raise on a mismatch, so no other job resumes from here."""
        stored_settings = self.json_once("_settings.json", lambda: settings)
        if stored_settings != json.loads(json.dumps(settings)):
            raise ValueError(
                f"{self.path} holds the work of a job with other settings: {stored_settings}"
            )

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time, which determines its processing order in a file stream."""
        fs, path = self._locate(name)
        fs.setTimes(path, mtime_ms, -1)

    def _touch(self, name: str) -> None:
        fs, path = self._locate(name)
        fs.create(path).close()

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
