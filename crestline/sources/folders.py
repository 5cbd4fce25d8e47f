"""Path utilities for any Hadoop-compatible file system. None of them deletes files."""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_OWNER_MARKER = "_crestline"


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self.resolve()
        return fs.getFileStatus(path).isDirectory()

    def make_folder(self) -> None:
        fs, path = self.resolve()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def numbers(self, column: str) -> list[int]:
        """Return the integer values of entries named ``column=value``, in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )

    def move_to(self, target: Location) -> None:
        fs, path = self.resolve()
        if not fs.rename(path, target.resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        fs, path = self.resolve()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Notebook:
    """A store for a small JSON value that survives a crash, even during a write.

    Writes alternate between two files. Reads return the latest version that is valid JSON.
    """

    folder: Location

    def read(self) -> dict | None:
        """Return the most recently written value, if any."""
        return self._latest()[1]

    def write(self, value: dict | None) -> None:
        version = self._latest()[0] + 1
        (self.folder / f"{version % 2}.json").write_text(json.dumps([version, value]))

    def _latest(self) -> list:
        snapshots = [[0, None]]
        for name in self.folder.names():
            with suppress(json.JSONDecodeError):
                snapshots.append(json.loads((self.folder / name).read_text()))
        return max(snapshots, key=lambda snapshot: snapshot[0])


def claim_output_folder(
    spark: SparkSession, path: str, job: str = "", **settings: object
) -> Location:
    """Claim a folder for a job's tables, which a rerun will overwrite or update.

    Only a new or empty folder can be claimed, so a mistyped path cannot overwrite unrelated data.
    An incremental job passes its name and the ``settings`` that affect its output. Later claims
    with a different job or different settings raise ``FileExistsError``.
    """
    folder = Location(spark, path)
    marker = json.dumps({"job": job, **settings}, default=str) if job else ""
    names = folder.names()
    if _OWNER_MARKER not in names:
        if names:
            raise FileExistsError(
                f"{path} is not empty, and is not the output of an earlier run"
            )
        (folder / _OWNER_MARKER).write_text(marker)
    elif json.loads(
        (existing_marker := (folder / _OWNER_MARKER).read_text()) or "{}"
    ) != json.loads(marker or "{}"):
        owner, caller = (
            text or "a job that replaces its tables"
            for text in (existing_marker, marker)
        )
        raise FileExistsError(f"{path} holds the output of {owner}, not of {caller}")
    return folder


def output_path(df: DataFrame, output: str, name: str) -> str:
    """Claim the output folder and return the path of the table ``name`` inside it."""
    return (claim_output_folder(df.sparkSession, output) / name).path
