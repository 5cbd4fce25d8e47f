"""Intermediate data, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crestline.sources.folders import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It may be left unconfigured only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crestline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for runs with no output path."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/crestline-{uuid.uuid4().hex}"


class ScratchFolderManager:
    """Tracks the scratch folders created by this run so that cleanup deletes only those."""

    def __init__(self) -> None:
        self._made: list[Location] = []

    def make(self, folder: Location) -> None:
        """Create a folder and track it for cleanup. Existing folders are not tracked."""
        if not folder.exists():
            folder.make_folder()
            self._made.append(folder)

    def remove(self) -> None:
        while self._made:
            fs, path = self._made.pop().resolve()
            fs.delete(path, True)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Location]:
    """Create a temporary folder under the checkpoint directory and delete it on exit."""
    folder = Location(spark, new_scratch_path(spark))
    scratch = ScratchFolderManager()
    scratch.make(folder)
    try:
        yield folder
    finally:
        scratch.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
