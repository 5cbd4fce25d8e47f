"""Helpers for passing intermediate results between operator steps. All survive executor loss."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from crestline.operators.joins import byte_size
from crestline.sources.scratch import materialize, temporary_folder
from crestline.sources.tables import read_stored

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame once to a reliable checkpoint."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows.select("*"))


@contextmanager
def stored_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Store wide rows as Parquet for the duration of the context, so readers can prune columns."""
    with temporary_folder(rows.sparkSession) as temp_dir:
        path = (temp_dir / "rows").path
        with releasing_shuffles(rows.sparkSession):
            # These rows are mostly hashes, which do not benefit from dictionary encoding.
            rows.write.option("parquet.enable.dictionary", "false").parquet(path)
        yield read_stored(rows.sparkSession, rows.schema, path)


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Checkpoint rows to be joined with the texts, and add a join hint based on their size.

    Uses a broadcast join if they fit the session's broadcast threshold, otherwise sort-merge.
    """
    table = checkpoint_rows(rows)
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return table.hint("broadcast" if byte_size(table) <= threshold else "merge")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model to the executors, along with its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files as soon as its result is persisted.

    Otherwise they remain on executor disks until a later garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
