"""Track which deliveries a table has ingested so that loads are idempotent."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.sources.folders import Location, Notebook
from crestline.sources.tables import replace_partitions, write_table


class DeliveryConflictError(FileExistsError):
    """Raised when an already registered delivery ID arrives with different rows."""


@dataclass(frozen=True)
class PendingDeliveries:
    """The IDs of the ``new`` and ``replaced`` deliveries that a run must write."""

    new: Sequence[int]
    replaced: Sequence[int]

    def store(
        self, df: DataFrame, table: Location, partition_by: Sequence[str] = ()
    ) -> None:
        """Write the pending deliveries' rows, partitioned by ``partition_by`` and ``delivery``.

        New partitions are published by rename and never rewritten, even when retrying an
        interrupted run, so a streaming reader of the table sees each one exactly once.
        """
        partition_columns = [*partition_by, "delivery"]
        if self.new:
            staging = table / "_draft" / "rows"
            write_table(
                df.filter(F.col("delivery").isin(self.new)),
                staging.path,
                partition_columns,
            )
            for partition in _list_partition_paths(staging, partition_columns):
                if not (table / partition).exists():
                    (table / partition.rpartition("/")[0]).make_folder()
                    (staging / partition).move_to(table / partition)
        if self.replaced:
            suffixes = tuple(f"delivery={delivery_id}" for delivery_id in self.replaced)
            stale_paths = [
                table / name
                for name in _list_partition_paths(table, partition_columns)
                if name.endswith(suffixes)
            ]
            replacement_df = df.filter(F.col("delivery").isin(self.replaced))
            replace_partitions(
                replacement_df, table.path, partition_columns, stale_paths
            )


@dataclass(frozen=True)
class DeliveryRegistry:
    """Persists a fingerprint of each ingested delivery's rows."""

    folder: Location

    def numbers(self) -> list[int]:
        """Return the registered delivery IDs, including any left pending by an interrupted run."""
        return self.folder.numbers("delivery")

    @contextmanager
    def taking_in(
        self, df: DataFrame, replace: bool = False
    ) -> Iterator[PendingDeliveries]:
        """Yield the deliveries in ``df`` that need writing and mark them stored on successful exit.

        Deliveries already stored with identical rows are skipped. A registered delivery with
        different rows raises ``DeliveryConflictError`` unless ``replace`` allows overwriting it.
        """
        checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)")).cast("string")
        pending_entries = {}
        for delivery_id, *fingerprint in (
            df.groupBy("delivery").agg(F.count("*"), checksum).collect()
        ):
            current_entry = self._entry(delivery_id).read() or {
                "rows": fingerprint,
                "state": "new",
            }
            if current_entry["rows"] != fingerprint:
                if not replace:
                    raise DeliveryConflictError(
                        f"delivery {delivery_id} is already stored with other rows; give these a "
                        "number of their own or, where the job allows it, ask to replace it"
                    )
                current_entry = {"rows": fingerprint, "state": "replaced"}
            if current_entry["state"] != "stored":
                pending_entries[delivery_id] = current_entry

        for delivery_id, entry in pending_entries.items():
            self._entry(delivery_id).write(entry)
        new_ids = [
            delivery_id
            for delivery_id, entry in pending_entries.items()
            if entry["state"] == "new"
        ]
        yield PendingDeliveries(new_ids, sorted(pending_entries.keys() - new_ids))
        for delivery_id, entry in pending_entries.items():
            self._entry(delivery_id).write(entry | {"state": "stored"})

    def _entry(self, delivery_id: int) -> Notebook:
        return Notebook(self.folder / f"delivery={delivery_id}")


def _list_partition_paths(
    table: Location, partition_columns: Sequence[str]
) -> list[str]:
    """List a table's partition paths relative to the table root."""
    paths = [""]
    for column in partition_columns:
        paths = [
            f"{path}/{name}".lstrip("/")
            for path in paths
            for name in (table / path).names()
            if name.startswith(f"{column}=")
        ]
    return paths
