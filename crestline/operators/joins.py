"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from crestline.operators.shares import task_count
from crestline.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20

ROWS_PER_SHARD = 50_000

# Maximum number of keys to salt. Any other key holds less than 1/4,096 of the rows.
_MAX_HOT_KEYS = 4096

_KEY_SLOTS = 2**18

_HASHED_BYTES_PER_TASK = 4 * 2**20


class LookupTable:
    """A materialized table with few rows per key, whose size determines the skew join strategy."""

    def __init__(self, table: DataFrame) -> None:
        self.table = materialize(table)
        self._bytes = byte_size(self.table)
        self._is_small = self._bytes <= BROADCAST_BYTES

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table with an inner join or any type of left join.

        A small table is broadcast. Otherwise the hot keys of ``rows`` are salted into shards, and
        the matching lookup rows are replicated to each shard.
        """
        if self._is_small:
            return rows.join(F.broadcast(self.table), list(on), how)
        hot_keys = HotKeys(rows, on)
        return (
            hot_keys.scatter(rows)
            .join(hot_keys.replicate(self.table), [*on, "shard"], how)
            .drop("shard")
        )

    def matching(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Left semi join ``rows`` to the lookup table without sorting or buffering them.

        A small table is broadcast. Otherwise a shuffle hash join is used, with a bounded build
        side per task.
        """
        if self._is_small:
            return self.join(rows, on, "left_semi")
        hot_keys = HotKeys(rows, on)
        join_keys = [*on, "shard"]
        num_partitions = task_count(
            rows.sparkSession, self._bytes, _HASHED_BYTES_PER_TASK
        )
        build_side = (
            hot_keys.replicate(self.table)
            .repartition(num_partitions, *join_keys)
            .hint("shuffle_hash")
        )
        probe_side = hot_keys.scatter(rows).repartition(num_partitions, *join_keys)
        return probe_side.join(build_side, join_keys, "left_semi").drop("shard")


def byte_size(table: DataFrame) -> int:
    """Estimate the size of a table in bytes, in Spark's in-memory row format."""
    row_bytes = sum(
        (_bytes(table[field.name], field.dataType) for field in table.schema), F.lit(8)
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (_bytes(value[field.name], field.dataType) for field in data_type), F.lit(8)
        )
    elif isinstance(data_type, ArrayType):
        header_bytes = F.lit(16).cast("bigint")
        payload_bytes = F.aggregate(
            value, header_bytes, lambda acc, x: acc + _bytes(x, data_type.elementType)
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, AtomicType):
        return F.lit(8)
    else:
        raise TypeError(f"cannot measure a value of type {data_type.simpleString()}")
    return 8 + F.zeroifnull(payload_bytes).cast("bigint")


class HotKeys:
    """The most frequent keys of a table, each with the number of shards to salt it into.

    Keys are hashed into a fixed number of buckets to bound the memory used to count them. Both
    sides of a join use the same list, so a collision only salts a key unnecessarily.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]) -> None:
        self._key_hash = F.pmod(F.xxhash64(*on), F.lit(_KEY_SLOTS))
        self._shards = materialize(
            rows.groupBy(self._key_hash.alias("key_hash"))
            .agg(F.ceil(F.count("*") / ROWS_PER_SHARD).alias("shards"))
            .filter(F.col("shards") > 1)
            .orderBy(F.desc("shards"), "key_hash")
            .limit(_MAX_HOT_KEYS)
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt each row by assigning it to one ``shard`` of its key.

        Including the partition ID spreads exact duplicates, and unlike a random salt it is stable
        across task retries.
        """
        salt = F.xxhash64(*rows.columns, F.spark_partition_id())
        return self._with_shard(rows, F.pmod(salt, self._shard_count()))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row to every ``shard`` of its key."""
        return self._with_shard(
            table, F.explode(F.sequence(F.lit(0), self._shard_count() - 1))
        )

    @staticmethod
    def _shard_count() -> Column:
        return F.coalesce("shards", F.lit(1))

    def _with_shard(self, rows: DataFrame, shard: Column) -> DataFrame:
        joined = rows.join(
            F.broadcast(self._shards), self._key_hash == F.col("key_hash"), "left"
        )
        return joined.select(*rows.columns, shard.alias("shard"))
