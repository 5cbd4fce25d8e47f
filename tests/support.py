"""Helpers for comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline.operators import joins
from crestline.operators.windows import SlidingWindow
from crestline.plans.models import taste
from crestline.plans.oracles import load_oracle_statements, with_definitions
from tests.samples import SCHEMAS


@contextmanager
def paths_for_large_data() -> Iterator[None]:
    """Force small inputs through the large-data code paths: sharded joins and paging."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(joins, "ROWS_PER_SHARD", 5)
        patch.setattr(taste, "PAGE_PLACES", 3)
        yield


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_duckdb(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def collect_result(df: DataFrame) -> tuple[list[str], Counter]:
    """Return a DataFrame's column names and a multiset of its rows."""
    return df.columns, to_multiset(df)


def expected_result(data_dir: str, query_name: str) -> tuple[list[str], Counter]:
    """Run a query's oracle SQL and return its column names and a multiset of its rows."""
    columns, rows = run_duckdb(data_dir, load_oracle_statements()[query_name])
    return columns, to_multiset(rows)


def query_oracle(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared SQL definitions available and return its rows."""
    return run_duckdb(data_dir, with_definitions(query))[1]


def create_events_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame, converting ``event_time`` from epoch milliseconds to a timestamp."""
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("event_time", F.timestamp_millis("event_time"))


def window_ends(time_ms: int, window: SlidingWindow) -> list[int]:
    """Return the end of every window containing ``time_ms`` by checking all nearby starts."""
    last_index = time_ms // window.slide_ms
    starts = [
        index * window.slide_ms
        for index in range(last_index - window.overlap - 1, last_index + 2)
    ]
    return [
        start + window.size_ms
        for start in starts
        if start <= time_ms < start + window.size_ms
    ]


def expected_window_counts(events: Iterable[tuple], window: SlidingWindow) -> Counter:
    """Count ``(key, time_ms)`` pairs per ``(window end, key)``."""
    return Counter(
        (end, key) for key, time in events for end in window_ends(time, window)
    )


def expected_ranking(counts: Counter, n: int) -> list[tuple]:
    """Return each window's top ``n`` keys as ``(window end, rank, key, count)`` rows."""
    ranks, ranking = Counter(), []
    for (end, key), count in sorted(
        counts.items(), key=lambda item: (-item[1], item[0])
    ):
        ranks[end] += 1
        if ranks[end] <= n:
            ranking.append((end, ranks[end], key, count))
    return ranking


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_sort_memory_bytes(df: DataFrame) -> int:
    """Return peak memory summed over all sorts and their tasks. Collect ``df`` first."""

    def visit(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        node_bytes = (
            node.metrics().apply("peakMemory").value()
            if node.nodeName() == "Sort"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            visit(children.apply(index)) for index in range(children.size())
        )

    return visit(df._jdf.queryExecution().executedPlan())


def get_shuffle_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Return ``(records written, partition count)`` for each shuffle. Collect ``df`` first."""

    def visit(node) -> Iterator[tuple[int, int]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from visit(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from visit(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value(), node.numPartitions()
        children = node.children()
        for index in range(children.size()):
            yield from visit(children.apply(index))

    return list(visit(df._jdf.queryExecution().executedPlan()))
