"""Tests that event history writes and key matching use bounded memory per task."""

from pyspark.sql import functions as F

from crestline.functions.times import HOUR
from crestline.operators.joins import LookupTable
from crestline.operators.lookback import count_lookback_events
from crestline.sources.folders import Location
from crestline.streaming import history
from tests.support import to_multiset, get_sort_memory_bytes


def test_salted_matching_equals_semi_join(spark, as_if_large):
    keys = ["hot"] * 60 + ["cold", "absent", None] * 6
    rows = [(key, index % 40) for index, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, number int")
    lookup_df = spark.createDataFrame(
        [["hot"], ["hot"], ["cold"], ["unused"], [None]], "key string"
    )
    assert to_multiset(LookupTable(lookup_df).matching(df, ["key"])) == to_multiset(
        df.join(lookup_df, "key", "left_semi")
    )


def test_lookback_does_not_sort_unmatched_events(spark, as_if_large):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def measure_sort_memory(num_keys):
        events_df = session.range(num_keys).selectExpr("id AS key", "5L AS time_ms")
        probes_df = session.range(20).selectExpr("id AS key", "8L AS time_ms")
        result_df = count_lookback_events(probes_df, events_df, ["key"], lookback_ms=10)
        assert to_multiset(result_df) == to_multiset(
            (key, 8, 1, 5) for key in range(20)
        )
        return get_sort_memory_bytes(result_df)

    assert measure_sort_memory(1_000_000) < 2 * measure_sort_memory(10_000)


def test_history_splits_skewed_hour_into_bounded_files(spark, output, monkeypatch):
    monkeypatch.setattr(history, "EVENTS_PER_TASK", 1000)
    events_df = spark.range(10_000).withColumn(
        "event_time", F.timestamp_millis(F.lit(5))
    )
    event_history = history.EventHistory(
        Location(spark, output), "id bigint, event_time timestamp", HOUR, 0
    )
    event_history.add(events_df, 0, most_rows=10_000)
    stored_df = event_history.reaching([0]).drop("batch")
    assert to_multiset(stored_df) == to_multiset(events_df)
    assert (
        stored_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 2000
    )
