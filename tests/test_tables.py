"""Tables that jobs update in place, and what a stop at the worst moment does to them."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crestline.operators.windows import SlidingWindow
from crestline.plans.shop import upkeep
from crestline.plans.shop.charts import rank_items
from crestline.plans.shop.upkeep import merge_item_counts, restate_item_ranking
from crestline.plans.site import retention
from crestline.sources import periods
from crestline.sources.folders import Location, Notebook
from crestline.sources.periods import PeriodTable
from crestline.sources.scratch import new_scratch_path, get_checkpoint_folder
from crestline.sources.tables import read_table, replace_partitions, write_table
from tests.samples import ORIGIN_MS
from tests.support import (
    to_multiset,
    collect_result,
    expected_window_counts,
    expected_result,
    create_events_df,
)

SCHEMA = "at bigint, key string, value int"
KEYS = ["at", "key"]
LATE_VIEW_SCHEMA = "item_id bigint, behavior string, event_time bigint, delivery int"


class Stopped(Exception):
    pass


@pytest.fixture
def table(spark, output):
    table = PeriodTable(Location(spark, output), SCHEMA, F.col("at"), 10)
    rows = spark.createDataFrame(
        [(-1, "a", 1), (1, "a", 1), (1, "b", 1), (25, "a", 1)], SCHEMA
    )
    table.upsert(rows, KEYS, 0, table.periods_for(rows))
    return table


def test_upsert_rewrites_only_the_given_periods_and_only_once(spark, table, output):
    changes = [(1, "a", 2), (9, "a", 2), (26, "in another period", 2)]
    untouched = set(table.read([-10, 20]).inputFiles())
    table.upsert(spark.createDataFrame(changes, SCHEMA), KEYS, 1, [0])
    table.upsert(spark.createDataFrame([(1, "a", 3)], SCHEMA), KEYS, 1, [0])

    expected = to_multiset(
        [(-1, "a", 1), (1, "a", 2), (1, "b", 1), (9, "a", 2), (25, "a", 1)]
    )
    assert to_multiset(table.read()) == expected
    assert to_multiset(spark.read.parquet(output).drop("period_ms")) == expected
    assert untouched < set(table.read().inputFiles())
    assert table.merged_versions() == [0, 1]


def test_replace_empties_a_period_that_has_no_rows_left(spark, table):
    table.replace(
        spark.createDataFrame([(26, "c", 2), (-5, "c", 2)], SCHEMA), [0, 10, 20]
    )
    assert to_multiset(table.read()) == to_multiset([(-1, "a", 1), (26, "c", 2)])


@pytest.mark.parametrize(
    "write", [write_table, replace_partitions], ids=["staging", "installing"]
)
def test_a_restart_completes_a_stopped_merge_in_any_order(
    spark, awkward_tables, output, monkeypatch, write
):
    events = read_table(spark, awkward_tables, "behavior_events")
    merge_item_counts(events.filter("delivery = 10"), output, fold_after=1)

    def write_some_rows_and_stop(rows, *arguments):
        write(rows.filter("item_id = 7"), *arguments)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(periods, write.__name__, write_some_rows_and_stop)
        with pytest.raises(Stopped):
            merge_item_counts(events.filter("delivery = 2"), output, fold_after=1)

    expected = expected_result(awkward_tables, "item_counts_incremental_merge")
    assert collect_result(merge_item_counts(events, output)) == expected
    assert collect_result(merge_item_counts(events, output)) == expected
    merge_item_counts(events, output, fold_after=1)
    assert (
        collect_result(spark.read.parquet(f"{output}/counts").drop("period_ms"))
        == expected
    )


def test_one_late_view_rewrites_nothing(spark, awkward_tables, output):
    def files():
        return set(map(str, Path(output).rglob("*.parquet")))

    events = read_table(spark, awkward_tables, "behavior_events")
    views_before = (
        merge_item_counts(events, output, fold_after=1).agg(F.sum("cnt")).first()[0]
    )
    before = files()
    late = create_events_df(spark, [(7, "pv", ORIGIN_MS, 11)], LATE_VIEW_SCHEMA)
    assert (
        merge_item_counts(late, output).agg(F.sum("cnt")).first()[0]
        == views_before + 12
    )
    assert before < files()
    # One run of windows, which this view has cut in two at the edge of a stretch.
    assert spark.read.parquet(*files() - before).count() == 2


@pytest.mark.parametrize("slide", ["5 minutes", "7 minutes"])
def test_a_large_merge_is_shared_among_more_tasks(spark, output, monkeypatch, slide):
    monkeypatch.setattr(upkeep, "COUNTS_PER_TASK", 1000, raising=False)
    window = SlidingWindow.of("1 hour", slide)
    views = [
        (index % 400, "pv", ORIGIN_MS + 20_000 * index, index % 3)
        for index in range(2000)
    ]
    views += [
        (item, behavior, time + 600_000, 3) for item, behavior, time, _ in views[::4]
    ]
    events = create_events_df(spark, views, LATE_VIEW_SCHEMA)
    merge_item_counts(
        events.filter("delivery = 1"), output, window=window, fold_after=1
    )
    merged = merge_item_counts(events, output, window=window, fold_after=1)

    expected = expected_window_counts(
        [(item, time) for item, _, time, _ in views], window
    )
    assert to_multiset(row[:3] for row in merged.collect()) == to_multiset(
        (*at, n) for at, n in expected.items()
    )
    per_file = merged.groupBy(F.input_file_name()).count()
    assert per_file.agg(F.max("count")).first()[0] < 3000


def test_expiry_in_steps_with_a_stop_and_late_requests(
    spark, small_tables, tmp_path, monkeypatch
):
    requests = read_table(spark, small_tables, "access_events")
    log = str(tmp_path / "log")
    archive = str(tmp_path / "archive")
    cutoff = date(2024, 3, 6)
    retention.store_requests(requests.filter("delivery != 2"), log)
    retention.expire_requests(spark, log, archive, cutoff=date(2024, 3, 1))

    def stop(*arguments):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(retention, "write_table", stop)
        retention.expire_requests(spark, log, archive, cutoff=cutoff)
    for _ in range(2):
        retention.store_requests(requests, log)
        both = retention.expire_requests(spark, log, archive, cutoff=cutoff)
        assert collect_result(both) == expected_result(
            small_tables, "request_log_retention"
        )
    on_disk = spark.read.parquet(*map(str, Path(log).rglob("*.parquet")))
    assert on_disk.filter("event_time < TIMESTAMP '2024-03-06 00:00:00Z'").isEmpty()


def test_restatement_leaves_the_corrected_ranking(spark, awkward_tables, output):
    events = read_table(spark, awkward_tables, "behavior_events")
    assert restate_item_ranking(events, output).count() > 0
    assert to_multiset(
        spark.read.parquet(f"{output}/ranking").drop("period_ms")
    ) == to_multiset(rank_items(events))
    assert restate_item_ranking(events, output).count() == 0


def test_a_note_survives_a_torn_write(spark, output):
    notebook = Notebook(Location(spark, output))
    assert notebook.read() is None
    notebook.write({"step": 1})
    (notebook.folder / "0.json").write_text('[2, {"ste')
    assert notebook.read() == {"step": 1}
    notebook.write({"step": 2})
    assert notebook.read() == {"step": 2}


def test_scratch_data_goes_to_the_folder_that_the_session_names(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(new_scratch_path(session)).parent == tmp_path


def test_a_cluster_never_gets_a_machine_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
