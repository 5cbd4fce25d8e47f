"""Tests that stream results are unchanged when micro-batches are replayed, merged or split."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crestline.plans.feeds.ingest import stream_both_feeds
from crestline.plans.shop import raw as shop_raw
from crestline.plans.shop import streams as shop_streams
from crestline.plans.shop.carts import stream_abandoned_carts
from crestline.plans.shop.queries import item_window_counts_stream
from crestline.plans.site import raw as site_raw
from crestline.plans.site import streams as site_streams
from crestline.sources.folders import Location
from crestline.sources.tables import read_table
from crestline.streaming.replay import ReplaySource, replay
from tests.samples import DELIVERIES, ORIGIN_MS
from tests.support import (
    query_oracle,
    to_multiset,
    collect_result,
    expected_result,
    paths_for_large_data,
)

DELIVERY_ALIGNED_STREAMS = {
    "item_window_counts_stream": ("behavior_lines", shop_raw.stream_item_counts),
    "top_items_sql_stream": ("behavior_lines", shop_raw.stream_item_ranking_with_sql),
    "item_report_stream": ("behavior_lines", shop_raw.stream_item_reports),
    "page_report_stream": ("access_lines", site_raw.stream_page_reports),
    "top_urls_sql_stream": ("access_lines", site_raw.stream_url_ranking_with_sql),
    "url_window_counts_sql_stream": (
        "access_lines",
        site_raw.stream_url_counts_with_sql,
    ),
    "top_items_resume_stream": (
        "behavior_events",
        shop_streams.stream_closed_item_rankings,
    ),
    "late_item_views_stream": ("behavior_events", shop_streams.stream_late_views),
    "item_rank_changelog_stream": ("behavior_events", shop_streams.stream_rank_changes),
    "abandoned_carts_stream": ("behavior_events", stream_abandoned_carts),
    "late_page_loss_stream": ("access_events", site_streams.stream_lateness_losses),
}
BATCH_INVARIANT_STREAMS = {
    "top_items_dedup_stream": (
        "behavior_events",
        shop_streams.stream_deduplicated_ranking,
    ),
    "view_to_purchase_stream": (
        "behavior_events",
        shop_streams.stream_purchase_matches,
    ),
    "live_page_leaderboard_stream": (
        "access_events",
        site_streams.stream_page_leaderboard,
    ),
    "page_spike_alerts_stream": ("access_events", site_streams.stream_spike_alerts),
}
STREAMS = DELIVERY_ALIGNED_STREAMS | BATCH_INVARIANT_STREAMS


def delete_last_commit(output_dir):
    """Simulate a crash after the last micro-batch is written but before its checkpoint commit."""
    (commits_dir,) = Path(output_dir, "checkpoint").glob("**/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_crash(df, make_job, work_dir, delivery_groups, max_files=None):
    source = ReplaySource(df, Location(df.sparkSession, str(work_dir)), max_files)
    output_dir = str(work_dir / "output")
    for index, deliveries in enumerate(delivery_groups):
        for delivery in deliveries:
            source.release(delivery)
        make_job(source.stream, output_dir).catch_up()
        if index == 1:
            delete_last_commit(output_dir)
    job = make_job(source.stream, output_dir)
    leaves_windows_open = make_job is shop_streams.stream_closed_item_rankings
    (job.catch_up if leaves_windows_open else job.finish)()
    return job.published()


@pytest.fixture(scope="module", params=["one by one", "piled up", "piled up and split"])
def after_a_crash(request, for_each_name, awkward_tables, tmp_path_factory):
    """Run each stream through a simulated crash and restart.

    Split deliveries have three files each, which are read one at a time in mixed order.
    """
    work_dir = tmp_path_factory.mktemp("crashes")
    single_deliveries = [[delivery] for delivery in DELIVERIES]
    delivery_groups = (
        single_deliveries
        if request.param == "one by one"
        else [DELIVERIES[:1], DELIVERIES[1:]]
    )
    num_files, max_files = (3, 1) if "split" in request.param else (1, None)

    def run_stream(session, name):
        table_name, make_job = STREAMS[name]
        df = read_table(session, awkward_tables, table_name).repartition(num_files)
        return collect_result(
            run_with_crash(df, make_job, work_dir / name, delivery_groups, max_files)
        )

    return for_each_name(request, run_stream)


def test_downstream_job_ranks_counts_split_across_batches(
    spark, awkward_tables, tmp_path, output
):
    item_window_counts_stream(spark, awkward_tables).repartition(3).write.parquet(
        str(tmp_path / "counts")
    )
    counts_stream = shop_raw.read_item_counts_stream(spark, str(tmp_path), max_files=1)
    shop_raw.stream_ranking_from_counts(counts_stream, output).catch_up()
    delete_last_commit(output)
    job = shop_raw.stream_ranking_from_counts(counts_stream, output)
    job.catch_up()
    expected = expected_result(awkward_tables, "top_items_from_counts_stream")
    assert collect_result(job.published()) == expected


def test_replayed_batch_is_not_double_counted_in_sketches(
    spark, awkward_tables, tmp_path
):
    requests_df = read_table(spark, awkward_tables, "access_events")
    delivery_groups = [DELIVERIES[:1], DELIVERIES[1:]]
    frequent_urls_df = run_with_crash(
        requests_df, site_streams.stream_frequent_urls, tmp_path, delivery_groups
    )
    totals_sql = "SELECT window_end_ms, count(*) FROM request_windows WHERE url NOT NULL GROUP BY ALL"
    totals_df = frequent_urls_df.select("window_end_ms", "window_requests").distinct()
    assert to_multiset(totals_df) == to_multiset(
        query_oracle(awkward_tables, totals_sql)
    )


@pytest.fixture(scope="module", params=[1, -1], ids=["forwards", "backwards"])
def cut_at_midnight(request, for_each_name, awkward_tables):
    """Replay two micro-batches split at a period boundary, so their periods are adjacent but disjoint."""
    delivery_col = F.when(
        F.unix_millis("event_time") >= ORIGIN_MS, request.param
    ).otherwise(0)

    def run_stream(session, name):
        table_name, make_job = STREAMS[name]
        df = read_table(session, awkward_tables, table_name).withColumn(
            "delivery", delivery_col
        )
        return collect_result(replay(make_job, df))

    return for_each_name(request, run_stream)


@pytest.mark.parametrize("name", BATCH_INVARIANT_STREAMS)
def test_batches_split_at_period_boundary(cut_at_midnight, awkward_tables, name):
    assert cut_at_midnight[name].result() == expected_result(awkward_tables, name)


@pytest.fixture(scope="module")
def delivery_by_delivery(request, for_each_name, small_tables):
    def run_stream(session, name):
        if name == "ingest_feeds_stream":
            table_names, make_job = (
                "behavior_lines",
                "access_lines",
            ), stream_both_feeds
        else:
            *table_names, make_job = STREAMS[name]
        input_dfs = [
            read_table(session, small_tables, table_name) for table_name in table_names
        ]
        return collect_result(replay(make_job, *input_dfs))

    with paths_for_large_data():
        return for_each_name(request, run_stream)


@pytest.mark.parametrize("name", [*BATCH_INVARIANT_STREAMS, "ingest_feeds_stream"])
def test_restart_after_every_delivery(delivery_by_delivery, small_tables, name):
    assert delivery_by_delivery[name].result() == expected_result(small_tables, name)
