"""Tests for streaming output timing, late-data updates and state retention."""

from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from crestline.functions.times import HOUR, MINUTE, SECOND
from crestline.operators.sql import rank_counts_sql, window_counts_sql
from crestline.operators.windows import window_counts
from crestline.plans.feeds.ingest import stream_lines_into_tables
from crestline.plans.presets import PAGE_WINDOW
from crestline.plans.shop import raw as shop_raw
from crestline.plans.shop import streams as shop_streams
from crestline.plans.shop.carts import stream_abandoned_carts
from crestline.plans.shop.charts import rank_items
from crestline.plans.site import raw as site_raw
from crestline.plans.site import streams as site_streams
from crestline.sources.feeds import AccessFeed, BehaviorFeed
from crestline.sources.lines import stream_lines
from crestline.sources.tables import SCHEMAS, read_table, stream_folder, stream_table
from crestline.streaming import job as job_module
from crestline.streaming.replay import backfill
from tests.samples import ORIGIN_MS, make_log_line, write_rows
from tests.support import to_multiset, collect_result, expected_result


class DeliveryStream:
    """A file-based test stream that receives one delivery at a time."""

    def __init__(self, spark, tmp_path, table):
        self._folder = tmp_path / table
        self._table = table
        self._delivery = 0
        self._folder.mkdir()
        self.stream = stream_folder(spark, str(self._folder), SCHEMAS[table])

    def lines(self, *raw_lines):
        self._deliver(
            [(line_id, self._delivery, line) for line_id, line in enumerate(raw_lines)]
        )

    def events(self, *rows):
        self._deliver([(*row, self._delivery) for row in rows])

    def _deliver(self, rows):
        staging_path = self._folder.with_name("upload")
        write_rows(staging_path, self._table, rows)
        staging_path.rename(self._folder / f"{self._delivery}.parquet")
        self._delivery += 1


@pytest.fixture
def arrivals(spark, tmp_path):
    return partial(DeliveryStream, spark, tmp_path)


def make_behavior_line(item_id, offset_seconds, behavior="pv"):
    return f"1,{item_id},1,{behavior},{ORIGIN_MS // SECOND + offset_seconds}"


def make_shop_event(offset_ms, behavior, user=1):
    return (user, 2, 3, behavior, (ORIGIN_MS + offset_ms) * 1000)


def make_site_request(offset_ms, url, method="GET"):
    return ("192.0.2.1", "-", (ORIGIN_MS + offset_ms) * 1000, method, url)


def test_final_counts_drop_late_views_only_from_closed_windows(
    spark, arrivals, output, tmp_path
):
    source = arrivals("behavior_lines")
    job = shop_raw.stream_item_counts(source.stream, output)
    deliveries = [
        [make_behavior_line(1, 0), make_behavior_line(2, 600)],
        [make_behavior_line(1, 1), make_behavior_line(9, -4000)],
        [make_behavior_line(3, 7200, "buy")],
    ]
    published_counts = []
    for lines in deliveries:
        source.lines(*lines)
        job.catch_up()
        published_counts.append(job.published().count())
    # The purchase advances the watermark without being counted, so no state remains.
    assert spark.read.parquet(f"{output}/state/carried-0").count() == 0
    assert not any(Path(output, "state", "staged").iterdir())

    expected = [
        (ORIGIN_MS + step * 5 * MINUTE, 1, 1 if step <= 2 else 2)
        for step in range(1, 13)
    ]
    expected += [(ORIGIN_MS + step * 5 * MINUTE, 2, 1) for step in range(3, 15)]
    assert published_counts == [2, 2, 24]
    assert to_multiset(job.published()) == to_multiset(expected)
    assert spark.table(shop_raw.LIVE_COUNTS_VIEW).isStreaming

    writer = shop_raw.read_item_counts_stream(spark, output).writeStream.trigger(
        availableNow=True
    )
    writer.option("checkpointLocation", str(tmp_path / "follower"))
    writer.format("memory").queryName("followed").start().awaitTermination()
    assert to_multiset(spark.table("followed")) == to_multiset(expected)


def test_page_reports_use_one_minute_watermark_and_clear_state(spark, arrivals, output):
    source = arrivals("access_lines")

    def ingest_and_get_window_ends(*lines):
        source.lines(*lines)
        job = site_raw.stream_page_reports(source.stream, output)
        job.catch_up()
        return sorted(
            row.window_end_ms - ORIGIN_MS for row in job.published().collect()
        )

    assert (
        ingest_and_get_window_ends(
            make_log_line(ORIGIN_MS, "/a"),
            make_log_line(ORIGIN_MS + 64 * SECOND, "/a.js"),
        )
        == []
    )
    assert ingest_and_get_window_ends(
        make_log_line(ORIGIN_MS + 70 * SECOND, "/b", "POST")
    ) == [5000, 10000]
    expected_state = [("/a", ORIGIN_MS + 15 * SECOND, ORIGIN_MS + 10 * MINUTE, 1)]
    assert to_multiset(spark.read.parquet(f"{output}/state/carried-1")) == to_multiset(
        expected_state
    )

    job = site_raw.stream_page_reports(source.stream, output)
    job.finish()
    job.finish()
    assert job.published().count() == 120
    assert spark.read.parquet(f"{output}/state/carried-0").count() == 0


def test_url_ranking_filters_requests_by_sql_predicate(spark, arrivals, output):
    source = arrivals("access_lines")
    source.lines(
        make_log_line(ORIGIN_MS, "/form", "POST"), make_log_line(ORIGIN_MS, "/page")
    )
    job = site_raw.stream_url_ranking_with_sql(
        source.stream, output, where="method = 'POST'"
    )
    job.finish()
    assert to_multiset(job.published().select("url")) == Counter({("/form",): 120})
    assert spark.table(site_raw.LIVE_REQUESTS_VIEW).isStreaming


def test_finish_flushes_final_windows_of_user_sql_on_live_view(
    spark, arrivals, output, tmp_path
):
    source = arrivals("access_lines")
    job = site_raw.stream_url_counts_with_sql(source.stream, output)
    counts = spark.sql(
        window_counts_sql(site_raw.LIVE_REQUESTS_VIEW, "url", PAGE_WINDOW)
    )
    writer = counts.writeStream.option("checkpointLocation", str(tmp_path / "user"))
    query = writer.format("memory").queryName("users_counts").start()
    try:
        for time_ms in (ORIGIN_MS, ORIGIN_MS + 7 * MINUTE):
            source.lines(*(make_log_line(time_ms, url) for url in ("/a", "/a", "/b")))
            query.processAllAvailable()
        job.finish()
        query.processAllAvailable()
    finally:
        query.stop()
    requests = AccessFeed().events(spark.read.parquet(str(tmp_path / "access_lines")))
    expected = to_multiset(window_counts(requests, ["url"], PAGE_WINDOW))
    assert to_multiset(spark.table("users_counts")) == expected
    assert to_multiset(job.published().drop("window_start_ms")) == expected


def test_sql_ranking_of_live_counts_matches_batch(spark, arrivals, output, tmp_path):
    source = arrivals("behavior_lines")
    counts_job = shop_raw.stream_item_counts(source.stream, output)
    live_counts = spark.table(shop_raw.LIVE_COUNTS_VIEW)
    ranking_job = shop_raw.stream_ranking_from_counts(
        live_counts, str(tmp_path / "follower"), n=2
    )
    for start, run in ((0, counts_job.catch_up), (3000, counts_job.finish)):
        source.lines(
            *(make_behavior_line(i * i % 7, start + 100 * i) for i in range(30))
        )
        run()
        ranking_job.catch_up()
    lines = spark.read.parquet(str(tmp_path / "behavior_lines"))
    shop_raw.publish_item_counts(lines, str(tmp_path / "batch"))
    expected = spark.sql(rank_counts_sql(shop_raw.COUNTS_VIEW, "item_id", 2))
    assert to_multiset(ranking_job.published()) == to_multiset(expected)


def test_follow_closes_windows_for_flat_input_directory(
    spark, tmp_path, output, monkeypatch
):
    input_dir = tmp_path / "flat"
    published_counts = []
    input_dir.mkdir()
    job = shop_raw.stream_item_counts(stream_lines(spark, str(input_dir)), output)

    def fake_sleep(seconds):
        published_counts.append(job.published().count())
        if len(published_counts) == 3:
            raise InterruptedError
        (input_dir / f"{len(published_counts)}.txt").write_text(
            make_behavior_line(1, 600 * len(published_counts))
        )

    monkeypatch.setattr(
        job_module, "time", SimpleNamespace(monotonic=int, sleep=fake_sleep)
    )
    with pytest.raises(InterruptedError):
        job.follow("1 second")
    assert published_counts == [0, 0, 2]


def test_cart_abandonment_is_evaluated_once_at_deadline(spark, arrivals, output):
    source = arrivals("behavior_events")
    job = stream_abandoned_carts(source.stream, output)
    deliveries = [
        [make_shop_event(HOUR - 1, "buy", 1), make_shop_event(-1, "buy", 2)],
        [make_shop_event(0, "cart", user) for user in (1, 2, 2, 3, 4, 5)],
        [
            make_shop_event(HOUR, "buy", 3),
            make_shop_event(0, "buy", 4),
            make_shop_event(1, "cart", 6),
        ],
        [
            make_shop_event(5, "buy", 5),
            make_shop_event(0, "cart", 2),
            make_shop_event(0, "cart", 7),
        ],
    ]
    for events in deliveries:
        source.events(*events)
        job.catch_up()
    assert to_multiset(job.published()) == to_multiset(
        (user, 2, ORIGIN_MS, 2) for user in (2, 3, 5)
    )
    state = spark.read.parquet(f"{output}/state/carried-1")
    assert to_multiset(
        state.filter("behavior = 'cart'").select("user_id")
    ) == to_multiset([(6,)])


@pytest.mark.parametrize(
    "make_job",
    [
        shop_raw.stream_item_reports,
        shop_raw.stream_item_counts,
        shop_raw.stream_item_ranking_with_sql,
        site_raw.stream_page_reports,
        site_raw.stream_url_ranking_with_sql,
        site_raw.stream_url_counts_with_sql,
    ],
)
def test_strict_mode_fails_on_malformed_line(arrivals, output, make_job):
    source = arrivals("behavior_lines")
    source.lines("not an event")
    with pytest.raises(StreamingQueryException, match="too_few_fields"):
        make_job(source.stream, output, strict=True).catch_up()


def test_leaderboard_shows_open_windows_and_closes_them_without_new_views(
    arrivals, output
):
    source = arrivals("access_events")
    job = site_streams.stream_page_leaderboard(source.stream, output)

    def ingest_and_get_leaderboard(*requests):
        source.events(*requests)
        job.catch_up()
        return to_multiset(job.published().drop("window_end_ms"))

    assert ingest_and_get_leaderboard(make_site_request(0, "/a")) == Counter(
        {(1, "/a", 1, True): 120}
    )
    assert ingest_and_get_leaderboard(
        make_site_request(9 * HOUR, "/a", "POST")
    ) == Counter({(1, "/a", 1, False): 120})
    revised = Counter({(1, "/b", 2, False): 120, (2, "/a", 1, False): 120})
    assert (
        ingest_and_get_leaderboard(
            make_site_request(0, "/b"), make_site_request(0, "/b")
        )
        == revised
    )


def test_late_requests_retract_spike_alerts(arrivals, output):
    source = arrivals("access_events")
    job = site_streams.stream_spike_alerts(source.stream, output)
    source.events(
        *[
            make_site_request(0, "/a"),
            make_site_request(0, "/b"),
            make_site_request(2 * HOUR, "/a"),
        ]
        * 5
    )
    job.catch_up()
    assert job.published().count() == 3

    source.events(
        *[make_site_request(-10 * MINUTE, "/a"), make_site_request(110 * MINUTE, "/a")]
        * 2
    )
    job.catch_up()
    assert to_multiset(job.published()) == to_multiset(
        [("/b", ORIGIN_MS + 5 * SECOND, 5, 0)]
    )


def test_late_views_update_purchase_matches(arrivals, output):
    source = arrivals("behavior_events")
    job = shop_streams.stream_purchase_matches(source.stream, output)
    source.events(
        make_shop_event(0, "buy"),
        make_shop_event(0, "buy"),
        make_shop_event(0, "buy", user=8),
    )
    job.catch_up()
    unmatched = (8, 2, ORIGIN_MS, 0, None)
    assert to_multiset(job.published()) == to_multiset(
        [(1, 2, ORIGIN_MS, 0, None), unmatched]
    )

    source.events(
        *(
            make_shop_event(offset_ms, "pv")
            for offset_ms in (-HOUR - 1, -HOUR, -HOUR, 1)
        )
    )
    job.catch_up()
    assert to_multiset(job.published()) == to_multiset(
        [(1, 2, ORIGIN_MS, 2, ORIGIN_MS - HOUR), unmatched]
    )


def test_open_windows_persist_across_scheduled_runs(arrivals, output):
    source = arrivals("behavior_events")
    job = shop_streams.stream_closed_item_rankings(source.stream, output)
    for offset_ms, behavior in [
        (0, "pv"),
        (70 * MINUTE, "buy"),
        (1, "pv"),
        (75 * MINUTE, None),
    ]:
        source.events(make_shop_event(offset_ms, behavior))
        job.catch_up()
    assert to_multiset(
        job.published().select("window_end_ms", "cnt", "closed_after")
    ) == to_multiset(
        (ORIGIN_MS + minutes * MINUTE, count, closing_delivery)
        for minutes, count, closing_delivery in [(5, 1, 1), (10, 1, 1), (15, 2, 3)]
    )


def test_ingest_writes_each_line_exactly_once_to_table_or_quarantine(
    spark, arrivals, output
):
    source = arrivals("behavior_lines")
    for _ in range(2):
        source.lines(make_behavior_line(1, 0), "broken")
        job = stream_lines_into_tables(source.stream, output, feed=BehaviorFeed())
        job.catch_up()
    job.catch_up()
    assert to_multiset(job.published().select("delivery", "line_id")) == to_multiset(
        [(0, 0), (1, 0)]
    )
    quarantine = spark.read.parquet(f"{output}/behavior_quarantine")
    assert to_multiset(quarantine.select("delivery", "line")) == to_multiset(
        [(0, "broken"), (1, "broken")]
    )


def test_stream_table_reads_partitioned_table_in_place(spark, awkward_tables, tmp_path):
    events = read_table(spark, awkward_tables, "behavior_events")
    events.write.partitionBy("delivery").parquet(
        str(tmp_path / "behavior_events.parquet")
    )
    stream = stream_table(spark, str(tmp_path), "behavior_events")
    late_views = backfill(shop_streams.stream_late_views, stream)
    assert collect_result(late_views) == expected_result(
        awkward_tables, "late_item_views_stream"
    )


def test_applying_rank_changes_matches_batch_ranking(
    spark, small_tables, tmp_path, output
):
    events = read_table(spark, small_tables, "behavior_events")
    events.repartition(2, "user_id").write.parquet(str(tmp_path / "events"))
    stream = stream_folder(spark, str(tmp_path / "events"), events.schema, max_files=1)
    job = shop_streams.stream_rank_changes(stream, output)
    job.catch_up()
    assert to_multiset(shop_streams.apply_rank_changes(job.published())) == to_multiset(
        rank_items(events)
    )
