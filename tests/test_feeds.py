"""Tests for feed parsing and loading. The malformed lines are synthetic."""

from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crestline.functions.times import DAY, HOUR, MINUTE
from crestline.functions.urls import is_asset, normalized_path, site_section
from crestline.plans.feeds import ingest, repair
from crestline.plans.shop.charts import rank_items
from crestline.sources.feeds import AccessFeed, BehaviorFeed
from crestline.sources.folders import Location
from crestline.sources.lines import read_lines
from crestline.sources.tables import LINE_SCHEMA
from tests.samples import ORIGIN_MS, make_log_line
from tests.support import to_multiset

VALID_BEHAVIOR_LINES = {
    "1,2,3,pv,4": (1, 2, 3, "pv", 4000),
    " -1 ,+2,003,pv, 0000000000004 ,more,fields": (-1, 2, 3, "pv", 4000),
    '1,2,3,"pv",-0,': (1, 2, 3, '"pv"', 0),
    "9223372036854775807,2,-2147483648,,9999999999": (
        2**63 - 1,
        2,
        -(2**31),
        "",
        9999999999000,
    ),
}
INVALID_BEHAVIOR_LINES = {
    "": "too_few_fields",
    "1;2;3;pv;4": "too_few_fields",
    "x,y,z,pv": "too_few_fields",
    ",,,,": "bad_user",
    "user_id,item_id,category_id,behavior,seconds": "bad_user",
    "9223372036854775808,2,3,pv,4": "bad_user",
    "\t1,2,3,pv,4": "bad_user",
    "1,2.0,3,pv,4": "bad_item",
    '1,"2",3,pv,4': "bad_item",
    "1,２,3,pv,4": "bad_item",
    "1,+ 2,3,pv,4": "bad_item",
    "1,2,2147483648,pv,4": "bad_category",
    "1,2,3,pv,": "bad_time",
    "1,2,3,pv,-1": "bad_time",
    "1,2,3,pv,4\n": "bad_time",
    "1,2,3,pv,10000000000": "bad_time",
    "1,2,3,pv,9223372036854775807": "bad_time",
}

NOON_MS = 1_431_835_200_000
VALID_ACCESS_LINES = {
    "a u x 17/05/2015:12:00:00 +0000 GET /p?q=1 HTTP/1.1": (
        "a",
        "u",
        NOON_MS,
        "GET",
        "/p?q=1",
    ),
    "a - - 17/05/2015:12:00:00 -  GET /p": ("a", "-", NOON_MS, "", "GET"),
    "   29/02/1968:08:00:00  get /é": ("", "", -672 * DAY, "get", "/é"),
}
INVALID_ACCESS_LINES = {
    "": "too_few_fields",
    "a - - 17/05/2015:12:00:00 +0000 GET": "too_few_fields",
    "a - - 17/05/2015:12:00:00 +0000 GET ": "empty_url",
    "a - - 17/05/2015:12:00:00 +0000 GET  /p": "empty_url",
    "a - -  17/05/2015:12:00:00 +0000 GET /p": "bad_time",
    "a - - 17/May/2015:12:00:00 +0000 GET ": "bad_time",
    **{
        f"a - - {time} +0000 GET /p": "bad_time"
        for time in (
            "7/5/2015:12:00:00",
            "31/04/2015:12:00:00",
            "29/02/1900:12:00:00",
            "00/05/2015:12:00:00",
            "17/13/2015:12:00:00",
            "17/05/0000:12:00:00",
            "17/05/2015:24:00:00",
            "17/05/2015:12:00:60",
            "[17/05/2015:12:00:00",
            "17/05/2015:12:00:00.0",
        )
    },
}


def create_lines_df(spark, texts, delivery=1):
    return spark.createDataFrame(
        [(line_id, delivery, text) for line_id, text in enumerate(texts)], LINE_SCHEMA
    )


def with_epoch_millis(events):
    return events.withColumn("event_time", F.unix_millis("event_time"))


@pytest.mark.parametrize(
    ("feed", "good", "bad"),
    [
        (BehaviorFeed(), VALID_BEHAVIOR_LINES, INVALID_BEHAVIOR_LINES),
        (AccessFeed(), VALID_ACCESS_LINES, INVALID_ACCESS_LINES),
    ],
    ids=["behavior", "access"],
)
def test_every_line_is_parsed_or_rejected_with_reason(spark, feed, good, bad):
    lines = create_lines_df(spark, [*good, *bad])
    assert to_multiset(
        with_epoch_millis(feed.events(lines)).drop("line_id", "delivery")
    ) == to_multiset(good.values())
    assert {row.line: row.reason for row in feed.bad_lines(lines).collect()} == bad
    assert feed.events(create_lines_df(spark, good), strict=True).count() == len(good)


def test_strict_mode_raises_on_invalid_line_despite_downstream_filter(spark):
    events = BehaviorFeed().events(
        create_lines_df(spark, ["1,2,3,pv,4", "x,2,3,buy,4"]), strict=True
    )
    with pytest.raises(
        PySparkException, match=r"bad behavior line \(bad_user\): x,2,3,buy,4"
    ):
        events.filter("behavior = 'pv'").select("item_id").collect()


def test_log_time_zones(spark):
    offset_minutes = {
        "+0000": 0,
        "+0530": 330,
        "-0030": -30,
        "+1459": 899,
        "+1500": 60,
        "-": 60,
        "0800": 60,
    }
    lines = create_lines_df(
        spark,
        [make_log_line(ORIGIN_MS, offset, offset=offset) for offset in offset_minutes],
    )
    wall_clock = ORIGIN_MS + 8 * HOUR

    fixed_offset_rows = with_epoch_millis(AccessFeed("-0330").events(lines)).collect()
    assert {row.event_time for row in fixed_offset_rows} == {wall_clock + 210 * MINUTE}
    line_offset_rows = with_epoch_millis(
        AccessFeed("+0100", trust_line_offset=True).events(lines)
    ).collect()
    assert {
        row.url: (wall_clock - row.event_time) // MINUTE for row in line_offset_rows
    } == offset_minutes
    with pytest.raises(ValueError, match="UTC offset"):
        AccessFeed("+8")


def test_url_functions(spark):
    expected = {
        "/a.css": (True, "/a.css", "a.css"),
        "/.txt": (True, "/.txt", ".txt"),
        "/q?f=a.js": (True, "/q", "q"),
        "/A.CSS": (False, "/a.css", "A.CSS"),
        "/a.css?v=1": (False, "/a.css", "a.css"),
        ".js": (False, ".js", ""),
        "/xcss": (False, "/xcss", "xcss"),
        "/É/b//#x?y": (False, "/É/b", "É"),
        "///": (False, "/", ""),
        "": (False, "/", ""),
    }
    url = F.col("url")
    urls = spark.createDataFrame([(text,) for text in expected], "url string")
    rows = urls.select(
        url, is_asset(url), normalized_path(url), site_section(url)
    ).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == expected


def test_text_lines_are_numbered_in_order_across_splits(spark, tmp_path):
    files = {"z.log": 0, "delivery=2/a": 2, "delivery=2/b": 2, "delivery=10/a": 10}
    line_id_counters = {
        delivery: count(delivery * 10**11 + 1) for delivery in files.values()
    }
    expected = []
    for name, delivery in files.items():
        texts = [f"{name} {number}" if number % 7 else "" for number in range(1, 60)]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\r\n".join(texts))
        expected += [
            (next(line_id_counters[delivery]), delivery, text) for text in texts
        ]

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256")
    lines = read_lines(session, str(tmp_path), numbered=True)
    assert to_multiset(lines) == to_multiset(expected)


def test_reload_is_idempotent_and_preserves_other_deliveries(spark, output):
    first = create_lines_df(
        spark, ["1,2,3,pv,86399", "1,2,3,pv,86400", "broken"], delivery=1
    )
    second = create_lines_df(spark, ["1,2,3,pv,86400"], delivery=2)
    for lines in (first, second, first):
        stored = ingest.load_lines(lines, output, feed=BehaviorFeed())

    on_disk = spark.read.parquet(f"{output}/behavior_events")
    assert to_multiset(on_disk.select("delivery", F.day("event_date"))) == to_multiset(
        [(1, 1), (1, 2), (2, 2)]
    )
    assert to_multiset(
        spark.read.parquet(f"{output}/quarantine").select("line")
    ) == to_multiset([("broken",)])
    report = spark.read.parquet(f"{output}/quarantine_report")
    assert to_multiset(report) == to_multiset([("behavior", "too_few_fields", 1, 2)])
    assert rank_items(stored).agg(F.max("cnt")).first()[0] == 3


def test_repaired_delivery_replaces_all_its_previous_rows(spark, output):
    ingest.load_lines(
        create_lines_df(spark, ["1,2,3,pv,4", "1,2,3,pv"]), output, feed=BehaviorFeed()
    )
    repaired = create_lines_df(spark, ["1,2,3,pv,86400", "1,2,3,pv,86401"])
    assert (
        ingest.load_lines(repaired, output, feed=BehaviorFeed(), replace=True).count()
        == 2
    )
    assert spark.read.parquet(f"{output}/quarantine").count() == 0


def test_strict_load_retries_failed_deliveries_and_skips_loaded_ones(spark, output):
    def load(first, second):
        lines = create_lines_df(spark, first, 1).union(
            create_lines_df(spark, second, 2)
        )
        return to_multiset(
            ingest.load_whole_deliveries(lines, output, feed=BehaviorFeed()).drop(
                "feed"
            )
        )

    valid = "1,2,3,pv,4"
    loaded_status = (2, 2, 0, None, "loaded", 2)
    assert load([valid, "x", "y"], [valid, valid]) == to_multiset(
        [(1, 3, 2, 1, "failed", 0), loaded_status]
    )
    files = set(spark.read.parquet(f"{output}/behavior_events").inputFiles())
    assert all("/delivery=2/" in file for file in files)

    assert load([valid] * 3, [valid, valid]) == to_multiset(
        [(1, 3, 0, None, "loaded", 3), loaded_status]
    )
    events = spark.read.parquet(f"{output}/behavior_events")
    assert events.count() == 5
    assert files < set(events.inputFiles())


def test_retry_of_interrupted_load_preserves_published_files(
    spark, output, monkeypatch
):
    lines = create_lines_df(spark, ["1,2,3,pv,4", "1,2,3,pv,86400"])
    move_to = Location.move_to

    def move_then_interrupt(source, target):
        move_to(source, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_then_interrupt)
        ingest.load_lines(lines, output, feed=BehaviorFeed())
    published_files = set(spark.read.parquet(f"{output}/behavior_events").inputFiles())
    stored = ingest.load_lines(lines, output, feed=BehaviorFeed())
    assert stored.count() == 2
    assert published_files < set(stored.inputFiles())


def test_quarantine_replay_is_idempotent_after_interruption(spark, output, monkeypatch):
    repairable = ["1;2;3;pv;4", '"1",2,3," PV",1700000000123,x']
    unrepairable = ["1,2,3,pv, 1700000000123", "1,2,3,pv,17000000001234", "a;b"]
    lines = create_lines_df(spark, ['1,2,3,"pv";,4', *unrepairable], 1).union(
        create_lines_df(spark, repairable, 2)
    )
    ingest.load_lines(lines, output, feed=BehaviorFeed())

    def interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(repair, "replace_partitions", interrupt)
        repair.replay_quarantine(spark, output)
    for _ in range(2):
        events = with_epoch_millis(repair.replay_quarantine(spark, output))
        assert to_multiset(
            events.select("behavior", "event_time", "repaired")
        ) == to_multiset(
            [
                ('"pv";', 4000, False),
                ("pv", 4000, True),
                (" PV", 1_700_000_000_000, True),
            ]
        )
        ingest.load_lines(lines, output, feed=BehaviorFeed())
        quarantine = spark.read.parquet(f"{output}/quarantine")
        assert sorted(row.line for row in quarantine.collect()) == unrepairable
