"""Small edge-case test tables. IP addresses, accounts and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crestline.functions.times import DAY, HOUR, MINUTE, SECOND

# Sunday, 2024-03-10 00:00 UTC. Daylight saving time starts in North America a few hours later.
ORIGIN_MS = 1_710_028_800_000

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINE_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "delivery": pa.int32(), "line": pa.string()}
)
SCHEMAS = {
    "behavior_lines": _LINE_SCHEMA,
    "access_lines": _LINE_SCHEMA,
    "behavior_events": pa.schema(
        {
            "user_id": pa.int64(),
            "item_id": pa.int64(),
            "category_id": pa.int32(),
            "behavior": pa.string(),
            "event_time": _TIMESTAMP_TYPE,
            "delivery": pa.int32(),
        }
    ),
    "access_events": pa.schema(
        {
            "ip": pa.string(),
            "user_id": pa.string(),
            "event_time": _TIMESTAMP_TYPE,
            "method": pa.string(),
            "url": pa.string(),
            "delivery": pa.int32(),
        }
    ),
    "events": pa.schema(
        {"event_id": pa.int64(), "ts": pa.timestamp("us"), "user_id": pa.int64()}
    ),
}

# Delivery IDs are neither consecutive nor in lexicographic order.
DELIVERIES = (-1, 2, 10)

_ITEMS = [7] * 12 + [
    9,
    9,
    9,
    10,
    10,
    100,
    -3,
    0,
    2**63 - 1,
    -(2**63),
    *range(20, 32),
    None,
]
_BEHAVIORS = ["pv"] * 12 + ["buy"] * 3 + ["cart", "fav", "PV", " pv", "ｐｖ", "", None]
_URLS = [
    *["/"] * 12,
    *["/shop/a"] * 4,
    *(
        "/SHOP/A/",
        "/shop/a?x=1",
        "/shop/a#top",
        "/shop",
        "/shop?p=/b",
        "//",
        "/?",
        "",
        "nolead",
    ),
    *(
        "/a.css",
        "/a.CSS",
        "/a.css?v=1",
        "/a.css/",
        ".js",
        "/.txt",
        "/q?f=a.js",
        "/a.gif",
    ),
    *(
        "/É",
        "/é",
        "/\U0001f600",
        "/～",
        "/100%s",
        "/it's,ok",
        "/a.js\n",
        "/x\ny.js",
        None,
    ),
]
_ADDRESSES = ["192.0.2.1"] * 5 + ["192.0.2.2", "192.0.2.10", "2001:db8::1", "", None]
_ADDRESSES += [f"198.51.100.{host}" for host in range(6)]


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file. Timestamps are given in epoch microseconds."""
    schema = SCHEMAS[table]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_log_line(
    time_ms: int, url: str, method: str = "GET", offset: str = "+0800"
) -> str:
    """Build an access log line with ``time_ms`` formatted in UTC+8, regardless of ``offset``."""
    local_time = datetime(1970, 1, 1) + timedelta(milliseconds=time_ms + 8 * HOUR)
    return f"192.0.2.1 - - {local_time:%d/%m/%Y:%H:%M:%S} {offset} {method} {url}"


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate hot keys, ties, duplicates, nulls, and late, window-boundary and pre-1970 events."""
    rng = random.Random(seed)
    behavior_events = _generate_shop_events(rng)
    access_events = _generate_site_requests(rng)
    behavior_lines = [
        (delivery, f"{user},{item},{category},{behavior},{time and time // 10**6}")
        for user, item, category, behavior, time, delivery in behavior_events
    ]
    offsets = ["+0800"] * 6 + ["+0730", "+0815", "-0030", "-", "+1500", "+0860"]
    access_lines = [
        (
            delivery,
            make_log_line(time // 1000, url or "", method or "", rng.choice(offsets)),
        )
        for _, _, time, method, url, delivery in access_events
        if time is not None and (url or delivery != DELIVERIES[0])
    ]
    malformed = [
        (DELIVERIES[1], line) for line in ("", "a,b", "1,2,3,pv,4.0", "a b c d e f g")
    ]
    return {
        "behavior_events": behavior_events,
        "access_events": access_events,
        "behavior_lines": _with_line_ids(behavior_lines + malformed),
        "access_lines": _with_line_ids(access_lines + malformed),
        "events": [
            (index // 2, row[4], row[0]) for index, row in enumerate(behavior_events)
        ],
    }


def generate_unusable_rows() -> dict[str, list[tuple]]:
    """Return non-empty tables containing only rows that no job can use."""
    return {
        "behavior_events": [
            (1, 2, 3, "pv", None, 1),
            (None, None, None, None, None, 1),
        ],
        "access_events": [(None, "-", None, "GET", "/", 1)],
        "behavior_lines": [(1, 1, "")],
        "access_lines": [(1, 1, "")],
        "events": [(1, None, 1)],
    }


def _with_line_ids(lines: list[tuple]) -> list[tuple]:
    return [(2**60 + 3 * index, *line) for index, line in enumerate(lines)]


def _generate_times_us(
    rng: random.Random, span_ms: int, step_ms: int, num_rows: int
) -> list[tuple]:
    """Generate timestamps per delivery: mostly in its span, often step-aligned, with some outliers."""
    times = []
    for position, delivery in enumerate(DELIVERIES):
        for _ in range(num_rows):
            time = (
                ORIGIN_MS
                + (position - 1) * span_ms
                + rng.randrange(0, span_ms + 1, step_ms)
            )
            time -= rng.choice(
                [0] * 24 + [span_ms // 2, span_ms, 2 * span_ms, 23 * HOUR, DAY]
            )
            time -= rng.choice([0] * 80 + [ORIGIN_MS + span_ms])
            jitter = rng.choice([0, 0, 0, 1, -1, 1500, rng.randrange(step_ms) * 1000])
            times.append(
                (None if rng.random() < 0.02 else time * 1000 + jitter, delivery)
            )
    return times


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    duplicates = rng.sample(rows, len(rows) // 10)
    return rows + [
        (*row[:-1], max(row[-1], rng.choice(DELIVERIES))) for row in duplicates
    ]


def _generate_shop_events(rng: random.Random) -> list[tuple]:
    users = [1, 1, 1, 2, 3, 4, 5, 6, -1, 2**40, None]
    categories = [1, 1, 1, *range(2, 8), None]
    rows = [
        (
            *(rng.choice(values) for values in (users, _ITEMS, categories, _BEHAVIORS)),
            *time_and_delivery,
        )
        for time_and_delivery in _generate_times_us(rng, 4 * HOUR, 5 * MINUTE, 250)
    ]
    clock_skew_event = (1, 9, 1, "pv", (ORIGIN_MS + 2 * DAY) * 1000, DELIVERIES[-1])
    return _with_duplicates(rng, [*rows, clock_skew_event])


def _generate_site_requests(rng: random.Random) -> list[tuple]:
    accounts = ["-"] * 150 + [None, None, "", "u1", "u2"]
    methods = ["GET"] * 12 + ["POST", "get", "", None]
    rows = [
        (
            rng.choice(_ADDRESSES),
            rng.choice(accounts),
            time,
            rng.choice(methods),
            rng.choice(_URLS),
            delivery,
        )
        for time, delivery in _generate_times_us(rng, 40 * MINUTE, 5 * SECOND, 150)
    ]
    for ip, burst_size in (("203.0.113.20", 20), ("203.0.113.21", 21)):
        rows += [
            (ip, "-", ORIGIN_MS * 1000, "GET", "/flood", DELIVERIES[1])
        ] * burst_size
    offsets_us = (0, 30 * MINUTE * 1000, 60 * MINUTE * 1000 + 1)
    session_gap_rows = [
        ("203.0.113.30", "-", ORIGIN_MS * 1000 + offset, "GET", f"/{offset}", 10)
        for offset in offsets_us
    ]
    return _with_duplicates(rng, rows[:-41]) + rows[-41:] + session_gap_rows
