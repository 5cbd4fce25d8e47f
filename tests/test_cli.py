"""End-to-end CLI tests, from text files to reports. All input lines are synthetic."""

from pathlib import Path

import pytest

from crestline import cli
from crestline.plans.catalog import JOBS
from crestline.sources.register import DeliveryConflictError
from tests.support import query_oracle, to_multiset

BEHAVIOR_LINES = """\
1,10,100,pv,1511658000
2,10,100,pv,1511658000
2,10,100,pv,1511658000
3,20,200,pv,1511658060
4,20,200,pv,1511658120
5,9,100,pv,1511658130
5,30,300,pv,1511658140
5,40,300,pv,1511658150
5,100,300,pv,1511658299
6,20,200,buy,1511658299
6,20,200,PV,1511658299
7,100,300,pv,1511658300,extra
"""

ACCESS_LINES = """\
192.0.2.1 - - 17/05/2015:10:05:10 +0000 GET /a
192.0.2.2 - - 17/05/2015:10:05:11 -0700 GET /a
192.0.2.3 - - 17/05/2015:10:05:11 +0000 POST /a
192.0.2.1 - - 17/05/2015:10:05:12 +0000 GET /s.css
192.0.2.2 - - 17/05/2015:10:05:12 +0000 GET /s.css
192.0.2.1 - - 17/05/2015:10:05:13 +0000 GET /s.css?v=1
192.0.2.1 - - 17/05/2015:10:05:13 +0000 GET /i.PNG
192.0.2.1 - - 17/05/2015:10:05:14 +0000 GET /i.gif
192.0.2.4 - - 17/05/2015:10:05:14 +0000 get /z
192.0.2.5 u1 u2 17/05/2015:10:05:15 +0000 GET /i.gif HTTP/1.1
"""

FIRST_ITEM_REPORT = """\
windowEnd=2017-11-26 01:05:00.0, itemId=10, count=3
windowEnd=2017-11-26 01:05:00.0, itemId=20, count=2
windowEnd=2017-11-26 01:05:00.0, itemId=9, count=1
windowEnd=2017-11-26 01:05:00.0, itemId=30, count=1
windowEnd=2017-11-26 01:05:00.0, itemId=40, count=1"""

FIRST_PAGE_REPORT = """\
windowEnd = 2015-05-17 02:05:15.0
url = /a
count = 2
url = /i.PNG
count = 1
url = /i.gif
count = 1"""


@pytest.fixture
def run_on(spark, tmp_path, output):
    def run(text, *args):
        input_dir = tmp_path / "input"
        input_dir.mkdir(exist_ok=True)
        (input_dir / "feed.txt").write_text(text)
        run_cli(spark, *args, "--input", str(input_dir), "--output", output)

    return run


def run_cli(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(args))


def read_reports(output):
    files = sorted(Path(output, "text").rglob("part-*"))
    return "".join(file.read_text() for file in files).split("\n\n")[:-1]


@pytest.mark.parametrize(
    "command", [["item-report"], ["item-report-stream", "--finish"]]
)
def test_item_reports(run_on, output, capsys, command):
    run_on(BEHAVIOR_LINES, *command, "--print", "--strict")
    reports = read_reports(output)
    assert len(reports) == 13
    assert reports[0] == "=" * 36 + "\n" + FIRST_ITEM_REPORT
    assert (
        reports[-1]
        == "=" * 36 + "\nwindowEnd=2017-11-26 02:05:00.0, itemId=100, count=1"
    )
    assert capsys.readouterr().out.split("\n\n")[:-1] == reports


@pytest.mark.parametrize(
    "command", [["page-report"], ["page-report-stream", "--finish"]]
)
def test_page_reports(run_on, output, command):
    run_on(ACCESS_LINES, *command)
    reports = read_reports(output)
    assert len(reports) == 121
    assert reports[0] == "=" * 38 + "\n" + FIRST_PAGE_REPORT


def test_rerun_with_different_options_overwrites_reports(run_on, output):
    run_on(ACCESS_LINES, "page-report")
    window_args = ["--size", "1 minute", "--slide", "1 minute", "--top", "1"]
    parsing_args = ["--utc-offset", "-0130", "--asset-endings", "a", ".gif"]
    run_on(ACCESS_LINES, "page-report", *window_args, *parsing_args)
    report = "=" * 38 + "\nwindowEnd = 2015-05-17 11:36:00.0\nurl = /s.css\ncount = 2"
    assert read_reports(output) == [report]


def test_rejects_output_directory_with_unrelated_data(run_on, output):
    notes = Path(output, "text", "notes.txt")
    notes.parent.mkdir(parents=True)
    notes.write_text("keep me")
    with pytest.raises(FileExistsError):
        run_on(BEHAVIOR_LINES, "item-report")
    assert notes.read_text() == "keep me"


def test_strict_mode_failure_preserves_existing_reports(run_on, output):
    run_on(BEHAVIOR_LINES + "oops\n", "item-report")
    with pytest.raises(Exception, match="bad behavior line"):
        run_on(BEHAVIOR_LINES + "oops\n", "item-report", "--strict")
    assert len(read_reports(output)) == 13


@pytest.mark.parametrize(
    ("text", "command", "table", "rows"),
    [
        (BEHAVIOR_LINES, "item-ranking-sql", "ranking", 61),
        (BEHAVIOR_LINES, "item-ranking-sql-stream --finish", "ranking", 61),
        (BEHAVIOR_LINES, "item-counts", "counts", 73),
        (BEHAVIOR_LINES, "item-counts-stream --max-files 1", "counts", 6),
        (BEHAVIOR_LINES, "load-strict --feed behavior", "behavior_events", 12),
        (BEHAVIOR_LINES, "quarantine --feed access", "quarantine", 12),
        (ACCESS_LINES, "url-ranking-sql", "ranking", 601),
        (ACCESS_LINES, "top-logged-pages", "result", 361),
        (ACCESS_LINES, "load --feed access", "access_events", 10),
        (ACCESS_LINES, "load-stream --feed access", "access_events", 10),
        (ACCESS_LINES, "disorder-profile --feed access --delays 1 2", "result", 2),
    ],
    ids=lambda value: value if isinstance(value, str) and "\n" not in value else "",
)
def test_text_input_jobs_write_output_tables(
    spark, run_on, output, text, command, table, rows
):
    run_on(text, *command.split())
    assert spark.read.parquet(f"{output}/{table}").count() == rows


@pytest.mark.parametrize("loader", ["load", "load-strict", "load-stream"])
def test_loaded_tables_feed_batch_and_streaming_jobs(spark, tmp_path, loader):
    input_dir, loaded_dir, result_dir = (
        str(tmp_path / name) for name in ("lines", "loaded", "result")
    )
    for delivery, text in {1: BEHAVIOR_LINES, 2: "8,9,100,pv,1511658000\n"}.items():
        Path(input_dir, f"delivery={delivery}").mkdir(parents=True)
        Path(input_dir, f"delivery={delivery}", "feed.txt").write_text(text)
    run_cli(
        spark,
        loader,
        "--feed",
        "behavior",
        "--input",
        input_dir,
        "--output",
        loaded_dir,
    )

    for job in ("late-views-stream", "extract-item-views"):
        run_cli(
            spark,
            job,
            "--input",
            f"{loaded_dir}/behavior_events",
            "--output",
            f"{result_dir}/{job}",
        )
    late_views = spark.read.parquet(f"{result_dir}/late-views-stream/late_views")
    assert to_multiset(late_views.select("delivery", "missed_windows")) == to_multiset(
        [(2, 1)]
    )
    assert (
        spark.read.parquet(f"{result_dir}/extract-item-views/item_views").count() == 11
    )


@pytest.mark.parametrize("loader", ["load", "load-strict"])
def test_conflicting_unpartitioned_load_requires_new_delivery_or_replace(
    spark, run_on, output, loader
):
    def read_line_ids():
        return [
            row.line_id
            for row in spark.read.parquet(f"{output}/behavior_events").collect()
        ]

    command = [loader, "--feed", "behavior"]
    next_day = "8,9,100,pv,1511758000\n"
    run_on(BEHAVIOR_LINES, *command)
    for text in (next_day, "broken\n"):
        with pytest.raises(DeliveryConflictError):
            run_on(text, *command)
    assert len(read_line_ids()) == 12
    run_on(next_day, *command, "--delivery", "20171127")
    assert len(read_line_ids()) == len(set(read_line_ids())) == 13
    run_on(next_day, *command, "--replace")
    assert len(read_line_ids()) == 2


def test_reload_leaves_downstream_counts_unchanged(spark, run_on, output, tmp_path):
    leaderboard_dir = str(tmp_path / "board")
    for _ in range(2):
        run_on(ACCESS_LINES.splitlines()[0], "load", "--feed", "access")
        run_cli(
            spark,
            "leaderboard-stream",
            "--input",
            f"{output}/access_events",
            "--output",
            leaderboard_dir,
        )
    assert {
        row.cnt for row in spark.read.parquet(f"{leaderboard_dir}/board").collect()
    } == {1}


@pytest.mark.parametrize(
    "second",
    [["merge-item-counts", "--size", "30 minutes"], ["dedup-stream"], ["top-items"]],
)
def test_rejects_state_reuse_with_different_settings_or_job(
    spark, barren_tables, output, second
):
    path_args = [
        "--input",
        f"{barren_tables}/behavior_events.parquet",
        "--output",
        output,
    ]
    run_cli(spark, "merge-item-counts", *path_args)
    with pytest.raises(FileExistsError, match="merged item counts"):
        run_cli(spark, *second, *path_args)


def test_table_maintenance_commands(spark, run_on, awkward_tables, output, tmp_path):
    run_on("1;2;3;pv;4\n", "load", "--feed", "behavior")
    run_cli(spark, "replay-quarantine", "--table", output)
    assert spark.read.parquet(f"{output}/behavior_events").count() == 1

    log_dir = str(tmp_path / "log")
    archive_dir = str(tmp_path / "archive")
    requests_path = f"{awkward_tables}/access_events.parquet"
    run_cli(spark, "store-requests", "--input", requests_path, "--output", log_dir)
    run_cli(
        spark,
        "expire-requests",
        "--table",
        log_dir,
        "--archive",
        archive_dir,
        "--cutoff",
        "2030-01-01",
    )
    assert (
        spark.read.parquet(f"{log_dir}/requests")
        .filter("event_time IS NOT NULL")
        .isEmpty()
    )


def test_streaming_quarantine_records_source_file(spark, run_on, output):
    run_on("broken\n", "load-stream", "--feed", "behavior")
    assert (
        spark.read.parquet(f"{output}/behavior_quarantine")
        .first()
        .file.endswith("/feed.txt")
    )


def test_top_keys_supports_arbitrary_table_and_key(spark, awkward_tables, output):
    run_cli(
        spark,
        *(
            "top-keys",
            "--input",
            f"{awkward_tables}/access_events.parquet",
            "--output",
            output,
        ),
        *("--time-column", "event_time", "--key", "method", "--where", "url = '/'"),
        *("--size", "10 minutes", "--slide", "5 seconds", "--top", "9"),
    )
    expected = query_oracle(
        awkward_tables,
        "SELECT window_end_ms, method, count(*) FROM request_windows "
        "WHERE url = '/' AND method NOT NULL GROUP BY ALL",
    )
    result = spark.read.parquet(f"{output}/result").select(
        "window_end_ms", "method", "cnt"
    )
    assert to_multiset(result) == to_multiset(expected)


def test_query_prints_result(spark, small_tables, capsys):
    run_cli(spark, "query", "top_items", "--data", small_tables)
    assert "window_end_ms" in capsys.readouterr().out


@pytest.mark.parametrize("command", [*JOBS, "query"])
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    in_place = command in ("replay-quarantine", "expire-requests")
    assert ("--table" if in_place else "--output") in capsys.readouterr().out
