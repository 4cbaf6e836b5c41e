"""End-to-end tests for the CLI."""

import pytest

from footfall.cli import BATCH_JOBS, STREAM_JOBS, main
from footfall.plans.catalog import QUERIES
from footfall.sinks import console
from tests import golden
from tests.support import StreamInputDir


@pytest.fixture
def run_on_golden_log(spark, tmp_path, capsys):
    log_file = StreamInputDir(tmp_path / "in").add_log(golden.EVENTS)

    def run(*args):
        main(
            [
                *args,
                "--input",
                str(log_file),
                "--output",
                str(tmp_path / "out"),
                "--console",
            ]
        )
        return capsys.readouterr().out

    return run


def test_hot_items_prints_each_report_once(run_on_golden_log):
    stdout = run_on_golden_log("hot-items")
    assert stdout.startswith(golden.EXPECTED_FIRST_REPORT)
    assert stdout.count("窗口结束时间") == 24
    assert run_on_golden_log("hot-items") == ""


@pytest.mark.parametrize(
    "command, layout",
    [
        ("hot-items-sql", "(true,{0},{1},2024-01-01 0{2}:00:00.0,1)"),
        ("hot-items-table", "(true,{0},2024-01-01 0{2}:00:00.0,{1},1)"),
    ],
)
def test_each_sql_job_prints_its_own_layout(run_on_golden_log, command, layout):
    stdout = run_on_golden_log(command, "--size", "3600", "--slide", "3600", "--n", "1")
    assert stdout.splitlines() == [layout.format(20, 3, 1), layout.format(10, 2, 2)]


def test_console_reports_omitted_record_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(console, "MAX_RECORDS", 2)
    df = spark.range(5)
    console.print_records(df, df.id, "id")
    captured = capsys.readouterr()
    assert captured.out == "0\n1\n" and captured.err.startswith("3 more records")


def test_page_views_print_as_records(run_on_golden_log):
    assert run_on_golden_log("page-views", "--size", "7200").splitlines() == [
        "PageViewCount{url='pv', windowEnd=1704074400000, count=13}"
    ]


def test_ingested_events_print_as_records(run_on_golden_log):
    assert run_on_golden_log("ingest").startswith(
        "UserBehavior{userId=1, itemId=10, categoryId=1, behavior='pv', timestamp=1704067200}\n"
    )


def test_batch_job(spark, tiny_tables, tmp_path):
    events_path = f"{tiny_tables}/behavior_log.parquet"
    main(
        [
            "roll-up-bitmaps",
            "--events",
            events_path,
            "--output",
            str(tmp_path),
            "--size-log2",
            "6",
        ]
    )
    bitmaps_df = spark.read.parquet(str(tmp_path / "hourly_bitmaps"))
    assert {row.word_no for row in bitmaps_df.collect()} == {0}


def test_named_query(spark, tiny_tables, tmp_path):
    main(
        [
            "query",
            "page_views",
            "--tables",
            tiny_tables,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "metric",
        "window_end",
        "cnt",
    ]


def test_cutoff_option_applies_only_to_model_queries(spark, tiny_tables, tmp_path):
    options = [
        "--tables",
        tiny_tables,
        "--output",
        f"{tmp_path}/result",
        "--cutoff",
        "1710028800",
    ]
    main(["query", "category_view_forecast", *options])
    window_ends = {
        row.window_end for row in spark.read.parquet(f"{tmp_path}/result").collect()
    }
    assert min(window_ends) == 1_710_032_400_000
    with pytest.raises(SystemExit, match="no cut-off"):
        main(["query", "page_views", *options])


def test_list_prints_every_query_name(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize("command", [*STREAM_JOBS, *BATCH_JOBS])
def test_every_job_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out
