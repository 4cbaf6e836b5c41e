"""Test parsing, numbering and formatting of log lines. The malformed lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from footfall.jobs.exports import export_lines
from footfall.operators import lines
from footfall.session import settings
from footfall.sources.logs import number_lines, read_log
from footfall.sources.tables import EVENT_FIELDS, read_table
from tests.support import StreamInputDir, to_multiset, make_df

VALID_LINES = {
    "1,2,3,pv,4": (1, 2, 3, "pv", 4),
    "1,2,3,pv,4,extra,": (1, 2, 3, "pv", 4),
    "+1,-2,003,pv,-0": (1, -2, 3, "pv", 0),
    "1,2,3,,4": (1, 2, 3, "", 4),
    '1,2,3,"pv",4': (1, 2, 3, '"pv"', 4),
    "-9223372036854775808,2,2147483647, pv,4": (-(2**63), 2, 2**31 - 1, " pv", 4),
}
INVALID_LINES = {
    "": "too_few_fields",
    "1,2,3,pv": "too_few_fields",
    "1\t2\t3\tpv\t4": "too_few_fields",
    "user_id,item_id,category_id,behavior,ts": "bad_user_id",
    ",2,3,pv,4": "bad_user_id",
    "1.0,2,3,pv,4": "bad_user_id",
    "\ufeff1,2,3,pv,4": "bad_user_id",
    "1, 2,x,pv,4": "bad_item_id",
    "1,２,3,pv,4": "bad_item_id",
    "1,2,2147483648,pv,4": "bad_category_id",
    "1,2,3,pv,": "bad_ts",
    "1,2,3,pv,4\n": "bad_ts",
    '1,2,3,"pv,cart",4': "bad_ts",
    None: "no_text",
}


def make_lines_df(spark, texts):
    return make_df(
        spark,
        "log_lines",
        [("a.csv", line_no, text) for line_no, text in enumerate(texts, 1)],
    )


def test_parses_fields_from_valid_lines(spark):
    events = lines.parse_valid_events(
        make_lines_df(spark, [*VALID_LINES, *INVALID_LINES])
    )
    assert to_multiset(events.select(*EVENT_FIELDS)) == to_multiset(
        list(VALID_LINES.values())
    )


def test_invalid_lines_report_first_validation_error(spark):
    rejects = lines.find_invalid_lines(
        make_lines_df(spark, [*VALID_LINES, *INVALID_LINES])
    )
    assert dict(rejects.select("line_text", "reason").collect()) == INVALID_LINES


def test_strict_parsing_fails_even_if_no_field_is_read(spark):
    assert lines.events_or_fail(make_lines_df(spark, VALID_LINES)).count() == len(
        VALID_LINES
    )
    with pytest.raises(SparkRuntimeException, match="bad_item_id"):
        lines.events_or_fail(make_lines_df(spark, [*VALID_LINES, "1,x,3,pv,4"])).count()


@pytest.mark.parametrize("every", [1, 499])
def test_line_numbers_continue_across_file_splits(spark, tmp_path, every):
    input_dir = StreamInputDir(tmp_path / "logs")
    line_counts = {
        input_dir.add_lines(range(1, size + 1)).name: size for size in (3000, 5, 700)
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = number_lines(
            read_log(spark, input_dir.path), F.col("line_text") % every == 0
        ).collect()
    assert to_multiset(
        [(r.file_name.rpartition("/")[2], r.line_no, r.line_text) for r in rows]
    ) == to_multiset(
        [
            (name, n, str(n))
            for name, size in line_counts.items()
            for n in range(every, size + 1, every)
        ]
    )


def test_strips_line_endings_and_leading_byte_order_mark(spark, tmp_path):
    (tmp_path / "log.csv").write_bytes("\ufeffa\r\n\ufeffb\n\nc".encode())
    texts = [row.line_text for row in read_log(spark, str(tmp_path)).collect()]
    assert texts == ["a", "\ufeffb", "", "c"]


def test_export_round_trips_without_data_loss(spark, odd_tables, tmp_path):
    events = read_table(spark, odd_tables, "behavior_log")
    exported = export_lines(events, str(tmp_path))

    parsed = lines.events_or_fail(read_log(spark, str(tmp_path / "lines"))).select(
        *EVENT_FIELDS
    )
    rejects = spark.read.parquet(str(tmp_path / "unexportable"))
    assert to_multiset(parsed) == to_multiset(exported.select(*EVENT_FIELDS))
    assert to_multiset(parsed) + to_multiset(
        rejects.select(*EVENT_FIELDS)
    ) == to_multiset(events.select(*EVENT_FIELDS))
    assert {"missing_ts", "separator_in_behavior"} <= {
        row.reason for row in rejects.collect()
    }
