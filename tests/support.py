"""Helpers for building small test inputs and comparing results."""

import os
from collections import Counter, namedtuple
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# 2024-01-01 00:00:00 UTC
T0 = 1_704_067_200

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_EVENT_ARROW_FIELDS = [
    ("user_id", pa.int64()),
    ("item_id", pa.int64()),
    ("category_id", pa.int32()),
    ("behavior", pa.string()),
    ("ts", pa.int64()),
]
ARROW_SCHEMAS = {
    "behavior_log": [
        ("log_id", pa.int64()),
        *_EVENT_ARROW_FIELDS,
        ("received_at", _TIMESTAMP_TYPE),
    ],
    "behavior_backfill": [*_EVENT_ARROW_FIELDS, ("received_at", _TIMESTAMP_TYPE)],
    "log_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "topic_messages": [
        ("topic", pa.string()),
        ("partition_no", pa.int64()),
        ("msg_offset", pa.int64()),
        ("msg_key", pa.string()),
        ("msg_value", pa.string()),
        ("appended_at", _TIMESTAMP_TYPE),
    ],
    "uv_store": [("window_end", pa.int64()), ("cnt", pa.int64())],
    "events": [
        ("ts", pa.timestamp("us")),
        ("event_type", pa.string()),
        ("props", pa.string()),
    ],
}


def to_epoch_millis(offset_seconds):
    """Convert an offset in seconds from T0 to epoch milliseconds."""
    return (T0 + offset_seconds) * 1000


def make_event(user_id, item_id, offset_seconds, behavior="pv", category=1):
    """Build a five-field event tuple timestamped ``offset_seconds`` after T0."""
    return (user_id, item_id, category, behavior, T0 + offset_seconds)


def line(fields):
    return ",".join(map(str, fields))


def make_log_rows(events, first_id=1):
    """Build ``behavior_log`` rows for events that arrive in the given order."""
    return [
        (log_id, *fields, T0 * 10**6 + log_id)
        for log_id, fields in enumerate(events, first_id)
    ]


def make_arrow_table(table_name, rows):
    schema = pa.schema(ARROW_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_events_df(spark, events):
    return make_df(spark, "behavior_log", make_log_rows(events))


def write_tables(data_dir, **rows_by_table):
    """Write all tables to ``data_dir`` as Parquet; unspecified tables are written empty."""
    for name in ARROW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for every table."""
    connection = duckdb.connect()
    for name in ARROW_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


Shuffle = namedtuple("Shuffle", "partitions rows bytes")


def get_shuffle_metrics(collected_df):
    """Return metrics for each shuffle of an already collected DataFrame, last shuffle first."""
    shuffles = []
    nodes = [collected_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            bytes_written = node.metrics().apply("shuffleBytesWritten").value()
            shuffles.append(
                Shuffle(node.numPartitions(), records_written, bytes_written)
            )
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return shuffles


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _normalize_table(table):
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = [
        (name, "ascending")
        for name, c in columns.items()
        if not pa.types.is_floating(c.type)
    ]
    return pa.table(columns).sort_by(sort_keys)


class StreamInputDir:
    """Input directory for a file stream source, populated one file at a time."""

    def __init__(self, directory):
        self.path = str(directory)
        self._files = 0
        self._events = 0
        os.makedirs(directory)

    def add_lines(self, lines):
        text = "".join(f"{text}\n" for text in lines)
        return self._add("csv", lambda path: path.write_text(text, encoding="utf-8"))

    def add_log(self, events):
        return self.add_lines(map(line, events))

    def add_events(self, events):
        self._events += len(events)
        return self.add_rows(
            "behavior_log", make_log_rows(events, self._events - len(events) + 1)
        )

    def add_rows(self, table_name, rows):
        return self._add(
            "parquet",
            lambda path: pq.write_table(make_arrow_table(table_name, rows), path),
        )

    def _add(self, suffix, write_file):
        self._files += 1
        path = Path(self.path, f"part-{self._files}.{suffix}")
        write_file(path)
        # File stream sources process files in order of modification time.
        os.utime(path, (T0 + self._files, T0 + self._files))
        return path
