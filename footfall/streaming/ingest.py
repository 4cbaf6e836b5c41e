"""Ingestion jobs that load log files or a topic into tables, or publish log files to a topic.

The checkpoint tracks which files and offsets were read, so a rerun processes only new input.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.bitmap import word_index, bitmap_word_agg
from footfall.functions.text import format_event_record
from footfall.functions.time import event_time
from footfall.operators.events import filter_usable_events
from footfall.operators.lines import (
    events_or_fail,
    validate_files,
    parse_compactly,
    build_reject_records,
    parse_valid_events,
)
from footfall.sinks.console import print_records
from footfall.sinks.topics import MESSAGE_SCHEMA, lines_to_messages, send_to_kafka
from footfall.sources.logs import with_line_numbers, with_read_order
from footfall.sources.tables import EVENT_FIELDS, EVENT_SCHEMA, SCHEMAS
from footfall.sources.topics import DEFAULT_TOPIC
from footfall.storage import broadcast_if_small, materialize
from footfall.streaming.feed import EventTimeFeed, resolve_event_source
from footfall.streaming.job import Flow, StreamJob, resumable
from footfall.streaming.state import deduplicate_stream

LOADED_SCHEMA = f"{EVENT_SCHEMA}, event_time timestamp_ltz"
REJECT_SCHEMA = f"{SCHEMAS['log_lines']}, reason string"
FILE_STATUS_SCHEMA = (
    "file_name string, line_count bigint, bad_lines bigint, first_bad_line_no bigint,"
    " status string, loaded_rows bigint"
)
CONSUMED_SCHEMA = f"partition_no bigint, msg_offset bigint, {EVENT_SCHEMA}"
DEAD_LETTER_SCHEMA = (
    "partition_no bigint, msg_offset bigint, msg_value string, reason string"
)

MESSAGE_ID_COLUMNS = ("partition_no", "msg_offset")


class MalformedLogError(Exception):
    """Raised when log files were only partially loaded because of a malformed line."""


def create_log_feed(job: StreamJob, deadline: Column) -> EventTimeFeed:
    """Create a feed of the events in the job's log files."""
    return EventTimeFeed(
        job, job.log_lines(), EVENT_SCHEMA, partial(log_events, job), deadline
    )


def log_events(job: StreamJob, lines: DataFrame, batch_id: int) -> DataFrame:
    """Parse a batch of log lines into events, writing invalid lines to ``rejects`` in one pass."""
    if job.strict:
        return events_or_fail(lines)
    parsed = materialize(parse_compactly(with_read_order(lines)))
    invalid_lines = with_line_numbers(parsed).filter("reason IS NOT NULL")
    job.table("rejects", REJECT_SCHEMA).commit(invalid_lines, batch_id)
    return parsed.filter("reason IS NULL")


def message_events(job: StreamJob, messages: DataFrame, batch_id: int) -> DataFrame:
    """Parse and deduplicate a batch of messages, writing invalid ones to ``dead_letters``.

    The ``offsets`` table tracks messages across batches with one bit each. Each table partition
    covers 2^26 offsets of a topic partition, so a batch reads only the most recent offset ranges.
    """
    key_cols = ["partition_no", "word_no"]
    offsets_table = job.keyed_table(
        "offsets",
        "partition_no bigint, word_no bigint, word bigint",
        *key_cols,
        part=F.xxhash64("partition_no", F.shiftright("word_no", 20)),
    )
    parsed = (events_or_fail if job.strict else parse_compactly)(messages, "msg_value")
    parsed = materialize(
        parsed.drop("topic", "msg_key").dropDuplicates(MESSAGE_ID_COLUMNS)
    )
    parsed = parsed.select("*", word_index("msg_offset"))
    words = parsed.groupBy(key_cols).agg(bitmap_word_agg("msg_offset"))
    previous_words = offsets_table.read(
        before=batch_id, matching=words.select(key_cols)
    )
    offsets_table.upsert(
        words.union(previous_words)
        .groupBy(key_cols)
        .agg(F.bit_or("word").alias("word")),
        batch_id,
    )

    new_messages = parsed.join(previous_words, key_cols, "left").filter(
        "NOT getbit(word, int(msg_offset & 63)) <=> 1"
    )
    if job.strict:
        return new_messages
    dead_letters_table = job.table("dead_letters", DEAD_LETTER_SCHEMA)
    dead_letters_table.commit(new_messages.filter("reason IS NOT NULL"), batch_id)
    return new_messages.filter("reason IS NULL")


@resumable
def load_log(job: StreamJob) -> DataFrame:
    """Parse log files into the ``events`` table, quarantining invalid lines."""
    events_table = job.table("events", LOADED_SCHEMA)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = log_events(job, lines, batch_id).select(*EVENT_FIELDS, event_time())
        if events_table.commit(parsed, batch_id) and job.console:
            print_records(events_table.read([batch_id]), format_event_record(), "ts")

    job.run(Flow("events", job.log_lines(), write_batch))
    return events_table.read()


@resumable
def quarantine(job: StreamJob) -> DataFrame:
    """Write only the invalid lines of log files to the ``rejects`` table."""
    rejects_table = job.table("rejects", REJECT_SCHEMA)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        rejects_table.commit(build_reject_records(lines), batch_id)

    job.run(Flow("rejects", job.log_lines(), write_batch))
    return rejects_table.read()


@resumable
def load_until_invalid(job: StreamJob) -> DataFrame:
    """Load each log file into ``events`` up to its first invalid line, which goes to ``stops``.

    Returns the union of both tables, with ``reason`` set on the ``stops`` rows. Lines that a later
    run finds for a file must follow those already read; they are loaded unless the file already
    has an entry in ``stops``.
    """
    events_table = job.table(
        "events", f"file_name string, line_no bigint, {EVENT_SCHEMA}"
    )
    stops_table = job.table("stops", REJECT_SCHEMA)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        failed_files = stops_table.read(stops_table.batch_ids(before=batch_id)).select(
            "file_name"
        )
        parsed = with_line_numbers(materialize(parse_compactly(with_read_order(lines))))
        parsed = parsed.join(
            broadcast_if_small(failed_files, failed_files.count()), "file_name", "anti"
        )
        first_errors = (
            parsed.filter("reason IS NOT NULL")
            .groupBy("file_name")
            .agg(F.min(F.struct("line_no", "line_text", "reason")).alias("first"))
        )
        stops_table.commit(first_errors.select("file_name", "first.*"), batch_id)
        cutoffs = stops_table.read([batch_id]).selectExpr(
            "file_name", "line_no AS stop"
        )
        lines_with_cutoff = parsed.join(
            broadcast_if_small(cutoffs, cutoffs.count()), "file_name", "left"
        )
        events_table.commit(
            lines_with_cutoff.filter("stop IS NULL OR line_no < stop"), batch_id
        )

    job.run(Flow("files", job.whole_logs(), write_batch))
    return events_table.read().unionByName(
        stops_table.read().drop("line_text"), allowMissingColumns=True
    )


def load_or_fail(job: StreamJob) -> DataFrame:
    """Load each log file up to its first invalid line, and raise if any file has one.

    The ``stops`` table records all such lines, and the error message lists the first few.
    """
    loaded = load_until_invalid(job)
    errors = job.table("stops", REJECT_SCHEMA).read()
    if sample_errors := errors.orderBy("file_name").take(10):
        details = "".join(
            f"\n{row.file_name}:{row.line_no}: {row.reason}" for row in sample_errors
        )
        raise MalformedLogError(
            f"{errors.count()} log files stopped; see {job.output}/stops{details}"
        )
    return loaded


@resumable
def load_clean_files(job: StreamJob) -> DataFrame:
    """Load only the log files with no invalid lines, and report the status of every file.

    Each file is validated once and as a whole, so the job fails if a later run finds more lines
    for it.
    """
    events_table = job.table("events", f"file_name string, {LOADED_SCHEMA}")
    files_table = job.table("files", FILE_STATUS_SCHEMA)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        file_statuses = materialize(validate_files(lines))
        processed_files = files_table.read(files_table.batch_ids(before=batch_id))
        if repeated_file := file_statuses.join(
            processed_files, "file_name", "semi"
        ).first():
            raise ValueError(
                f"{repeated_file.file_name} has had its verdict, but has more lines now"
            )
        valid_files = file_statuses.filter("bad_lines = 0").select("file_name")
        accepted_lines = lines.join(
            broadcast_if_small(valid_files, valid_files.count()), "file_name", "semi"
        )
        events_table.commit(
            parse_valid_events(accepted_lines).withColumn("event_time", event_time()),
            batch_id,
        )

        loaded_counts = (
            events_table.read([batch_id])
            .groupBy("file_name")
            .agg(F.count("*").alias("loaded_rows"))
        )
        files_table.commit(
            file_statuses.join(loaded_counts, "file_name", "left").fillna(
                0, "loaded_rows"
            ),
            batch_id,
        )

    job.run(Flow("files", job.whole_logs(), write_batch))
    return files_table.read()


@resumable
def publish_log(
    job: StreamJob, topic: str = DEFAULT_TOPIC, servers: str = ""
) -> DataFrame | None:
    """Publish every log line to a topic, unchanged and without a key.

    With Kafka ``servers``, delivery is at-least-once. Otherwise, each line is written exactly once
    to the ``messages`` table instead, and that table is returned.
    """
    messages = lines_to_messages(job.log_lines(), topic)
    if servers:
        job.run(Flow("kafka", messages, lambda batch, _: send_to_kafka(batch, servers)))
        return None
    messages_table = job.table("messages", MESSAGE_SCHEMA)
    job.run(Flow("messages", messages, messages_table.commit))
    return messages_table.read()


@resumable
def consume_topic(job: StreamJob, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Parse a topic into the ``events`` table, deduplicating redelivered messages."""
    events_table = job.table("events", CONSUMED_SCHEMA)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        events_table.commit(message_events(job, messages, batch_id), batch_id)

    job.run(Flow("events", job.messages(topic), write_batch))
    return events_table.read()


@resumable
def dedupe_events(job: StreamJob) -> DataFrame:
    """Append distinct events to the ``events`` table, dropping duplicates from client retries.

    The state keeps one entry per distinct event within the job's horizon. Rows without a valid
    timestamp are written to the ``untimed`` table.
    """
    events_table = job.table("events", EVENT_SCHEMA)
    untimed_table = job.table("untimed", SCHEMAS["behavior_log"])
    source = resolve_event_source(job)
    distinct_events = deduplicate_stream(
        job, filter_usable_events(source.events()), *EVENT_FIELDS
    )
    source.run(
        Flow("events", distinct_events, events_table.commit, "update"),
        Flow(
            "untimed", job.events().filter(event_time().isNull()), untimed_table.commit
        ),
    )
    return events_table.read()
