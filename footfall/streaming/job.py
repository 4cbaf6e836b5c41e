"""What all streaming jobs share: their input, their output folder and how long they run."""

import inspect
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import wraps
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.time import HOUR, window_end
from footfall.session import SHUFFLE_PARTITIONS, settings, get_shuffle_partitions
from footfall.sinks.console import print_records
from footfall.sinks.tables import BatchTable, KeyedTable
from footfall.sources.logs import stream_log
from footfall.sources.tables import SCHEMAS, stream_files
from footfall.sources.topics import stream_topic
from footfall.storage import Location, materialize, temporary_stages

StopCondition = Literal["end", "caught-up", "stopped"]

# Used where the session says nothing else. State lives on disk and is checkpointed as a
# changelog, and a busy user's events are merged into sessions before the shuffle.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A stop during the very first checkpoint write leaves a draft that Spark would take for another
    # query's data. A job establishes that its folder is its own before it starts.
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false",
}

# Windows are published by the batch after the one that closes them, which may have no input.
REQUIRED_STREAM_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}


@dataclass(frozen=True)
class Flow:
    """One streaming query of a job.

    ``publish`` receives each micro-batch with its number. It must be safe to call twice with the
    same one, and may then return False to say that it left the rows unread.

    Reading the batch of a stateful stream is what commits the state, so that has to happen exactly
    once. A flow that does more than a single write names a ``summarize`` step, which makes that one
    pass. Its result is stored and, unless empty, goes to ``publish`` in place of the batch.
    """

    name: str
    stream: DataFrame
    publish: Callable[[DataFrame, int], bool | None]
    mode: Literal["append", "update"] = "append"
    summarize: Callable[[DataFrame], DataFrame] | None = None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Spark turns adaptive execution off for stateful streams, but publishing is batch work.
        adaptive = settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"})
        with adaptive, temporary_stages():
            if self.summarize:
                summary = materialize(self.summarize(batch))
                if not summary.isEmpty():
                    self.publish(summary, batch_id)
            elif self.publish(batch, batch_id) is False:
                batch.write.format("noop").mode("append").save()


def whole_batch(batch: DataFrame) -> DataFrame:
    """The ``summarize`` step of a flow that needs all of its rows."""
    return batch


@dataclass(frozen=True)
class StreamJob:
    """Where a streaming job reads and writes. Run it again with the same output to resume it.

    Attributes:
        input: A file, folder or glob; for topic jobs also ``kafka://host:port``.
        output: Folder for the job's tables and checkpoints.
        log_format: How raw logs are stored: "text", or "parquet" for a table of lines.
        until: "end" takes the input as complete and closes all windows for good. "caught-up"
            processes what has arrived and leaves open windows to the next run. "stopped" keeps
            watching for input.
        delay: Seconds of event time for which a window waits for out-of-order events.
        horizon: Seconds of event time after which a job that never closes windows forgets an
            hour and sets its stragglers aside. With 0 nothing is late, and the state keeps growing.
        batch_limit: The most files, or Kafka messages, to read at a time; 0 takes all. It has no
            effect on the results of the input that is there when a run starts.
        slice_bytes: A backlog reaches the windows in slices of whole days, of about this size.
        strict: Fail at a malformed line or message instead of setting it aside.
        trigger_seconds: Time between micro-batches while watching for input.
        console: Also print the results, for the jobs that have a text form.
    """

    spark: SparkSession
    input: str
    output: str
    log_format: str = "text"
    until: StopCondition = "end"
    delay: int = 0
    horizon: int = 0
    batch_limit: int = 0
    slice_bytes: int = 256 << 20
    strict: bool = False
    trigger_seconds: int = 60
    console: bool = False

    def __post_init__(self) -> None:
        if self.until not in get_args(StopCondition):
            raise ValueError(
                f"until must be one of {get_args(StopCondition)}, not {self.until!r}"
            )
        if self.slice_bytes < 1:
            raise ValueError(f"slice_bytes must be positive, not {self.slice_bytes}")

    def log_lines(self) -> DataFrame:
        """The input as a stream of raw log lines."""
        return stream_log(self.spark, self.input, self.log_format, self.batch_limit)

    def whole_logs(self) -> DataFrame:
        """Like :meth:`log_lines`, but all lines that a log file has so far come in one batch."""
        batch_limit = self.batch_limit if self.log_format == "text" else 0
        return stream_log(self.spark, self.input, self.log_format, batch_limit)

    def events(self) -> DataFrame:
        """The input as a stream of typed events with the columns of ``behavior_log``."""
        schema = SCHEMAS["behavior_log"]
        return stream_files(self.spark, self.input, "parquet", schema, self.batch_limit)

    def messages(self, topic: str) -> DataFrame:
        """The input as a stream of one topic's deliveries."""
        return stream_topic(self.spark, self.input, topic, self.batch_limit)

    def remember_by(
        self, stream: DataFrame, *keys: Column | str, lead: int = 0
    ) -> GroupedData:
        """Group a stream for update mode, keeping each key's state for at least the horizon.

        The ``ts`` of a key's rows must share an hour. It may run ``lead`` seconds ahead of the
        events' own time.
        """
        if not self.horizon:
            return stream.groupBy(*keys)
        return (
            stream.withColumn("hour_end", F.timestamp_millis(window_end(HOUR)))
            .withWatermark("hour_end", f"{self.horizon + HOUR + lead} seconds")
            .groupBy(*keys, "hour_end")
        )

    def table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.output}/{name}", schema)

    def keyed_table(
        self, name: str, schema: str, *keys: str, part: Column | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/{name}", schema, keys, part)

    def echo(self, table: BatchTable, batch_id: int, text: Column, *order: str) -> None:
        """Print a committed batch in window order, if the job writes to the console."""
        if self.console:
            print_records(table.read([batch_id]), text, "window_end", *order)

    def claim_output(self, identity: str) -> None:
        """Check that the output folder is new, or was begun by a job of this very identity."""
        record = Location(self.spark, f"{self.output}/_checkpoints/job.txt")
        if record.exists():
            if (owner := record.read_text()) != identity:
                raise ValueError(
                    f"{self.output} was begun by {owner}; cannot resume as {identity}"
                )
        elif any(Location(self.spark, self.output).names_descending("*/batch_id=*")):
            raise ValueError(
                f"{self.output} holds tables, but no checkpoint to resume them from"
            )
        else:
            record.write_text(identity)

    def run(self, *flows: Flow) -> None:
        """Run the flows side by side for as long as ``until`` says."""
        if self.until == "stopped":
            self._await(flows, processingTime=f"{self.trigger_seconds} seconds")
        else:
            self.catch_up(*flows)

    def catch_up(self, *flows: Flow) -> None:
        """Run the flows over the input that they have now."""
        self._await(flows, availableNow=True)

    def drain(self, *flows: Flow, refill: Callable[[], bool] = lambda: False) -> bool:
        """Run the flows until they find no more input, and ``refill`` says that it added none.

        Returns False if one of them was stopped first.
        """
        with self._started(flows, processingTime="0 seconds") as queries:
            while True:
                for query in queries:
                    query.processAllAvailable()
                if not all(query.isActive for query in queries):
                    return False
                if not refill():
                    return True

    def _await(self, flows: Sequence[Flow], **trigger: str | bool) -> None:
        with self._started(flows, **trigger) as running:
            while running:
                running = [query for query in running if not query.awaitTermination(1)]

    @contextmanager
    def _started(
        self, flows: Sequence[Flow], **trigger: str | bool
    ) -> Iterator[list[StreamingQuery]]:
        conf = {
            key: self.spark.conf.get(key, value)
            for key, value in STREAM_DEFAULTS.items()
        }
        conf[SHUFFLE_PARTITIONS] = str(get_shuffle_partitions(self.spark))
        queries = []
        with ExitStack() as cleanup:
            with settings(self.spark, conf | REQUIRED_STREAM_CONF):
                for flow in flows:
                    queries.append(
                        flow.stream.writeStream.outputMode(flow.mode)
                        .option(
                            "checkpointLocation",
                            f"{self.output}/_checkpoints/{flow.name}",
                        )
                        .foreachBatch(flow.process)
                        .trigger(**trigger)
                        .start()
                    )
                    cleanup.callback(queries[-1].stop)
            yield queries


def resumable(run: Callable) -> Callable:
    """Decorate every job function with this, to make it safe to stop and run again.

    The job then refuses an output folder that another job or other parameters began.
    """

    @wraps(run)
    def guarded(job: StreamJob, *args, **kwargs):
        call = inspect.signature(run).bind(job, *args, **kwargs)
        call.apply_defaults()
        parameters = (
            f"{key}={value!r}" for key, value in call.arguments.items() if key != "job"
        )
        job.claim_output(f"{run.__name__}({', '.join(parameters)})")
        return run(job, *args, **kwargs)

    return guarded
