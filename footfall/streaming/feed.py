"""Stage a job's input and feed it to windowed queries in event-time order.

Files from different collectors overlap in time, so read order must not determine when windows
close. An intake stream therefore parses the input once into a backlog partitioned by day. Only
after it has caught up are the partitions released to the job's main stream, in order and in slices
of bounded size. As a result, no backlog event is late, windows close and are evicted from the state
slice by slice, and at most one slice is replayed after a crash.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import cached_property
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import DAY, HOUR, MAX_TS, MILLIS, period_index, window_end
from footfall.operators.events import filter_usable_events
from footfall.sinks.tables import BatchTable
from footfall.sources.tables import SCHEMAS, stream_files
from footfall.storage import Location
from footfall.streaming.job import Flow, StreamJob

logger = logging.getLogger(__name__)

# Event time of the end-of-input sentinel row, which closes every window.
END_OF_INPUT = 10 * MAX_TS

# Backlog partition for future-dated events. It sorts after all day partitions.
FUTURE_EVENTS_PARTITION = END_OF_INPUT // DAY


class _Slice(NamedTuple):
    """Metadata in a slice's name: sequence number, last fully released intake batch, max ``ts``."""

    number: int = -1
    through: int = -1
    clock: int = -1

    @classmethod
    def named(cls, name: str) -> "_Slice":
        return cls(*map(int, name.split("_")))


class EventTimeFeed:
    """Delivers a job's events in slices ordered by event time.

    A future-dated event would close windows prematurely. It is held in the backlog until its
    timestamp is reached or the input ends, and is then processed like any other event.

    Args:
        source: The job's input stream.
        schema: The event columns that the job needs. Must include ``ts``.
        parse: Returns the events for a micro-batch of ``source`` and its batch ID. Must be
            idempotent, as batches can be replayed.
        deadline: An event's lateness cutoff in epoch milliseconds, excluding the job's delay.
            Events that miss it are recorded in the job's ``late`` table.
        drop_late: Whether to also drop late events from the stream.
        day: Partition expression that orders the events instead of their event time. If set,
            future-dated events are not held back.
    """

    def __init__(
        self,
        job: StreamJob,
        source: DataFrame,
        schema: str,
        parse: Callable[[DataFrame, int], DataFrame] = lambda batch, _: batch,
        deadline: Column | None = None,
        drop_late: bool = False,
        day: Column | None = None,
    ):
        self._job = job
        self._source = source
        self._schema = schema
        self._parse = parse
        self._deadline = deadline
        self._drop_late = drop_late
        if day is None:
            is_future = F.col("ts") > F.unix_seconds(F.current_timestamp())
            day = F.when(is_future, FUTURE_EVENTS_PARTITION).otherwise(
                period_index(DAY)
            )
        self._folder = Location(job.spark, f"{job.output}/_feed")
        self._backlog = BatchTable(
            job.spark, f"{self._folder.path}/backlog", schema, day
        )
        self._slices, self._end = self._folder / "slices", self._folder / "end"

    def events(self) -> DataFrame:
        """Return the stream of events with a valid timestamp."""
        return stream_files(
            self._job.spark, f"{self._slices.path}/*/*", "parquet", self._schema
        )

    def events_and_end(self) -> DataFrame:
        """Return the event stream plus the end-of-input sentinel row, which has only ``ts`` set."""
        self._end.make_folder()
        sentinel = self._job.spark.readStream.schema("ts bigint").csv(self._end.path)
        return self.events().unionByName(sentinel, allowMissingColumns=True)

    def watermarked(self) -> DataFrame:
        """Return the events with a watermark on ``event_time``, which the sentinel also advances.

        Spark pushes filters on any column other than ``event_time`` below the watermark, so the
        rows they remove no longer advance it. Use conditional aggregation instead of filtering.
        """
        return (
            self.events_and_end()
            .withColumn("event_time", F.timestamp_seconds("ts"))
            .withWatermark("event_time", f"{self._job.delay} seconds")
            .filter(F.col("event_time") <= F.timestamp_seconds(F.lit(MAX_TS)))
        )

    def backlog(self) -> DataFrame:
        """Ingest the available input and return the events not yet released to the stream."""
        pending_days = self._waiting_days() if self._caught_up else {}
        return self._backlog.read_numbered(
            location for locations in pending_days.values() for location in locations
        )

    def closed_events(self, windows: DataFrame) -> DataFrame:
        """Return the events between the earliest start and latest end of the closed ``windows``.

        Events are read back from the slices, so the stream need not keep them in its state. Slices
        after the one that closed the windows are excluded, which makes replays deterministic.
        """
        start, end = windows.agg(
            F.unix_seconds(F.min("window.start")), F.unix_seconds(F.max("window.end"))
        ).first()
        paths = []
        for name in self._slices.names_descending("*"):
            max_ts = _Slice.named(name).clock
            if max_ts < start:
                break
            if max_ts - self._job.delay >= end:
                paths.clear()
            paths.append(f"{self._slices.path}/{name}/*")
        events = windows.sparkSession.read.schema(self._schema).parquet(*paths)
        return events.filter(F.col("ts").between(start, end - 1))

    def run(self, *flows: Flow) -> None:
        """Run the flows over the events until the job's ``until`` condition is met."""
        if not self._caught_up:
            return
        self._hand_on_slice()
        # If there is only one slice, defer it to the run below to share a batch with the sentinel.
        if self._waiting_days() and not self._job.drain(
            *flows, refill=self._hand_on_slice
        ):
            return
        if self._job.until == "stopped":
            self._job.run(Flow("intake", self._source, self._pass_through), *flows)
            return
        if self._job.until == "end":
            # Write a sentinel on every run, as a resumed stream needs new input to trigger a batch.
            (self._end / f"{uuid.uuid4().hex}.csv").write_text(f"{END_OF_INPUT}\n")
        self._job.drain(*flows)

    @cached_property
    def _caught_up(self) -> bool:
        """Run the intake stream. Return False if it stopped before the end of a bounded input."""
        intake = Flow("intake", self._source, self._take_in)
        if self._job.until == "end":
            return self._job.drain(intake)
        self._job.catch_up(intake)
        return True

    def _pass_through(self, batch: DataFrame, batch_id: int) -> None:
        self._take_in(batch, batch_id)
        while self._hand_on_slice():
            pass

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        if self._backlog.location(batch_id).exists():
            return
        if any(self._end.names_descending("*.csv")):
            raise RuntimeError(
                f"the job in {self._job.output} has closed all its windows and would drop the new"
                " input; use until='caught-up' for input that still grows"
            )
        events = filter_usable_events(self._parse(batch, batch_id)).to(
            self._backlog.schema
        )
        last_slice = self._last_slice()
        if self._deadline is not None and last_slice.number >= 0:
            is_late = self._deadline <= (last_slice.clock - self._job.delay) * MILLIS
            if late_count := events.filter(is_late).count():
                self._job.table("late", self._schema).commit(
                    events.filter(is_late), batch_id
                )
                logger.warning(
                    "%d late events are listed in %s/late", late_count, self._job.output
                )
            events = events.filter(~is_late) if self._drop_late else events
        future_events = self._backlog.read_numbered(self._early_events()).drop(
            "batch_id"
        )
        self._backlog.commit(events.union(future_events), batch_id)

    def _early_events(self) -> list[Location]:
        """Locate the future-dated events.

        Each intake batch carries over those of the previous batch, so only the latest is checked.
        """
        locations = (
            self._backlog.location(batch_id, FUTURE_EVENTS_PARTITION)
            for batch_id in islice(self._backlog.batch_ids(), 1)
        )
        return [location for location in locations if location.exists()]

    def _waiting_days(self) -> dict[int, list[Location]]:
        last_released_id = self._last_slice().through
        pending_days = defaultdict(list)
        for batch_id in takewhile(
            lambda candidate_id: candidate_id > last_released_id,
            self._backlog.batch_ids(),
        ):
            for day in set(self._backlog.parts(batch_id)) - {FUTURE_EVENTS_PARTITION}:
                pending_days[day].append(self._backlog.location(batch_id, day))
        if self._job.until == "end" and (future_locations := self._early_events()):
            pending_days[FUTURE_EVENTS_PARTITION] = future_locations
        return pending_days

    def _hand_on_slice(self) -> bool:
        """Atomically release the earliest pending days as a slice. Return False if there are none."""
        pending_days = self._waiting_days()
        staging_dir = self._folder / "draft"
        # An interrupted run may have left days staged. All pending data for those days and earlier
        # ones must go into this slice, regardless of its size.
        last_staged_day = max(
            (int(name.split("_")[0]) for name in staging_dir.names_descending("*")),
            default=-1,
        )
        staged_bytes = 0
        for day in sorted(pending_days):
            if staged_bytes >= self._job.slice_bytes and day > last_staged_day:
                break
            staging_dir.make_folder()
            for location in pending_days.pop(day):
                staged_bytes += location.size()
                location.rename(staging_dir / f"{day}_{uuid.uuid4().hex}")
        if not any(staging_dir.names_descending("*")):
            return False
        last_slice = self._last_slice()
        timestamps = self._job.spark.read.schema("ts bigint").parquet(
            f"{staging_dir.path}/*"
        )
        max_ts = max(last_slice.clock, timestamps.agg(F.max("ts")).first()[0])
        last_released_id = (
            last_slice.through if pending_days else next(self._backlog.batch_ids())
        )
        self._slices.make_folder()
        staging_dir.rename(
            self._slices / f"{last_slice.number + 1:09d}_{last_released_id}_{max_ts}"
        )
        return True

    def _last_slice(self) -> _Slice:
        name = next(self._slices.names_descending("*"), None)
        return _Slice.named(name) if name else _Slice()


def create_event_feed(
    job: StreamJob, deadline: Column, predicate: Column | None = None
) -> EventTimeFeed:
    """Create a feed of the job's typed events, optionally filtered by ``predicate``."""
    source = job.events() if predicate is None else job.events().filter(predicate)
    return EventTimeFeed(job, source, SCHEMAS["behavior_log"], deadline=deadline)


def resolve_event_source(job: StreamJob) -> EventTimeFeed | StreamJob:
    """Return the object that provides ``events()`` and ``run()`` for a job that updates its results.

    Without a horizon, event order does not matter and the job reads its input directly.
    """
    if not job.horizon:
        return job
    deadline = window_end(HOUR) + (job.horizon - job.delay) * MILLIS
    return EventTimeFeed(
        job, job.events(), SCHEMAS["behavior_log"], deadline=deadline, drop_late=True
    )
