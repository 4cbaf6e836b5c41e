"""Streaming rankings of the most viewed items."""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import format_change_record
from footfall.functions.time import (
    DAY,
    LAST_HOUR,
    MILLIS,
    SlidingWindow,
    event_time,
    period_index,
)
from footfall.operators import sliding
from footfall.operators.events import VIEW, is_behavior, filter_views
from footfall.operators.hot_items import (
    prune_item_counts,
    rank_counts,
    rank_totals,
    build_ranking_reports,
)
from footfall.operators.lateness import build_open_window_spans
from footfall.operators.ranking import TOP_N
from footfall.session import get_shuffle_partitions
from footfall.sinks.boards import RANKING_SCHEMA, RankingSink
from footfall.sources.topics import DEFAULT_TOPIC
from footfall.storage import Location
from footfall.streaming.feed import EventTimeFeed, resolve_event_source
from footfall.streaming.ingest import CONSUMED_SCHEMA, create_log_feed, message_events
from footfall.streaming.job import Flow, StreamJob, resumable, whole_batch
from footfall.streaming.panes import OpenWindowState
from footfall.streaming.state import emit_closed_windows

COUNTS_SCHEMA = "window_end bigint, item_id bigint, cnt bigint"

# Number of consecutive windows per item whose counts live_board stores in one state row.
BLOCK_WINDOWS = 12

# Events arrive roughly in time order, so adjacent rows often differ only by item. Putting the item
# first keeps the block and its counts contiguous, which improves shuffle compression.
BLOCK_KEYS = ("item_id", "block")

# Approximate maximum number of items per task in the sql_ranking query.
SHARD_ITEMS = 10_000

RANK_COUNTS_STATEMENT = """
SELECT * FROM (
    SELECT item_id, window_end, cnt,
           bigint(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)) AS row_num
    FROM {counts}
)
WHERE row_num <= {n}
"""

# Windows are indexed from the epoch. An item's count changes only when one of its panes enters or
# leaves the window, so a running sum gives the count for a whole span of windows. An item outranked
# by n others over an identical span cannot reach the top n there, so it is pruned before the spans
# are exploded into individual windows.
RANK_STREAM_STATEMENT = """
WITH panes AS (
    SELECT /*+ REPARTITION({shards}, item_id) */ item_id, count(*) AS views,
           floor((unix_seconds(event_time) - {size}) / {slide}) + 1 AS enters,
           floor(unix_seconds(event_time) / {slide}) + 1 AS leaves
    FROM {view}
    WHERE behavior = 'pv' AND item_id IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT item_id, edge, lead(edge) OVER (PARTITION BY item_id ORDER BY edge) AS next_edge,
           sum(gain) OVER (PARTITION BY item_id ORDER BY edge ROWS UNBOUNDED PRECEDING) AS cnt
    FROM panes
    LATERAL VIEW inline(array(struct(enters AS edge, views AS gain),
                              struct(leaves AS edge, -views AS gain))) AS edge, gain
), contenders AS (
    SELECT *, row_number() OVER (PARTITION BY edge, next_edge ORDER BY cnt DESC, item_id) AS place
    FROM spans
    WHERE edge < next_edge AND cnt > 0
), ranked AS (
    SELECT item_id, cnt, number,
           row_number() OVER (PARTITION BY number ORDER BY cnt DESC, item_id) AS row_num
    FROM contenders LATERAL VIEW explode(sequence(edge, next_edge - 1)) AS number
    WHERE place <= {n}
)
SELECT item_id, cnt, (number * {slide} + {size}) * 1000 AS window_end, bigint(row_num) AS row_num
FROM ranked
WHERE row_num <= {n}
"""

# Callback that receives the item totals, as disjoint spans, of the windows a micro-batch closed.
TotalsHandler = Callable[[DataFrame, int], None]


@resumable
def report(
    job: StreamJob, window: SlidingWindow = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Read log files and write a text report of the top items as each window closes.

    A late view is still counted in any of its windows that remain open.
    """
    reports_table = job.table("reports", "window_end bigint, report string")

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        if reports_table.commit(
            build_ranking_reports(rank_totals(totals, window, n)), batch_id
        ):
            job.echo(reports_table, batch_id, F.col("report"))

    _run_sliding_view_counts(
        job, create_log_feed(job, window.first_end()), window, write_batch
    )
    return reports_table.read()


@resumable
def counts_and_ranking(
    job: StreamJob,
    window: SlidingWindow = LAST_HOUR,
    n: int = TOP_N,
    view: str = "closed_item_counts",
) -> DataFrame:
    """Write sliding item counts from log files to a table, and their SQL ranking to a changelog.

    Any SQL engine can query the ``item_counts`` directory while the job runs, and afterwards it is
    registered as ``view``. A closed window's counts are final, so its ranking is never retracted.
    """
    counts_table = job.table("item_counts", COUNTS_SCHEMA)
    sink = RankingSink(job.spark, job.output)

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        counts_table.commit(sliding.explode_windows(totals, window), batch_id)
        candidates = prune_item_counts(counts_table.read([batch_id]), n)
        ranking = job.spark.sql(RANK_COUNTS_STATEMENT, counts=candidates, n=n)
        if sink.add(ranking, batch_id):
            job.echo(
                sink.changelog, batch_id, format_change_record("table_sql"), "row_num"
            )

    _run_sliding_view_counts(
        job, create_log_feed(job, window.first_end()), window, write_batch
    )
    counts_table.read().createOrReplaceTempView(view)
    return sink.read()


@resumable
def sql_ranking(
    job: StreamJob,
    window: SlidingWindow = LAST_HOUR,
    n: int = TOP_N,
    view: str = "item_events",
    shards: int = 0,
) -> DataFrame:
    """Register log files as a streaming view and rank it into a changelog with one SQL statement.

    ``view`` has the ``item_id, behavior, event_time`` of every event and remains available to other
    queries. A window's items are ranked in ``shards`` partitions. The default is derived from the
    number of distinct items in the backlog, and is at least the number of shuffle partitions.

    Whenever the view's watermark closes windows, the statement runs on the rows in those windows.
    The streaming state is therefore one row per open window, regardless of the number of items.
    """

    def register_view(events: DataFrame) -> None:
        events.select("item_id", "behavior", "event_time").createOrReplaceTempView(view)

    feed = create_log_feed(job, window.first_end())
    register_view(feed.watermarked())
    if not shards:
        (num_items,) = feed.backlog().agg(F.approx_count_distinct("item_id")).first()
        shards = max(ceil(num_items / SHARD_ITEMS), get_shuffle_partitions(job.spark))
    statement = RANK_STREAM_STATEMENT.format(
        view=view, size=window.size, slide=window.slide, n=n, shards=shards
    )
    sink = RankingSink(job.spark, job.output)

    def write_batch(closed_windows: DataFrame, batch_id: int) -> None:
        # Micro-batches run in a separate session, so the caller's streaming view is not replaced.
        register_view(
            feed.closed_events(closed_windows).withColumn("event_time", event_time())
        )
        window_ends = closed_windows.select(
            F.unix_millis("window.end").alias("window_end")
        )
        ranking = closed_windows.sparkSession.sql(statement).join(
            window_ends, "window_end", "semi"
        )
        if sink.add(ranking, batch_id):
            job.echo(sink.changelog, batch_id, format_change_record("sql"), "row_num")

    windows = emit_closed_windows(job.spark.table(view), window.size, window.slide)
    feed.run(Flow("ranking", windows, write_batch, summarize=whole_batch))
    return sink.read()


@resumable
def topic_ranking(
    job: StreamJob,
    topic: str = DEFAULT_TOPIC,
    window: SlidingWindow = LAST_HOUR,
    n: int = TOP_N,
) -> DataFrame:
    """Consume a topic and append each closed window's ranking to the ``ranking`` table.

    Redelivered messages are deduplicated. The watermark advances between micro-batches, and a late
    view is still counted in any of its windows that remain open.
    """
    ranking_table = job.table("ranking", RANKING_SCHEMA)

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        ranking_table.commit(rank_totals(totals, window, n), batch_id)

    parse = partial(message_events, job)
    feed = EventTimeFeed(
        job, job.messages(topic), CONSUMED_SCHEMA, parse, window.first_end()
    )
    _run_sliding_view_counts(job, feed, window, write_batch)
    return ranking_table.read()


@resumable
def arrival_ranking(
    job: StreamJob,
    topic: str = DEFAULT_TOPIC,
    window: SlidingWindow = LAST_HOUR,
    n: int = TOP_N,
) -> DataFrame:
    """Rank items as if a topic's messages were processed one at a time, in broker arrival order.

    A view is counted in any of its windows not closed by an event appended strictly earlier.
    Replaying the topic therefore reproduces the live rankings, regardless of batch boundaries.
    For the same reason, all event timestamps are trusted here, even those far in the future.
    """
    ranking_table = job.table("ranking", RANKING_SCHEMA)
    ts = F.col("ts")
    arrival = F.unix_micros("received_at")

    def write_batch(events: DataFrame, batch_id: int) -> None:
        state = OpenWindowState(job, window, batch_id)
        # Carry over the previous batch's last arrival time, which events in this batch may share.
        carryover_row = events.sparkSession.range(0, 1, 1, 1).select(
            F.lit(state.note.get("newest")).cast("bigint").alias("ts"),
            F.timestamp_micros(F.lit(state.note.get("instant") or 0)).alias(
                "received_at"
            ),
        )
        events = events.unionByName(carryover_row.dropna(), allowMissingColumns=True)
        max_arrival, max_ts = events.agg(F.max(arrival), F.max(ts)).first()
        advances_watermark = F.isnull(arrival) | (arrival < max_arrival)
        (watermark_base_ts,) = events.agg(
            F.max(F.when(advances_watermark, ts).otherwise(-1))
        ).first()
        spans = build_open_window_spans(events, window, job.delay)
        totals = state.advance(
            spans, watermark_base_ts - job.delay, instant=max_arrival, newest=max_ts
        )
        ranking_table.commit(rank_totals(totals, window, n), batch_id)

    schema = "item_id bigint, behavior string, ts bigint, appended_at timestamp_ltz"
    arrival_day = period_index(DAY, F.unix_seconds("appended_at"))
    feed = EventTimeFeed(
        job, job.messages(topic), schema, partial(message_events, job), day=arrival_day
    )
    stream = feed.events_and_end().withColumnRenamed("appended_at", "received_at")
    feed.run(Flow("spans", stream, write_batch, summarize=whole_batch))
    return ranking_table.read()


@resumable
def live_board(
    job: StreamJob, window: SlidingWindow = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Publish provisional rankings from typed events immediately and update them as events arrive.

    Late events are still counted. Counts only increase, so a window's new top items are among its
    previous top items and the items just viewed. A micro-batch reads no other counts.
    """
    sink = RankingSink(job.spark, job.output)

    def get_top_items(blocks: DataFrame) -> DataFrame:
        return rank_totals(_blocks_to_spans(blocks, window), window, n)

    def write_batch(top_items: DataFrame, batch_id: int) -> None:
        candidates = (
            top_items.unionByName(sink.read(before=batch_id, windows=top_items))
            .groupBy("window_end", "item_id")
            .agg(F.max("cnt").alias("cnt"))
        )
        if sink.revise(rank_counts(candidates, n), batch_id):
            job.echo(
                sink.changelog,
                batch_id,
                format_change_record("table_sql"),
                "is_add",
                "row_num",
            )

    source = resolve_event_source(job)
    counts = _aggregate_block_counts(job, source.events(), window)
    source.run(Flow("counts", counts, write_batch, "update", get_top_items))
    return sink.read()


def _aggregate_block_counts(
    job: StreamJob, events: DataFrame, window: SlidingWindow
) -> DataFrame:
    """Aggregate each item's running ``counts`` for the windows of a ``block``, for update mode."""
    block_seconds = BLOCK_WINDOWS * window.slide
    first_block, last_block = (
        period_index(block_seconds * MILLIS, end_col)
        for end_col in sliding.SPAN_COLUMNS
    )
    block_views = (
        filter_views(events, "item_id")
        .select("item_id", window.first_end(), window.last_end())
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("ts", _get_block_window_end(window, BLOCK_WINDOWS) / MILLIS)
    )
    count_exprs = [
        F.count_if(
            _get_block_window_end(window, index).between(
                F.col("first_end"), F.col("last_end")
            )
        )
        for index in range(BLOCK_WINDOWS)
    ]
    lead_seconds = window.size + window.slide + block_seconds
    blocks = job.remember_by(block_views, *_get_block_keys(job), lead=lead_seconds)
    return blocks.agg(F.array(*count_exprs).alias("counts"))


def _get_block_keys(job: StreamJob) -> Sequence[str]:
    """Return the grouping keys, in the checkpoint's order if the job is resuming.

    Spark matches state columns by position, so a resumed job must keep its original key order.
    """
    checkpoint = Location(job.spark, f"{job.output}/_checkpoints/counts")
    if not any(checkpoint.names_descending("commits/[0-9]*")):
        return BLOCK_KEYS
    state = job.spark.read.format("statestore").load(checkpoint.path)
    return [name for name in state.select("key.*").columns if name in BLOCK_KEYS]


def _blocks_to_spans(blocks: DataFrame, window: SlidingWindow) -> DataFrame:
    """Run-length encode each block's ``counts`` into disjoint spans of windows with equal ``cnt``.

    A block has few possible spans, so few of its items remain after top-N pruning per span.
    """
    counts = F.col("counts")
    index = F.col("index")
    cnt = F.col("cnt")
    change_indices = (
        F.when((index < i) & (counts[i] != cnt), i) for i in range(1, BLOCK_WINDOWS)
    )
    next_run_start = F.coalesce(*change_indices, F.lit(BLOCK_WINDOWS))
    return (
        blocks.select("*", F.posexplode(counts).alias("index", "cnt"))
        .filter((cnt > 0) & ~cnt.eqNullSafe(F.get(counts, index - 1)))
        .select(
            "item_id",
            _get_block_window_end(window, index).alias("first_end"),
            _get_block_window_end(window, next_run_start - 1).alias("last_end"),
            "cnt",
        )
    )


def _get_block_window_end(window: SlidingWindow, index: Column | int) -> Column:
    first_end = window.size % window.slide * MILLIS
    return (F.col("block") * BLOCK_WINDOWS + index) * window.step + first_end


def _run_sliding_view_counts(
    job: StreamJob, feed: EventTimeFeed, window: SlidingWindow, handler: TotalsHandler
) -> None:
    """Compute sliding item counts from a feed. Events of every behavior advance the watermark."""

    def aggregate_spans(events: DataFrame) -> DataFrame:
        viewed_item = F.when(is_behavior(VIEW), F.col("item_id"))
        return events.groupBy(
            viewed_item.alias("item_id"), window.first_end(), window.last_end()
        ).agg(F.count(viewed_item).alias("cnt"), F.max("ts").alias("newest"))

    def write_batch(spans: DataFrame, batch_id: int) -> None:
        watermark = spans.agg(F.max("newest")).first()[0] - job.delay
        state = OpenWindowState(job, window, batch_id)
        handler(state.advance(spans.filter("cnt > 0"), watermark), batch_id)

    feed.run(
        Flow("spans", feed.events_and_end(), write_batch, summarize=aggregate_spans)
    )
