"""Streaming user behavior jobs: burst detection, sessionization and cart abandonment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import MILLIS, MINUTE, SlidingWindow, window_end
from footfall.operators import shopping
from footfall.operators.browsing import VISIT_GAP, visit_aggregates
from footfall.operators.bursts import MIN_BURST_VIEWS, find_bursts
from footfall.operators.events import BUY, CART, is_behavior
from footfall.streaming.feed import create_event_feed
from footfall.streaming.job import Flow, StreamJob, resumable, whole_batch
from footfall.streaming.state import emit_closed_windows, time_window


@resumable
def burst_alerts(job: StreamJob, burst_views: int = MIN_BURST_VIEWS) -> DataFrame:
    """Read typed events and emit one alert per user and minute with at least ``burst_views`` views.

    Each minute is evaluated when the watermark closes it, so state is one row per open minute.
    """
    alerts = job.table(
        "alerts", "window_end bigint, user_id bigint, cnt bigint, item_count bigint"
    )
    feed = create_event_feed(job, window_end(MINUTE))

    def publish(closed_windows: DataFrame, batch_id: int) -> None:
        alerts.commit(
            find_bursts(feed.closed_events(closed_windows), burst_views), batch_id
        )

    minute_windows = emit_closed_windows(feed.watermarked(), MINUTE)
    feed.run(Flow("counts", minute_windows, publish, summarize=whole_batch))
    return alerts.read()


@resumable
def sessions(job: StreamJob, gap: int = VISIT_GAP) -> DataFrame:
    """Sessionize typed events, writing each session after over ``gap`` seconds of inactivity."""
    table = job.table(
        "sessions",
        "user_id bigint, first_ts bigint, last_ts bigint,"
        " event_count bigint, view_count bigint, buy_count bigint",
    )
    # Timestamps are whole seconds. The extra 500 ms includes an event exactly `gap` seconds later.
    session_window = F.session_window("event_time", f"{gap} seconds 500 milliseconds")
    feed = create_event_feed(
        job, (F.col("ts") + gap + 1) * MILLIS, F.isnotnull("user_id")
    )
    closed_sessions = (
        feed.watermarked().groupBy(session_window, "user_id").agg(*visit_aggregates())
    )
    feed.run(Flow("sessions", closed_sessions, table.commit))
    return table.read()


@resumable
def abandoned_carts(
    job: StreamJob,
    patience: int = shopping.CART_ABANDONMENT_TIMEOUT,
    check_every: int = 15 * MINUTE,
) -> DataFrame:
    """Read typed events and report cart additions with no purchase within ``patience`` seconds.

    Cart additions from each ``check_every``-second interval are buffered in one window with the
    purchases that could match them, and evaluated when it closes. A stream-stream join would
    instead pair every cart addition with every purchase for a user and item, in a single task.
    """
    table = job.table(
        "carts", "log_id bigint, user_id bigint, item_id bigint, ts bigint"
    )

    def publish(closed_events: DataFrame, batch_id: int) -> None:
        table.commit(shopping.find_abandoned_carts(closed_events, patience), batch_id)

    is_cart = is_behavior(CART).eqNullSafe(True)
    in_first_interval = F.col("ts") < F.unix_seconds("window.start") + check_every
    cart_id = F.when(is_cart, F.col("log_id")).alias("log_id")
    window = SlidingWindow(check_every + patience, check_every)
    deadline = F.when(is_cart, window.last_end()).otherwise(window.first_end())
    feed = create_event_feed(job, deadline, F.col("behavior").isin(CART, BUY))
    buffered_events = (
        feed.watermarked()
        .withColumn("window", time_window(window.size, window.slide))
        .filter(~is_cart | in_first_interval)
        .groupBy("window", cart_id, "user_id", "item_id", "behavior", "ts")
        .count()
    )
    feed.run(
        Flow(
            "held",
            buffered_events,
            publish,
            summarize=lambda df: df.drop("window", "count"),
        )
    )
    return table.read()
