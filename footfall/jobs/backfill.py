"""Backfill stored events, traffic metrics and rankings with late-arriving uploads.

Each job seeds its table from ``events`` on the first run and then commits its changes as a single
batch, so it is safe to interrupt and rerun. Only the periods affected by the uploads are
reshuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, LAST_HOUR, SlidingWindow, period_index
from footfall.operators import sliding
from footfall.operators.events import filter_views
from footfall.operators.hot_items import hot_items
from footfall.operators.ranking import TOP_N
from footfall.operators.traffic import compute_traffic
from footfall.sinks.boards import RankingSink
from footfall.sinks.tables import SEED_BATCH, BatchTable, KeyedTable
from footfall.sources.tables import EVENT_FIELDS, EVENT_SCHEMA
from footfall.storage import broadcast_if_small, materialize


def find_missing_events(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the distinct uploaded events that are not in ``events``, using null-safe equality."""
    existing = events.select(*EVENT_FIELDS, F.lit(True).alias("known"))
    return (
        uploads.select(*EVENT_FIELDS, F.lit(False).alias("known"))
        .union(existing)
        .groupBy(*EVENT_FIELDS)
        .agg(F.bool_or("known").alias("known"))
        .filter("NOT known")
        .drop("known")
    )


def merge_uploads(events: DataFrame, uploads: DataFrame, output: str) -> DataFrame:
    """Insert uploaded events that are missing from the event table, and return the full table."""
    table = BatchTable(
        events.sparkSession, f"{output}/events", f"{EVENT_SCHEMA}, origin string"
    )
    table.commit(events.withColumn("origin", F.lit("log")), SEED_BATCH)
    new_events = find_missing_events(
        _filter_nearby_events(table.read(), uploads, HOUR), uploads
    )
    table.commit(
        new_events.withColumn("origin", F.lit("backfill")), table.next_batch_id()
    )
    return table.read()


def get_or_create_traffic_table(events: DataFrame, output: str) -> KeyedTable:
    """Return the hourly traffic table in ``output``, seeding it from ``events`` if it is absent."""
    schema = "window_end bigint, pv bigint, uv bigint"
    table = KeyedTable(events.sparkSession, f"{output}/traffic", schema, ["window_end"])
    table.upsert(compute_traffic(events), SEED_BATCH)
    return table


def restate_traffic(events: DataFrame, uploads: DataFrame, output: str) -> DataFrame:
    """Upsert corrected counts into the hourly traffic table, and return the hours that changed.

    ``uploads`` must contain every upload that has not yet been merged into ``events``.
    """
    table = get_or_create_traffic_table(events, output)
    late_views = filter_views(uploads)
    nearby_views = materialize(
        _filter_nearby_events(filter_views(events), late_views, HOUR)
    )
    recomputed = compute_traffic(
        nearby_views.union(find_missing_events(nearby_views, late_views))
    )
    changes = materialize(
        table.read()
        .toDF("window_end", "pv_before", "uv_before")
        .join(
            recomputed.toDF("window_end", "pv_after", "uv_after"), "window_end", "right"
        )
        .fillna(0)
        .filter("pv_after != pv_before")
        .select("window_end", "pv_before", "pv_after", "uv_before", "uv_after")
    )
    if not changes.isEmpty():
        updates = changes.withColumnsRenamed({"pv_after": "pv", "uv_after": "uv"})
        table.upsert(updates, table.batches.next_batch_id())
    return changes


def revise_ranking(
    events: DataFrame,
    uploads: DataFrame,
    output: str,
    window: SlidingWindow = LAST_HOUR,
    n: int = TOP_N,
) -> DataFrame:
    """Update the stored ranking, and return this run's retractions and additions.

    ``uploads`` must contain every upload that has not yet been merged into ``events``.
    """
    sink = RankingSink(events.sparkSession, output)
    sink.seed(hot_items(events, window, n))
    batch_id = sink.changelog.next_batch_id()
    if batch_id > 0:
        # The previous run may have stopped after writing its changelog but before applying it.
        sink.apply(batch_id - 1)

    late_views = filter_views(uploads, "item_id")
    nearby_views = materialize(
        _filter_nearby_events(
            filter_views(events, "item_id"), late_views, window.size, margin=1
        )
    )
    ranking = hot_items(
        nearby_views.union(find_missing_events(nearby_views, late_views)), window, n
    )
    # Only windows that contain a late view are guaranteed to be fully covered by nearby_views.
    affected_windows = sliding.explode_windows(
        sliding.build_count_spans(late_views, window, []), window
    )
    sink.revise(
        materialize(ranking.join(affected_windows, "window_end", "semi")), batch_id
    )
    return sink.changelog.read([batch_id])


def _filter_nearby_events(
    events: DataFrame, late_events: DataFrame, size: int, margin: int = 0
) -> DataFrame:
    """Select the event fields of rows within ``margin`` periods of any row in ``late_events``.

    A null ``ts`` is treated as 0.
    """
    event_period = period_index(size, F.coalesce("ts", F.lit(0)))
    periods = late_events.select(
        F.explode(F.sequence(event_period - margin, event_period + margin)).alias(
            "period"
        )
    ).distinct()
    projected = events.select(*EVENT_FIELDS)
    return projected.join(
        broadcast_if_small(periods), event_period == F.col("period"), "semi"
    )
