"""Streaming page views and exact visitor counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows
from footfall.functions.text import format_traffic_record
from footfall.functions.time import HOUR, MILLIS, MINUTE, period_index, window_end
from footfall.operators.events import filter_views
from footfall.operators.ordered import accumulate_over_time
from footfall.operators.traffic import METRIC_SCHEMA, as_metric
from footfall.storage import materialize
from footfall.streaming.feed import resolve_event_source
from footfall.streaming.ingest import create_log_feed
from footfall.streaming.job import Flow, StreamJob, resumable, whole_batch
from footfall.streaming.state import (
    deduplicate_stream,
    compute_running_counts,
    time_window,
    count_views_by_window,
    with_batch_time,
)

SLOT_SECONDS = 5 * MINUTE


@resumable
def page_views(job: StreamJob, size: int = HOUR) -> DataFrame:
    """Count page views from log files, writing each window once when it closes."""
    return _aggregate_closed_windows(job, size, "pv", F.sum("cnt"))


@resumable
def unique_visitors(job: StreamJob, size: int = HOUR) -> DataFrame:
    """Count exact unique visitors from log files, writing each window once when it closes.

    State is keyed by open window and user, so a high-traffic window is spread across all tasks.
    """
    return _aggregate_closed_windows(job, size, "uv", F.count("*"), "user_id")


def _aggregate_closed_windows(
    job: StreamJob, size: int, metric: str, agg_expr: Column, *keys: str
) -> DataFrame:
    totals_table = job.table("totals", METRIC_SCHEMA)

    def aggregate_totals(counts: DataFrame) -> DataFrame:
        return as_metric(
            counts.groupBy("window_end").agg(agg_expr.alias("cnt")), metric
        )

    def publish(window_totals: DataFrame, batch_id: int) -> None:
        if totals_table.commit(window_totals, batch_id):
            job.echo(totals_table, batch_id, format_traffic_record())

    feed = create_log_feed(job, window_end(size))
    counts = count_views_by_window(feed.watermarked(), time_window(size), *keys).filter(
        "cnt > 0"
    )
    feed.run(Flow("counts", counts, publish, summarize=aggregate_totals))
    return totals_table.read()


@resumable
def running_traffic(job: StreamJob) -> DataFrame:
    """Maintain each hour's cumulative views and visitors per five-minute slot from typed events.

    Late events are included. A visitor is counted from their first slot in the hour. If a late view
    falls in an earlier slot, the visitor moves from the old slot's ``arrivals`` to the new one's.
    """
    slots_table = job.keyed_table(
        "slots",
        "window_end bigint, slot_end bigint, views bigint, arrivals bigint, pv bigint, uv bigint",
        "slot_end",
    )
    slot_aggs = [F.max("views").alias("views"), F.sum("arrivals").alias("arrivals")]

    def aggregate_by_slot(changes: DataFrame) -> DataFrame:
        slot_end = (
            F.col("window_end") + ((F.col("slot") + 1) * SLOT_SECONDS - HOUR) * MILLIS
        )
        updates = explode_rows(
            {"slot": F.col("counted_slot"), "views": F.col("cnt"), "arrivals": 0},
            {"slot": F.col("first_slot"), "views": 0, "arrivals": 1},
            {"slot": F.col("former_first_slot"), "views": 0, "arrivals": -1},
        )
        return (
            changes.select("window_end", updates)
            .filter("slot IS NOT NULL")
            .groupBy("window_end", slot_end.alias("slot_end"))
            .agg(*slot_aggs)
        )

    def publish(updates: DataFrame, batch_id: int) -> None:
        existing = slots_table.read(
            before=batch_id, matching=updates.select("window_end")
        )
        running_window = Window.partitionBy("window_end").orderBy("slot_end")
        merged = (
            updates.unionByName(existing.drop("pv", "uv"))
            .groupBy("window_end", "slot_end")
            .agg(*slot_aggs)
            .withColumns(
                {
                    "pv": F.sum("views").over(running_window),
                    "uv": F.sum("arrivals").over(running_window),
                }
            )
        )
        slots_table.upsert(merged, batch_id)

    source = resolve_event_source(job)
    source.run(
        Flow(
            "slots",
            _aggregate_slot_updates(job, source.events()),
            publish,
            "update",
            aggregate_by_slot,
        )
    )
    return slots_table.read().drop("views", "arrivals")


def _aggregate_slot_updates(job: StreamJob, events: DataFrame) -> DataFrame:
    """Compute each hour's per-slot and per-user rows in a single update-mode aggregation.

    Rows with a ``counted_slot`` hold that slot's running view count. Rows with a ``user`` hold the
    user's current first slot and their first slot before this micro-batch, if any.
    """
    slot = F.col("slot")
    is_user = F.col("user").isNotNull()
    keyed_views = (
        with_batch_time(filter_views(events))
        .withColumn("slot", period_index(SLOT_SECONDS) % (HOUR // SLOT_SECONDS))
        .select(
            "*",
            explode_rows(
                {"counted_slot": slot, "user": None},
                {"counted_slot": None, "user": F.col("user_id")},
            ),
        )
    )
    previously_seen_slots = [
        F.when(
            F.min(F.when(slot == index, F.col("batch_time"))) < F.max("batch_time"),
            index,
        )
        for index in range(HOUR // SLOT_SECONDS)
    ]
    return job.remember_by(keyed_views, window_end(), "counted_slot", "user").agg(
        F.count("*").alias("cnt"),
        F.when(is_user, F.min(slot)).alias("first_slot"),
        F.when(is_user, F.least(*previously_seen_slots)).alias("former_first_slot"),
    )


@resumable
def dashboard(job: StreamJob) -> DataFrame:
    """Maintain one row per hour with views, visitors and the most viewed item from typed events.

    Late events are included. Counts never decrease, so each micro-batch can update the stored row
    incrementally using only the users and items in that batch.
    """
    hourly_table = job.keyed_table(
        "hours",
        "window_end bigint, pv bigint, uv bigint, views_per_visitor double,"
        " top_item_id bigint, top_item_views bigint",
        "window_end",
    )

    def pre_aggregate(counts: DataFrame) -> DataFrame:
        """Aggregate to one row per hour and distinct item view count, to avoid sorting items."""
        kind, cnt = F.col("kind"), F.col("cnt")
        item_views = F.when(kind == "item", cnt).alias("top_item_views")
        return counts.groupBy("window_end", item_views).agg(
            F.min(F.when(kind == "item", F.col("id"))).alias("top_item_id"),
            F.max(F.when(kind == "site", cnt)).alias("pv"),
            F.count_if((kind == "user") & F.col("is_new")).alias("uv"),
        )

    def publish(updates: DataFrame, batch_id: int) -> None:
        existing = hourly_table.read(
            before=batch_id, matching=updates.select("window_end")
        )
        item_sort_key = F.struct(-F.zeroifnull("top_item_views"), "top_item_id")
        merged = (
            updates.unionByName(existing.drop("views_per_visitor"))
            .groupBy("window_end")
            .agg(
                F.max("pv").alias("pv"),
                F.sum("uv").alias("uv"),
                F.min_by("top_item_id", item_sort_key).alias("top_item_id"),
                F.max("top_item_views").alias("top_item_views"),
            )
        )
        hourly_table.upsert(
            merged.withColumn("views_per_visitor", F.try_divide("pv", "uv")), batch_id
        )

    source = resolve_event_source(job)
    keyed_views = filter_views(source.events()).select(
        "ts",
        explode_rows(
            {"kind": "site", "id": 0},
            {"kind": "user", "id": F.col("user_id")},
            {"kind": "item", "id": F.col("item_id")},
        ),
    )
    counts = compute_running_counts(
        job, keyed_views.filter("id IS NOT NULL"), window_end(), "kind", "id"
    )
    source.run(Flow("counts", counts, publish, "update", pre_aggregate))
    return hourly_table.read()


@resumable
def new_visitors(job: StreamJob, buckets: int = 32) -> DataFrame:
    """Count new and returning visitors per hour from typed events.

    Late events are included: a view before a user's recorded first hour makes them new in the
    earlier hour and returning in the later one. ``total_visitors`` is computed at read time, so
    this correction rewrites two hours instead of every hour between them. First visits are hash
    partitioned into ``buckets`` buckets, and a micro-batch reads only those containing its users.
    """
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets))
    first_visits_table = job.keyed_table(
        "first_visits", "user_id bigint, window_end bigint", "user_id", part=bucket
    )
    hourly_table = job.keyed_table(
        "hours", "window_end bigint, visitors bigint, new_visitors bigint", "window_end"
    )

    def publish(visits: DataFrame, batch_id: int) -> None:
        batch_first_visits = visits.groupBy("user_id").agg(
            F.min("window_end").alias("window_end")
        )
        stored_first_visits = first_visits_table.read(
            before=batch_id, matching=batch_first_visits.select("user_id")
        )
        joined = batch_first_visits.join(
            stored_first_visits.withColumnRenamed("window_end", "former"),
            "user_id",
            "left",
        )
        first_visit_updates = materialize(
            joined.filter("former IS NULL OR window_end < former")
        )
        first_visits_table.upsert(first_visit_updates, batch_id)

        new_visitor_deltas = first_visit_updates.select(
            explode_rows(
                {"window_end": F.col("window_end"), "visitors": 0, "new_visitors": 1},
                {"window_end": F.col("former"), "visitors": 0, "new_visitors": -1},
            )
        ).filter("window_end IS NOT NULL")
        sum_aggs = [F.sum(name).alias(name) for name in ("visitors", "new_visitors")]
        deltas = new_visitor_deltas.unionByName(
            visits.selectExpr("window_end", "1 AS visitors", "0 AS new_visitors")
        )
        existing = hourly_table.read(
            before=batch_id, matching=deltas.select("window_end").distinct()
        )
        hourly_table.upsert(
            deltas.unionByName(existing).groupBy("window_end").agg(*sum_aggs), batch_id
        )

    source = resolve_event_source(job)
    visits = deduplicate_stream(
        job, filter_views(source.events(), "user_id"), window_end(), "user_id"
    )
    source.run(Flow("visits", visits, publish, "update", whole_batch))
    visitor_counts = hourly_table.read().selectExpr(
        "window_end",
        "new_visitors",
        "visitors - new_visitors AS returning_visitors",
        "new_visitors AS total_visitors",
    )
    return accumulate_over_time(visitor_counts, "window_end", "total_visitors", F.sum)
