"""Unsupervised crawler detection."""

from math import tau

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import DAY, HOUR, period_index
from footfall.operators.browsing import VISIT_GAP
from footfall.operators.events import VIEW, is_behavior, filter_usable_events
from footfall.operators.ordered import with_lag
from footfall.storage import broadcast_if_small, materialize

# Confidence in a user's features grows with their event count and is capped at this many events.
FULL_EVIDENCE = 40

# Distance from the baseline, in standard deviations, that gives a score of 0.5. The most active
# shoppers reach about six because they are high on several features at once.
BORDERLINE_THRESHOLD = 7.0

# Lower bound on the scale, so low-variance features do not turn small differences into outliers.
MIN_SPREAD = 0.2

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_crawler_scores(events: DataFrame) -> DataFrame:
    """Score each user from 0 (typical) to 1 (crawler) and report the top feature as ``signal``.

    Each feature is standardized by its median and interquartile range across users. Users are
    weighted by confidence, so a crawler counts as at most one user regardless of its traffic. The
    score increases with the distance from this baseline, counting only crawler-like deviations.

    Speed is only one feature. Slow crawlers are detected by regular request intervals, many active
    hours per day or the lack of a daily cycle, and by their choice of items: viewing unpopular
    items, never revisiting an item, or repeatedly viewing the same few.
    """
    valid_events = filter_usable_events(events, "user_id")
    users = materialize(
        _build_navigation_features(valid_events).join(
            _build_item_preference_features(valid_events), "user_id", "left"
        )
    )
    feature_cols = [
        name for name in users.columns if name not in ("user_id", "event_count")
    ]
    confidence = F.least(F.col("event_count") / FULL_EVIDENCE, F.lit(1.0))
    weight = F.round((confidence * FULL_EVIDENCE) ** 2).cast("bigint")
    # Round to two decimals so the exact percentile only handles a few thousand distinct values.
    quartiles = users.agg(
        *(
            F.percentile(F.round(name, 2), [0.25, 0.5, 0.75], weight)
            for name in feature_cols
        )
    ).first()

    z_scores = {}
    for name, feature_quartiles in zip(feature_cols, quartiles):
        if feature_quartiles:
            q1, median, q3 = feature_quartiles
            scale = max((q3 - q1) / _NORMAL_IQR, MIN_SPREAD)
            z_scores[name] = F.greatest((F.col(name) - median) / scale, F.lit(0.0))
        else:
            z_scores[name] = F.lit(0.0)

    distance = F.sqrt(confidence * sum(z**2 for z in z_scores.values()))
    top_feature = F.greatest(
        *(
            F.struct(z.alias("excess"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    return users.withColumn("distance", distance).select(
        "user_id",
        "event_count",
        F.round(
            1 - F.pow(0.5, (F.col("distance") / BORDERLINE_THRESHOLD) ** 2), 6
        ).alias("score"),
        (F.col("distance") >= BORDERLINE_THRESHOLD).alias("is_crawler"),
        F.when(F.col("distance") > 0, top_feature["name"]).alias("signal"),
    )


def _build_navigation_features(events: DataFrame) -> DataFrame:
    """Compute per-user ``event_count`` and log-scale navigation features (higher for crawlers)."""
    clickstream = events.select("user_id", "ts", "log_id", "behavior", "category_id")
    gap = F.col("ts") - F.col("previous_ts")
    # Unlike variance, quartiles detect fixed request intervals despite long pauses between runs.
    quartiles = F.percentile_approx(F.log1p(gap), [0.25, 0.75])

    def is_new_period(period_seconds: int) -> Column:
        return ~period_index(period_seconds).eqNullSafe(
            period_index(period_seconds, "previous_ts")
        )

    active_hours = F.count_if(is_new_period(HOUR))
    time_of_day_angle = F.when(is_new_period(HOUR), F.col("ts") % DAY * (tau / DAY))
    daily_periodicity = F.hypot(
        F.avg(F.cos(time_of_day_angle)), F.avg(F.sin(time_of_day_angle))
    )
    non_view_count = F.count("*") - F.count_if(is_behavior(VIEW))
    category_changed = F.col("category_id") != F.col("previous_category_id")
    return (
        with_lag(clickstream, "user_id", ["ts", "log_id"], ["ts", "category_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("event_count"),
            (-F.avg(F.when(gap <= VISIT_GAP, F.log1p(gap)))).alias("speed"),
            (-F.log(quartiles[1] - quartiles[0] + 0.05)).alias("even_beat"),
            F.log(active_hours / F.count_if(is_new_period(DAY))).alias("stamina"),
            (-F.log(daily_periodicity + 1 / F.sqrt(active_hours))).alias(
                "sleeplessness"
            ),
            F.log(F.count("*") / (1 + non_view_count)).alias("only_views"),
            _log_odds(
                F.count_if(category_changed), F.count_if(~category_changed)
            ).alias("aimlessness"),
        )
    )


def _build_item_preference_features(events: DataFrame) -> DataFrame:
    """Compute per-user log-scale item preference features (higher for crawlers)."""
    user_item_counts = materialize(
        events.filter("item_id IS NOT NULL").groupBy("user_id", "item_id").count()
    )
    item_popularity = user_item_counts.groupBy("item_id").agg(
        F.count("*").alias("audience")
    )
    new_item_log_odds = _log_odds(F.count("*"), F.sum("count") - F.count("*"))
    return (
        user_item_counts.join(broadcast_if_small(item_popularity), "item_id")
        .groupBy("user_id")
        .agg(
            (-F.log(F.avg(F.log1p("audience")))).alias("obscurity"),
            new_item_log_odds.alias("never_returning"),
            (-new_item_log_odds).alias("fixation"),
        )
    )


def _log_odds(positives: Column, negatives: Column) -> Column:
    return F.log((positives + 1) / (negatives + 1))
