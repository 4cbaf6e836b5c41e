"""Audience metrics: rolling unique visitors and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import DAY, epoch_day_to_date, period_index
from footfall.operators.events import filter_views

WEEK_DAYS = 7
MONTH_DAYS = 30


def _get_distinct_user_days(events: DataFrame) -> DataFrame:
    return (
        filter_views(events, "user_id")
        .select("user_id", period_index(DAY).alias("day"))
        .distinct()
    )


def count_rolling_visitors(events: DataFrame) -> DataFrame:
    """Count exact daily, trailing 7-day and trailing 30-day unique visitors per day with views.

    A user is counted through their most recent active day. This allows pre-aggregating users by
    day and gap to their next active day, so only the aggregates are exploded over later days.
    """
    age, user_count = F.col("age"), F.col("count")
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    return (
        _get_distinct_user_days(events)
        .select(
            "day",
            F.least(next_active_day - F.col("day"), F.lit(MONTH_DAYS)).alias("absence"),
        )
        .groupBy("day", "absence")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("absence") - 1)))
        .groupBy(epoch_day_to_date(F.col("day") + age).alias("event_date"))
        .agg(
            F.sum(F.when(age == 0, user_count)).alias("daily_uv"),
            F.sum(F.when(age < WEEK_DAYS, user_count)).alias("weekly_uv"),
            F.sum(user_count).alias("monthly_uv"),
        )
        .filter("daily_uv > 0")
        .withColumn("stickiness", F.col("daily_uv") / F.col("monthly_uv"))
    )


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute visitor counts and retention rates by first-view cohort and day offset."""
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    return (
        _get_distinct_user_days(events)
        .withColumn("first_day", first_day)
        .groupBy(
            epoch_day_to_date("first_day").alias("cohort_date"),
            (F.col("day") - F.col("first_day")).alias("day_offset"),
        )
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )
