"""Day-ahead forecast of hourly page views per category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, MILLIS, period_index
from footfall.operators.events import filter_views
from footfall.storage import broadcast_if_small, materialize

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# Age at which a view's weight decays to 0.25. Older views decay further but never reach zero.
DECAY_HOURS = 4 * HOURS_PER_WEEK


def category_forecast(events: DataFrame, cutoff: int) -> DataFrame:
    """Forecast hourly views per category for the 24 hours starting at ``cutoff``.

    Returns ``category_id, window_end, forecast, actual``. The forecast is the product of the
    site-wide hourly baseline, a day-of-week factor and the category's traffic share. All three are
    estimated from all views before the cutoff, with more weight on recent ones. ``actual`` is for
    evaluation only.
    """
    if cutoff % HOUR:
        raise ValueError("the cut-off must lie on a full hour")
    # Hours are relative to the cutoff, so historical hours are negative.
    hour, view_count = F.col("hour"), F.col("count")
    hourly_counts = materialize(
        filter_views(events, "category_id")
        .groupBy("category_id", (period_index(HOUR) - cutoff // HOUR).alias("hour"))
        .count()
    )
    history = hourly_counts.filter(hour < 0)
    site_traffic = materialize(
        history.groupBy("hour").agg(F.sum(view_count).alias("site_views"))
    )
    hourly_baseline = _compute_hourly_baseline(site_traffic)
    site_traffic = site_traffic.withColumn(
        "usual", F.lit(hourly_baseline)[F.pmod(hour, HOURS_PER_DAY)]
    )
    weekday_factor = _weekday_factor(site_traffic, sum(hourly_baseline))

    # Cap each hour's contribution near its baseline so a sale spike cannot dominate the shares.
    total = F.col("site_views")
    weights = site_traffic.withColumn(
        "weight", _decay_weight(hour) * F.least(total, F.col("usual") + 1) / total
    )
    weighted_total = weights.select(F.sum(F.col("weight") * total)).scalar()
    shares = (
        history.join(broadcast_if_small(weights.select("hour", "weight")), "hour")
        .groupBy("category_id")
        .agg(F.sum(F.col("weight") * view_count).alias("weighted"))
        .select("category_id", (F.col("weighted") / weighted_total).alias("share"))
    )
    return (
        shares.select("*", F.posexplode(F.lit(hourly_baseline)).alias("hour", "usual"))
        .join(hourly_counts.filter(hour >= 0), ["category_id", "hour"], "left")
        .select(
            "category_id",
            ((hour + 1).cast("bigint") * (HOUR * MILLIS) + cutoff * MILLIS).alias(
                "window_end"
            ),
            F.round(F.col("share") * F.col("usual") * weekday_factor, 8).alias(
                "forecast"
            ),
            F.coalesce(view_count, F.lit(0)).alias("actual"),
        )
    )


def _decay_weight(hour: Column) -> Column:
    return (1 - hour / DECAY_HOURS) ** -2


def _compute_hourly_baseline(site_traffic: DataFrame) -> list[float]:
    """Return the weighted median views for each hour of the day, over days with traffic.

    Days are weighted by recency and by view count, capped at that of a typical day. This keeps a
    few views with bad timestamps from counting as low-traffic days, and one spike from dominating.
    """
    hour_filters = [
        F.pmod("hour", HOURS_PER_DAY) == hour for hour in range(HOURS_PER_DAY)
    ]
    views, total = F.col("site_views"), F.col("total")
    daily_traffic = site_traffic.groupBy(
        period_index(HOURS_PER_DAY, "hour").alias("day")
    ).agg(
        F.array(
            *(F.sum(F.when(in_hour, views).otherwise(0)) for in_hour in hour_filters)
        ).alias("hours"),
        F.sum(views).alias("total"),
    )
    median_total = daily_traffic.select(
        F.percentile(total, 0.5, F.ceil(F.sqrt(total)))
    ).scalar()
    weight = F.least(total / median_total, F.lit(1.0)) * _decay_weight(
        F.col("day") * HOURS_PER_DAY
    )
    medians = dict(
        daily_traffic.withColumn("weight", F.ceil(weight * 1e12))
        .select("weight", F.posexplode("hours"))
        .groupBy("pos")
        .agg(F.percentile("col", 0.5, F.col("weight")))
        .collect()
    )
    return [medians.get(hour, 0.0) for hour in range(HOURS_PER_DAY)]


def _weekday_factor(site_traffic: DataFrame, daily_baseline: float) -> Column:
    """Estimate the traffic-to-baseline ratio from the same 24 hours of previous weeks.

    The estimate is smoothed with a prior of one baseline day.
    """
    weekly_ratios = (
        site_traffic.filter(
            (F.pmod("hour", HOURS_PER_WEEK) < HOURS_PER_DAY) & (F.col("usual") > 0)
        )
        .groupBy(period_index(HOURS_PER_WEEK, "hour"))
        .agg(
            F.median(F.col("site_views") / F.col("usual")).alias("ratio"),
            F.sum(
                _decay_weight(F.col("hour")) * F.col("usual") / (daily_baseline or 1)
            ).alias("weight"),
        )
    )
    factor_expr = (
        "(1 + coalesce(sum(weight * ratio), 0)) / (1 + coalesce(sum(weight), 0))"
    )
    return weekly_ratios.selectExpr(factor_expr).scalar()
