"""Conversion funnel and cart abandonment analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows
from footfall.functions.time import HOUR, period_index
from footfall.operators.events import BUY, CART, VIEW, is_behavior, filter_usable_events
from footfall.storage import materialize

# A cart addition is abandoned if no purchase follows within this many seconds.
CART_ABANDONMENT_TIMEOUT = HOUR

_USER_ITEM_KEY = ["user_id", "item_id"]


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count the users at each funnel stage (view, add to cart, purchase) per viewed item.

    A user converts if any cart addition falls between their first view and last purchase, which
    avoids an event-level self-join.
    """

    def get_behavior_ts(behavior: str) -> Column:
        return F.when(is_behavior(behavior), F.col("ts"))

    actions = filter_usable_events(events, *_USER_ITEM_KEY).filter(
        F.col("behavior").isin(VIEW, CART, BUY)
    )
    viewers = materialize(
        actions.groupBy(*_USER_ITEM_KEY)
        .agg(
            F.min(get_behavior_ts(VIEW)).alias("first_view"),
            F.max(get_behavior_ts(BUY)).alias("last_buy"),
        )
        .filter("first_view IS NOT NULL")
    )
    cart_events = actions.filter(is_behavior(CART)).select(*_USER_ITEM_KEY, "ts")
    # Materialize so the per-user aggregation does not inherit the join's skewed partitions.
    cart_outcomes = materialize(
        cart_events.join(viewers, _USER_ITEM_KEY)
        .filter("ts >= first_view")
        .selectExpr(*_USER_ITEM_KEY, "ts <= last_buy AS bought")
    )
    stage_counts = (
        cart_outcomes.groupBy(*_USER_ITEM_KEY)
        .agg(F.bool_or("bought").alias("bought"))
        .groupBy("item_id")
        .agg(F.count("*").alias("carters"), F.count_if("bought").alias("buyers"))
    )
    return (
        viewers.groupBy("item_id")
        .agg(F.count("*").alias("viewers"))
        .join(stage_counts, "item_id", "left")
        .fillna(0)
        .withColumn("conversion", F.col("buyers") / F.col("viewers"))
    )


def find_abandoned_carts(
    events: DataFrame, timeout: int = CART_ABANDONMENT_TIMEOUT
) -> DataFrame:
    """Return cart additions with no purchase for the same user and item within ``timeout``.

    Time is bucketed into periods of ``timeout`` seconds, so only two purchases matter: the last in
    the cart addition's period and the first in the next. Each cart addition therefore joins to at
    most one row. Those rows are materialized first, which lets adaptive query execution split the
    skewed join partition of a hot user-item key.
    """
    ts, period = F.col("ts"), F.col("period")
    actions = filter_usable_events(events, *_USER_ITEM_KEY).withColumn(
        "period", period_index(timeout)
    )
    purchases = materialize(
        actions.filter(is_behavior(BUY))
        .select(
            *_USER_ITEM_KEY,
            explode_rows(
                {"period": period, "same": ts, "next": None},
                {"period": period - 1, "same": None, "next": ts},
            ),
        )
        .groupBy(*_USER_ITEM_KEY, "period")
        .agg(F.max("same").alias("last_in_same"), F.min("next").alias("first_in_next"))
    )
    is_purchased = (F.col("last_in_same") >= ts) | (
        F.col("first_in_next") <= ts + timeout
    )
    return (
        actions.filter(is_behavior(CART))
        .join(purchases, [*_USER_ITEM_KEY, "period"], "left")
        .filter(~is_purchased.eqNullSafe(True))
        .select("log_id", *_USER_ITEM_KEY, "ts")
    )
