"""Event filters and projections shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import event_time, has_usable_ts

VIEW, CART, FAV, BUY = BEHAVIORS = ("pv", "cart", "fav", "buy")


def is_behavior(behavior: str) -> Column:
    """Return a predicate that matches ``behavior`` exactly, including case and whitespace."""
    return F.col("behavior") == behavior


def filter_usable_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return events with a usable timestamp and no nulls in ``required_cols``."""
    condition = has_usable_ts()
    for name in required_cols:
        condition &= F.col(name).isNotNull()
    return events.filter(condition)


def filter_views(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return page views that pass :func:`filter_usable_events`, without deduplicating them."""
    return filter_usable_events(events, *required_cols).filter(is_behavior(VIEW))


def select_view_columns(events: DataFrame) -> DataFrame:
    """Return page views as ``log_id, user_id, item_id, event_time``."""
    return filter_views(events).select("log_id", "user_id", "item_id", event_time())
