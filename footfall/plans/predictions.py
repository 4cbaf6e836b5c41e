"""Model-based scores, recommendations, segments and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from footfall.models import crawlers, forecast, propensity, recommendations, segments
from footfall.plans.inputs import read_event_log

# 2024-03-15 00:00 UTC. Models are trained on earlier events and evaluated on the rest.
CUTOFF = 1_710_460_800


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Predict each user's probability of purchasing within three days after the cutoff."""
    return propensity.purchase_propensity(read_event_log(spark, data_dir), cutoff)


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Recommend ten unseen items per user based on views before the cutoff."""
    return recommendations.recommend_items(read_event_log(spark, data_dir), cutoff)


def category_view_forecast(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Forecast hourly page views per category for the day after the cutoff."""
    return forecast.category_forecast(read_event_log(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by view, cart, favorite and purchase counts."""
    return segments.segment_users(read_event_log(spark, data_dir))


def crawler_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user for crawler-like behavior, covering both fast and slow crawlers."""
    return crawlers.compute_crawler_scores(read_event_log(spark, data_dir))
