"""Per-user purchase propensity model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import DAY, HOUR
from footfall.operators.events import BEHAVIORS, BUY, is_behavior, filter_usable_events
from footfall.storage import materialize

# Half-life of the exponential decay applied to event weights in user features.
HALF_LIFE = 7 * DAY


def purchase_propensity(
    events: DataFrame, cutoff: int, horizon: int = 3 * DAY
) -> DataFrame:
    """Predict the purchase probability within ``horizon`` of ``cutoff`` for users seen before it.

    A logistic regression is trained on a snapshot from one horizon earlier, so all training labels
    are known by the cutoff. ``bought`` is the actual outcome, for evaluation only.
    """
    train_cutoff = cutoff - horizon
    features_df = materialize(
        _build_user_features(events, [train_cutoff, cutoff], horizon)
    )
    features_df = features_df.withColumn("features", array_to_vector("features"))
    train_df = features_df.filter(F.col("as_of") == train_cutoff)
    scoring_df = features_df.filter(F.col("as_of") == cutoff)

    num_buyers, num_users = train_df.agg(F.count_if("bought"), F.count("*")).first()
    if 0 < num_buyers < num_users:
        labeled_df = train_df.withColumn("label", F.col("bought").cast("double"))
        scoring_df = (
            LogisticRegression(regParam=0.01, maxIter=50)
            .fit(labeled_df)
            .transform(scoring_df)
        )
        # Round off floating-point noise that depends on task completion order.
        score = F.round(vector_to_array("probability")[1], 8)
    else:
        # Training requires both classes, so fall back to the Laplace-smoothed purchase rate.
        score = F.lit((num_buyers + 1) / (num_users + 2))
    return scoring_df.select("user_id", score.alias("score"), "bought")


def _build_user_features(
    events: DataFrame, as_of_times: list[int], horizon: int
) -> DataFrame:
    """Build point-in-time ``features`` and the ``bought`` label for each user and as-of time."""
    age = F.col("as_of") - F.col("ts")
    weight = F.when(age > 0, F.pow(0.5, age / HALF_LIFE)).otherwise(0.0)

    def compute_log_decayed_count(behavior: str) -> Column:
        return F.log1p(F.sum(F.when(is_behavior(behavior), weight).otherwise(0.0)))

    time_since_last_event = F.min(F.when(age > 0, age))
    recency = F.log1p(F.least(time_since_last_event, F.lit(4 * HALF_LIFE)) / HOUR)
    return (
        filter_usable_events(events, "user_id")
        .withColumn("as_of", F.explode(F.lit(as_of_times)))
        .groupBy("user_id", "as_of")
        .agg(
            time_since_last_event.alias("silence"),
            F.array(*map(compute_log_decayed_count, BEHAVIORS), recency).alias(
                "features"
            ),
            (F.count_if(is_behavior(BUY) & (age <= 0) & (age > -horizon)) > 0).alias(
                "bought"
            ),
        )
        .filter("silence IS NOT NULL")
    )
