"""User segmentation by view, cart, favorite and purchase counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.events import BUY, CART, FAV, VIEW, is_behavior
from footfall.storage import materialize

BEHAVIOR_COUNT_COLUMNS = {
    "view_count": VIEW,
    "cart_count": CART,
    "fav_count": FAV,
    "buy_count": BUY,
}

# Restart k-means, up to the run limit, if a cluster has less than this share of the points.
OUTLIER_SHARE = 0.005
MAX_KMEANS_RUNS = 4


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's four behavior counts and ``segment``, numbered by ascending activity.

    k-means runs on log-transformed counts. Users with identical counts are aggregated into one
    weighted point, so each iteration reads far fewer rows than there are users.
    """
    users = materialize(
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(is_behavior(behavior)).alias(name)
                for name, behavior in BEHAVIOR_COUNT_COLUMNS.items()
            )
        )
    )
    points = materialize(
        users.groupBy(*BEHAVIOR_COUNT_COLUMNS).agg(F.count("*").alias("weight"))
    )
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return users.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*map(F.log1p, BEHAVIOR_COUNT_COLUMNS)))
    model = _fit_kmeans(points.withColumn("features", features), num_segments, seed)
    centers = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster].sum()
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    return model.transform(users.withColumn("features", features)).select(
        *users.columns, segment.cast("int").alias("segment")
    )


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, restarting with a new seed if a run produces a small cluster of outliers.

    Return the model with the fewest empty clusters, breaking ties by lowest training cost.
    """
    k_means = KMeans(k=k, weightCol="weight", maxIter=100, tol=1e-3)
    runs = []
    for run_index in range(MAX_KMEANS_RUNS):
        model = k_means.setSeed(seed + run_index).fit(points)
        sizes = model.summary.clusterSizes
        runs.append((sizes.count(0), model.summary.trainingCost, model))
        if min(sizes) >= OUTLIER_SHARE * sum(sizes):
            break
    return min(runs, key=lambda run: run[:2])[2]
