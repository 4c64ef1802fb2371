"""Usage segments: organizations clustered by the mix of feature categories that they use."""

from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit

from orgpulse.functions.events import CATEGORIES, OTHER
from orgpulse.models.daily_activity import CATEGORY_COUNTS, is_in_open_window
from orgpulse.periods import QUARTER_DAYS
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace

NUM_SEGMENTS = 5
SHARE_COLUMNS = {category: f"{prefix}_share" for category, prefix in CATEGORIES.items()}

_NUM_CANDIDATE_FITS = 3
_MAX_FIT_ATTEMPTS = 20
_POINTS_PER_TASK = 100_000


def build_usage_profiles(org_days: DataFrame) -> DataFrame:
    """Compute each category's share of each organization's events in the given mart rows."""
    total = F.sum("total_event_count")
    event_counts = {category: F.sum(name) for category, name in CATEGORY_COUNTS.items()}
    event_counts[OTHER] = total - sum(event_counts.values())
    shares = [
        (event_counts[category] / total).alias(name)
        for category, name in SHARE_COLUMNS.items()
    ]
    return org_days.groupBy("org_id").agg(*shares)


def with_segment(profiles: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each profile's k-means ``segment``, numbered from 1 in descending order of size.

    Fewer segments than requested are produced only if there are too few distinct profiles.
    """
    profiles = materialize(profiles)
    num_clusters = (
        profiles.select(*SHARE_COLUMNS.values()).distinct().limit(segments).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("segment", lit(1))
    points = profiles.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS.values()))
    )
    model = _fit_best_kmeans(_order_deterministically(points), num_clusters)
    sizes = model.summary.clusterSizes
    clusters_by_size = sorted(range(num_clusters), key=lambda cluster: -sizes[cluster])
    segment = array_position(lit(clusters_by_size), col("prediction")).cast("int")
    return model.transform(points).select(*profiles.columns, segment.alias("segment"))


def org_usage_segments(
    spark: SparkSession, source_dir: str, segments: int = NUM_SEGMENTS, **options
) -> DataFrame:
    """Cluster the organizations into usage profiles by their feature mix of the last 90 days."""
    workspace = Workspace(spark, source_dir, **options)
    recent_activity = workspace.org_days().filter(
        is_in_open_window(workspace.today, QUARTER_DAYS)
    )
    return with_segment(build_usage_profiles(recent_activity), segments)


def _order_deterministically(points: DataFrame) -> DataFrame:
    """Make row order independent of file layout and cluster, as k-means initializes by position."""
    num_partitions = points.count() // _POINTS_PER_TASK + 2
    return points.repartition(num_partitions, "org_id").sortWithinPartitions("org_id")


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost model of several fits, since k-means only finds a local optimum.

    A poor initialization can leave a cluster empty; such models are discarded.
    """
    models = (
        KMeans(k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=300).fit(points)
        for seed in range(_MAX_FIT_ATTEMPTS)
    )
    valid_models = list(
        islice(
            (model for model in models if all(model.summary.clusterSizes)),
            _NUM_CANDIDATE_FITS,
        )
    )
    if not valid_models:
        raise RuntimeError(
            f"{_MAX_FIT_ATTEMPTS} starts of k-means all left a segment empty"
        )
    return min(valid_models, key=lambda model: round(model.summary.trainingCost, 6))
