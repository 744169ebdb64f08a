"""Customer segmentation by view count, order count and active days."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from tillflow.events import deduplicate_events, is_event_type
from tillflow.functions.times import to_utc_date
from tillflow.schemas import ORDER, VIEW
from tillflow.sinks.tables import publish
from tillflow.sources.tables import read_table
from tillflow.storage import Location, materialize, resolve_work_folder

ACTIVITY_FEATURES = ("view_count", "order_count", "active_days")
KMEANS_RESTARTS = 8


def aggregate_customer_activity(records_df: DataFrame) -> DataFrame:
    """Count each customer's distinct views, orders and active days."""
    events_df = deduplicate_events(
        records_df, [VIEW, ORDER], "customer_id", "event_time"
    ).dropna()
    return events_df.groupBy("customer_id").agg(
        count_if(is_event_type(VIEW)).alias("view_count"),
        count_if(is_event_type(ORDER)).alias("order_count"),
        count_distinct(to_utc_date("event_time")).alias("active_days"),
    )


def segment_customers(
    activity_df: DataFrame, model_folder: Location, num_segments: int = 4
) -> DataFrame:
    """Add ``segment`` (0 is the least active) by running k-means on the standardized, log-transformed features.

    Writes the scaling parameters and centroids to ``model_folder``, with one row per segment and feature.
    """
    activity_df = materialize(activity_df)
    log_features = [log1p(name) for name in ACTIVITY_FEATURES]
    means, stddevs = activity_df.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if None in means:
        return activity_df.withColumn("segment", lit(0))
    scaled_features = (
        (log_feature - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for log_feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    )
    features_df = activity_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    model = _fit_best_kmeans(features_df, num_segments)
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    model_rows = [
        (segment, *feature_stats)
        for segment, cluster in enumerate(clusters_by_activity)
        for feature_stats in zip(
            ACTIVITY_FEATURES, means, stddevs, centroids[cluster].tolist()
        )
    ]
    schema = "segment int, measure string, log_mean double, log_deviation double, segment_mean double"
    publish(
        activity_df.sparkSession.createDataFrame(model_rows, schema).repartition(1),
        model_folder,
    )

    segment_by_cluster = lit(
        [clusters_by_activity.index(cluster) for cluster in range(len(centroids))]
    )
    return model.transform(features_df).select(
        *activity_df.columns, segment_by_cluster[col("prediction")].alias("segment")
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    Most customers share their feature vector with others, so training runs on a small set of weighted rows.
    """
    weighted_df = materialize(
        features_df.groupBy("features").agg(count("*").alias("weight"))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, weightCol="weight", maxIter=100, tol=0.0
        ).fit(weighted_df)

    with ThreadPoolExecutor(KMEANS_RESTARTS) as pool:
        return min(
            pool.map(fit, range(KMEANS_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )


def customer_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster customers into four segments by views, orders and active days; 0 is the least active."""
    activity_df = aggregate_customer_activity(
        read_table(spark, data_dir, "event_records")
    )
    return segment_customers(
        activity_df, resolve_work_folder(spark, work_dir) / "segments"
    )
