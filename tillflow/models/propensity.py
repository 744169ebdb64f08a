"""Conversion propensity model for product views, based on device, page, customer tier and product features."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log2, rint

from tillflow.events import filter_events, is_event_type
from tillflow.models.training import (
    TRAINING_CUTOFF,
    NUM_HASHED_FEATURES,
    arrived_before,
    load_model,
    save_model,
)
from tillflow.operators.copies import deduplicate_with_counts
from tillflow.operators.intervals import RangeMeasure, with_range_measures
from tillflow.operators.lookup import lookup
from tillflow.schemas import (
    CONVERSION_KEY,
    CONVERSION_SECONDS,
    CONVERSION_TIME_KEY,
    ORDER,
    POSITION_COLUMNS,
    VIEW,
)
from tillflow.storage import materialize
from tillflow.streaming.job import BACKFILL, Setup, StreamJob

VIEW_FIELDS = (*CONVERSION_TIME_KEY, "device", "page")
FEATURES = ("device", "page", "tier", "category", "has_price", "log_price")


def label_views(records_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return deduplicated views with ``copies``, ``converted`` and ``label`` (conversion known as of the cutoff).

    ``is_training`` marks the views that arrived before the cutoff.
    """
    events_df = filter_events(records_df, [VIEW, ORDER], *VIEW_FIELDS).dropna(
        subset=["event_time"]
    )
    events_df = deduplicate_with_counts(
        events_df.select(
            "event_type", *VIEW_FIELDS, arrived_before(cutoff).alias("is_training")
        )
    )
    order_measures = {
        "converted": RangeMeasure(is_event_type(ORDER), after=CONVERSION_SECONDS),
        "label": RangeMeasure(
            is_event_type(ORDER) & col("is_training"), after=CONVERSION_SECONDS
        ),
    }
    views_df = with_range_measures(events_df, CONVERSION_KEY, order_measures).filter(
        is_event_type(VIEW)
    )
    return views_df.withColumns({name: col(name) > 0 for name in order_measures})


def with_features(
    views_df: DataFrame, shoppers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Enrich views with customer and product features. Shared by training and streaming inference."""
    views_df = lookup(
        views_df, shoppers_df.select("customer_id", "tier"), ["customer_id"]
    )
    views_df = lookup(
        views_df,
        products_df.select("product_id", "category", "list_price"),
        ["product_id"],
    )
    log_price = rint(log2("list_price"))
    return views_df.withColumns(
        {"has_price": log_price.isNotNull(), "log_price": coalesce(log_price, lit(0.0))}
    )


def fit_propensity(views_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``label`` on the features.

    Views with identical features and label are first aggregated into one weighted row, so the cost per iteration does
    not grow with the history. One row with null features is added per class as a prior, which keeps the fit finite.
    """
    weighted_df = views_df.groupBy(*FEATURES, col("label").cast("double")).agg(
        F.sum("copies").alias("weight")
    )
    prior_df = views_df.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"), lit(1).alias("weight")
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="weight", regParam=0.005, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        materialize(weighted_df.unionByName(prior_df, allowMissingColumns=True))
    )


def score_views(
    records_df: DataFrame,
    model: PipelineModel,
    shoppers_df: DataFrame,
    products_df: DataFrame,
) -> DataFrame:
    """Predict the conversion ``probability`` of each view record with a valid event time."""
    views_df = filter_events(records_df, [VIEW], *VIEW_FIELDS).dropna(
        subset=["event_time"]
    )
    scored_df = model.transform(with_features(views_df, shoppers_df, products_df))
    return scored_df.select(
        *POSITION_COLUMNS,
        *CONVERSION_TIME_KEY,
        vector_to_array("probability")[1].alias("probability")
    )


def conversion_propensity_model(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = BACKFILL,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the propensity model, score post-cutoff views as a stream, and join the actual outcomes."""
    with StreamJob(spark, data_dir, setup) as job:
        shoppers_df = job.table("shoppers")
        products_df = job.table("products")
        views_df = materialize(label_views(job.table("event_records"), cutoff))
        training_df = with_features(
            views_df.filter("is_training"), shoppers_df, products_df
        )
        save_model(fit_propensity(training_df), job.folder / "model")

        holdout_df = job.in_any_order().filter(~arrived_before(cutoff))
        scores_df = job.append_all(
            score_views(
                holdout_df, load_model(job.folder / "model"), shoppers_df, products_df
            ),
            "scores",
        )
    converted_df = (
        views_df.filter(~col("is_training") & col("converted"))
        .select(*CONVERSION_TIME_KEY, "converted")
        .distinct()
    )
    return (
        lookup(scores_df, converted_df, CONVERSION_TIME_KEY)
        .fillna({"converted": False})
        .select(*POSITION_COLUMNS, "converted", "probability")
    )
