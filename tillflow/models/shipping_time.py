"""Predict the hours from payment to shipment so the shop can promise a shipping date."""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, exp, greatest, lit, log, percentile_approx

from tillflow.events import filter_events
from tillflow.functions.times import HOUR, MICROS_PER_SECOND
from tillflow.models.training import (
    TRAINING_CUTOFF,
    NUM_HASHED_FEATURES,
    arrived_before,
    save_model,
)
from tillflow.plans.fulfilment import (
    SHIPPING_FIELDS,
    SHIPPING_LANE,
    with_shipping_delay,
)
from tillflow.schemas import ARRIVAL_ORDER, PAYMENT, POSITION_COLUMNS, SHIPMENT
from tillflow.sources.tables import read_table
from tillflow.storage import materialize, resolve_work_folder

MIN_SHIPPING_HOURS = 0.25
DEFAULT_SHIPPING_HOURS = 24


def compute_shipment_durations(records: DataFrame) -> DataFrame:
    """Return the shipment records of paid orders, with ``actual_hours`` since the first successful payment."""
    events = filter_events(records, [PAYMENT, SHIPMENT], *SHIPPING_FIELDS).select(
        *ARRIVAL_ORDER, "event_type", *SHIPPING_FIELDS
    )
    return with_shipping_delay(events).withColumn(
        "actual_hours", col("wait_micros") / (HOUR * MICROS_PER_SECOND)
    )


def fit_shipping_time(shipments: DataFrame) -> PipelineModel:
    """Fit a multiplicative model of shipping time by carrier, shipping method and warehouse.

    The model is a linear regression on the log of each lane's median, weighted by shipment count. Medians are
    robust to outliers, and the shared coefficients generalise to unseen lanes.
    """
    median_hours = greatest(
        percentile_approx("actual_hours", 0.5), lit(MIN_SHIPPING_HOURS)
    )
    lane_stats = shipments.groupBy(*SHIPPING_LANE).agg(
        log(median_hours).alias("label"), count("*").alias("weight")
    )
    # The prior has negligible weight, so it only matters when there is no training data.
    prior = shipments.sparkSession.range(1, numPartitions=1).select(
        lit(math.log(DEFAULT_SHIPPING_HOURS)).alias("label"), lit(1e-6).alias("weight")
    )
    stages = [
        FeatureHasher(
            inputCols=list(SHIPPING_LANE),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LinearRegression(weightCol="weight", regParam=0.01, solver="l-bfgs"),
    ]
    return Pipeline(stages=stages).fit(
        materialize(lane_stats.unionByName(prior, allowMissingColumns=True))
    )


def with_predicted_hours(shipments: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(shipments).select(
        *shipments.columns, exp("prediction").alias("predicted_hours")
    )


def shipping_time_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the shipping time model, then return actual and predicted hours for held-out shipments."""
    shipments = compute_shipment_durations(read_table(spark, data_dir, "event_records"))
    model = fit_shipping_time(shipments.filter(arrived_before(cutoff)))
    save_model(model, resolve_work_folder(spark, work_dir) / "model")
    predictions = with_predicted_hours(shipments.filter(~arrived_before(cutoff)), model)
    return predictions.select(
        *POSITION_COLUMNS, "order_id", "actual_hours", "predicted_hours"
    )
