"""Hourly arrival forecasts for each routed topic, used to size batches and clusters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    weekday,
    when,
)

from tillflow.functions.times import (
    DAY,
    HOUR,
    hour_of_day,
    to_utc_date,
    truncate_to_hour,
)
from tillflow.models.training import (
    TRAINING_CUTOFF,
    HALF_LIFE_DAYS,
    recency_weighted_median,
)
from tillflow.schemas import ROUTES
from tillflow.sources.tables import read_table
from tillflow.storage import materialize
from tillflow.streaming.routing import route


def count_hourly_arrivals(records_df: DataFrame) -> DataFrame:
    """Return (topic, hour_start, actual_records) for each hour in which a routed topic received records."""
    by_topic_hour = route(records_df, list(ROUTES)).groupBy(
        "topic", truncate_to_hour("broker_time").alias("hour_start")
    )
    return by_topic_hour.agg(count("*").alias("actual_records"))


def forecast_arrivals(
    arrivals_df: DataFrame,
    cutoff: datetime,
    hours: int,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return actual and forecast counts per topic for ``hours`` hours from ``cutoff``, trained on all earlier hours.

    The forecast is the topic's weekday or weekend baseline level multiplied by an hour-of-day seasonal factor.
    Both are weighted medians, so they are robust to a one-day sale or outage. An observation's weight halves
    every ``half_life_days``.
    """
    arrivals_df = materialize(arrivals_df)
    cutoff_hour = int(cutoff.timestamp()) // HOUR
    earliest_ts = arrivals_df.agg(F.min(unix_seconds("hour_start"))).first()[0]
    history_hours = (
        0 if earliest_ts is None else max(0, cutoff_hour - earliest_ts // HOUR)
    )
    series_df = _fill_missing_hours(
        arrivals_df, cutoff_hour - history_hours, cutoff_hour + hours
    )
    is_history = unix_seconds("hour_start") < cutoff_hour * HOUR
    record_count = col("actual_records")

    smoothing_window = (
        Window.partitionBy("topic").orderBy("hour_start").rowsBetween(-1, 1)
    )
    history_df = series_df.filter(is_history).withColumns(
        {
            "level": avg(record_count).over(Window.partitionBy("topic", "date")),
            "smooth": avg(record_count).over(smoothing_window),
        }
    )

    def weighted_median(value: Column) -> Column:
        return recency_weighted_median(
            value,
            (cutoff_hour * HOUR - unix_seconds("hour_start")) / DAY,
            half_life_days,
        )

    seasonality_df = history_df.groupBy("topic", "hour").agg(
        weighted_median(try_divide("smooth", "level")).alias("weight")
    )
    is_weekend = col("is_weekend")
    levels_df = history_df.groupBy("topic").agg(
        weighted_median(when(is_weekend, col("level"))).alias("weekend"),
        weighted_median(when(~is_weekend, col("level"))).alias("weekday"),
    )
    level = coalesce(when(is_weekend, col("weekend")), "weekday", "weekend")
    horizon_df = (
        series_df.filter(~is_history)
        .join(levels_df, "topic", "left")
        .join(seasonality_df, ["topic", "hour"], "left")
    )
    return horizon_df.select(
        "topic",
        "hour_start",
        record_count,
        coalesce(level * col("weight"), lit(0.0)).alias("forecast_records"),
    )


def _fill_missing_hours(
    arrivals_df: DataFrame, start_hour: int, end_hour: int
) -> DataFrame:
    """Return zero-filled arrival counts for every topic and hour in [start_hour, end_hour), with calendar columns."""
    time_spine_df = arrivals_df.sparkSession.range(
        start_hour, end_hour, numPartitions=1
    ).select(
        timestamp_seconds(col("id") * HOUR).alias("hour_start"),
        explode(lit(list(ROUTES))).alias("topic"),
    )
    date = to_utc_date("hour_start")
    calendar_columns = {
        "date": date,
        "hour": hour_of_day("hour_start"),
        "is_weekend": weekday(date) >= 5,
    }
    return (
        time_spine_df.join(arrivals_df, ["topic", "hour_start"], "left")
        .fillna(0)
        .withColumns(calendar_columns)
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    hours: int = 72,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast hourly arrivals per routed topic, three days ahead by default, alongside the actual counts."""
    arrivals_df = count_hourly_arrivals(read_table(spark, data_dir, "event_records"))
    return forecast_arrivals(arrivals_df, cutoff, hours, half_life_days)
