"""Streaming anomaly detection on the hourly traffic of each partition.

Several signals are computed per partition and hour. A signal's baseline is the recency-weighted median and median
absolute deviation (MAD) of the same hour of day on all previous days, so past spikes do not mask new ones. Late
records are never dropped: when an hour is updated, it and all later hours are rescored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    log1p,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    var_pop,
    when,
    window,
)
from pyspark.sql.types import StructType

from tillflow.events import is_event_type, with_payload_fields
from tillflow.functions.times import DAY, HOUR, hour_of_day, micros_between
from tillflow.models.training import HALF_LIFE_DAYS, recency_weighted_median
from tillflow.schemas import (
    DOUBLE,
    HEARTBEAT_TOPIC,
    LONG,
    ORDER,
    PARTITION_COLUMNS,
    PAYMENT,
    POISON,
    TEXT,
    TIME,
    VIEW,
    build_schema,
)
from tillflow.sinks.tables import UpsertTable
from tillflow.storage import Location, scratch_tables
from tillflow.streaming.job import BACKFILL, Setup, StreamJob

MIN_HISTORY_DAYS = 3
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826

_HOUR_KEY = (*PARTITION_COLUMNS, "window_start")
_SCORED_SIGNAL_SCHEMA = build_schema(
    topic=TEXT,
    partition_no=LONG,
    window_start=TIME,
    signal=TEXT,
    records=LONG,
    **dict.fromkeys(("value", "usual", "spread", "departure"), DOUBLE),
)


def aggregate_hourly_traffic(records_df: DataFrame) -> DataFrame:
    """Aggregate the record count, event type shares and delay statistics per partition and arrival hour.

    In a streaming query the aggregation state is never evicted; it grows by 24 small rows per partition per day.
    """
    delay_ms = micros_between("event_time", "broker_time") / 1000
    log_delay = log1p(F.abs(delay_ms))
    share_conditions = {
        "view_share": is_event_type(VIEW),
        "order_share": is_event_type(ORDER),
        "payment_share": is_event_type(PAYMENT),
        "bad_share": is_event_type(POISON) | ~col("readable"),
    }
    return (
        with_payload_fields(
            records_df.filter(col("topic") != HEARTBEAT_TOPIC),
            "event_type",
            "event_time",
        )
        .select(
            *PARTITION_COLUMNS,
            "broker_time",
            "readable",
            "event_type",
            log_delay.alias("log_delay"),
        )
        .groupBy(*PARTITION_COLUMNS, window("broker_time", "1 hour"))
        .agg(
            count("*").alias("records"),
            *(
                (count_if(condition) / count("*")).alias(name)
                for name, condition in share_conditions.items()
            ),
            avg("log_delay").alias("log_delay"),
            var_pop("log_delay").alias("log_delay_variance"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )


def extract_signals(hourly_df: DataFrame) -> DataFrame:
    """Unpivot to one row per hour and variance-stabilized signal, with its sampling variance in ``noise``."""
    record_count = col("records")
    inverse_count = try_divide(lit(1.0), record_count)
    share_columns = (name for name in hourly_df.columns if name.endswith("_share"))
    signals = {
        "volume": (2 * sqrt(record_count + 3 / 8), lit(1.0)),
        "delay": (col("log_delay"), (col("log_delay_variance") + 1) * inverse_count),
        **{name: (2 * asin(sqrt(name)), inverse_count) for name in share_columns},
    }
    signal_structs = (
        struct(lit(name).alias("signal"), value.alias("value"), noise.alias("noise"))
        for name, (value, noise) in signals.items()
    )
    return hourly_df.select(
        *_HOUR_KEY, record_count, inline(array(*signal_structs))
    ).dropna(subset=["value"])


def with_z_scores(
    signals_df: DataFrame, start_ts: int, half_life_days: float
) -> DataFrame:
    """Score signals from ``start_ts`` (Unix seconds) on, adding ``usual``, ``spread`` and the z-score ``departure``.

    Each signal is joined to one earlier value per day of history.
    """
    window_ts = unix_seconds("window_start")
    series_key = [*PARTITION_COLUMNS, "signal", "hour"]
    series_df = signals_df.withColumn("hour", hour_of_day("window_start"))
    history_df = series_df.groupBy(*series_key).agg(
        collect_list(struct(window_ts.alias("second"), "value")).alias("days")
    )
    past_day = explode_outer(F.filter("days", lambda day: day["second"] < window_ts))
    joined_df = (
        series_df.filter(window_ts >= start_ts)
        .join(history_df, series_key)
        .select(*signals_df.columns, past_day.alias("past"))
    )

    past_value = col("past.value")
    age_days = (window_ts - col("past.second")) / DAY
    medians_df = joined_df.groupBy(*signals_df.columns).agg(
        recency_weighted_median(past_value, age_days, half_life_days).alias("usual"),
        collect_list("past").alias("days"),
    )
    mad = recency_weighted_median(
        F.abs(past_value - col("usual")), age_days, half_life_days
    )
    baselines_df = (
        medians_df.withColumn("past", explode_outer("days"))
        .groupBy(*signals_df.columns, "usual")
        .agg((MAD_TO_STDDEV * mad).alias("spread"), count("past").alias("days"))
    )
    variance = (col("spread") ** 2 + col("noise")) * (1 + 2 / col("days"))
    z_score = (col("value") - col("usual")) / sqrt(variance)
    return baselines_df.withColumn(
        "departure", when(col("days") >= MIN_HISTORY_DAYS, z_score)
    ).drop("days")


class TrafficModel:
    """Stores the hourly traffic aggregates and their signals, each with the baseline it was scored against."""

    def __init__(
        self,
        folder: Location,
        hourly_schema: StructType,
        half_life_days: float = HALF_LIFE_DAYS,
    ):
        self._hours = UpsertTable(folder / "hours", hourly_schema, _HOUR_KEY)
        self._signals = UpsertTable(
            folder / "signals", _SCORED_SIGNAL_SCHEMA, [*_HOUR_KEY, "signal"]
        )
        self._half_life_days = half_life_days

    def learn(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of ``aggregate_hourly_traffic`` updates and rescore every hour it could affect."""
        self._hours.upsert(updates_df, batch_id)
        hourly_df = self._hours.read()
        window_ts = unix_seconds("window_start")
        min_updated_ts = updates_df.agg(F.min(window_ts)).first()[0]
        if min_updated_ts is None:
            return
        # Rescore from the previous stored hour: it may have been incomplete, and empty hours may follow it.
        previous_ts, latest_ts = hourly_df.agg(
            F.max(when(window_ts < min_updated_ts, window_ts)), F.max(window_ts)
        ).first()
        with scratch_tables(updates_df.sparkSession) as store:
            signals_df = store(
                extract_signals(_fill_missing_hours(hourly_df, latest_ts))
            )
            scored_df = with_z_scores(
                signals_df,
                min_updated_ts if previous_ts is None else previous_ts,
                self._half_life_days,
            )
            is_partial_volume = (
                (window_ts == latest_ts)
                & (col("signal") == "volume")
                & (col("departure") < 0)
            )
            self._signals.upsert(
                scored_df.withColumn(
                    "departure", when(~is_partial_volume, col("departure"))
                ),
                batch_id,
            )

    def verdicts(self, threshold: float = 4.0) -> DataFrame:
        """Return the top signal by absolute z-score per partition and hour, flagged if it reaches ``threshold``."""
        abs_z_score = F.abs("departure")
        top_signal = F.max(
            when(abs_z_score.isNotNull(), struct(abs_z_score, "signal", "departure"))
        ).alias("strongest")
        hourly_df = self._signals.read().groupBy(*_HOUR_KEY, "records").agg(top_signal)
        scored_df = hourly_df.select(
            *_HOUR_KEY, "records", "strongest.signal", "strongest.departure"
        )
        return scored_df.withColumn(
            "is_anomaly", coalesce(abs_z_score >= threshold, lit(False))
        )


def _fill_missing_hours(hourly_df: DataFrame, end_ts: int) -> DataFrame:
    """Add a zero-count row for each missing hour, from a partition's first hour through ``end_ts`` (Unix seconds)."""
    starts_df = hourly_df.groupBy(*PARTITION_COLUMNS).agg(
        F.min(unix_seconds("window_start")).alias("start")
    )
    seconds_df = starts_df.select(
        *PARTITION_COLUMNS,
        explode(sequence("start", lit(end_ts), lit(HOUR))).alias("second"),
    )
    time_spine_df = seconds_df.select(
        *PARTITION_COLUMNS, timestamp_seconds("second").alias("window_start")
    )
    return time_spine_df.join(hourly_df, list(_HOUR_KEY), "left").fillna({"records": 0})


def traffic_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = BACKFILL,
    threshold: float = 4.0,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Learn each partition's baseline volume, event mix and delay from the stream, and flag anomalous hours.

    ``signal`` and ``departure`` are null during the warm-up period, a partition's first three days.
    The latest hour may be incomplete, so it is not flagged for low volume.
    """
    with StreamJob(spark, data_dir, setup) as job:
        hourly_df = aggregate_hourly_traffic(job.in_any_order())
        model = TrafficModel(
            job.folder / "traffic_model", hourly_df.schema, half_life_days
        )
        job.finish(job.run().each_batch(hourly_df, model.learn, "update"))
    return model.verdicts(threshold)
