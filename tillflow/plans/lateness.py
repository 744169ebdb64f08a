"""Reports on late-arriving records and the impact of lateness thresholds on the conversion join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    struct,
    when,
)

from tillflow.events import filter_events, is_event_type, with_payload_fields
from tillflow.functions.times import MICROS_PER_SECOND, micros_between, to_utc_date
from tillflow.functions.totals import sum_counts
from tillflow.operators.copies import weighted_count_if, deduplicate_with_counts
from tillflow.operators.intervals import RangeMeasure, with_range_measures
from tillflow.operators.running import running_max, with_running_aggregates
from tillflow.schemas import (
    ARRIVAL_ORDER,
    CONVERSION_KEY,
    CONVERSION_SECONDS,
    CONVERSION_TIME_KEY,
    ORDER,
    POSITION_COLUMNS,
    VIEW,
)
from tillflow.sources.tables import read_table
from tillflow.streaming.conversions import LATENESS_SECONDS

LATENESS_THRESHOLDS_SECONDS = (5, 30, 300, 3600, 86400)
QUANTILES = {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}
# A KLL sketch of this size typically has a rank error below 0.05% of the group size.
SKETCH_SIZE = 8192


def with_event_time_frontier(records: DataFrame, *fields: str) -> DataFrame:
    """Return views and orders with a valid event time, adding the join's event-time frontier as of their arrival.

    ``frontier_time`` is the minimum of the latest view and latest order event times among earlier arrivals, and is
    null until both exist. ``behind_micros`` is how far the record's event time lags behind the frontier.
    """
    events = filter_events(records, [VIEW, ORDER], "event_time", *fields).dropna(
        subset=["event_time"]
    )
    max_event_times = {
        "newest_view": running_max(when(is_event_type(VIEW), col("event_time"))),
        "newest_order": running_max(when(is_event_type(ORDER), col("event_time"))),
    }
    arrivals = events.select(*ARRIVAL_ORDER, "event_type", "event_time", *fields)
    arrivals = with_running_aggregates(
        arrivals, [], ARRIVAL_ORDER, max_event_times, include_current=False
    )
    frontier = when(
        col("newest_view").isNotNull() & col("newest_order").isNotNull(),
        least(*max_event_times),
    )
    lateness_micros = micros_between("event_time", frontier)
    return arrivals.withColumns(
        {"frontier_time": frontier, "behind_micros": lateness_micros}
    ).drop(*max_event_times)


def late_records(
    spark: SparkSession, data_dir: str, allowance_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """List the views and orders that the conversion join may silently drop under its lateness threshold."""
    arrivals = with_event_time_frontier(read_table(spark, data_dir, "event_records"))
    late_arrivals = arrivals.filter(
        col("behind_micros") >= allowance_seconds * MICROS_PER_SECOND
    )
    return late_arrivals.select(
        *POSITION_COLUMNS, "event_type", "event_time", "frontier_time", "behind_micros"
    )


def compare_lateness_thresholds(
    records: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """For each lateness threshold, count the records that would be late and the conversions that involve them."""
    exceeded = (
        when(col("behind_micros") >= seconds * MICROS_PER_SECOND, seconds)
        for seconds in thresholds
    )
    arrivals = with_event_time_frontier(records, *CONVERSION_KEY)
    events = deduplicate_with_counts(
        arrivals.select(
            *CONVERSION_TIME_KEY,
            "event_type",
            greatest(lit(-1), *exceeded).alias("late_up_to"),
        )
    )

    is_late = {seconds: col("late_up_to") >= seconds for seconds in thresholds}
    measures = {"views": RangeMeasure(is_event_type(VIEW), before=CONVERSION_SECONDS)}
    for seconds, late_condition in is_late.items():
        measures[f"late_views_{seconds}"] = RangeMeasure(
            is_event_type(VIEW) & late_condition, before=CONVERSION_SECONDS
        )
    order_count = when(is_event_type(ORDER), col("copies"))

    def build_metrics(seconds: int) -> Column:
        # All view-order pairs of a late order are at risk. For an on-time order, only pairs with a late view are.
        views_at_risk = when(is_late[seconds], col("views")).otherwise(
            col(f"late_views_{seconds}")
        )
        return struct(
            lit(seconds).alias("allowance_seconds"),
            sum_counts("copies").alias("records"),
            weighted_count_if(is_late[seconds]).alias("late_records"),
            sum_counts(order_count * col("views")).alias("pairs"),
            sum_counts(order_count * views_at_risk).alias("pairs_at_risk"),
        )

    view_counts = with_range_measures(events, CONVERSION_KEY, measures)
    return view_counts.agg(array(*map(build_metrics, thresholds)).alias("rows")).select(
        inline("rows")
    )


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records and conversions at risk under each candidate lateness threshold, to help choose one."""
    return compare_lateness_thresholds(read_table(spark, data_dir, "event_records"))


def summarize_ingest_delays(records: DataFrame) -> DataFrame:
    """Summarise ingest delay in microseconds per arrival date and event type. Each estimated quantile is an observed value."""
    events = with_payload_fields(records, "event_type", "event_time").dropna(
        subset=["event_time"]
    )
    delay = micros_between("event_time", "broker_time")
    # Unlike percentile_approx, this sketch stores integers, so extreme delays caused by clock skew are not rounded.
    sketch = kll_sketch_agg_bigint(delay, SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(sketch, lit(list(QUANTILES.values())))
    return events.groupBy(
        to_utc_date("broker_time").alias("arrival_date"), "event_type"
    ).agg(
        count("*").alias("records"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def ingest_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the delay between an event and its arrival, per event type."""
    return summarize_ingest_delays(read_table(spark, data_dir, "event_records"))
