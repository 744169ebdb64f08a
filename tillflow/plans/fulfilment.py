"""Order fulfilment reports: event sequence anomalies, unshipped backlog and shipping times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    greatest,
    posexplode,
    when,
)

from tillflow.events import (
    deduplicate_events,
    is_successful_payment,
    is_event_type,
    milestone_time_aggregates,
    get_order_milestones,
)
from tillflow.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    truncate_to_hour,
)
from tillflow.functions.totals import sum_counts
from tillflow.operators.lookup import lookup
from tillflow.schemas import PAYMENT, SHIPMENT
from tillflow.sources.tables import read_table
from tillflow.storage import materialize

SHIPPING_LANE = ("carrier", "shipping_method", "warehouse_id")
SHIPPING_FIELDS = ("order_id", "event_time", "status", *SHIPPING_LANE)


def find_sequence_anomalies(records: DataFrame) -> DataFrame:
    """Return one row per order and violated rule."""
    has_conflict = (F.min("customer_id") != F.max("customer_id")).alias("conflict")
    orders = (
        get_order_milestones(records, "customer_id")
        .groupBy("order_id")
        .agg(*milestone_time_aggregates(), has_conflict)
    )
    ordered_at = col("ordered_at")
    paid_at = col("paid_at")
    shipped_at = col("shipped_at")
    rules = {
        "NO_ORDER": ordered_at.isNull(),
        "SHIPPED_UNPAID": shipped_at.isNotNull() & paid_at.isNull(),
        "PAID_BEFORE_ORDER": paid_at < ordered_at,
        "SHIPPED_BEFORE_PAID": shipped_at < paid_at,
        "CUSTOMER_CONFLICT": col("conflict"),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return orders.select(
        "order_id",
        explode(violations).alias("anomaly"),
        ordered_at,
        paid_at,
        shipped_at,
    )


def order_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose events violate the expected sequence (created, paid, shipped) or have conflicting customer IDs."""
    return find_sequence_anomalies(read_table(spark, data_dir, "event_records"))


def compute_unshipped_backlog(records: DataFrame) -> DataFrame:
    """Return the opened and closed order counts and the end-of-hour backlog for each hour with activity."""
    orders = (
        get_order_milestones(records)
        .groupBy("order_id")
        .agg(*milestone_time_aggregates())
        .dropna(subset=["ordered_at"])
    )
    closed_at = when(
        col("shipped_at").isNotNull(), greatest("shipped_at", "ordered_at")
    )
    status_changes = orders.select(
        posexplode(array("ordered_at", closed_at)).alias("closes", "time")
    ).dropna()
    hourly_counts = status_changes.groupBy(
        truncate_to_hour("time").alias("hour_start")
    ).agg(
        count_if(col("closes") == 0).alias("opened_orders"),
        count_if(col("closes") == 1).alias("closed_orders"),
    )
    # This window is unpartitioned, but it processes only 8,760 rows per year of history.
    cumulative_window = Window.orderBy("hour_start")
    return hourly_counts.withColumn(
        "backlog",
        F.sum(col("opened_orders") - col("closed_orders")).over(cumulative_window),
    )


def unshipped_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly backlog of orders that have been placed but not yet shipped."""
    return compute_unshipped_backlog(read_table(spark, data_dir, "event_records"))


def with_shipping_delay(events: DataFrame) -> DataFrame:
    """Return shipment events with ``wait_micros``, the delay since the order's first successful payment in ``events``.

    Shipments that have no successful payment, or that precede it, are dropped.
    """
    events = materialize(events.dropna(subset=["order_id", "event_time"]))
    first_payments = (
        events.filter(is_successful_payment())
        .groupBy("order_id")
        .agg(F.min("event_time").alias("paid_at"))
    )
    shipments = lookup(
        events.filter(is_event_type(SHIPMENT)),
        materialize(first_payments),
        ["order_id"],
        "inner",
    )
    return shipments.withColumn(
        "wait_micros", micros_between("paid_at", "event_time")
    ).filter(col("wait_micros") >= 0)


def compute_shipping_percentiles(
    records: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute the exact median and 95th percentile shipping delay per carrier, shipping method and warehouse.

    Percentiles come from a histogram with one-second bins, whose size depends on the range of delays, not the row count.
    """
    shipments = with_shipping_delay(
        deduplicate_events(records, [PAYMENT, SHIPMENT], *SHIPPING_FIELDS).drop(
            "digest"
        )
    )
    seconds, count = col("seconds"), col("count")
    histogram = shipments.groupBy(
        *SHIPPING_LANE,
        floor_div(col("wait_micros"), MICROS_PER_SECOND).alias("seconds")
    ).count()
    lane_window = Window.partitionBy(*SHIPPING_LANE)
    rank_columns = {
        "place": F.sum(count).over(lane_window.orderBy(seconds)),
        "total": F.sum(count).over(lane_window),
    }

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("place") >= percent * col("total"), seconds))

    metrics = {
        "shipment_count": F.sum(count),
        "median_seconds": percentile(50),
        "p95_seconds": percentile(95),
        "over_one_day": sum_counts(when(seconds > DAY, count)),
    }
    lanes = histogram.withColumns(rank_columns).groupBy(*SHIPPING_LANE)
    lanes = lanes.agg(*(metric.alias(name) for name, metric in metrics.items()))
    regions = warehouses.select("warehouse_id", "warehouse_region")
    return lookup(lanes, regions, ["warehouse_id"]).select(
        *SHIPPING_LANE, "warehouse_region", *metrics
    )


def shipping_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers, shipping methods and warehouses by the time from payment to shipment."""
    return compute_shipping_percentiles(
        read_table(spark, data_dir, "event_records"),
        read_table(spark, data_dir, "warehouses"),
    )
