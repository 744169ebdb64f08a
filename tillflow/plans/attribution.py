"""Batch conversion jobs: backfill, attribution, funnel analysis and audits of the streaming join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from tillflow.events import (
    deduplicate_events,
    filter_events,
    is_successful_payment,
    is_event_type,
    with_payload_fields,
)
from tillflow.functions.times import truncate_to_millis
from tillflow.functions.totals import sum_counts
from tillflow.operators.copies import weighted_count_if, deduplicate_with_counts
from tillflow.operators.hot_keys import is_hot_key_candidate
from tillflow.operators.intervals import RangeMeasure, with_range_measures
from tillflow.operators.lookup import lookup
from tillflow.schemas import (
    CONVERSION_KEY,
    CONVERSION_SECONDS,
    CONVERSIONS_TOPIC,
    EVENT_FIELDS,
    CONVERSION_TIME_KEY,
    ORDER,
    POSITION_COLUMNS,
    SHIPMENT,
    VIEW,
)
from tillflow.sources.tables import read_table
from tillflow.storage import materialize
from tillflow.streaming.conversions import join_conversion_pairs

ATTRIBUTION_WINDOWS_SECONDS = (5, 10, 20, 30, 60, 300)


def conversions_backfill(
    spark: SparkSession, data_dir: str, window_seconds: int = CONVERSION_SECONDS
) -> DataFrame:
    """Recompute all historical conversions, including late arrivals, and link each to its view and order records."""
    return join_conversion_pairs(
        read_table(spark, data_dir, "event_records"), window_seconds
    )


def attribute_last_touch(
    records: DataFrame, window_seconds: int = CONVERSION_SECONDS
) -> DataFrame:
    """Return every order record with the number of views in its attribution window and the latest of those views."""
    context_cols = ("session_id", "device", "page")
    orders = filter_events(records, [ORDER], "order_id", *CONVERSION_TIME_KEY)
    orders = materialize(
        orders.select(*POSITION_COLUMNS, "event_type", "order_id", *CONVERSION_TIME_KEY)
    )
    events = filter_events(
        records, [VIEW], *CONVERSION_TIME_KEY, "event_id", *context_cols
    ).unionByName(orders, allowMissingColumns=True)

    # Break ties between views with the same timestamp by choosing the lowest record position.
    tie_breakers = (bitwise_not(name).alias(name) for name in POSITION_COLUMNS)
    view = when(
        is_event_type(VIEW),
        struct(*tie_breakers, "event_id", "event_time", *context_cols),
    )
    timeline = events.dropna(subset=list(CONVERSION_TIME_KEY)).groupBy(
        *CONVERSION_TIME_KEY, "event_type"
    )
    timeline = timeline.agg(count("*").alias("copies"), F.max(view).alias("best_view"))
    measures = {
        "candidate_views": RangeMeasure(is_event_type(VIEW), before=window_seconds),
        "view": RangeMeasure(
            is_event_type(VIEW), before=window_seconds, latest=col("best_view")
        ),
    }
    attributions = (
        with_range_measures(timeline, CONVERSION_KEY, measures)
        .filter(is_event_type(ORDER))
        .select(*CONVERSION_TIME_KEY, *measures)
    )
    return lookup(orders, materialize(attributions), CONVERSION_TIME_KEY).select(
        *POSITION_COLUMNS,
        "order_id",
        *CONVERSION_KEY,
        col("event_time").alias("order_time"),
        coalesce("candidate_views", lit(0)).alias("candidate_views"),
        col("view.event_id").alias("view_event_id"),
        col("view.event_time").alias("view_time"),
        *(f"view.{name}" for name in context_cols),
    )


def conversion_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its most recent preceding view, keeping unattributed orders in the result."""
    return attribute_last_touch(read_table(spark, data_dir, "event_records"))


def compare_attribution_windows(
    records: DataFrame, windows: Sequence[int] = ATTRIBUTION_WINDOWS_SECONDS
) -> DataFrame:
    """Count view-order pairs, converted views and attributed orders for each window length in a single pass."""
    events = (
        filter_events(records, [VIEW, ORDER], *CONVERSION_TIME_KEY)
        .select(*CONVERSION_TIME_KEY, is_event_type(VIEW).alias("is_view"))
        .dropna()
    )
    is_view = col("is_view")
    measures = {
        f"views_{seconds}": RangeMeasure(is_view, before=seconds) for seconds in windows
    }
    measures |= {
        f"orders_{seconds}": RangeMeasure(~is_view, after=seconds)
        for seconds in windows
    }
    window_metrics = (
        struct(
            lit(seconds).alias("window_seconds"),
            weighted_count_if(is_view).alias("view_count"),
            weighted_count_if(~is_view).alias("order_count"),
            sum_counts(when(is_view, col("copies") * col(f"orders_{seconds}"))).alias(
                "pairs"
            ),
            weighted_count_if(is_view & (col(f"orders_{seconds}") > 0)).alias(
                "converted_views"
            ),
            weighted_count_if(~is_view & (col(f"views_{seconds}") > 0)).alias(
                "attributed_orders"
            ),
        )
        for seconds in windows
    )
    with_measures = with_range_measures(
        deduplicate_with_counts(events), CONVERSION_KEY, measures
    )
    return with_measures.agg(array(*window_metrics).alias("rows")).select(
        inline("rows")
    )


def conversion_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion counts across attribution window lengths to tune the 30-second default."""
    return compare_attribution_windows(read_table(spark, data_dir, "event_records"))


def reconcile_conversions_topic(records: DataFrame) -> DataFrame:
    """Return count mismatches between the conversions topic and conversions derived from the views and orders topics."""
    topic = col("topic")
    events = with_payload_fields(
        records.filter(topic.isin("views", "orders", CONVERSIONS_TOPIC)),
        *CONVERSION_TIME_KEY,
    )
    measures = {"views": RangeMeasure(topic == "views", before=CONVERSION_SECONDS)}
    counts = (
        with_range_measures(
            deduplicate_with_counts(
                events.select(topic, *CONVERSION_TIME_KEY).dropna()
            ),
            CONVERSION_KEY,
            measures,
        )
        .filter(topic != "views")
        .groupBy(*CONVERSION_KEY, truncate_to_millis("event_time").alias("event_time"))
        .agg(
            sum_counts(when(topic == "orders", col("copies") * col("views"))).alias(
                "expected"
            ),
            weighted_count_if(topic == CONVERSIONS_TOPIC).alias("stored"),
        )
    )
    expected = col("expected")
    stored = col("stored")
    finding = (
        when(stored < expected, "LOST")
        .when(expected == 0, "UNFOUNDED")
        .otherwise("DOUBLED")
    )
    return counts.filter(stored != expected).withColumn("finding", finding)


def conversion_topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the conversions topic with routed views and orders to find missing, duplicate or unexpected records."""
    return reconcile_conversions_topic(
        read_table(spark, data_dir, "downstream_records")
    )


def build_conversion_funnel(records: DataFrame, products: DataFrame) -> DataFrame:
    """Count distinct views per product and how many led to an order, a paid order and a shipped order."""
    events = deduplicate_events(
        records, EVENT_FIELDS, *CONVERSION_KEY, "order_id", "status", "event_time"
    )
    events = materialize(events.dropna(subset=["event_time"]).drop("digest"))
    paid_orders = (
        events.dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(
            bool_or(is_successful_payment()).alias("is_paid"),
            bool_or(is_event_type(SHIPMENT)).alias("is_shipped"),
        )
        .filter("is_paid")
    )
    orders = lookup(
        events.filter(is_event_type(ORDER)), materialize(paid_orders), ["order_id"]
    )
    timeline = (
        events.filter(is_event_type(VIEW))
        .unionByName(orders, allowMissingColumns=True)
        .dropna(subset=["product_id"])
    )
    timeline = deduplicate_with_counts(
        timeline.select(*CONVERSION_TIME_KEY, "event_type", "is_paid", "is_shipped")
    )

    steps = {
        "ordered": is_event_type(ORDER),
        "paid": col("is_paid"),
        "shipped": col("is_shipped"),
    }
    measures = {
        name: RangeMeasure(condition, after=CONVERSION_SECONDS)
        for name, condition in steps.items()
    }
    counts = (
        with_range_measures(timeline, CONVERSION_KEY, measures)
        .filter(is_event_type(VIEW))
        .groupBy("product_id")
        .agg(
            F.sum("copies").alias("viewed"),
            *(weighted_count_if(col(name) > 0).alias(name) for name in steps),
        )
    )
    enriched = lookup(counts, products.select("product_id", "category"), ["product_id"])
    return enriched.select("product_id", "category", "viewed", *steps)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's view, order, payment and shipment funnel to show where customers drop off."""
    return build_conversion_funnel(
        read_table(spark, data_dir, "event_records"),
        read_table(spark, data_dir, "products"),
    )


def find_hot_join_keys(records: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the (customer, product) join keys that account for at least ``share`` of the view and order records.

    Only candidates from a fixed-size frequent-items sketch are counted, so the long tail is never shuffled.
    """
    keys = materialize(
        filter_events(records, [VIEW, ORDER], *CONVERSION_KEY)
        .select(*CONVERSION_KEY)
        .dropna()
    )
    total_records = keys.count()
    candidates = keys.filter(is_hot_key_candidate(keys, CONVERSION_KEY, share))
    counts = candidates.groupBy(*CONVERSION_KEY).agg(
        count("*").alias("estimated_records")
    )
    counts = counts.withColumn("total_records", lit(total_records).cast("long"))
    return counts.filter(col("estimated_records") / col("total_records") >= share)


def hot_join_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the (customer, product) keys that are frequent enough to skew the conversion join."""
    return find_hot_join_keys(read_table(spark, data_dir, "event_records"), share)
