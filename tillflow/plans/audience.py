"""Audience analytics: distinct viewers, linked customer accounts and product PageRank."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tillflow.events import filter_events
from tillflow.functions.times import to_utc_date
from tillflow.functions.totals import sum_counts
from tillflow.operators.graphs import connected_components, page_rank
from tillflow.operators.lookup import lookup
from tillflow.operators.running import running_max, with_running_aggregates
from tillflow.schemas import POSITION_COLUMNS, VIEW
from tillflow.sinks.tables import publish
from tillflow.sources.tables import read_table
from tillflow.storage import materialize, resolve_work_folder

# 2^14 registers: about 16 KB per sketch and a standard error below 1%.
HLL_LG_CONFIG_K = 14


def build_viewer_sketches(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return the view count and a mergeable HyperLogLog sketch of customer IDs per day and product category."""
    fields = ("customer_id", "product_id", "event_time")
    views = (
        filter_events(records, [VIEW], *fields)
        .select(*fields)
        .dropna(subset=["customer_id", "event_time"])
    )
    views = lookup(views, products.select("product_id", "category"), ["product_id"])
    # Hash the IDs first, because the sketch ignores empty strings.
    return views.groupBy(to_utc_date("event_time").alias("view_date"), "category").agg(
        count("*").alias("view_records"),
        hll_sketch_agg(xxhash64("customer_id"), HLL_LG_CONFIG_K).alias("viewers"),
    )


def with_rolling_viewers(
    sketches: DataFrame, window_days: int, output_column: str
) -> DataFrame:
    """Add the estimated distinct viewers per category over a trailing window that includes the current day."""
    window = (
        Window.partitionBy("category")
        .orderBy(unix_date("view_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return sketches.withColumn(
        output_column, hll_sketch_estimate(hll_union_agg("viewers").over(window))
    )


def unique_viewers_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish daily viewer sketches per category and use them to estimate daily and seven-day distinct viewers."""
    sketches = build_viewer_sketches(
        read_table(spark, data_dir, "event_records"),
        read_table(spark, data_dir, "products"),
    )
    published = publish(
        sketches, resolve_work_folder(spark, work_dir) / "viewer_sketches"
    )
    daily = published.withColumn("daily_viewers", hll_sketch_estimate("viewers"))
    return with_rolling_viewers(daily, 7, "weekly_viewers").drop("viewers")


def group_linked_customers(records: DataFrame) -> DataFrame:
    """Assign each customer with a view event to a group of accounts linked transitively by shared sessions."""
    views = filter_events(records, [VIEW], "customer_id", "session_id").filter(
        col("customer_id") != ""
    )
    customer_sessions = materialize(
        views.select("customer_id", "session_id").distinct()
    )
    # Link each customer to the session's minimum customer ID to connect them all without generating every pair.
    shared_sessions = (
        customer_sessions.filter(col("session_id") != "")
        .groupBy("session_id")
        .agg(F.min("customer_id").alias("target"), count("*").alias("customers"))
        .filter(col("customers") > 1)
    )
    edges = lookup(
        customer_sessions, materialize(shared_sessions), ["session_id"], "inner"
    ).withColumnRenamed("customer_id", "source")

    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    components = lookup(components, materialize(groups), ["component"])
    return (
        customer_sessions.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that share browsing sessions, so that conversions can be counted per household."""
    return group_linked_customers(read_table(spark, data_dir, "event_records"))


def compute_product_page_rank(records: DataFrame) -> DataFrame:
    """Count each viewed product's inbound and outbound transitions within sessions and compute PageRank over them."""
    order_by = ("event_time", "product_id")
    views = (
        filter_events(records, [VIEW], "session_id", *order_by)
        .select("session_id", *order_by, *POSITION_COLUMNS)
        .dropna()
    )
    edges = materialize(
        with_running_aggregates(
            views,
            ["session_id"],
            order_by,
            {"previous": running_max(struct(*order_by))},
            include_current=False,
        )
        .groupBy(
            col("previous.product_id").alias("source"),
            col("product_id").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    # Every view is the target of an edge, but only edges from a different product count as transitions.
    is_transition = col("source") != col("target")
    transitions = edges.filter(is_transition)
    inbound = edges.select(
        col("target").alias("node"),
        when(is_transition, col("weight")).alias("moves_in"),
    )
    outbound = transitions.select(
        col("source").alias("node"), col("weight").alias("moves_out")
    )
    nodes = (
        inbound.unionByName(outbound, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            sum_counts("moves_in").alias("moves_in"),
            sum_counts("moves_out").alias("moves_out"),
        )
    )
    return nodes.join(
        page_rank(nodes.select("node"), transitions), "node"
    ).withColumnRenamed("node", "product_id")


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over product-to-product browsing transitions."""
    return compute_product_page_rank(read_table(spark, data_dir, "event_records"))
