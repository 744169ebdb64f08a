"""Track orders through payment and shipment with stream-static and stream-stream joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.events import filter_events, is_successful_payment
from tillflow.functions.times import add_seconds
from tillflow.operators.intervals import (
    NO_HOT_CELLS,
    HotCells,
    IntervalJoin,
    with_followed_flag,
)
from tillflow.operators.lookup import lookup
from tillflow.schemas import (
    ORDER,
    PAYMENT,
    PAYMENT_SECONDS,
    POSITION_COLUMNS,
    SHIPMENT,
    SHIPMENT_SECONDS,
)
from tillflow.sources.topics import TopicSource
from tillflow.streaming.job import BACKFILL, Setup, StreamJob
from tillflow.streaming.routing import route
from tillflow.streaming.runtime import AVAILABLE_NOW, stopping
from tillflow.streaming.timely import select_on_time_events

_STEP_PREFIXES = {ORDER: "order", PAYMENT: "payment", SHIPMENT: "shipment"}


def enrich_orders(
    records: DataFrame, shoppers: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Enrich every order record with customer, product and store attributes, which are null for unmatched ids."""
    fields = (
        "order_id",
        "event_time",
        "customer_id",
        "product_id",
        "store_id",
        "quantity",
        "amount",
        "currency",
    )
    orders = filter_events(records, [ORDER], *fields).select(*POSITION_COLUMNS, *fields)
    orders = lookup(orders, shoppers.select("customer_id", "tier"), ["customer_id"])
    orders = lookup(
        orders,
        products.select("product_id", "title", "category", "list_price"),
        ["product_id"],
    )
    orders = lookup(
        orders, stores.select("store_id", "store_name", "store_region"), ["store_id"]
    )
    return orders.select(
        *POSITION_COLUMNS,
        *fields,
        "tier",
        "title",
        "category",
        "list_price",
        "store_name",
        "store_region",
    )


def enrich_orders_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Append each order to a table, enriched with customer, product and store details."""
    with StreamJob(spark, data_dir, setup) as job:
        enriched = enrich_orders(
            job.in_any_order(),
            job.table("shoppers"),
            job.table("products"),
            job.table("stores"),
        )
        return job.append_all(enriched, "enriched_orders")


def _select_step_events(
    records: DataFrame, event_type: str, *fields: str, once: bool = False
) -> DataFrame:
    """Select one step's on-time events, prefixing partition, offset, time and amount to avoid name clashes in joins."""
    prefix = _STEP_PREFIXES[event_type]
    events = select_on_time_events(
        records, [event_type], "order_id", *fields, once=once
    ).drop("event_type")
    column_suffixes = {
        "partition_no": "partition",
        "record_offset": "offset",
        "event_time": "time",
        "amount": "amount",
    }
    return events.withColumnsRenamed(
        {name: f"{prefix}_{suffix}" for name, suffix in column_suffixes.items()}
    )


def _join_payments(orders: DataFrame, payments: DataFrame) -> IntervalJoin:
    return IntervalJoin(
        orders, payments, ["order_id"], ("order_time", "payment_time"), PAYMENT_SECONDS
    )


def _join_shipments(payments: DataFrame, shipments: DataFrame) -> IntervalJoin:
    return IntervalJoin(
        payments,
        shipments,
        ["order_id"],
        ("payment_time", "shipment_time"),
        SHIPMENT_SECONDS,
    )


def _build_order_payment_join(records: DataFrame) -> IntervalJoin:
    orders = _select_step_events(records, ORDER, "customer_id", "amount")
    payments = _select_step_events(
        records, PAYMENT, "payment_id", "amount", "payment_method", "status"
    )
    return _join_payments(orders, payments)


def order_payments(records: DataFrame, crowds: HotCells = NO_HOT_CELLS) -> DataFrame:
    """Join each on-time order record to its payment records, of any status, within the next 15 minutes."""
    position_columns = (
        "order_partition",
        "order_offset",
        "payment_partition",
        "payment_offset",
    )
    order_columns = ("order_id", "customer_id", "order_time", "order_amount")
    payment_columns = (
        "payment_id",
        "payment_time",
        "payment_amount",
        "payment_method",
        "status",
    )
    return (
        _build_order_payment_join(records)
        .pairs(crowds)
        .select(*position_columns, *order_columns, *payment_columns)
    )


def order_payment_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Join the order and payment streams on order id within 15 minutes."""
    with StreamJob(spark, data_dir, setup) as job:
        records = job.in_arrival_order(event_types=[ORDER, PAYMENT])
        return job.append_all(
            order_payments(records, job.crowds(_build_order_payment_join)),
            "order_payments",
        )


def _build_payment_shipment_join(records: DataFrame) -> IntervalJoin:
    payments = _select_step_events(records, PAYMENT, "payment_id", "status")
    shipments = _select_step_events(
        records, SHIPMENT, "shipment_id", "carrier", "warehouse_id", "shipping_method"
    )
    return _join_shipments(payments, shipments)


def payment_shipments(records: DataFrame, crowds: HotCells = NO_HOT_CELLS) -> DataFrame:
    """Join each on-time payment record, of any status, to its order's shipment records within the next 24 hours."""
    position_columns = (
        "payment_partition",
        "payment_offset",
        "shipment_partition",
        "shipment_offset",
    )
    payment_columns = ("order_id", "payment_id", "status", "payment_time")
    shipment_columns = (
        "shipment_id",
        "shipment_time",
        "carrier",
        "warehouse_id",
        "shipping_method",
    )
    return (
        _build_payment_shipment_join(records)
        .pairs(crowds)
        .select(*position_columns, *payment_columns, *shipment_columns)
    )


def payment_shipment_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Join the payment and shipment streams on order id within 24 hours."""
    with StreamJob(spark, data_dir, setup) as job:
        records = job.in_arrival_order(event_types=[PAYMENT, SHIPMENT])
        return job.append_all(
            payment_shipments(records, job.crowds(_build_payment_shipment_join)),
            "payment_shipments",
        )


def join_fulfilments(
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    stores: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Deduplicate and join the orders, successful payments and shipments from the three routed topics."""
    order_events = _select_step_events(
        orders, ORDER, "customer_id", "amount", "currency", "store_id", once=True
    )
    successful_payments = _select_step_events(
        payments, PAYMENT, "payment_id", "status", once=True
    ).filter(col("status") == "SUCCESS")
    shipment_events = _select_step_events(
        shipments, SHIPMENT, "shipment_id", "carrier", "warehouse_id", once=True
    )
    # Each side of a join can have only one watermark column, and the second join uses payment_time.
    paid_orders = (
        _join_payments(order_events, successful_payments)
        .pairs()
        .withMetadata("order_time", {})
    )

    fulfilments = (
        _join_shipments(paid_orders, shipment_events)
        .pairs()
        .withColumnRenamed("order_amount", "amount")
    )
    fulfilments = lookup(
        fulfilments, stores.select("store_id", "store_region"), ["store_id"]
    )
    fulfilments = lookup(
        fulfilments,
        warehouses.select("warehouse_id", "warehouse_region"),
        ["warehouse_id"],
    )
    id_columns = ("order_id", "payment_id", "shipment_id", "customer_id")
    time_columns = ("order_time", "payment_time", "shipment_time")
    return fulfilments.select(
        *id_columns,
        "amount",
        "currency",
        *time_columns,
        "carrier",
        "store_region",
        "warehouse_region",
    )


def order_fulfilment_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Route raw events to three topics, then join them in a second query into a table of fulfilled orders."""
    with StreamJob(spark, data_dir, setup) as job:
        topics = ("orders", "payments", "shipments")
        records = job.in_arrival_order(event_types=list(_STEP_PREFIXES))
        routed_sink = job.sink("routed")
        with stopping(
            job.run("router").to_topics(route(records, topics), routed_sink)
        ) as router_query:
            if job.run().trigger == AVAILABLE_NOW:
                # Wait for the router, or the join would stop after processing only the records routed before this run.
                router_query.awaitTermination()
            streams = (
                TopicSource(path=routed_sink.path, topics=(topic,)).stream(spark)
                for topic in topics
            )
            fulfilments = join_fulfilments(
                *streams, job.table("stores"), job.table("warehouses")
            )
            with stopping(
                job.run("join").to_table(fulfilments, job.folder / "fulfilments")
            ) as join_query:
                job.feed(router_query, join_query)
        return job.output("fulfilments", fulfilments.schema)


def find_unpaid_orders(records: DataFrame) -> DataFrame:
    """Return the deduplicated on-time orders with no successful payment within the next 15 minutes."""
    fields = ("event_id", "order_id", "customer_id", "amount", "currency")
    orders = select_on_time_events(records, [ORDER], *fields, once=True).dropna(
        subset=["order_id"]
    )
    payments = select_on_time_events(records, [PAYMENT], "order_id", "status").filter(
        is_successful_payment()
    )
    unpaid_orders = with_followed_flag(
        orders, payments, ["order_id"], PAYMENT_SECONDS
    ).filter(~col("followed"))
    event_time = col("event_time")
    return unpaid_orders.select(
        *fields,
        event_time.alias("order_time"),
        add_seconds(event_time, PAYMENT_SECONDS).alias("due_time"),
    )


def unpaid_orders_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Emit an alert for each order not paid within 15 minutes, once an on-time payment can no longer arrive."""
    with StreamJob(spark, data_dir, setup) as job:
        records = job.in_arrival_order(event_types=[ORDER, PAYMENT], close=True)
        return job.append_all(find_unpaid_orders(records), "unpaid_orders")
