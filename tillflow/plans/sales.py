"""Sales reports: revenue, point-in-time prices, payment methods and reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    struct,
    unix_date,
    when,
)

from tillflow.events import (
    deduplicate_events,
    filter_events,
    is_successful_payment,
    is_event_type,
)
from tillflow.functions.payloads import hash_payload
from tillflow.functions.times import to_utc_date
from tillflow.functions.totals import sum_amounts
from tillflow.operators.as_of import join_as_of
from tillflow.operators.lookup import lookup
from tillflow.schemas import ARRIVAL_ORDER, ORDER, PAYMENT, POSITION_COLUMNS
from tillflow.sources.tables import read_table
from tillflow.streaming.catalog import CHANGE_ORDER_COLUMNS


def build_revenue_cube(
    records: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate distinct orders, buyers and revenue per currency by region and category, with subtotals and totals."""
    orders = deduplicate_events(
        records, [ORDER], "customer_id", "product_id", "store_id", "amount", "currency"
    )
    orders = lookup(orders, stores.select("store_id", "store_region"), ["store_id"])
    orders = lookup(orders, products.select("product_id", "category"), ["product_id"])

    dimensions = ("currency", "store_region", "category")
    grouping_sets = [
        dimensions,
        ("currency", "store_region"),
        ("currency", "category"),
        ("currency",),
    ]
    # grouping_id sets one bit per omitted column, so it indexes the grouping sets in the order above.
    grain = get(
        lit(["DETAIL", "REGION", "CATEGORY", "TOTAL"]), grouping_id().cast("int")
    )
    totals = orders.groupingSets(grouping_sets, *dimensions).agg(
        grain.alias("grain"),
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("buyers"),
        sum_amounts("amount").alias("revenue"),
    )
    return totals.select("grain", *dimensions, "order_count", "buyers", "revenue")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's drill-down of orders, buyers and revenue by region and category, with subtotals."""
    return build_revenue_cube(
        *(
            read_table(spark, data_dir, name)
            for name in ("event_records", "products", "stores")
        )
    )


def join_prices_as_of(
    records: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each order record to the category and list price as of its event time, with their source in ``basis``."""
    fields = ("order_id", "product_id", "event_time")
    product_cols = ("category", "list_price")
    orders = (
        filter_events(records, [ORDER], *fields)
        .dropna(subset=["event_time"])
        .select(*POSITION_COLUMNS, *fields)
    )
    versions = changes.select(
        "product_id", *CHANGE_ORDER_COLUMNS, "is_delete", *product_cols
    )
    orders = join_as_of(
        orders, versions, ["product_id"], CHANGE_ORDER_COLUMNS, "change"
    )
    orders = lookup(
        orders,
        products.select("product_id", struct(*product_cols).alias("initial")),
        ["product_id"],
    )

    basis = (
        when(col("change.is_delete"), "DELETED")
        .when(col("change").isNotNull(), "CHANGED")
        .when(col("initial").isNotNull(), "INITIAL")
        .otherwise("UNKNOWN")
    )
    effective_cols = (
        when(basis == "CHANGED", col("change")[name])
        .when(basis == "INITIAL", col("initial")[name])
        .alias(name)
        for name in product_cols
    )
    return orders.select(
        *POSITION_COLUMNS,
        *fields,
        basis.alias("basis"),
        "change.change_no",
        *effective_cols
    )


def orders_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the category and list price that were in effect when it was placed."""
    tables = ("event_records", "products", "product_changes")
    return join_prices_as_of(*(read_table(spark, data_dir, name) for name in tables))


def summarize_payment_methods(records: DataFrame) -> DataFrame:
    """Aggregate deduplicated payments per day, method and currency, with daily and rolling 7-day success rates."""
    payments = deduplicate_events(
        records,
        [PAYMENT],
        "event_time",
        "payment_method",
        "currency",
        "status",
        "amount",
    )
    daily_totals = (
        payments.dropna(subset=["event_time"])
        .groupBy(
            to_utc_date("event_time").alias("payment_date"),
            "payment_method",
            "currency",
        )
        .agg(
            count("*").alias("attempts"),
            count_if(is_successful_payment()).alias("successes"),
            sum_amounts(when(is_successful_payment(), col("amount"))).alias(
                "collected"
            ),
        )
    )
    window_7d = (
        Window.partitionBy("payment_method", "currency")
        .orderBy(unix_date("payment_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumns(
        {
            "success_rate": col("successes") / col("attempts"),
            "success_rate_7d": F.sum("successes").over(window_7d)
            / F.sum("attempts").over(window_7d),
        }
    )


def payment_method_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily payment volume and success rate per payment method, with a seven-day trend."""
    return summarize_payment_methods(read_table(spark, data_dir, "event_records"))


def reconcile_payments(records: DataFrame) -> DataFrame:
    """Compare the amount of the first order record per order ID with its deduplicated successful payments."""
    fields = ("order_id", "amount", "currency")
    is_order = col("is_order")
    amount = col("amount")
    currency = col("currency")
    events = (
        filter_events(records, [ORDER, PAYMENT], *fields, "status")
        .filter(
            col("order_id").isNotNull()
            & (is_event_type(ORDER) | is_successful_payment())
        )
        .groupBy(
            hash_payload("record_value").alias("digest"),
            is_event_type(ORDER).alias("is_order"),
            *fields
        )
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("arrival"))
    )
    payment_currency = when(~is_order, currency)
    order_totals = events.groupBy("order_id").agg(
        F.min(when(is_order, struct("arrival", amount, currency))).alias("order"),
        count_if(~is_order).alias("payment_count"),
        sum_amounts(when(~is_order, amount)).alias("paid_amount"),
        bool_and(is_order | (amount.isNotNull() & currency.isNotNull())).alias(
            "payments_complete"
        ),
        when(
            F.min(payment_currency) == F.max(payment_currency), F.min(payment_currency)
        ).alias("sole_currency"),
    )
    amount_due = col("order.amount")
    amount_paid = col("paid_amount")
    is_comparable = (
        amount_due.isNotNull()
        & col("payments_complete")
        & (col("sole_currency") == col("order.currency"))
    )
    outcome = (
        when(col("order").isNull(), "NO_ORDER")
        .when(col("payment_count") == 0, "UNPAID")
        .when(~coalesce(is_comparable, lit(False)), "NOT_COMPARABLE")
        .when(amount_paid < amount_due, "UNDERPAID")
        .when(amount_paid > amount_due, "OVERPAID")
        .otherwise("SETTLED")
    )
    return order_totals.select(
        "order_id",
        amount_due.alias("order_amount"),
        "order.currency",
        "payment_count",
        amount_paid,
        outcome.alias("outcome"),
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with their payments to find unpaid, underpaid, overpaid and orphan cases."""
    return reconcile_payments(read_table(spark, data_dir, "event_records"))
