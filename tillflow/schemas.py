"""The shop's event types, topic names and input schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values of the event_type payload field.
VIEW = "PRODUCT_VIEWED"
ORDER = "ORDER_CREATED"
PAYMENT = "PAYMENT_COMPLETED"
SHIPMENT = "ORDER_SHIPPED"
POISON = "POISON_RECORD_CREATED"

# Topic names, and the event type that each routed topic carries.
EVENTS_TOPIC = "events"
CONVERSIONS_TOPIC = "conversions"
DEAD_LETTER_TOPIC = "events-dlq"
UNROUTED_TOPIC = "unrouted"
REKEYED_TOPIC = "events-by-customer"
HEARTBEAT_TOPIC = "events-heartbeat"
ROUTES = {"orders": ORDER, "payments": PAYMENT, "shipments": SHIPMENT, "views": VIEW}

# Default partition count for output topics.
TOPIC_PARTITIONS = 3

# Application output names, as they appear in progress reports.
OUTPUTS = (*ROUTES, "conversions", "poisons")

# Maximum time between consecutive steps of the same purchase, in seconds.
CONVERSION_SECONDS = 30
PAYMENT_SECONDS = 15 * 60
SHIPMENT_SECONDS = 24 * 60 * 60

PARTITION_COLUMNS = ("topic", "partition_no")
POSITION_COLUMNS = ("partition_no", "record_offset")
ARRIVAL_ORDER = ("broker_time", *POSITION_COLUMNS)
CONVERSION_KEY = ("customer_id", "product_id")
CONVERSION_TIME_KEY = (*CONVERSION_KEY, "event_time")

# Payload fields of each event type, excluding event_type itself.
COMMON_FIELDS = ("event_id", "event_time", "customer_id", "product_id")
EVENT_FIELDS = {
    VIEW: (*COMMON_FIELDS, "session_id", "device", "page"),
    ORDER: (*COMMON_FIELDS, "order_id", "quantity", "amount", "currency", "store_id"),
    PAYMENT: (
        *COMMON_FIELDS,
        "payment_id",
        "order_id",
        "amount",
        "currency",
        "payment_method",
        "status",
    ),
    SHIPMENT: (
        *COMMON_FIELDS,
        "shipment_id",
        "order_id",
        "carrier",
        "warehouse_id",
        "shipping_method",
    ),
}

TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME, DATE = TimestampType(), DateType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def normalize_schema(schema: StructType) -> StructType:
    """Return the schema with all columns nullable and their metadata, such as watermarks, removed."""
    return build_schema(**{field.name: field.dataType for field in schema})


# topic comes last because Spark puts it there when reading data partitioned by topic.
RECORD_SCHEMA = build_schema(
    partition_no=LONG,
    record_offset=LONG,
    record_key=BYTES,
    record_value=BYTES,
    broker_time=TIME,
    timestamp_type=INT,
    topic=TEXT,
)

# An outgoing record that has not yet been assigned a partition or offset.
MESSAGE_SCHEMA = build_schema(record_key=BYTES, record_value=BYTES, topic=TEXT)

PROGRESS_SCHEMA = build_schema(
    run_id=LONG,
    query_name=TEXT,
    batch_id=LONG,
    batch_time=TIME,
    num_input_rows=LONG,
    input_rows_per_second=DOUBLE,
    processed_rows_per_second=DOUBLE,
    duration_ms=build_schema(
        add_batch=LONG,
        latest_offset=LONG,
        query_planning=LONG,
        wal_commit=LONG,
        trigger_execution=LONG,
    ),
)

TABLE_SCHEMAS = {
    "event_records": RECORD_SCHEMA,
    "downstream_records": RECORD_SCHEMA,
    "progress_reports": PROGRESS_SCHEMA,
    "group_commits": build_schema(
        group_id=TEXT,
        topic=TEXT,
        partition_no=LONG,
        next_offset=LONG,
        committed_at=TIME,
    ),
    "outbox_events": build_schema(
        outbox_no=LONG,
        event_id=TEXT,
        event_type=TEXT,
        event_time=TIME,
        customer_id=TEXT,
        amount=DOUBLE,
    ),
    "shoppers": build_schema(customer_id=TEXT, tier=TEXT),
    "products": build_schema(
        product_id=TEXT, title=TEXT, category=TEXT, list_price=MONEY
    ),
    "product_changes": build_schema(
        change_no=LONG,
        product_id=TEXT,
        changed_at=TIME,
        is_delete=FLAG,
        title=TEXT,
        category=TEXT,
        list_price=MONEY,
    ),
    "stores": build_schema(store_id=TEXT, store_name=TEXT, store_region=TEXT),
    "warehouses": build_schema(warehouse_id=TEXT, warehouse_region=TEXT),
}


def validate_schema(
    df: DataFrame, expected_schema: StructType, name: str = "input"
) -> DataFrame:
    """Return ``df``, raising ValueError if a column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(
            f"{name} does not match its declared schema: {'; '.join(errors)}"
        )
    return df
