"""Maintain the product table from a CDC feed that includes late changes, duplicates and deletes."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    raise_error,
    when,
)

from tillflow.functions.keys import format_partition_offset
from tillflow.functions.payloads import decode_utf8
from tillflow.operators.ranking import get_latest_per_group
from tillflow.schemas import POSITION_COLUMNS, TABLE_SCHEMAS
from tillflow.sinks.tables import UpsertTable
from tillflow.storage import Location
from tillflow.streaming.job import BACKFILL, Setup, StreamJob

CHANGE_ORDER_COLUMNS = ("changed_at", "change_no")


class ProductCatalog:
    """Product table that keeps each product's latest change by effective time, regardless of arrival order.

    Deletes are stored as tombstones, so an older change that arrives late cannot restore a deleted product.
    """

    def __init__(self, location: Location):
        self._table = UpsertTable(
            location,
            TABLE_SCHEMAS["product_changes"],
            ["product_id"],
            version=CHANGE_ORDER_COLUMNS,
        )

    def initialize(self, products: DataFrame) -> None:
        """Load the initial snapshot. Its rows have a null change time, so any change supersedes them."""
        null_version_columns = {
            "change_no": lit(None).cast("long"),
            "changed_at": lit(None).cast("timestamp"),
        }
        self._table.upsert(
            products.withColumns({**null_version_columns, "is_delete": lit(False)}), 0
        )

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch of inserts, updates and deletes."""
        self._table.upsert(
            get_latest_per_group(changes, ["product_id"], CHANGE_ORDER_COLUMNS),
            batch_id + 1,
        )

    def read(self) -> DataFrame:
        active_products = self._table.read().filter(~col("is_delete"))
        return active_products.select(
            "product_id", "title", "category", "list_price", "change_no", "changed_at"
        )


def decode_changes(records: DataFrame) -> DataFrame:
    """Parse JSON payloads into change feed rows. A malformed or incomplete record fails the job."""
    change = from_json(
        decode_utf8("record_value"),
        TABLE_SCHEMAS["product_changes"],
        {"timeZone": "UTC"},
    )
    has_required_fields = reduce(
        and_,
        (
            change[name].isNotNull()
            for name in ("product_id", "is_delete", *CHANGE_ORDER_COLUMNS)
        ),
    )
    parse_error = raise_error(
        concat(
            lit("not a catalog change: record "),
            format_partition_offset(*POSITION_COLUMNS),
        )
    )
    return records.select(
        inline(array(when(has_required_fields, change).otherwise(parse_error)))
    )


def product_catalog_merge(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Merge the change feed into the product table in arrival order, and return the final table."""
    with StreamJob(spark, data_dir, setup) as job:
        catalog = ProductCatalog(job.folder / "catalog")
        catalog.initialize(job.table("products"))
        change_feed = job.in_arrival_order(
            "product_changes",
            order_by="change_no",
            identity=["change_no"],
            strict=False,
        )
        job.finish(
            job.run().write_batches(
                decode_changes(change_feed) if setup.source else change_feed,
                catalog.merge,
            )
        )
    return catalog.read()
