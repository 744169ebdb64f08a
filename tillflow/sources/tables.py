"""Readers for the input tables, each stored as a Parquet file or directory ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import RECORD_SCHEMA, TABLE_SCHEMAS, validate_schema
from tillflow.storage import Location

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def get_table_location(spark: SparkSession, data_dir: str, table_name: str) -> Location:
    return Location(spark, data_dir) / f"{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and validate it against its declared schema."""
    return validate_schema(
        spark.read.parquet(get_table_location(spark, data_dir, table_name).path),
        TABLE_SCHEMAS[table_name],
        table_name,
    )


def read_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raw and downstream topic records."""
    raw_df = read_table(spark, data_dir, "event_records")
    downstream_df = read_table(spark, data_dir, "downstream_records")
    return raw_df.select(*RECORD_SCHEMA.names).union(
        downstream_df.select(*RECORD_SCHEMA.names)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table's files in place, in size-limited micro-batches.

    File order is not guaranteed. Jobs that depend on arrival order use a ``Replay`` instead.
    """
    read_table(spark, data_dir, table_name)
    location = get_table_location(spark, data_dir, table_name)
    # The file stream source accepts a directory or a glob but not a file, so express a single file as a glob.
    path = (
        f"{data_dir}/{{{table_name}}}.parquet" if location.is_file() else location.path
    )
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )
