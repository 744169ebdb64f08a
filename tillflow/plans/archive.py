"""Archive raw records and compact each day's small files to keep reads efficient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    concat,
    count,
    format_string,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillflow.functions.times import hour_of_day, to_utc_date
from tillflow.functions.totals import sum_counts
from tillflow.operators.lookup import lookup
from tillflow.schemas import (
    ARRIVAL_ORDER,
    DATE,
    POSITION_COLUMNS,
    RECORD_SCHEMA,
    TEXT,
    build_schema,
)
from tillflow.sinks.tables import DatePartitionedTable, collect_distinct_dates
from tillflow.sources.replay import RECORD_ID_COLUMNS
from tillflow.sources.tables import read_table
from tillflow.storage import Location, materialize, own_scratch, resolve_work_folder

TARGET_FILE_BYTES = 128 * 1024 * 1024
ARCHIVE_SCHEMA = StructType(
    [*RECORD_SCHEMA, *build_schema(arrival_date=DATE, segment=TEXT)]
)

_PARTITION_COLUMNS = ("arrival_date", "segment")
_COMPACTED_PREFIX = "merged-"


class Archive:
    """A Parquet table of records partitioned by ``arrival_date``. Each date has hourly segments until compacted."""

    def __init__(self, folder: Location):
        self._spark = folder.spark
        self._table = DatePartitionedTable(folder, ARCHIVE_SCHEMA, "arrival_date")

    def add(self, records: DataFrame) -> None:
        """Insert records that are not yet archived, rewriting the affected date partitions as hourly segments."""
        incoming = records.select(
            *RECORD_SCHEMA.names, to_utc_date("broker_time").alias("arrival_date")
        )
        new_records = incoming.join(self.read(), list(RECORD_ID_COLUMNS), "left_anti")
        if affected_dates := collect_distinct_dates(new_records, "arrival_date"):
            segment = format_string("hour-%02d", hour_of_day("broker_time"))
            combined = new_records.unionByName(
                self._table.read(affected_dates).drop("segment")
            ).withColumn("segment", segment)
            self._table.replace_folders(
                combined.hint("rebalance", *_PARTITION_COLUMNS)
                .write.partitionBy(*_PARTITION_COLUMNS)
                .parquet
            )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact every uncompacted date partition except the latest, and retire the old files.

        The file count is based on the size before compaction, so a partition that shrinks to less than half may be
        compacted again.
        """
        has_too_many_files = col("files") > 1 + 2 * col("stored_bytes") / target_bytes
        with own_scratch():
            while not (
                pending := self.sizes().filter(
                    col("closed") & (has_too_many_files | ~col("merged"))
                )
            ).isEmpty():
                plan = pending.select(
                    "arrival_date",
                    ceil(col("stored_bytes") / target_bytes).alias("parts"),
                )
                self._rewrite(
                    self._table.read(collect_distinct_dates(pending, "arrival_date")),
                    plan,
                )

    def sizes(self) -> DataFrame:
        """Return a snapshot of (arrival_date, files, stored_bytes, merged, closed) without reading payloads."""
        files = (
            self.read()
            .select(*_PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size")
            .distinct()
        )
        partition_stats = materialize(
            files.groupBy("arrival_date").agg(
                count("*").alias("files"),
                F.sum("file_size").alias("stored_bytes"),
                bool_and(col("segment").startswith(_COMPACTED_PREFIX)).alias("merged"),
            )
        )
        latest_date = partition_stats.agg(F.max("arrival_date")).first()[0]
        return partition_stats.withColumn(
            "closed", col("arrival_date") < lit(latest_date)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _rewrite(self, records: DataFrame, plan: DataFrame) -> None:
        def write_and_verify(path: str) -> None:
            segment = concat(
                lit(_COMPACTED_PREFIX), pmod(xxhash64(*POSITION_COLUMNS), "parts")
            )
            segmented = (
                lookup(records, plan, ["arrival_date"])
                .withColumn("segment", segment)
                .select(*ARCHIVE_SCHEMA.names)
            )
            sorted_df = segmented.repartition(*_PARTITION_COLUMNS).sortWithinPartitions(
                *_PARTITION_COLUMNS, *ARRIVAL_ORDER
            )
            sorted_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(path)
            if _compute_checksums(
                self._spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
            ) != _compute_checksums(records):
                raise OSError(
                    f"the files in {path} differ from those that they were to replace"
                )

        self._table.replace_folders(write_and_verify)


def _compute_checksums(records: DataFrame) -> set[tuple]:
    row_hash = xxhash64(*RECORD_SCHEMA.names).cast("decimal(20, 0)")
    return set(
        records.groupBy("arrival_date").agg(count("*"), F.sum(row_hash)).collect()
    )


def archive_compaction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Archive raw records in hourly files, compact closed date partitions, and return statistics per date."""
    archive = Archive(resolve_work_folder(spark, work_dir) / "archive")
    archive.add(read_table(spark, data_dir, "event_records"))
    stats_before = archive.sizes().select(
        "arrival_date", col("files").alias("files_before")
    )
    archive.compact(target_bytes)
    stats_after = archive.sizes().withColumnsRenamed(
        {"files": "files_after", "merged": "compacted"}
    )
    byte_totals = (
        sum_counts(octet_length(f"record_{part}")).alias(f"{part}_bytes")
        for part in ("key", "value")
    )
    daily_totals = (
        archive.read()
        .groupBy("arrival_date")
        .agg(count("*").alias("records"), *byte_totals)
    )
    metric_cols = (
        "compacted",
        "records",
        "key_bytes",
        "value_bytes",
        "files_before",
        "files_after",
        "stored_bytes",
    )
    return (
        daily_totals.join(stats_before, "arrival_date")
        .join(stats_after, "arrival_date")
        .select("arrival_date", *metric_cols)
    )
