"""Parquet tables with idempotent batch writes. Failed or repeated batches leave the table consistent."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.operators.ranking import get_latest_per_group
from tillflow.schemas import normalize_schema
from tillflow.storage import Location


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    # The limit tells Catalyst that the table is empty, so joins and unions with it are optimized away.
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )


class BatchTable:
    """A table with one ``batch_id=N`` partition per batch, readable by any Parquet reader."""

    def __init__(
        self, folder: Location, schema: StructType, partition_by: Sequence[str] = ()
    ):
        self.folder = folder
        self.schema = normalize_schema(schema)
        self._partition_by = list(partition_by)

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. This is a no-op if ``batch_id`` is already committed, e.g. on a retry."""
        df = df.select(*self.schema.names)
        if self._partition_by:
            # Avoid every task writing a file to every partition. Large partitions are still split across tasks.
            df = df.hint("rebalance", *self._partition_by)
        self._batch_folder(batch_id).create_once(
            df.write.partitionBy(self._partition_by).parquet
        )

    def append(self, df: DataFrame) -> int:
        """Commit a batch under the next batch ID and return that ID."""
        batch_id = max(self.batch_ids(), default=-1) + 1
        self.commit(df, batch_id)
        return batch_id

    def batch_ids(self) -> list[int]:
        return self.folder.numbers("batch_id")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        spark = self.folder.spark
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        paths = [
            self._batch_folder(batch_id).path
            for batch_id in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it does not exist."""
        return self.read(
            [batch_id] if self._batch_folder(batch_id).exists() else []
        ).drop("batch_id")

    def retire_before(self, batch_id: int) -> None:
        for committed_id in self.batch_ids():
            if committed_id < batch_id:
                self._batch_folder(committed_id).retire()

    def _batch_folder(self, batch_id: int) -> Location:
        return self.folder / f"batch_id={batch_id}"


class VersionedTable(BatchTable):
    """A table in which each batch is a full snapshot. Older versions are retained for active readers."""

    def current(self) -> DataFrame:
        return self.read(self.batch_ids()[-1:]).drop("batch_id")


def publish(df: DataFrame, folder: Location) -> DataFrame:
    """Overwrite the plain Parquet table at ``folder`` with ``df`` and read it back. The old data is retired."""
    folder.replace(df.write.parquet)
    return folder.spark.read.schema(normalize_schema(df.schema)).parquet(folder.path)


class DatePartitionedTable:
    """A plain Parquet table partitioned by a date column and updated by overwriting whole partitions.

    New partitions are staged in a hidden folder, then swapped in one by one. Opening the table completes an interrupted
    swap. Readers never see a duplicate or partial partition, but a partition is missing between its two renames.
    """

    def __init__(self, folder: Location, schema: StructType, date_col: str):
        self._folder = folder.make_folder()
        self._schema = normalize_schema(schema)
        self._column = date_col
        self._incoming = folder / "_incoming"
        self._swap_in()

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``. Other partitions are neither modified nor listed."""
        clustered = df.select(*self._schema.names).hint("rebalance", self._column)
        self.replace_folders(clustered.write.partitionBy(self._column).parquet)

    def replace_folders(self, write_fn: Callable[[str], None]) -> None:
        """Swap in the date partitions written by ``write_fn(path)``. If it raises, the table is unchanged."""
        self._swap_in()
        self._incoming.create_once(write_fn)
        self._swap_in()

    def read(self, dates: Iterable[date | str] | None = None) -> DataFrame:
        """Read the given date partitions (all by default)."""
        folders = (
            [self._folder]
            if dates is None
            else (self._folder / f"{self._column}={day}" for day in dates)
        )
        if not (paths := [folder.path for folder in folders if folder.exists()]):
            return create_empty_df(self._folder.spark, self._schema)
        reader = self._folder.spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(*self._schema.names)

    def _swap_in(self) -> None:
        for name in self._incoming.names():
            (self._folder / name).retire()
            (self._incoming / name).move_to(self._folder / name)
        self._incoming.retire()


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[str]:
    """Collect a column's distinct dates as strings, since Python dates do not support years after 9999."""
    dates = df.select(date_col).distinct().toDF("day")
    return [row.day for row in dates.select(col("day").cast("string")).collect()]


class UpsertTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    A large batch touches every file, so copy-on-write would rewrite the whole table each time.
    Instead, batches are stored as is and reads keep the latest row per key, ordered by the ``version`` columns
    and then by batch ID. Every ``compact_every`` batches, changes are compacted into a snapshot, and data
    superseded by the previous snapshot is retired. This bounds read cost and gives active readers time to
    finish. Null is treated as a regular key value.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        key: Sequence[str],
        version: Sequence[str] = (),
        compact_every: int = 50,
    ):
        self._changes = BatchTable(folder / "changes", schema)
        self._snapshots = BatchTable(folder / "snapshots", schema)
        self._key = key
        self._version = version
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. Batch IDs must be increasing."""
        if batch_id <= max(self._snapshots.batch_ids(), default=-1):
            return
        self._changes.commit(df, batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            self._snapshots.commit(self.read(), batch_id)
            self._snapshots.retire_before(batch_id - self._compact_every)
            self._changes.retire_before(batch_id - self._compact_every + 1)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        uncompacted_ids = [
            batch_id
            for batch_id in self._changes.batch_ids()
            if batch_id > max(snapshot_ids, default=-1)
        ]
        df = self._changes.read(uncompacted_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read(snapshot_ids))
        return get_latest_per_group(df, self._key, [*self._version, "batch_id"]).drop(
            "batch_id"
        )
