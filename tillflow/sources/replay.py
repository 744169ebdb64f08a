"""Replay a stored, possibly growing table to a streaming job in original arrival order."""

import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.arrays import is_in_values
from tillflow.functions.payloads import may_contain_any
from tillflow.functions.times import DAY, MICROS_PER_SECOND
from tillflow.schemas import HEARTBEAT_TOPIC, POSITION_COLUMNS, TIME
from tillflow.sources.topics import TopicSource
from tillflow.storage import Location

SLICE_ROWS_PER_CORE = 1_000_000
# A cluster that is still scaling up reports few cores, which would otherwise produce too many small slices.
MAX_SLICES = 1000
MIN_ROWS_PER_FILE = 5_000
# Longer than any job waits for a matching event.
FINAL_HEARTBEAT_DELAY_SECONDS = 2 * DAY

RECORD_ID_COLUMNS = ("topic", *POSITION_COLUMNS)

_READ_OPTIONS = {"recursiveFileLookup": "true"}


class SlicingStrategy(Protocol):
    """A strategy for splitting rows into slices. Pending slices written under a different ``name`` are rebuilt."""

    name: str

    def write(self, df: DataFrame, delivered: DataFrame | None, path: str) -> None:
        """Write ``df`` as ``slice=N`` partitions that follow any rows ``delivered`` by earlier runs."""


class Replay:
    """Copy a stored table into slices and deliver them to a file stream one at a time.

    The copy is needed because a file stream is unaware of row order, and a watermark drops out-of-order rows.
    Each copy tracks its source files. A replay started on an existing folder resumes where the previous run
    stopped and picks up files added to the table since then. If source files were rewritten in the meantime,
    previously seen rows are deduplicated on the ``identity`` columns.
    """

    def __init__(
        self,
        table: DataFrame,
        folder: Location,
        strategy: SlicingStrategy,
        identity: Sequence[str] = RECORD_ID_COLUMNS,
    ):
        self._spark = table.sparkSession
        self._table = table
        self._identity = list(identity)
        self._delivered = (folder / "delivered").make_folder()
        self._copy_no = self._update_copy(folder, strategy)
        self._slices = folder / f"copy={self._copy_no}/slices"
        self._waiting = deque(self._slices.numbers("slice"))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over past and future deliveries."""
        return (
            self._spark.readStream.schema(self._table.schema)
            .options(**_READ_OPTIONS)
            .parquet(self._delivered.path)
        )

    def source(self) -> TopicSource:
        """Return the replay as a ``TopicSource``, for jobs that take their source from configuration."""
        return TopicSource(path=self._delivered.path, options=_READ_OPTIONS)

    def play(
        self,
        queries: Sequence[StreamingQuery],
        max_slices: int | None = None,
        after_each: Callable[[], None] | None = None,
    ) -> int:
        """Deliver up to ``max_slices`` (all by default), letting queries catch up between slices. Return the count."""
        num_delivered = 0
        while True:
            catch_up(queries)
            if after_each:
                after_each()
            if num_delivered == max_slices or not self._waiting:
                return num_delivered
            slice_no = self._waiting.popleft()
            (self._slices / f"slice={slice_no}").move_to(
                self._delivered / f"slice-{self._copy_no}-{slice_no}"
            )
            num_delivered += 1

    def _update_copy(self, folder: Location, strategy: SlicingStrategy) -> int:
        """Ensure a copy holds all undelivered rows and return its number. A new copy supersedes the previous one."""
        fingerprint = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
        files = self._table.selectExpr(f"{fingerprint} AS file").distinct()
        last_copy_no, df, delivered = (
            max(folder.numbers("copy"), default=-1),
            self._table,
            None,
        )
        if last_copy_no >= 0:
            previous_copy = folder / f"copy={last_copy_no}"
            known_files = self._spark.read.schema(files.schema).parquet(
                (previous_copy / "files").path
            )
            new_files = [row.file for row in files.subtract(known_files).collect()]
            if not new_files and (previous_copy / strategy.name).exists():
                return last_copy_no
            # Discard pending final heartbeats, which have null identity columns.
            pending = self._read(previous_copy / "slices").dropna(subset=self._identity)
            df, delivered = self._table.filter(
                is_in_values(fingerprint, new_files)
            ), self._read(self._delivered)
            if not known_files.subtract(files).isEmpty():
                df = df.join(delivered.union(pending), self._identity, "left_anti")
            df = pending.unionByName(df)

        def write_copy(path: str) -> None:
            strategy.write(df, delivered, f"{path}/slices")
            files.write.parquet(f"{path}/files")
            (Location(self._spark, path) / strategy.name).make_folder()

        (folder / f"copy={last_copy_no + 1}").create_once(write_copy)
        return last_copy_no + 1

    def _read(self, folder: Location) -> DataFrame:
        return (
            self._spark.read.schema(self._table.schema)
            .options(**_READ_OPTIONS)
            .parquet(folder.path)
        )


def catch_up(queries: Sequence[StreamingQuery]) -> None:
    """Block until each running query, in order, has processed all available input."""
    for query in queries:
        # Call twice: the first call may return based on a file listing that started before the delivery.
        query.processAllAvailable()
        query.processAllAvailable()


def write_slices(df: DataFrame, rows_per_slice: int, path: str) -> None:
    """Write ``df`` partitioned by ``slice``. Tasks are sized by bytes, and each slice targets one file per core."""
    rows_per_file = max(
        MIN_ROWS_PER_FILE,
        math.ceil(rows_per_slice / df.sparkSession.sparkContext.defaultParallelism),
    )
    # Payloads rarely repeat, so disable Parquet dictionary encoding for them.
    options = {
        "maxRecordsPerFile": rows_per_file,
        "parquet.enable.dictionary#record_value": "false",
    }
    df.hint("rebalance", "slice").write.partitionBy("slice").options(**options).parquet(
        path
    )


@dataclass(frozen=True)
class OrderedSlicing:
    """Split rows by ``order_by`` into ``slices`` similar-sized ranges, or more for large tables to bound batch size.

    event_types: filter out records that cannot be of these types.
    close: append heartbeats timestamped well after the last arrival. They advance the watermark past every event,
        so that jobs also emit final results for the latest events.
    strict: reject late rows that sort before delivered ones, since the job would drop or mishandle them.
    """

    slices: int
    order_by: str = "broker_time"
    event_types: Sequence[str] = ()
    close: bool = False
    strict: bool = True

    @property
    def name(self) -> str:
        return "closed" if self.close else "open"

    def write(self, df: DataFrame, delivered: DataFrame | None, path: str) -> None:
        spark, row_count = df.sparkSession, df.count()
        sort_key = (
            unix_micros(self.order_by)
            if df.schema[self.order_by].dataType == TIME
            else col(self.order_by)
        )
        filtered = (
            df.filter(may_contain_any(col("record_value"), self.event_types))
            if self.event_types
            else df
        )
        max_delivered_key = (
            None if delivered is None else delivered.agg(F.max(sort_key)).first()[0]
        )
        if (
            self.strict
            and max_delivered_key is not None
            and (late_count := filtered.filter(sort_key < max_delivered_key).count())
        ):
            raise ValueError(
                f"{late_count} new rows lie before the {self.order_by} that this job has reached, by its input or by "
                "closing a backfill. Start it in a new work_dir, with keep_open if the table is still growing."
            )

        required_slices = math.ceil(
            row_count / (SLICE_ROWS_PER_CORE * spark.sparkContext.defaultParallelism)
        )
        num_slices = min(MAX_SLICES, max(self.slices, required_slices))
        percentiles = [(i + 1) / num_slices for i in range(num_slices)]
        upper_bounds, max_key = df.agg(
            percentile_approx(sort_key, percentiles, max(100, 10 * num_slices)),
            F.max(sort_key),
        ).first()
        # Keep boundaries below the maximum key so the last slice is non-empty, even if many rows tie at the maximum.
        boundaries = sorted(
            {min(bound, max_key - 1) for bound in (upper_bounds or [])[:-1]}
        )
        sliced = filtered.withColumn("slice", _find_slice_number(sort_key, boundaries))
        if (
            self.close
            and (last_micros := max_delivered_key if max_key is None else max_key)
            is not None
        ):
            sliced = sliced.unionByName(
                _build_final_heartbeats(spark, len(boundaries), last_micros),
                allowMissingColumns=True,
            )
        write_slices(sliced, math.ceil(row_count / num_slices), path)


def _build_final_heartbeats(
    spark: SparkSession, last_slice: int, last_micros: int
) -> DataFrame:
    """Build heartbeats for the last slice and one more, since a watermark update takes effect one batch later."""
    return spark.range(last_slice, last_slice + 2, numPartitions=1).select(
        col("id").alias("slice"),
        lit(HEARTBEAT_TOPIC).alias("topic"),
        timestamp_micros(
            lit(last_micros + FINAL_HEARTBEAT_DELAY_SECONDS * MICROS_PER_SECOND)
        ).alias("broker_time"),
    )


def _find_slice_number(
    sort_key: Column, boundaries: list[int], first_slice: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` below ``sort_key``."""
    if not boundaries:
        return lit(first_slice)
    mid = len(boundaries) // 2
    lower = _find_slice_number(sort_key, boundaries[:mid], first_slice)
    upper = _find_slice_number(sort_key, boundaries[mid + 1 :], first_slice + mid + 1)
    return when(sort_key <= boundaries[mid], lower).otherwise(upper)
