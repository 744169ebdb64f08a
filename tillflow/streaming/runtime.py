"""Start streaming queries with centralized checkpoint, trigger and state store configuration."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.session import is_single_machine, scoped_settings
from tillflow.sinks.topics import TopicSink
from tillflow.storage import Location, cached, own_scratch

# Alternatives to a fixed trigger interval such as "5 seconds": start each micro-batch as soon as the previous one
# finishes, or process all available data and then stop.
ZERO_INTERVAL_TRIGGER = "0 seconds"
AVAILABLE_NOW = "available-now"

# Tracking the state row count costs a read before every write, so it is disabled unless a query opts in.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Keep state on disk rather than on the heap, checkpoint only each batch's changes, and use a single store per join.
_ROCKSDB_SETTINGS = {
    _STATE_STORE: _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    COUNT_STATE_ROWS: "false",
}

# On a local disk renames are atomic and Hadoop writes its own checksums, so the slower defaults are unnecessary.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class Run:
    """Configuration for one streaming query. A query restarted with the same checkpoint resumes where it stopped.

    ``settings`` are SQL settings scoped to this query. Library defaults apply only to keys set neither there nor
    on the session. The checkpoint pins the number of shuffle partitions on the first run.
    """

    checkpoint: str
    trigger: str = ZERO_INTERVAL_TRIGGER
    name: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def to_topics(self, records: DataFrame, sink: TopicSink) -> StreamingQuery:
        """Append each record to the topic given by its ``topic`` column."""
        return self._start(records.sparkSession, sink.stream_writer(records))

    def to_table(
        self, df: DataFrame, table: Location, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append rows to a Parquet table with exactly-once semantics. Spark readers see only committed batches."""
        writer = df.writeStream.format("parquet").option("path", table.path)
        return self._start(
            df.sparkSession,
            writer.partitionBy(*partition_by) if partition_by else writer,
        )

    def each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch, batch_id)`` on each materialized, cached batch, for stateful or multi-pass processing.

        A batch may be replayed after a failure. Scratch tables created by the handler are cleaned up after each batch.
        """

        def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch), own_scratch():
                # State is committed only if the whole batch is evaluated, so force that even if the handler skips a replay.
                batch.count()
                handler(batch, batch_id)

        return self._start(
            df.sparkSession,
            df.writeStream.outputMode(output_mode).foreachBatch(process_cached_batch),
        )

    def write_batches(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``write_batch(batch, batch_id)`` on each batch of a stateless stream, without caching."""
        return self._start(df.sparkSession, df.writeStream.foreachBatch(write_batch))

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.trigger == AVAILABLE_NOW
            else {"processingTime": self.trigger}
        )
        with scoped_settings(spark, {**self._defaults(spark), **self.settings}):
            return writer.trigger(**trigger).start(
                queryName=self.name, checkpointLocation=self.checkpoint
            )

    def _defaults(self, spark: SparkSession) -> dict[str, str]:
        defaults = {}
        if (
            self.settings.get(_STATE_STORE, spark.conf.get(_STATE_STORE, _ROCKSDB))
            == _ROCKSDB
        ):
            defaults.update(_ROCKSDB_SETTINGS)
        if Location(spark, self.checkpoint).is_local():
            defaults.update(_LOCAL_DISK_SETTINGS)
        if is_single_machine(spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        return {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query on exit, even if the block raises."""
    try:
        yield query
    finally:
        query.stop()


def await_all(queries: Sequence[StreamingQuery], on_poll: Callable[[], None]) -> None:
    """Wait for all queries to terminate, calling ``on_poll`` periodically. Raise as soon as any query fails."""
    running = list(queries)
    while running:
        running = [query for query in running if not query.awaitTermination(1)]
        on_poll()
