"""Topic sinks that write records to Kafka, files or the console."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from tillflow.operators.running import running_sum, with_running_aggregates
from tillflow.schemas import LONG, normalize_schema, build_schema
from tillflow.sinks.tables import BatchTable, create_empty_df
from tillflow.sources.topics import TopicSource
from tillflow.storage import Location, own_scratch


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Map records to the Kafka connector's columns. Without ``partition_no``, the producer partitions by key."""
    partition = (
        [col("partition_no").cast("int").alias("partition")]
        if "partition_no" in records.columns
        else []
    )
    return records.select(
        "topic",
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        *partition,
    )


@dataclass(frozen=True)
class TopicSink:
    """A sink that routes each record by its ``topic`` column. File formats use one subfolder per topic.

    format: ``kafka``, ``console``, or a file format such as ``parquet``.
    path: the output folder for file formats. Only one query may write to it.
    options: additional Spark writer options, such as ``kafka.bootstrap.servers``.

    File writes are exactly-once. Spark's Kafka writer can produce duplicates when a batch is retried.
    """

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.writes_files() and not self.path:
            raise ValueError(f"a {self.format} sink needs a path")

    def for_query(self, name: str) -> "TopicSink":
        """Return the sink for the named query. File sinks use a separate subfolder per query."""
        return (
            replace(self, path=f"{self.path}/{name}") if self.writes_files() else self
        )

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        writer = (
            self._shape(records)
            .writeStream.format(self.format)
            .outputMode("append")
            .options(**self.options)
        )
        return (
            writer.partitionBy("topic").option("path", self.path)
            if self.writes_files()
            else writer
        )

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        """Write a bounded batch. File sinks skip a ``batch_id`` that has already been written."""
        writer = self._shape(records).write.format(self.format).options(**self.options)
        if self.writes_files():
            batch_folder = (
                Location(records.sparkSession, self.path) / f"batch_id={batch_id}"
            )
            batch_folder.create_once(writer.partitionBy("topic").save)
        else:
            writer.mode("append").save()

    def read_back(
        self, spark: SparkSession, schema: StructType, batch_id: int | None = None
    ) -> DataFrame:
        """Read a file sink's output, or one batch of it. Kafka and console sinks return an empty DataFrame."""
        if not self.writes_files():
            return create_empty_df(spark, schema)
        folder = Location(
            spark, self.path if batch_id is None else f"{self.path}/batch_id={batch_id}"
        ).make_folder()
        return (
            spark.read.format(self.format)
            .schema(normalize_schema(schema))
            .load(folder.path)
            .select(*schema.names)
        )

    def as_source(self, *topics: str) -> TopicSource:
        """Return a source that reads the given topics from this sink."""
        if self.format == "console":
            raise ValueError("what goes to the console cannot be read again")
        kafka_options = {
            name: value
            for name, value in self.options.items()
            if name.startswith("kafka.")
        }
        return TopicSource(self.format, self.path, topics, options=kafka_options)

    def writes_files(self) -> bool:
        return self.format not in ("kafka", "console")

    def _shape(self, records: DataFrame) -> DataFrame:
        return to_kafka_columns(records) if self.format == "kafka" else records


class OrderedTopic:
    """A single-topic writer that appends batches of records in a given order within each partition.

    Kafka assigns offsets itself. For file sinks they are assigned here, and ``counts`` stores each partition's size.
    """

    def __init__(self, sink: TopicSink, counts: Location, order_by: Sequence[str]):
        self._sink = sink
        self._counts = BatchTable(counts, build_schema(partition_no=LONG, records=LONG))
        self._order = order_by

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Write the next batch. IDs must be consecutive from 0, and sort keys non-null and unique per partition."""
        if not self._sink.writes_files():
            sorted_records = records.repartition("partition_no").sortWithinPartitions(
                *self._order
            )
            self._sink.write_batch(sorted_records, batch_id)
            return
        # Seed each partition's running count with a row holding its previous total. Its null sort key puts it first.
        previous_counts = self._counts.read_batch(batch_id - 1)
        increment = coalesce("records", lit(1))
        seeded = records.unionByName(previous_counts, allowMissingColumns=True)
        with own_scratch():
            counted = with_running_aggregates(
                seeded,
                ["partition_no"],
                self._order,
                {"length": running_sum(increment)},
            )
            offset = (col("length") - 1).alias("record_offset")
            self._sink.write_batch(
                counted.filter(col("records").isNull()).select(
                    *records.columns, offset
                ),
                batch_id,
            )
        written = self._sink.read_back(
            records.sparkSession, self._counts.schema, batch_id
        )
        self._counts.commit(
            previous_counts.union(written)
            .groupBy("partition_no")
            .agg(F.sum(increment).alias("records")),
            batch_id,
        )
