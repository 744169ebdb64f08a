"""Batch and streaming sources for topics backed by Kafka or by a directory of files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from tillflow.schemas import LONG, RECORD_SCHEMA

START_POLICIES = ("earliest", "latest")

# Maps each record column to its name in the Kafka connector.
KAFKA_COLUMNS = {
    "partition_no": "partition",
    "record_offset": "offset",
    "record_key": "key",
    "record_value": "value",
    "broker_time": "timestamp",
    "timestamp_type": "timestampType",
    "topic": "topic",
}

# Sinks partition output by batch, then topic. Declaring both columns lets a stream start before any partition exists.
_FILE_SCHEMA = StructType(
    [*RECORD_SCHEMA[:-1], StructField("batch_id", LONG), RECORD_SCHEMA["topic"]]
)


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the record schema."""
    return df.select(
        *(
            col(KAFKA_COLUMNS[column.name]).cast(column.dataType).alias(column.name)
            for column in RECORD_SCHEMA
        )
    )


@dataclass(frozen=True)
class TopicSource:
    """A Kafka or file source of topic records.

    format: ``kafka``, or a file format such as ``parquet``.
    path: the input directory of a file source.
    topics: the topics to subscribe to. If empty, a file source reads every topic in the directory.
    start: the starting offsets for a Kafka reader with no checkpoint. File sources always start at the earliest.
    batch_cap: the maximum number of records per micro-batch.
    segment_records: the maximum number of records per file. Files are read whole, so ``batch_cap`` requires this.
    options: additional Spark reader options, such as ``kafka.bootstrap.servers``.
    """

    format: str = "parquet"
    path: str | None = None
    topics: tuple[str, ...] = ()
    start: str = "earliest"
    batch_cap: int | None = None
    segment_records: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.start not in START_POLICIES:
            raise ValueError(
                f"start must be one of {START_POLICIES}, not {self.start!r}"
            )
        if self.format == "kafka":
            if not self.topics:
                raise ValueError("a Kafka source needs topics")
        elif not self.path:
            raise ValueError("a file source needs a path")
        elif self.start != "earliest":
            raise ValueError(
                "a file source starts at the earliest record; use consumers.subscribe to start later"
            )
        elif (
            self.batch_cap is not None
            and not 0 < (self.segment_records or 0) <= self.batch_cap
        ):
            raise ValueError(
                "a batch_cap on files needs segment_records between 1 and the cap"
            )

    def stream_options(self) -> dict[str, str]:
        """Build the streaming reader options, converting ``batch_cap`` to offsets or files per trigger."""
        if self.batch_cap is None:
            rate_limit_options = {}
        elif self.format == "kafka":
            rate_limit_options = {"maxOffsetsPerTrigger": str(self.batch_cap)}
        else:
            rate_limit_options = {
                "maxFilesPerTrigger": str(self.batch_cap // self.segment_records)
            }
        offset_options = (
            {"startingOffsets": self.start} if self.format == "kafka" else {}
        )
        return {
            **self._location(),
            **offset_options,
            **rate_limit_options,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame. Each query started from it tracks its own offsets."""
        return self._load(spark.readStream.options(**self.stream_options()))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available records as a batch, without committing offsets."""
        return self._load(spark.read.options(**{**self._location(), **self.options}))

    def read_files(self, spark: SparkSession, files: list[str]) -> DataFrame:
        """Read the given files of a file source as a batch."""
        return self._load(
            spark.read.options(**{"basePath": self.path, **self.options}), files
        )

    def _location(self) -> dict[str, str]:
        return (
            {"subscribe": ",".join(self.topics)}
            if self.format == "kafka"
            else {"path": self.path}
        )

    def _load(self, reader, files: list[str] | None = None) -> DataFrame:
        if self.format == "kafka":
            return from_kafka_columns(reader.format("kafka").load())
        records = (
            reader.format(self.format)
            .schema(_FILE_SCHEMA)
            .load(files)
            .select(*RECORD_SCHEMA.names)
        )
        return (
            records.filter(col("topic").isin(*self.topics)) if self.topics else records
        )
