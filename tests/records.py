"""Helpers for building small test inputs and collecting results as plain Python values."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.schemas import EVENTS_TOPIC, HEARTBEAT_TOPIC, RECORD_SCHEMA
from tillflow.sources.topics import TopicSource
from tillflow.streaming.job import Setup
from tillflow.streaming.runtime import AVAILABLE_NOW

START = datetime(2026, 3, 5, 12, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def record(value: bytes | None, arrives: float = 0, **columns) -> dict:
    """Build a raw topic record. Its offset is assigned when it is added to a table."""
    defaults = {"partition_no": 0, "timestamp_type": 0, "topic": EVENTS_TOPIC}
    return {**defaults, "record_value": value, "broker_time": at(arrives), **columns}


def make_event(
    event_type: str, seconds: float, arrives: float | None = None, **fields
) -> dict:
    """Build a record for an event ``seconds`` after ``START``. The arrival time defaults to the event time."""
    base_payload = {
        "event_type": event_type,
        "event_time": at(seconds).isoformat(),
        "customer_id": "C1",
        "product_id": "P1",
    }
    return record(
        json.dumps(base_payload | fields).encode(),
        seconds if arrives is None else arrives,
    )


def make_heartbeat(seconds: float) -> dict:
    return record(None, seconds, topic=HEARTBEAT_TOPIC)


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _with_offsets(records: Iterable[dict], start_offset: int = 0) -> pa.Table:
    return to_arrow_table(
        (
            {"record_offset": offset, **row}
            for offset, row in enumerate(records, start_offset)
        ),
        RECORD_SCHEMA,
    )


def create_records_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_with_offsets(records), RECORD_SCHEMA)


def collect_rows(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with all timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    utc_type = pa.timestamp("us", "UTC")
    utc_fields = (
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    )
    return table.cast(pa.schema(utc_fields)).to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_nulls_first_key,
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def get_formatted_plan(df: DataFrame) -> str:
    """Return the query plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _nulls_first_key(values: tuple) -> list[tuple]:
    return [(value is not None, value) for value in values]


class FileBackedTopic:
    """A raw topic that appends one Parquet file per ``send``. Also the ``event_records`` table in ``data_dir``."""

    def __init__(self, base_dir: Path):
        self.data_dir = str(base_dir)
        self._files = base_dir / "event_records.parquet"
        self._files.mkdir(parents=True)
        self._next_offset = 0
        self.source = TopicSource(path=str(self._files))
        # With this config, a job processes the records sent since its previous run and then stops.
        self.catch_up = Setup(
            str(base_dir / "work"), source=self.source, trigger=AVAILABLE_NOW
        )

    def send(self, *records: dict) -> None:
        temp_path = self._files / "_draft"
        pq.write_table(_with_offsets(records, self._next_offset), temp_path)
        temp_path.rename(self._files / f"{self._next_offset}.parquet")
        self._next_offset += len(records)
