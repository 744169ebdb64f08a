"""Convert streaming query progress events into table rows."""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from itertools import takewhile
from queue import SimpleQueue
from threading import Condition
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tillflow.sources.topics import TopicSource
from tillflow.storage import Location

logger = logging.getLogger(__name__)

# Map each micro-batch phase to its key in Spark's durationMs.
_PHASES = {
    "add_batch": "addBatch",
    "latest_offset": "latestOffset",
    "query_planning": "queryPlanning",
    "wal_commit": "walCommit",
    "trigger_execution": "triggerExecution",
}


def observe_record_count(records: DataFrame, track_files: bool) -> DataFrame:
    """Attach an observed metric for records per batch, since Spark's numInputRows counts a self-join's input twice.

    A stage retry after executor loss inflates a count but does not change a set. With ``track_files``, the metric
    therefore collects the set of input files, and their records are counted afterwards.
    """
    metric = (
        collect_set("_metadata.file_path").alias("files")
        if track_files
        else count("*").alias("records")
    )
    return records.observe("source", metric)


def get_batch_record_count(
    spark: SparkSession, source: TopicSource, progress: Mapping
) -> int:
    """Return the record count for one batch of a query instrumented with ``observe_record_count``."""
    metrics = progress.get("observedMetrics", {}).get("source", {})
    if metrics.get("files"):
        return source.read_files(
            spark, [unquote(file) for file in metrics["files"]]
        ).count()
    return metrics.get("records", 0)


def extract_batch_metrics(progress: Mapping, record_count: int) -> dict:
    """Return a batch's id, start time, input count, rates and durations, with rates rescaled to ``record_count``."""
    scale_factor = (
        record_count / progress["numInputRows"] if progress["numInputRows"] else 1.0
    )

    def get_scaled_rate(name: str) -> float | None:
        return None if progress.get(name) is None else progress[name] * scale_factor

    return {
        "batch_id": progress["batchId"],
        "batch_time": datetime.fromisoformat(progress["timestamp"]),
        "num_input_rows": record_count,
        "input_rows_per_second": get_scaled_rate("inputRowsPerSecond"),
        "processed_rows_per_second": get_scaled_rate("processedRowsPerSecond"),
        "duration_ms": {
            name: progress["durationMs"].get(phase) for name, phase in _PHASES.items()
        },
    }


class WatermarkDropReporter:
    """Logs a warning and writes a JSON line to ``folder`` for each batch in which a watermark dropped late rows."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._last_seen: dict[str, int] = {}

    def update(self, queries: Iterable[StreamingQuery]) -> None:
        """Report dropped rows for the batches that the queries have completed since the last call."""
        for query in queries:
            for progress in self._new_batches(query):
                if dropped_count := sum(
                    operator["numRowsDroppedByWatermark"]
                    for operator in progress["stateOperators"]
                ):
                    batch_id = progress["batchId"]
                    watermark = progress["eventTime"]["watermark"]
                    logger.warning(
                        "batch %d dropped %d late rows; its watermark is %s",
                        batch_id,
                        dropped_count,
                        watermark,
                    )
                    line = json.dumps(
                        {
                            "batch_id": batch_id,
                            "dropped_rows": dropped_count,
                            "watermark": watermark,
                        }
                    )
                    (self._folder / f"{progress['runId']}-{batch_id}.json").write_bytes(
                        line.encode()
                    )

    def _new_batches(self, query: StreamingQuery) -> list[Mapping]:
        run_id = str(query.runId)
        last_batch_id = self._last_seen.get(run_id, -1)
        # Call the JVM query directly: PySpark's recentProgress would fetch 100 reports, field by field, on every call.
        newest_first = (
            json.loads(report.json())
            for report in reversed(query._jsq.recentProgress())
        )
        new_reports = takewhile(
            lambda progress: progress["batchId"] > last_batch_id, newest_first
        )
        completed = [
            progress for progress in new_reports if "addBatch" in progress["durationMs"]
        ]
        self._last_seen[run_id] = (
            completed[0]["batchId"] if completed else last_batch_id
        )
        return completed[::-1]


class ProgressLog(StreamingQueryListener):
    """Listener that logs the progress of every completed batch of the watched queries to a table.

    Create the log before the queries start. Incoming events are only queued, to avoid blocking Spark's listener
    thread; ``flush`` writes them.
    """

    def __init__(self, folder: Location, schema: StructType):
        self._folder = folder
        self._schema = schema
        self._describers: dict[str, Callable[[Mapping], Iterable[Mapping]]] = {}
        self._finished_batches: SimpleQueue[Mapping] = SimpleQueue()
        self._ended_runs: set[str] = set()
        self._run_ended = Condition()
        folder.spark.streams.addListener(self)

    def watch(
        self, query: StreamingQuery, build_rows: Callable[[Mapping], Iterable[Mapping]]
    ) -> None:
        """Log the rows from ``build_rows(progress)`` for each batch of the query, including those already completed."""
        self._describers[str(query.runId)] = build_rows

    def flush(self) -> list[Mapping]:
        """Write and return the rows for the batches completed since the last call."""
        rows = []
        while not self._finished_batches.empty():
            progress = self._finished_batches.get()
            if build_rows := self._describers.get(progress["runId"]):
                rows.extend(build_rows(progress))
        if rows:
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(self._schema))
            df = self._folder.spark.createDataFrame(arrow_table, self._schema)
            df.coalesce(1).write.mode("append").parquet(self._folder.path)
        return rows

    def close(self, timeout_seconds: float = 60) -> list[Mapping]:
        """Wait for the queries' final events, remove the listener and flush. Call this after stopping the queries."""
        with self._run_ended:
            self._run_ended.wait_for(
                lambda: self._ended_runs >= set(self._describers), timeout_seconds
            )
        self._folder.spark.streams.removeListener(self)
        return self.flush()

    def onQueryStarted(self, event) -> None:
        """Do nothing; only completed batches are logged."""

    def onQueryProgress(self, event) -> None:
        progress = json.loads(event.progress.json)
        # Skip progress events from idle queries, which carry the id of a batch that has not run yet.
        if "addBatch" in progress["durationMs"]:
            self._finished_batches.put(progress)

    def onQueryTerminated(self, event) -> None:
        with self._run_ended:
            self._ended_runs.add(str(event.runId))
            self._run_ended.notify_all()
