"""Streaming application that fans one raw topic out to four routed topics, conversions and a dead-letter topic."""

import logging
import time
from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.payloads import decode_utf8
from tillflow.functions.totals import sum_counts
from tillflow.schemas import MESSAGE_SCHEMA, OUTPUTS, PROGRESS_SCHEMA
from tillflow.storage import Location
from tillflow.streaming.config import AppConfig
from tillflow.streaming.conversions import (
    conversion_join,
    build_conversion_messages,
    join_conversion_pairs,
)
from tillflow.streaming.crowds import pin_hot_cells
from tillflow.streaming.dead_letters import start_dead_letters
from tillflow.streaming.job import BACKFILL, Setup, StreamJob
from tillflow.streaming.progress import (
    ProgressLog,
    extract_batch_metrics,
    observe_record_count,
    get_batch_record_count,
)
from tillflow.streaming.routing import route
from tillflow.streaming.runtime import ZERO_INTERVAL_TRIGGER, Run

logger = logging.getLogger(__name__)


class Application:
    """Context manager that runs the configured queries. If one fails, the others keep running."""

    def __init__(self, spark: SparkSession, config: AppConfig):
        self.queries: dict[str, StreamingQuery] = {}
        self._spark = spark
        self._config = config
        self._run_id = time.time_ns() // 1_000_000
        self._start_failures: dict[str, Exception] = {}
        self._last_batches: dict[str, Mapping] = {}

    def __enter__(self) -> "Application":
        self._log = ProgressLog(
            Location(self._spark, self._config.progress_log), PROGRESS_SCHEMA
        )
        for name, query_spec in self._config.queries.items():
            try:
                self.queries[name] = self._start(name)
            except Exception as error:
                self._start_failures[name] = error
                logger.error(
                    "%s failed to start: %s", ", ".join(query_spec.outputs), error
                )
            else:
                self._log.watch(
                    self.queries[name], partial(self._log_rows, query_spec.outputs)
                )
        return self

    def __exit__(self, *exc_info) -> None:
        for query in self.queries.values():
            query.stop()
        self._report(self._log.close())

    def wait(self, timeout_seconds: float | None = None) -> bool:
        """Report progress until all queries terminate or the timeout expires. Return True if all terminated."""
        deadline = time.monotonic() + (
            float("inf") if timeout_seconds is None else timeout_seconds
        )
        while active_queries := [
            query for query in self.queries.values() if query.isActive
        ]:
            wait_seconds = min(self._config.report_seconds, deadline - time.monotonic())
            if wait_seconds < 0.001:
                return False
            if not _await_termination(active_queries[0], wait_seconds):
                self._report(self._log.flush())
        return True

    def failures(self) -> dict[str, Exception]:
        """Return the exception for each output whose query failed at startup or while running."""
        errors = {
            name: query.exception() for name, query in self.queries.items()
        } | self._start_failures
        query_specs = self._config.queries
        return {
            output: error
            for name, error in errors.items()
            if error
            for output in query_specs[name].outputs
        }

    def status(self) -> dict[str, str]:
        """Return a status line per output: its failure, its last reported batch, or "no batch yet"."""
        outputs = (
            output
            for query_spec in self._config.queries.values()
            for output in query_spec.outputs
        )
        statuses = dict.fromkeys(outputs, "no batch yet")
        statuses.update(
            {output: _describe_batch(row) for output, row in self._last_batches.items()}
        )
        statuses.update(
            {output: f"failed: {error}" for output, error in self.failures().items()}
        )
        return statuses

    def _start(self, name: str) -> StreamingQuery:
        config = self._config
        query_spec = self._config.queries[name]
        records = observe_record_count(
            config.source.stream(self._spark), config.exact_counts
        )
        sink = config.sink_of(name)
        query_config = Run(
            config.checkpoint_of(name),
            config.trigger or query_spec.trigger,
            name,
            config.settings,
        )
        if "conversions" in query_spec.outputs:
            hot_cells = pin_hot_cells(
                Location(self._spark, f"{query_config.checkpoint}-crowds"),
                config.crowds,
            )
            pairs = join_conversion_pairs(
                records, config.conversion_seconds, config.lateness_seconds, hot_cells
            )
            return query_config.to_topics(build_conversion_messages(pairs), sink)
        if "poisons" in query_spec.outputs:
            return start_dead_letters(records, sink, query_config)
        return query_config.to_topics(route(records, query_spec.outputs), sink)

    def _log_rows(self, outputs: Iterable[str], progress: Mapping) -> list[dict]:
        metrics = extract_batch_metrics(
            progress, get_batch_record_count(self._spark, self._config.source, progress)
        )
        return [
            {"run_id": self._run_id, "query_name": output, **metrics}
            for output in outputs
        ]

    def _report(self, new_rows: Iterable[Mapping]) -> None:
        self._last_batches.update({row["query_name"]: row for row in new_rows})
        for output, status in self.status().items():
            logger.info("%s: %s", output, status)


def _await_termination(query: StreamingQuery, timeout_seconds: float) -> bool:
    try:
        return query.awaitTermination(timeout_seconds)
    except StreamingQueryException:
        return True


def _describe_batch(row: Mapping) -> str:
    return (
        f"batch {row['batch_id']}, {row['num_input_rows']} records in {row['duration_ms']['trigger_execution']} ms, "
        f"{row['input_rows_per_second'] or 0:.1f}/s arriving, {row['processed_rows_per_second'] or 0:.1f}/s processed"
    )


def _raise_failures(application: Application) -> None:
    if failures := application.failures():
        raise ExceptionGroup(
            f"outputs failed: {', '.join(failures)}",
            list(dict.fromkeys(failures.values())),
        )


def run_application(
    spark: SparkSession, config: AppConfig, timeout_seconds: float | None = None
) -> None:
    """Run until all queries terminate or the timeout expires, then raise if any output failed."""
    with Application(spark, config) as application:
        application.wait(timeout_seconds)
    _raise_failures(application)


def _replay_application(
    job: StreamJob, stints: Iterable[int | None], exact_counts: bool = False
) -> AppConfig:
    """Run the application once per entry in ``stints``, replaying that many raw batches (None for all remaining)."""
    replay = job.replay()
    config = AppConfig(
        source=replay.source(),
        sink=job.sink("outputs"),
        checkpoint_root=(job.folder / "checkpoints").path,
        progress_log=(job.folder / "progress").path,
        trigger=ZERO_INTERVAL_TRIGGER,
        exact_counts=exact_counts,
        crowds=job.crowds(conversion_join),
        settings=job.run().settings,
    )
    for num_batches in stints:
        with Application(job.spark, config) as application:
            job.feed(*application.queries.values(), batches=num_batches)
        _raise_failures(application)
    return config


def event_streaming_app(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Run the full application with one mid-stream restart, and count the output records per topic and key."""
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        config = _replay_application(job, stints=[1, None])
        messages = reduce(
            DataFrame.union,
            (job.output(f"outputs/{name}", MESSAGE_SCHEMA) for name in config.queries),
        )
    return messages.groupBy("topic", decode_utf8("record_key").alias("record_key")).agg(
        count("*").alias("records")
    )


def live_progress_log(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Run the application and aggregate the progress log's batch metrics for each of its six outputs.

    An output with no completed batches has a batch count of 0 and a null ``last_batch_id``.
    """
    with StreamJob(spark, data_dir, setup) as job:
        _replay_application(job, stints=[None], exact_counts=True)
        output_names_df = spark.tvf.explode(lit(list(OUTPUTS))).toDF("query_name")
        progress_df = job.output("progress", PROGRESS_SCHEMA).unionByName(
            output_names_df, allowMissingColumns=True
        )
    return progress_df.groupBy("query_name").agg(
        sum_counts("num_input_rows").alias("input_records"),
        count("batch_id").alias("batches"),
        F.max("batch_id").alias("last_batch_id"),
        sum_counts("duration_ms.trigger_execution").alias("total_duration_ms"),
        *(
            max_by(rate_column, "batch_id").alias(rate_column)
            for rate_column in ("input_rows_per_second", "processed_rows_per_second")
        ),
    )
