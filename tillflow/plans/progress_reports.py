"""Streaming query metrics per application run, built from polled progress reports or the application's progress log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnan,
    lit,
    try_divide,
)

from tillflow.operators.ranking import get_latest_per_group
from tillflow.operators.running import (
    get_block_id,
    running_sum,
    with_running_aggregates,
)
from tillflow.schemas import OUTPUTS
from tillflow.sources.tables import read_table

QUERY_KEY = ("run_id", "query_name")
RATE_COLUMNS = ("input_rows_per_second", "processed_rows_per_second")
METRIC_COLUMNS = (
    "batch_id",
    "batch_time",
    "num_input_rows",
    *RATE_COLUMNS,
    "trigger_ms",
)


def _select_metrics(reports: DataFrame) -> DataFrame:
    return reports.withColumn(
        "trigger_ms", col("duration_ms.trigger_execution")
    ).select(*QUERY_KEY, *METRIC_COLUMNS)


def get_latest_progress(reports: DataFrame) -> DataFrame:
    """Return the latest report per run for each of the six outputs, with ``has_batch`` false if there is none."""
    expected_queries = (
        reports.select("run_id")
        .distinct()
        .withColumn("query_name", explode(lit(list(OUTPUTS))))
    )
    latest = get_latest_per_group(
        _select_metrics(reports), QUERY_KEY, ["batch_time", "batch_id"]
    )
    has_batch = col("batch_id").isNotNull().alias("has_batch")
    return expected_queries.join(latest, list(QUERY_KEY), "left").select(
        *QUERY_KEY, has_batch, *METRIC_COLUMNS
    )


def latest_progress_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest progress of each output per application run, including outputs with no batch yet."""
    return get_latest_progress(read_table(spark, data_dir, "progress_reports"))


def summarize_runs(reports: DataFrame) -> DataFrame:
    """Return throughput per query and run, and the longest streak of batches whose input rate exceeded the processing rate."""
    non_empty_reports = _select_metrics(reports).filter(col("num_input_rows") > 0)
    input_rate, processing_rate = (col(name) for name in RATE_COLUMNS)
    # Spark sorts NaN above every number, so only the left side of the comparison needs a guard.
    is_behind = coalesce(
        ~isnan(input_rate) & (input_rate > processing_rate), lit(False)
    )
    batches = get_latest_per_group(
        non_empty_reports, [*QUERY_KEY, "batch_id"], ["batch_time"]
    ).withColumn("is_behind", is_behind)

    # Gaps and islands: each non-lagging batch starts a new group, and the lagging batches after it form one streak.
    streak_id = running_sum((~col("is_behind")).cast("long"))
    streaks = (
        with_running_aggregates(
            batches,
            QUERY_KEY,
            ["batch_id"],
            {"spell": streak_id},
            block=get_block_id("batch_id"),
        )
        .groupBy(*QUERY_KEY, "spell")
        .agg(
            count("*").alias("batches"),
            F.sum("num_input_rows").alias("input_rows"),
            F.min("batch_id").alias("first_id"),
            F.max("batch_id").alias("last_id"),
            count("trigger_ms").alias("timed_batches"),
            F.sum("trigger_ms").alias("total_ms"),
            F.max("trigger_ms").alias("longest_ms"),
            count_if("is_behind").alias("streak"),
        )
    )
    return streaks.groupBy(*QUERY_KEY).agg(
        F.sum("batches").alias("batches"),
        F.sum("input_rows").alias("input_rows"),
        (F.max("last_id") - F.min("first_id") + 1 - F.sum("batches")).alias(
            "unseen_batches"
        ),
        try_divide(F.sum("total_ms"), F.sum("timed_batches")).alias("mean_trigger_ms"),
        F.max("longest_ms").alias("max_trigger_ms"),
        F.sum("streak").alias("behind_batches"),
        F.max("streak").alias("longest_behind_streak"),
    )


def progress_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise throughput and streaks of lagging batches for each streaming query in each run."""
    return summarize_runs(read_table(spark, data_dir, "progress_reports"))
