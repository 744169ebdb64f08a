"""Consumer group reports based on committed offsets: unread records, consumer lag and commit latency.

A group is considered subscribed to every topic for which it has ever committed an offset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    when,
)

from tillflow.events import with_payload_fields
from tillflow.functions.times import floor_div, micros_between, to_utc_date
from tillflow.operators.lookup import lookup
from tillflow.operators.ranking import get_latest_per_group
from tillflow.operators.running import (
    get_block_id,
    running_min,
    with_running_aggregates,
)
from tillflow.schemas import PARTITION_COLUMNS
from tillflow.sources.tables import read_all_topics, read_table
from tillflow.storage import materialize

GROUP_PARTITION_KEY = ("group_id", *PARTITION_COLUMNS)


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Materialize the latest ``committed_offset`` per group and partition, even if an earlier commit was higher."""
    latest = get_latest_per_group(
        commits, GROUP_PARTITION_KEY, ["committed_at", "next_offset"]
    )
    return materialize(
        latest.select(
            *GROUP_PARTITION_KEY, col("next_offset").alias("committed_offset")
        )
    )


def _join_consumer_groups(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return one row per record and consumer group subscribed to its topic."""
    return lookup(
        records, offsets.select("group_id", "topic").distinct(), ["topic"], "inner"
    )


def _with_committed_offset(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return one row per record and subscribed group, with the group's committed offset and an ``is_unread`` flag."""
    joined = lookup(
        _join_consumer_groups(records, offsets), offsets, GROUP_PARTITION_KEY
    )
    committed_offset = col("committed_offset")
    return joined.withColumn(
        "is_unread",
        committed_offset.isNull() | (col("record_offset") >= committed_offset),
    )


def get_unread_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the records at or after each group's committed offset, without advancing any offsets."""
    return (
        _with_committed_offset(records, get_committed_offsets(commits))
        .filter("is_unread")
        .drop("is_unread")
    )


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routed records that each consumer group has not read yet."""
    records = read_table(spark, data_dir, "downstream_records")
    commits = read_table(spark, data_dir, "group_commits")
    return with_payload_fields(
        get_unread_records(records, commits), "event_type", "customer_id"
    ).select(
        *GROUP_PARTITION_KEY,
        "record_offset",
        col("committed_offset").alias("resume_offset"),
        "event_type",
        "customer_id",
    )


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each group's lag, in offsets and records, for every subscribed partition with a record or a commit."""
    offsets = get_committed_offsets(commits)
    backlog = (
        _with_committed_offset(
            records.select(*PARTITION_COLUMNS, "record_offset", "broker_time"), offsets
        )
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            F.min("record_offset").alias("oldest_offset"),
            (F.max("record_offset") + 1).alias("end_offset"),
            count_if("is_unread").alias("unread_records"),
            F.min(when(col("is_unread"), col("broker_time"))).alias(
                "oldest_unread_time"
            ),
        )
    )
    return backlog.join(offsets, list(GROUP_PARTITION_KEY), "full").select(
        *GROUP_PARTITION_KEY,
        "committed_offset",
        "end_offset",
        greatest(
            col("end_offset") - coalesce("committed_offset", "oldest_offset"), lit(0)
        ).alias("offset_lag"),
        coalesce("unread_records", lit(0)).alias("unread_records"),
        "oldest_unread_time",
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag in every partition of its subscribed topics."""
    return compute_consumer_lag(
        read_all_topics(spark, data_dir), read_table(spark, data_dir, "group_commits")
    )


def compute_commit_latency(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Summarise the latency from a record's arrival to the first commit past its offset, per group, topic and arrival date.

    Records and commits are unioned and ordered by descending offset, so the commits past a record precede it.
    A running minimum then gives the earliest commit time, which avoids a range join between records and commits.
    """
    group_records = _join_consumer_groups(
        records.select(
            *PARTITION_COLUMNS, col("record_offset").alias("offset"), "broker_time"
        ),
        get_committed_offsets(commits),
    )
    commits_by_offset = commits.groupBy(
        *GROUP_PARTITION_KEY, col("next_offset").alias("offset")
    )
    combined = group_records.unionByName(
        commits_by_offset.agg(F.min("committed_at").alias("committed_at")),
        allowMissingColumns=True,
    )
    is_commit = col("committed_at").isNotNull()
    aggregates = {"done_at": running_min(col("committed_at"))}
    commit_times = with_running_aggregates(
        combined,
        GROUP_PARTITION_KEY,
        [desc("offset"), is_commit],
        aggregates,
        block=-get_block_id("offset"),
    )

    latency_ms = floor_div(micros_between("broker_time", "done_at"), 1000)
    latencies = commit_times.filter(~is_commit).withColumn(
        "wait_ms", when(latency_ms < 0, 0).otherwise(latency_ms)
    )
    return latencies.groupBy(
        "group_id", "topic", to_utc_date("broker_time").alias("arrival_date")
    ).agg(
        count("*").alias("records"),
        count("wait_ms").alias("done_records"),
        avg("wait_ms").alias("mean_wait_ms"),
        F.max("wait_ms").alias("max_wait_ms"),
    )


def commit_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily latency from record arrival to offset commit for each consumer group."""
    return compute_commit_latency(
        read_all_topics(spark, data_dir), read_table(spark, data_dir, "group_commits")
    )
