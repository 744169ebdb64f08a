"""Tests for storage and sinks: batch writes must be atomic and idempotent across failures and retries."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import call_function, col, lit

from tests.records import (
    make_event,
    create_records_df,
    collect_rows,
    collect_sorted_values,
)
from tillflow.schemas import DATE, LONG, ORDER, TEXT, build_schema
from tillflow.session import broadcast_limit, scoped_settings
from tillflow.sinks.tables import BatchTable, DatePartitionedTable, UpsertTable, publish
from tillflow.sinks.topics import TopicSink, to_kafka_columns
from tillflow.storage import (
    Location,
    coalesce_by_input_size,
    materialize,
    own_scratch,
    create_scratch_folder,
    scratch_tables,
    estimate_partition_count,
)

SCHEMA = build_schema(key=TEXT, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


@pytest.fixture
def on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(
    spark, on_a_cluster, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)


def test_scoped_scratch_files_are_deleted_on_exit(spark, rows):
    outer_df = materialize(rows(("a", 1)))
    with own_scratch(), scratch_tables(spark) as store:
        files = [materialize(outer_df).inputFiles()[0], store(outer_df).inputFiles()[0]]
    assert (
        not any(Location(spark, file).exists() for file in files)
        and outer_df.count() == 1
    )


def test_file_count_scales_with_input_size_with_default_parallelism_as_minimum(
    spark, monkeypatch
):
    repartitioned_df = materialize(spark.range(5000)).repartition(50)
    assert (
        len(materialize(coalesce_by_input_size(repartitioned_df)).inputFiles())
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr("tillflow.storage.FILE_BYTES", 10)
    assert len(materialize(coalesce_by_input_size(repartitioned_df)).inputFiles()) == 50


def test_partition_estimate_scales_with_known_input_size(spark, monkeypatch):
    df = materialize(spark.range(5000))
    assert estimate_partition_count(df) == 3
    monkeypatch.setattr("tillflow.storage.TASK_BYTES", 100)
    assert estimate_partition_count(df) > 100 and estimate_partition_count(
        df.union(df)
    ) == pytest.approx(2 * estimate_partition_count(df), abs=1)
    assert estimate_partition_count(spark.createDataFrame([(1,)], "id long")) == 3


def test_scoped_settings_are_restored_on_exit(spark):
    with scoped_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "2k",
            "spark.sql.shuffle.partitions": "77",
        },
    ):
        assert broadcast_limit(spark) == 2048
    assert broadcast_limit(spark) == 10 * 1024 * 1024
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_batch_commit_is_atomic_and_idempotent(folder, rows):
    table = BatchTable(folder, SCHEMA)
    failing_df = rows(("a", 1), ("b", 0)).withColumn(
        "value", call_function("div", lit(1), col("value"))
    )
    with pytest.raises(PySparkException):
        table.commit(failing_df, 0)
    assert table.read().isEmpty()

    table.commit(rows(("a", 1)), 0)
    table.commit(rows(("a", 2)), 0)
    assert table.append(rows(("b", 3))) == 1
    assert collect_sorted_values(table.read(), "key", "value", "batch_id") == [
        ("a", 1, 0),
        ("b", 3, 1),
    ]
    assert folder.spark.read.parquet(folder.path).count() == 2


def test_publish_replaces_table_and_keeps_previous_version_in_hidden_folder(
    spark, folder, rows
):
    for row in (("a", 1), ("b", 2)):
        assert collect_sorted_values(
            publish(rows(row), folder / "table"), "key", "value"
        ) == [row]
    assert collect_sorted_values(
        spark.read.parquet((folder / "table").path), "key"
    ) == ["b"]
    assert collect_sorted_values(
        spark.read.parquet((folder / "_retired/*").path), "key"
    ) == ["a"]


def test_replace_dates_preserves_other_partitions_and_recovers_interrupted_swap(
    spark, folder, monkeypatch
):
    schema = build_schema(day=DATE, value=LONG)
    days = [date(2026, 3, day) for day in (1, 2, 3)]
    table = DatePartitionedTable(folder, schema, "day")
    table.replace_dates(spark.createDataFrame([(day, 0) for day in days], schema))
    unchanged_files = table.read(days[:1]).inputFiles()
    original_retire = Location.retire

    def retire_and_crash(location):
        original_retire(location)
        if "day=" in location.path:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "retire", retire_and_crash)
        table.replace_dates(
            spark.createDataFrame([(day, 1) for day in days[1:]], schema)
        )
    assert (
        DatePartitionedTable(folder, schema, "day").read(days[:1]).inputFiles()
        == unchanged_files
    )
    assert collect_sorted_values(
        spark.read.parquet(folder.path), "day", "value"
    ) == list(zip(days, (0, 1, 1)))


def test_upsert_compaction_keeps_file_count_bounded(folder, rows):
    table = UpsertTable(folder, SCHEMA, ["key"], compact_every=3)
    for batch_id in range(14):
        table.upsert(rows((str(batch_id), batch_id)).coalesce(1), batch_id)
        assert (
            len((folder / "changes").names()) <= 6
            and len((folder / "snapshots").names()) <= 2
        )
        assert len(table.read().inputFiles()) <= 3
    assert collect_sorted_values(table.read(), "value") == list(range(14))


@pytest.mark.parametrize("compact_every", [2, 50])
def test_upsert_keeps_latest_row_per_key(folder, rows, compact_every):
    table = UpsertTable(folder, SCHEMA, ["key"], compact_every=compact_every)
    batches = [
        rows(("a", 9), ("b", 1), (None, 1)),
        rows(("a", 2)),
        rows((None, 3), ("c", 3)),
    ]
    for batch_id in (0, 1, 1, 2, 1):
        table.upsert(batches[batch_id], batch_id)
    assert collect_sorted_values(table.read(), "key", "value") == [
        (None, 3),
        ("a", 2),
        ("b", 1),
        ("c", 3),
    ]


def test_upsert_ignores_stale_versions(folder, rows):
    table = UpsertTable(folder, SCHEMA, ["key"], version=["value"], compact_every=1)
    table.upsert(rows(("a", 9), ("b", None)), 0)
    table.upsert(rows(("a", 2), ("b", 2)), 1)
    assert collect_sorted_values(table.read(), "key", "value") == [("a", 9), ("b", 2)]


def test_file_topic_batch_write_is_idempotent(spark, folder):
    for _ in range(2):
        TopicSink(path=folder.path).write_batch(
            create_records_df(spark, [make_event(ORDER, 0)]), 7
        )
    assert collect_sorted_values(
        spark.read.parquet(folder.path), "batch_id", "topic"
    ) == [(7, "events")]


def test_kafka_columns_include_partition_only_when_present(spark):
    records_df = create_records_df(
        spark,
        [
            {
                **make_event(ORDER, 0),
                "record_key": b"k",
                "record_value": b"v",
                "partition_no": 2,
            }
        ],
    )
    assert collect_rows(to_kafka_columns(records_df)) == [
        {"topic": "events", "key": b"k", "value": b"v", "partition": 2}
    ]
    assert dict(to_kafka_columns(records_df).dtypes)["partition"] == "int"
    assert to_kafka_columns(records_df.drop("partition_no")).columns == [
        "topic",
        "key",
        "value",
    ]
