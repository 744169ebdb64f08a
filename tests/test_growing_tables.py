"""Tests for jobs whose source table gains files between two runs that share a work directory."""

import inspect
import shutil

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import write_tables
from tests.records import make_event, collect_sorted_values
from tillflow.jobs import JOBS
from tillflow.schemas import ORDER, VIEW
from tillflow.storage import create_scratch_folder
from tillflow.streaming.job import Setup

GROWING_TABLES = {
    "event_records": "broker_time",
    "downstream_records": "broker_time",
    "product_changes": "change_no",
    "outbox_events": "outbox_no",
}

# For jobs that process a copy of their input, selects the output that must match between two runs and a single run.
SELECT_ALL_SQL = "SELECT * FROM {result}"


def test_picks_up_new_rows_when_single_file_table_is_overwritten(spark, tmp_path):
    for num_rows in (2, 5):
        write_tables(
            tmp_path,
            {
                "event_records": [
                    make_event(VIEW, n) | {"record_offset": n} for n in range(num_rows)
                ]
            },
        )
        routed_df = JOBS["route_views_stream"](
            spark, str(tmp_path), Setup(str(tmp_path / "work"))
        )
        assert collect_sorted_values(routed_df, "source_offset") == list(
            range(num_rows)
        )


def test_new_on_time_conversion_is_streamed_not_repaired(spark, topic, tmp_path):
    for records in (
        [make_event(VIEW, 0), make_event(ORDER, 1), make_event(VIEW, 100)],
        [make_event(ORDER, 110)],
    ):
        topic.send(*records)
        published_df = JOBS["conversions_stream"](
            spark, topic.data_dir, Setup(str(tmp_path / "published"))
        )
        repaired_df = JOBS["conversions_late_repair"](
            spark, topic.data_dir, Setup(str(tmp_path / "repaired"))
        )
    assert (
        published_df.count() == 2
        and collect_sorted_values(repaired_df, "streamed_pairs", "repaired_pairs")
        == [(1, 0)] * 2
    )


def test_repair_skips_records_not_yet_processed_by_stopped_stream(
    spark, topic, tmp_path
):
    topic.send(
        make_event(VIEW, 0),
        make_event(ORDER, 1),
        make_event(VIEW, 100),
        make_event(ORDER, 110),
    )
    result_df = JOBS["conversions_late_repair"](
        spark, topic.data_dir, Setup(str(tmp_path / "work"), 2, stop_after=1)
    )
    assert collect_sorted_values(result_df, "streamed_pairs", "repaired_pairs") == [
        (1, 0)
    ]


def test_backfill_rejects_new_rows_after_final_watermark(spark, topic, tmp_path):
    topic.send(make_event(VIEW, 0))
    assert (
        JOBS["abandoned_views_stream"](
            spark, topic.data_dir, Setup(str(tmp_path / "work"))
        ).count()
        == 1
    )
    topic.send(make_event(ORDER, 10))
    with pytest.raises(ValueError, match="keep_open"):
        JOBS["abandoned_views_stream"](
            spark, topic.data_dir, Setup(str(tmp_path / "work"))
        )
