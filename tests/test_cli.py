"""Tests for the command-line interface."""

import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.records import make_event, collect_sorted_values
from tillflow import cli, storage
from tillflow.jobs import JOBS
from tillflow.schemas import ORDER, VIEW

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "conf/files.toml")


@pytest.fixture(autouse=True)
def environment(spark, topic, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda *args: spark)
    # A command deletes all scratch folders created by its process, which would otherwise include other tests' folders.
    monkeypatch.setattr(storage, "_scratch_made", [])
    monkeypatch.setenv("EVENTS_DIR", topic.source.path)
    monkeypatch.setenv("STATE_DIR", str(tmp_path / "state"))
    topic.send(make_event(VIEW, 0), make_event(ORDER, 45))


def test_list_prints_all_jobs_with_parameters(capsys):
    cli.main(["list"])
    headings = capsys.readouterr().out.splitlines()[::2]
    assert [heading.split()[0] for heading in headings] == list(JOBS)
    assert "views_tail_stream [policy] [moment]" in headings


def test_run_passes_parameters_and_writes_output(spark, topic, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "conversions_backfill",
            "--data",
            topic.data_dir,
            "--set=window_seconds=60",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_values(
        spark.read.parquet(output_path), "view_offset", "order_offset"
    ) == [(0, 1)]


def test_run_follows_source_and_resumes_from_work_dir(spark, topic, tmp_path):
    streaming_args = [
        "--work-dir",
        str(tmp_path / "work"),
        "--follow",
        EXAMPLE_CONFIG_PATH,
        "--trigger",
        "available-now",
    ]
    cli.main(["run", "route_orders_stream", "--data", topic.data_dir, *streaming_args])
    topic.send(make_event(ORDER, 50))
    cli.main(["run", "route_orders_stream", "--data", topic.data_dir, *streaming_args])
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "work/orders")), "record_offset"
    ) == [1, 2]


def test_tail_prints_all_routed_records(topic, tmp_path, capsys):
    topic.send(*(make_event(ORDER, 50, order_id=f"O{n}") for n in range(250)))
    cli.main(["app", EXAMPLE_CONFIG_PATH, "--available-now"])
    cli.main(
        [
            "tail",
            "orders",
            "--path",
            str(tmp_path / "state/topics/orders"),
            "--available-now",
        ]
    )
    stdout = capsys.readouterr().out
    assert re.findall(r"^orders partition=0 offset=(\d+)$", stdout, re.MULTILINE) == [
        str(n) for n in range(1, 252)
    ]
    assert stdout.count(f'{{\n  "event_type": "{ORDER}",\n') == 251


def test_run_publishes_to_sink_from_config_file(spark, topic, tmp_path):
    cli.main(
        [
            "run",
            "route_views_stream",
            "--data",
            topic.data_dir,
            "--publish",
            EXAMPLE_CONFIG_PATH,
        ]
    )
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "state/topics/views")), "record_offset"
    ) == [0]


def test_offsets_prints_range_per_partition(topic, capsys):
    cli.main(["offsets", "events", "--path", topic.source.path])
    header, partition_row = (
        line.split() for line in capsys.readouterr().out.splitlines()
    )
    assert (header[2:4], partition_row) == (
        ["oldest_offset", "next_offset"],
        ["events", "0", "0", "2", "2", "2"],
    )


def test_run_removes_only_its_own_scratch_folders(spark, topic):
    other_run_dir = Path(spark.conf.get("spark.checkpoint.dir"), "of another run")
    other_run_dir.mkdir()
    scratch_dir = storage.create_scratch_folder(spark)
    cli.main(["run", "event_log_lines", "--data", topic.data_dir])
    assert other_run_dir.exists() and not scratch_dir.exists()


@pytest.mark.parametrize(
    "option", [["--set", "colour=red"], ["--batches", "2"], ["--work-dir", "somewhere"]]
)
def test_run_rejects_unsupported_job_option(topic, option):
    with pytest.raises(SystemExit, match="decode_events"):
        cli.main(["run", "decode_events", "--data", topic.data_dir, *option])


def test_naive_timestamp_is_parsed_as_utc():
    parameters = cli.parse_job_parameters(
        JOBS["views_tail_stream"], ["moment=2026-02-25", "policy=earliest"]
    )
    assert parameters == {
        "moment": datetime(2026, 2, 25, tzinfo=UTC),
        "policy": "earliest",
    }
