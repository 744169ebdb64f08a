"""The command line: run the streaming application, run one job, or look into a topic."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from tillflow.jobs import JOBS
from tillflow.plans.topics import get_offset_ranges
from tillflow.session import get_session
from tillflow.sinks.topics import TopicSink
from tillflow.sources.topics import START_POLICIES, TopicSource
from tillflow.storage import clear_scratch, create_scratch_folder
from tillflow.streaming.app import run_application
from tillflow.streaming.config import load_config, load_crowds, load_sink, load_source
from tillflow.streaming.inspector import start_inspector
from tillflow.streaming.job import Setup
from tillflow.streaming.runtime import (
    AVAILABLE_NOW,
    ZERO_INTERVAL_TRIGGER,
    Run,
    stopping,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    try:
        options.command(options)
    except KeyboardInterrupt:
        raise SystemExit("stopped") from None
    finally:
        clear_scratch()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    app = subparsers.add_parser(
        "app", help="run the routes, conversions and dead letters"
    )
    app.add_argument("config", help="a TOML file, see the examples in conf/")
    app.add_argument("--timeout", type=float, help="stop after this many seconds")
    app.add_argument(
        "--available-now", action="store_true", help="work off the backlog, then stop"
    )
    app.set_defaults(command=_run_application)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--work-dir",
        help="keep the job's tables and checkpoints here, and resume from them",
    )
    run.add_argument(
        "--publish",
        metavar="CONFIG",
        help="write the job's records to the [sink] of this TOML file",
    )
    streaming = run.add_argument_group("streaming jobs")
    streaming.add_argument(
        "--batches",
        type=int,
        help="replay the stored table in at least this many batches",
    )
    streaming.add_argument(
        "--stop-after", type=int, help="stop after this many batches"
    )
    streaming.add_argument(
        "--follow",
        metavar="CONFIG",
        help="run live with the [source] and [crowds] of this file",
    )
    streaming.add_argument(
        "--trigger", help="the pace when live, such as '10 seconds' or available-now"
    )
    streaming.add_argument(
        "--keep-open",
        action="store_true",
        help="the stored table will grow: decide nothing early",
    )
    run.set_defaults(command=_run_job)

    topic = argparse.ArgumentParser(add_help=False)
    topic.add_argument("topic")
    source_group = topic.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--brokers", help="Kafka bootstrap servers")
    source_group.add_argument("--path", help="a folder that a file sink writes to")

    offsets = subparsers.add_parser(
        "offsets",
        parents=[topic],
        help="show the offset range of each partition of a topic",
    )
    offsets.set_defaults(command=_show_offsets, start="earliest")

    tail = subparsers.add_parser(
        "tail",
        parents=[topic],
        help="print every record of a topic, decoded, as it comes",
    )
    tail.add_argument("--start", choices=START_POLICIES, default="earliest")
    tail.add_argument(
        "--available-now", action="store_true", help="print what is there, then stop"
    )
    tail.set_defaults(command=_tail_topic)
    return parser


def _run_application(options: argparse.Namespace) -> None:
    config = load_config(options.config)
    if options.available_now:
        config = replace(config, trigger=AVAILABLE_NOW)
    run_application(get_session(), config, options.timeout)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        parameters = "".join(
            f" [{parameter}]" for parameter in _get_optional_parameters(job)
        )
        print(f"{name}{parameters}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = parse_job_parameters(job, options.set) | _build_storage_kwargs(
        job, options
    )
    result = job(get_session(f"tillflow {options.job}"), options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _build_storage_kwargs(job: Callable, options: argparse.Namespace) -> dict:
    """Build the ``setup`` kwarg for a streaming job, or ``work_dir`` and ``sink`` for other jobs that write data."""
    job_params = inspect.signature(job).parameters
    storage_kwargs = {
        "work_dir": options.work_dir,
        "sink": load_sink(options.publish) if options.publish else None,
    }
    streaming_kwargs = {
        name: getattr(options, name)
        for name in ("batches", "stop_after", "trigger", "keep_open")
    }
    if "setup" in job_params:
        try:
            if options.follow:
                streaming_kwargs |= {
                    "source": load_source(options.follow),
                    "crowds": load_crowds(options.follow),
                }
            return {"setup": Setup(**storage_kwargs, **streaming_kwargs)}
        except ValueError as error:
            raise SystemExit(f"{job.__name__}: {error}") from None
    if options.follow or any(streaming_kwargs.values()):
        raise SystemExit(f"{job.__name__} takes none of the options for streaming jobs")
    provided_kwargs = {name: value for name, value in storage_kwargs.items() if value}
    if unsupported := provided_kwargs.keys() - job_params.keys():
        raise SystemExit(
            f"{job.__name__} has no use for a {' or a '.join(sorted(unsupported))}"
        )
    return provided_kwargs


def _build_topic_source(options: argparse.Namespace) -> TopicSource:
    if options.brokers:
        kafka_options = {"kafka.bootstrap.servers": options.brokers}
        return TopicSource(
            "kafka", topics=(options.topic,), start=options.start, options=kafka_options
        )
    return TopicSource(path=options.path, topics=(options.topic,), start=options.start)


def _show_offsets(options: argparse.Namespace) -> None:
    records = _build_topic_source(options).read(
        get_session(f"tillflow offsets {options.topic}")
    )
    offset_ranges = get_offset_ranges(records).orderBy("partition_no")
    print(*offset_ranges.columns, sep="\t")
    for row in offset_ranges.toLocalIterator():
        print(*row, sep="\t")


def _tail_topic(options: argparse.Namespace) -> None:
    spark = get_session(f"tillflow tail {options.topic}")
    config = Run(
        create_scratch_folder(spark).path,
        AVAILABLE_NOW if options.available_now else ZERO_INTERVAL_TRIGGER,
    )
    with stopping(
        start_inspector(
            _build_topic_source(options).stream(spark), TopicSink("console"), config
        )
    ) as query:
        query.awaitTermination()


def _get_optional_parameters(job: Callable) -> dict[str, type]:
    """Return the type of each job parameter that can be passed with ``--set``."""
    reserved_names = ("spark", "data_dir", "setup", "work_dir", "sink")
    params = (
        param
        for param in inspect.signature(job).parameters.values()
        if param.name not in reserved_names
    )
    return {
        param.name: (typing.get_args(param.annotation) or [param.annotation])[0]
        for param in params
    }


def parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse assignments like ``batch_cap=500`` into job kwargs. Naive datetimes are treated as UTC."""
    param_types = _get_optional_parameters(job)
    job_kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in param_types:
            raise SystemExit(
                f"{job.__name__} has no parameter {name}; it has: {', '.join(param_types) or 'none'}"
            )
        if param_types[name] is datetime:
            timestamp = datetime.fromisoformat(raw_value)
            job_kwargs[name] = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        else:
            job_kwargs[name] = param_types[name](raw_value)
    return job_kwargs
