import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables, write_tables
from tests.records import FileBackedTopic
from tillflow.schemas import PROGRESS_SCHEMA
from tillflow.session import get_session
from tillflow.storage import Location, create_scratch_folder
from tillflow.streaming.progress import ProgressLog
from tillflow.streaming.runtime import Run

pytest.register_assert_rewrite("tests.trials")


def pytest_collection_modifyitems(items):
    """Order trial tests last: they run in the background and must not overlap with other tests' monkeypatches."""
    items.sort(key=lambda item: "outcome" in item.fixturenames)


@pytest.fixture(scope="session")
def shared_session(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone. This zone has a DST transition within the test data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("tillflow tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def spark(shared_session):
    """Yield a per-test session with isolated configuration and streaming queries."""
    session = shared_session.newSession()
    yield session
    for query in session.streams.active:
        query.stop()


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def topic(tmp_path):
    return FileBackedTopic(tmp_path / "shop")


@pytest.fixture(scope="session")
def shops(tmp_path_factory):
    """Map each shop dataset name to the directory containing its tables."""
    folders = {name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")}
    write_tables(folders["awkward"], generate_edge_case_tables())
    write_tables(folders["empty"], {})
    return {"sample": Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", **folders}


@pytest.fixture(scope="session")
def running_trials(request, shared_session, shops, tmp_path_factory):
    """Run the trials of all selected tests concurrently, since query planning dominates run time on small tables."""
    selected_trials = (
        item.callspec.params["outcome"]
        for item in request.session.items
        if "outcome" in item.fixturenames
    )
    # PySpark starts the Py4J callback server on first use, which is not thread-safe, so trigger it up front.
    ProgressLog(create_scratch_folder(shared_session), PROGRESS_SCHEMA).close()
    pool = ThreadPoolExecutor(4)
    started_queries = defaultdict(list)
    original_start = Run._start

    def start_and_track(config, session, writer):
        started_queries[session].append(original_start(config, session, writer))
        return started_queries[session][-1]

    def submit(trial):
        session = shared_session.newSession()
        return pool.submit(
            trial.run,
            session,
            shops[trial.shop],
            tmp_path_factory.mktemp("work"),
            started_queries[session],
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Run, "_start", start_and_track)
        yield {trial: submit(trial) for trial in dict.fromkeys(selected_trials)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, running_trials):
    return running_trials[request.param].result()
