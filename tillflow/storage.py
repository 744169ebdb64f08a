"""Utilities for the cluster's shared file system, and scratch tables that survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import is_single_machine, get_shuffle_partitions

FILE_BYTES = 16 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024
# Spark's default size estimate for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1

_scratch_made: list["Location"] = []
_scoped_scratch_folders: ContextVar[list["Location"]] = ContextVar("made_in_block")


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self._hadoop_path.getParent().toString())

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid a JVM round trip per entry.
        jvm = self.spark._jvm
        entries = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def numbers(self, partition_column: str) -> list[int]:
        """Return the integer values of the ``<partition_column>=N`` subdirectories in ascending order."""
        prefix = f"{partition_column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def make_folder(self) -> "Location":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, target: "Location") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create_once(self, write_fn: Callable[[str], None]) -> None:
        """Create this directory with ``write_fn(path)``, unless it already exists.

        Data is written to a hidden staging directory and then renamed, so the target is either absent or
        complete, failed attempts are safe to retry, and nothing is overwritten.
        """
        if not self.exists():
            self._draft(write_fn).move_to(self)

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Rewrite this directory with ``write_fn(path)``, archiving the old contents once the write completes."""
        staging_dir = self._draft(write_fn)
        self.retire()
        staging_dir.move_to(self)

    def retire(self) -> None:
        """Archive this directory, if it exists, under the sibling ``_retired`` directory, which readers ignore."""
        if self.exists():
            self.move_to(
                (self.parent / "_retired").make_folder()
                / f"{uuid.uuid4().hex}-{self._hadoop_path.getName()}"
            )

    def remember(self, compute_fn: Callable[[], Any]) -> Any:
        """Return the small JSON value stored in this directory, computing and persisting it on the first call."""
        self.create_once(
            lambda path: Location(self.spark, f"{path}/value").write_bytes(
                json.dumps(compute_fn()).encode()
            )
        )
        return json.loads((self / "value").read_bytes())

    def _draft(self, write_fn: Callable[[str], None]) -> "Location":
        staging_dir = self.parent / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging_dir.path)
        return staging_dir


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names. Only on a single machine may it be unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not is_single_machine(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return Location(spark, spark.sparkContext.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a uniquely named scratch directory under the shared directory."""
    scratch_dir = (
        get_shared_folder(spark) / f"tillflow-{uuid.uuid4().hex}"
    ).make_folder()
    _scratch_made.append(scratch_dir)
    _scoped_scratch_folders.get([]).append(scratch_dir)
    return scratch_dir


def resolve_work_folder(spark: SparkSession, path: str | None) -> Location:
    """Return the directory for a job's outputs and checkpoints: ``path`` if given, else a new scratch directory."""
    return Location(spark, path) if path else create_scratch_folder(spark)


def remove_scratch_folder(scratch_dir: Location) -> None:
    """Delete a directory that this process created with ``create_scratch_folder``. Ignore any other directory."""
    if scratch_dir in _scratch_made:
        _scratch_made.remove(scratch_dir)
        scratch_dir._file_system.delete(scratch_dir._hadoop_path, True)


def clear_scratch() -> None:
    """Delete all scratch directories created by this process. DataFrames that read from them become unusable."""
    for scratch_dir in list(_scratch_made):
        remove_scratch_folder(scratch_dir)


@contextmanager
def own_scratch() -> Iterator[None]:
    """Track the scratch directories that this thread creates inside the block, and delete them on exit."""
    created_dirs: list[Location] = []
    token = _scoped_scratch_folders.set(created_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch_dir in created_dirs:
            remove_scratch_folder(scratch_dir)


def coalesce_by_input_size(frame: DataFrame) -> DataFrame:
    """Coalesce ``frame`` to at most one partition per FILE_BYTES of input or one per core, whichever is more.

    This keeps small results from being written as many tiny files when AQE does not coalesce partitions.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.coalesce(
        min(
            max(num_cores, 1 + sum(_estimate_table_sizes(frame)) // FILE_BYTES),
            2**31 - 1,
        )
    )


def estimate_partition_count(frame: DataFrame) -> int:
    """Estimate one partition per TASK_BYTES of input, with the session's shuffle partition count as the minimum.

    Use this for shuffles with a fixed partition count, which AQE neither coalesces nor splits.
    """
    known_bytes = sum(
        size for size in _estimate_table_sizes(frame) if size < _UNKNOWN_BYTES
    )
    return max(
        get_shuffle_partitions(frame.sparkSession), 1 + known_bytes // TASK_BYTES
    )


def _estimate_table_sizes(frame: DataFrame) -> list[int]:
    leaf_nodes = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    ]


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the result accurate size statistics.
    """
    return _write_and_read_back(
        frame, create_scratch_folder(frame.sparkSession) / "rows"
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes intermediate results to scratch tables, which are deleted on exit."""
    scratch_dir = create_scratch_folder(spark)
    try:
        yield lambda frame: _write_and_read_back(frame, scratch_dir / uuid.uuid4().hex)
    finally:
        remove_scratch_folder(scratch_dir)


def _write_and_read_back(frame: DataFrame, table: Location) -> DataFrame:
    frame.write.parquet(table.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(table.path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
