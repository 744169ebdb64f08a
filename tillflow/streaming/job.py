"""Run a streaming job, either as a backfill over a stored table or live from a topic."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.intervals import NO_HOT_CELLS, HotCells, IntervalJoin
from tillflow.schemas import TABLE_SCHEMAS
from tillflow.session import get_shuffle_partitions
from tillflow.sinks.tables import UpsertTable
from tillflow.sinks.topics import TopicSink
from tillflow.sources.replay import (
    RECORD_ID_COLUMNS,
    OrderedSlicing,
    Replay,
    SlicingStrategy,
)
from tillflow.sources.tables import read_table, stream_table, get_table_location
from tillflow.sources.topics import TopicSource
from tillflow.storage import (
    Location,
    remove_scratch_folder,
    create_scratch_folder,
    resolve_work_folder,
)
from tillflow.streaming.crowds import HOT_CELL_MIN_ROWS, find_hot_cells, pin_hot_cells
from tillflow.streaming.progress import WatermarkDropReporter
from tillflow.streaming.runtime import (
    AVAILABLE_NOW,
    ZERO_INTERVAL_TRIGGER,
    Run,
    await_all,
    stopping,
)

# Target size of the input table per state store partition.
TABLE_BYTES_PER_PARTITION = 32 * 1024 * 1024


@dataclass(frozen=True)
class Setup:
    """Input and output configuration for a streaming job.

    work_dir: the folder for outputs and checkpoints, by default a new scratch folder. Rerunning with the same folder
        resumes from the checkpoint and processes any rows added since.
    batches: split the stored table into at least this many batches, in arrival order.
    stop_after: stop after this many of those batches, leaving the rest for the next run.
    source: consume this topic instead of the stored table, until the job is stopped.
    trigger: overrides the job's default trigger for ``source``. ``available-now`` processes the backlog and stops.
    sink: where a job that writes records sends them, instead of its work_dir. Only file sinks are read back, so
        with Kafka or the console the job returns no rows.
    keep_open: the stored table will grow, so do not advance the watermark past its end. The latest results stay pending.
    crowds: the hot keys whose rows a stream join must spread across tasks. A backfill also detects hot cells automatically.
    crowd_rows: the minimum number of rows for one key in one time bucket to count as a hot cell.
    """

    work_dir: str | None = None
    batches: int | None = None
    stop_after: int | None = None
    source: TopicSource | None = None
    trigger: str | None = None
    sink: TopicSink | None = None
    keep_open: bool = False
    crowds: HotCells = NO_HOT_CELLS
    crowd_rows: int = HOT_CELL_MIN_ROWS

    def __post_init__(self):
        batch_counts = [
            count for count in (self.batches, self.stop_after) if count is not None
        ]
        if min([*batch_counts, self.crowd_rows]) < 1:
            raise ValueError("batches, stop_after and crowd_rows must be at least 1")
        if self.source and batch_counts:
            raise ValueError(
                "batches and stop_after apply to a stored table, not to a source"
            )
        if self.trigger and not self.source:
            raise ValueError("a trigger needs a source to follow")
        if (self.source or self.stop_after) and not self.work_dir:
            raise ValueError("a job that is to be resumed needs a work_dir")


# Process the whole stored table once and write the results to a scratch folder.
BACKFILL = Setup()


class StreamJob:
    """Context manager for the input, outputs and checkpoints of one streaming job.

    A job without a work_dir cannot be resumed, so any copy of its input is removed on exit.
    Counts of late rows dropped by a watermark are logged and written to the job's ``late_drops`` folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        setup: Setup,
        writes_records: bool = False,
    ):
        if setup.sink and not writes_records:
            raise ValueError(
                "this job keeps tables in its work_dir and writes no records to a sink"
            )
        self.spark = spark
        self.folder = resolve_work_folder(spark, setup.work_dir)
        self._data_dir = data_dir
        self._setup = setup
        self._inputs = (
            self.folder / "input" if setup.work_dir else create_scratch_folder(spark)
        )
        self._replay: Replay | None = None
        self._batches_left = setup.stop_after
        self._settings: dict[str, str] = {}
        self._drops = WatermarkDropReporter(self.folder / "late_drops")

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *exc_info) -> None:
        remove_scratch_folder(self._inputs)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._data_dir, name)

    def stored(self, name: str = "event_records") -> DataFrame:
        """Return the current contents of the job's input as a batch DataFrame."""
        return (
            self._setup.source.read(self.spark)
            if self._setup.source
            else self.table(name)
        )

    def delivered(self) -> DataFrame:
        """Return the raw records made available to the job's stream so far as a batch DataFrame."""
        return self._replay.source().read(self.spark) if self._replay else self.stored()

    def in_any_order(self, name: str = "event_records") -> DataFrame:
        """Return the input stream for an order-independent job. A stored table is read in place if possible."""
        config = self._setup
        # A single-file table can grow only by being rewritten, which the file stream source would not detect.
        may_be_rewritten = (
            config.work_dir
            and get_table_location(self.spark, self._data_dir, name).is_file()
        )
        if (
            config.source
            or config.batches
            or config.stop_after
            or may_be_rewritten
            or "replay" in self._inputs.names()
        ):
            return self.in_arrival_order(name, strict=False)
        self._claim_input("table")
        self._fit_state_to(name)
        return stream_table(self.spark, self._data_dir, name)

    def in_arrival_order(self, name: str = "event_records", **options) -> DataFrame:
        """Return the input stream for a watermarked job. A stored table is replayed, passing ``options`` to ``replay``."""
        if self._setup.source is None:
            return self.replay(name, **options).stream()
        self._claim_input("source")
        return self._setup.source.stream(self.spark)

    def replay(
        self,
        name: str = "event_records",
        slices: int = 2,
        close: bool = False,
        identity: Sequence[str] = RECORD_ID_COLUMNS,
        **options,
    ) -> Replay:
        """Use a replay of the stored table as the job's input. Extra ``options`` are passed to ``OrderedSlicing``."""
        slicing = OrderedSlicing(
            self._setup.batches or slices,
            close=close and not self._setup.keep_open,
            **options,
        )
        return self.replay_by(slicing, name, identity)

    def replay_by(
        self,
        slicing: SlicingStrategy,
        name: str = "event_records",
        identity: Sequence[str] = RECORD_ID_COLUMNS,
    ) -> Replay:
        if self._setup.source:
            raise ValueError(
                f"this job reads the stored table {name} and cannot follow a source"
            )
        df = self.table(name).select(*TABLE_SCHEMAS[name].names)
        self._replay = Replay(df, self._claim_input("replay"), slicing, identity)
        self._fit_state_to(name)
        # The next slice follows immediately and evicts expired state, so no-data micro-batches are unnecessary.
        self._settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        return self._replay

    def crowds(self, build_join: Callable[[DataFrame], IntervalJoin]) -> HotCells:
        """Return a join's configured hot cells, plus those a backfill detects in the raw records on its first run."""

        def detect_hot_cells() -> HotCells:
            return (
                NO_HOT_CELLS
                if self._setup.source
                else find_hot_cells(self.stored(), build_join, self._setup.crowd_rows)
            )

        return pin_hot_cells(
            self.folder / "crowds", self._setup.crowds, detect_hot_cells
        )

    def run(self, name: str = "job", pace: str = ZERO_INTERVAL_TRIGGER) -> Run:
        """Build a query config for the job's input. Each name has its own checkpoint; ``pace`` is the default live trigger."""
        if self._setup.source:
            trigger = self._setup.trigger or pace
        else:
            trigger = ZERO_INTERVAL_TRIGGER if self._replay else AVAILABLE_NOW
        return Run(
            (self.folder / "checkpoints" / name).path,
            trigger,
            settings=dict(self._settings),
        )

    def sink(self, name: str) -> TopicSink:
        """Return the sink for the named output, using the configured sink or falling back to the job's folder."""
        return (
            self._setup.sink.for_query(name)
            if self._setup.sink
            else self._own_output(name)
        )

    def feed(self, *queries: StreamingQuery, batches: int | None = None) -> None:
        """Block until the queries have processed the input. A replay advances by at most ``batches`` batches."""
        report_drops = partial(self._drops.update, queries)
        if self._replay is None:
            await_all(queries, report_drops)
        elif self._batches_left is None:
            self._replay.play(queries, batches, report_drops)
        else:
            max_batches = min(batches or self._batches_left, self._batches_left)
            self._batches_left -= self._replay.play(queries, max_batches, report_drops)

    def finish(self, query: StreamingQuery) -> None:
        """Block until the query has processed the input, then stop it."""
        with stopping(query):
            self.feed(query)

    def output(self, name: str, schema: StructType) -> DataFrame:
        """Read back the rows that the job has appended to the named output."""
        return self.sink(name).read_back(self.spark, schema)

    def append_all(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append a stream to the table ``name`` until the input ends, and return the table."""
        self.finish(self.run().to_table(df, self.folder / name, partition_by))
        return self.output(name, df.schema)

    def upsert_all(
        self, df: DataFrame, name: str, key_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into the table ``name``, and return the final table."""
        table = UpsertTable(self.folder / name, df.schema, key_columns)
        self.finish(self.run().each_batch(df, table.upsert, "update"))
        return table.read()

    def _own_output(self, name: str) -> TopicSink:
        return TopicSink(path=(self.folder / name).make_folder().path)

    def _claim_input(self, input_type: str) -> Location:
        """Pin the job to one input type and return its folder. Offsets are not compatible across input types."""
        if other_types := set(self._inputs.names()) - {input_type}:
            raise ValueError(
                f"the job in {self.folder.path} began on a {other_types.pop()} and cannot resume on a {input_type}"
            )
        return (self._inputs / input_type).make_folder()

    def _fit_state_to(self, name: str) -> None:
        """Limit shuffle partitions for small tables, since adaptive query execution cannot coalesce state partitions."""
        estimated_partitions = math.ceil(
            get_table_location(self.spark, self._data_dir, name).size()
            / TABLE_BYTES_PER_PARTITION
        )
        num_partitions = min(
            get_shuffle_partitions(self.spark),
            max(estimated_partitions, self.spark.sparkContext.defaultParallelism),
        )
        self._settings["spark.sql.shuffle.partitions"] = str(num_partitions)
