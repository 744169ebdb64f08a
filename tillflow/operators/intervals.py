"""Interval joins and range aggregates by key and event time.

Time is bucketed into slots of roughly the interval length, and the slot is added to the shuffle key. This spreads a
hot key over as many tasks as it has slots, and each event is only compared with events in two or three slots.
Only ``IntervalJoin`` produces pairs; the other operators run in linear time regardless of key density.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    window,
    window_time,
    xxhash64,
)

from tillflow.functions.arrays import is_in_values
from tillflow.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    add_seconds,
    time_bucket,
)

# The join replicates rows whose interval overlaps the previous slot: one row in four, at four intervals per slot.
JOIN_SLOT_INTERVALS = 4
HOT_CELL_SALT_BUCKETS = 256


@dataclass(frozen=True)
class HotCells:
    """Salting configuration for cells in which the first or second side of a join has too many rows for one task.

    A cell is a (join key, time slot) pair. A burst of resent records or a shared account can make a cell hot.

    first, second: hashes of individual hot cells, detected in stored records.
    first_ids, second_ids: IDs known in advance to be hot. Every cell whose key contains one is salted.
    salts: the number of salt buckets per hot cell. The other side's rows in that cell are replicated to each bucket.
    """

    first: tuple[int, ...] = ()
    second: tuple[int, ...] = ()
    first_ids: tuple[str, ...] = ()
    second_ids: tuple[str, ...] = ()
    salts: int = HOT_CELL_SALT_BUCKETS

    def __bool__(self) -> bool:
        return any((self.first, self.second, self.first_ids, self.second_ids))


NO_HOT_CELLS = HotCells()


@dataclass(frozen=True)
class IntervalJoin:
    """An inner join on equal, non-null keys where the ``second`` row occurs 0 to ``seconds`` after the ``first``.

    ``times`` names each side's timestamp column. The sides must share no column names other than the keys. If both
    are streams with a watermark on those timestamps, Spark evicts a row from state once it can no longer match.
    """

    first: DataFrame
    second: DataFrame
    keys: Sequence[str]
    times: tuple[str, str]
    seconds: int

    def pairs(self, hot_cells: HotCells = NO_HOT_CELLS) -> DataFrame:
        """Return each matching pair exactly once.

        ``hot_cells`` only affects partitioning, but it must not change across restarts of a streaming query.
        """
        left, right = self._with_slots()
        join_keys = [*self.keys, "_slot"]
        if hot_cells:
            left = _with_salts(left, "first", self.keys, col("_slot"), hot_cells)
            right = _with_salts(right, "second", self.keys, col("_slot"), hot_cells)
            join_keys.append("_salt")
        first_time, second_time = map(col, self.times)
        in_interval = (second_time >= first_time) & (
            second_time <= add_seconds(first_time, self.seconds)
        )
        return left.join(right, join_keys).filter(in_interval).drop("_slot", "_salt")

    def crowds(self, min_rows: int) -> HotCells:
        """Find the cells with at least ``min_rows`` rows and assign each to its larger side. Batch inputs only."""
        left, right = (
            side.select(*self.keys, "_slot").dropna() for side in self._with_slots()
        )
        combined = left.withColumn("lead", lit(1)).union(
            right.withColumn("lead", lit(-1))
        )
        cell_counts = combined.groupBy(xxhash64(*left.columns).alias("cell")).agg(
            count("*").alias("rows"), (F.sum("lead") > 0).alias("in_first")
        )
        cells = cell_counts.filter(col("rows") >= min_rows).collect()
        return HotCells(
            *(
                tuple(row.cell for row in cells if row.in_first == is_first)
                for is_first in (True, False)
            )
        )

    def _with_slots(self) -> tuple[DataFrame, DataFrame]:
        first_time, second_time = map(col, self.times)
        slot_width = JOIN_SLOT_INTERVALS * max(self.seconds, 1)
        slots = sequence(
            time_bucket(add_seconds(second_time, -self.seconds), slot_width),
            time_bucket(second_time, slot_width),
        )
        return (
            self.first.withColumn("_slot", time_bucket(first_time, slot_width)),
            self.second.withColumn("_slot", explode(slots)),
        )


def _with_salts(
    df: DataFrame, side: str, keys: Sequence[str], slot: Column, hot_cells: HotCells
) -> DataFrame:
    """Salt the rows in this side's hot cells, and replicate rows in the other side's hot cells to every salt bucket."""

    def is_hot(cell_hashes: Sequence[int], ids: Sequence[str]) -> Column:
        return reduce(
            or_,
            (col(key).isin(*ids) for key in keys),
            is_in_values("_cell", cell_hashes),
        )

    in_first = is_hot(hot_cells.first, hot_cells.first_ids)
    in_second = is_hot(hot_cells.second, hot_cells.second_ids)
    skewed_side = when(in_first, "first").when(in_second, "second")
    salts = (
        when(skewed_side.isNull(), array(lit(0)))
        .when(
            skewed_side == side, array(pmod(F.hash(*df.columns), lit(hot_cells.salts)))
        )
        .otherwise(sequence(lit(0), lit(hot_cells.salts - 1)))
    )
    return (
        df.withColumn("_cell", xxhash64(*keys, slot))
        .withColumn("_salt", explode(salts))
        .drop("_cell")
    )


def with_followed_flag(
    events: DataFrame,
    follow_ups: DataFrame,
    keys: Sequence[str],
    seconds: int,
    hot_cells: HotCells = NO_HOT_CELLS,
) -> DataFrame:
    """Add ``followed``: whether a follow-up with equal, non-null keys occurs 0 to ``seconds`` after the event.

    Only the last follow-up in the event's slot and the first in the next slot can affect the result. Follow-ups
    are pre-aggregated to those two timestamps, so each event joins at most one row. On streams with a watermark
    on event_time, an event is emitted once its result is final. ``hot_cells`` are those of an ``IntervalJoin``
    over the same two inputs.
    """
    event_time = col("event_time")
    in_first_half = event_time < add_seconds(col("window.start"), seconds)
    boundaries = (
        follow_ups.dropna(subset=list(keys))
        .select(
            *keys,
            event_time,
            window(event_time, f"{2 * seconds} seconds", f"{seconds} seconds"),
        )
        .groupBy(*keys, "window")
        .agg(
            F.max(when(in_first_half, event_time)).alias("_last"),
            F.min(when(~in_first_half, event_time)).alias("_next"),
        )
        .select(
            *(col(key).alias(f"_{key}") for key in keys),
            time_bucket("window.start", seconds).alias("_slot"),
            window_time("window").alias("_complete_at"),
            "_last",
            "_next",
        )
    )
    join_conditions = [
        *(col(key) == col(f"_{key}") for key in keys),
        time_bucket(event_time, seconds) == col("_slot"),
        # Slot equality implies these two bounds, but a stream-stream join needs them to evict state.
        col("_complete_at") >= event_time,
        col("_complete_at") <= add_seconds(event_time, 2 * seconds),
    ]
    is_followed = (col("_last") >= event_time) | (
        col("_next") <= add_seconds(event_time, seconds)
    )
    output_cols = [*events.columns, coalesce(is_followed, lit(False)).alias("followed")]
    if hot_cells := replace(hot_cells, second=(), second_ids=()):
        events = _with_salts(
            events,
            "first",
            keys,
            time_bucket(event_time, JOIN_SLOT_INTERVALS * seconds),
            hot_cells,
        )
        boundary_keys = [f"_{key}" for key in keys]
        slot = floor_div(col("_slot"), JOIN_SLOT_INTERVALS)
        boundaries = _with_salts(
            boundaries, "second", boundary_keys, slot, hot_cells
        ).withColumnRenamed("_salt", "_edge_salt")
        join_conditions.append(col("_salt") == col("_edge_salt"))
    return events.join(boundaries, join_conditions, "left").select(*output_cols)


@dataclass(frozen=True)
class RangeMeasure:
    """An aggregate over rows matching ``where``, from ``before`` seconds before a row to ``after`` seconds after it.

    The result is the sum of their ``copies`` or, if ``latest`` is given, that expression's value for the most
    recent row. Ties resolve to the greatest value.
    """

    where: Column
    before: int = 0
    after: int = 0
    latest: Column | None = None


def with_range_measures(
    events: DataFrame, keys: Sequence[str], measures: Mapping[str, RangeMeasure]
) -> DataFrame:
    """Add event-time range aggregates over rows with equal, non-null keys to a batch DataFrame.

    The input needs a ``copies`` column, as produced by ``deduplicate_with_counts``, because slots cannot split events
    with the same timestamp. All measures share one shuffle and one sort. Each count is the difference of two running
    counts, since a sliding window frame would be recomputed for every row.
    """
    slot_width = (
        max(1, *(max(measure.before, measure.after) for measure in measures.values()))
        * MICROS_PER_SECOND
    )
    is_valid = reduce(and_, (col(name).isNotNull() for name in (*keys, "event_time")))
    micros = col("_micros")

    def get_max_span(direction: str) -> Column:
        spans = (
            when(measure.where, getattr(measure, direction) * MICROS_PER_SECOND)
            for measure in measures.values()
        )
        return greatest(lit(0), *spans)

    # Replicate each row into the adjacent slots whose aggregates may include it.
    slots = sequence(
        floor_div(micros - get_max_span("after"), slot_width),
        floor_div(micros + get_max_span("before"), slot_width),
    )
    timeline = events.withColumn("_micros", unix_micros("event_time")).withColumn(
        "_slot", explode_outer(slots)
    )
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(micros)

    def evaluate(measure: RangeMeasure) -> Column:
        is_match = is_valid & measure.where
        through_end = slot_window.rangeBetween(
            Window.unboundedPreceding, measure.after * MICROS_PER_SECOND
        )
        before_start = slot_window.rangeBetween(
            Window.unboundedPreceding, -measure.before * MICROS_PER_SECOND - 1
        )
        weighted_count = F.sum(when(is_match, col("copies")).otherwise(0))
        range_count = weighted_count.over(through_end) - coalesce(
            weighted_count.over(before_start), lit(0)
        )
        if measure.latest is None:
            return range_count
        latest = F.max(
            when(is_match, struct(micros, measure.latest.alias("value")))
        ).over(through_end)
        return when(range_count > 0, latest["value"])

    with_measures = timeline.withColumns(
        {name: evaluate(measure) for name, measure in measures.items()}
    )
    return with_measures.filter(
        col("_slot").eqNullSafe(floor_div(micros, slot_width))
    ).drop("_micros", "_slot")
