"""Running sums, minima and maxima over groups of any size, or over a whole table.

A standard window sorts each group in a single task. These operators split a group into consecutive blocks that are
scanned independently. Each block starts with an extra carry row holding the aggregate of all preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, shiftright

from tillflow.storage import cached, materialize

# A block holds up to 2^16 rows.
BLOCK_BITS = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression and an aggregate function that can also merge its own partial results."""

    value: Column
    aggregate: Callable[[str], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max)


def get_block_id(sequence_number: Column | str) -> Column:
    """Derive a row's block ID from its sequence number within the group, such as an offset."""
    return shiftright(sequence_number, BLOCK_BITS)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
    include_current: bool = True,
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, including the current row by default.

    Null is treated as a regular key value, and empty ``keys`` treats the whole table as one group. Ties in
    ``order_by`` are broken arbitrarily.

    ``block`` must be non-decreasing in the sort order, with a bounded number of rows per value. If given, the input
    is read twice and shuffled once. Otherwise, it is first sorted into a scratch table to assign evenly sized blocks.
    """
    blocks = (
        _assign_range_blocks(df, [*keys, *order_by])
        if block is None
        else df.withColumn("_block", block)
    )
    data_rows = blocks.withColumns(
        {name: measure.value for name, measure in measures.items()}
        | {"_is_row": lit(True)}
    )

    def aggregate_over(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: measure.aggregate(name).over(running_window)
            for name, measure in measures.items()
        }

    block_totals = data_rows.groupBy(*keys, "_block").agg(
        *(measure.aggregate(name).alias(name) for name, measure in measures.items())
    )
    carry_rows = block_totals.withColumns(
        aggregate_over(Window.partitionBy(*keys).orderBy("_block"), -1)
    )
    carry_rows = carry_rows.dropna(how="all", subset=list(measures)).withColumn(
        "_is_row", lit(False)
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy("_is_row", *order_by)
    return (
        data_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_over(block_window, Window.currentRow if include_current else -1)
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def _assign_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to keep them stable, even after executor loss.
    # The hash lets a boundary fall between distinct rows with the same sort key.
    with cached(df) as cached_df:
        sorted_df = cached_df.repartitionByRange(
            *order_by, F.hash(*cached_df.columns)
        ).sortWithinPartitions(*order_by)
        return materialize(
            sorted_df.withColumn("_block", get_block_id(monotonically_increasing_id()))
        )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_running_aggregates(
        df, keys, order_by, {output_col: running_sum(lit(1))}
    )
