"""Replay stored records as a streaming backlog with a maximum number of records per batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.functions.times import floor_div
from tillflow.operators.running import with_row_number
from tillflow.schemas import PARTITION_COLUMNS
from tillflow.sources.replay import write_slices
from tillflow.storage import scratch_tables


@dataclass(frozen=True)
class CappedSlicing:
    """Split a ``Replay`` into slices of ``batch_cap`` records. Partitions advance proportionally, in offset order.

    Only positions are sorted. This gives each slice's offset ranges, split into buckets small enough to equi-join to
    the records. As long as the ranges can be broadcast, payloads are shuffled only once, into tasks sized by bytes.
    """

    batch_cap: int

    def __post_init__(self):
        if self.batch_cap < 1:
            raise ValueError("batch_cap must be at least 1")

    @property
    def name(self) -> str:
        return f"cap-{self.batch_cap}"

    def write(self, df: DataFrame, delivered: DataFrame | None, path: str) -> None:
        offset = col("record_offset")
        offset_bounds = (F.min(offset).alias("low"), F.max(offset).alias("high"))
        with scratch_tables(df.sparkSession) as materialize:
            partitions = materialize(df.groupBy(*PARTITION_COLUMNS).agg(*offset_bounds))
            progress = ((offset - col("low")) / (col("high") - col("low") + 1)).alias(
                "progress"
            )
            positions = df.join(partitions, list(PARTITION_COLUMNS)).select(
                progress, *PARTITION_COLUMNS, offset
            )
            numbered = with_row_number(positions, [], positions.columns, "turn")

            offset_bucket = floor_div(
                offset, max(1, self.batch_cap // max(1, partitions.count()))
            ).alias("piece")
            slice_no = floor_div(col("turn") - 1, self.batch_cap).alias("slice")
            offset_ranges = materialize(
                numbered.groupBy(*PARTITION_COLUMNS, offset_bucket, slice_no).agg(
                    *offset_bounds
                )
            )
            joined = df.select("*", offset_bucket).join(
                offset_ranges, [*PARTITION_COLUMNS, "piece"]
            )
            sliced = joined.filter(offset.between(col("low"), col("high"))).select(
                *df.columns, "slice"
            )
            write_slices(sliced, self.batch_cap, path)
