"""Map-side deduplication, so that a burst of resent records does not overload a single task after a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from tillflow.functions.totals import sum_counts


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows of a batch DataFrame, with each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def weighted_count_if(condition: Column) -> Column:
    """Count the original rows that match ``condition`` when aggregating the output of ``deduplicate_with_counts``."""
    return sum_counts(when(condition, col("copies")))


def deduplicate_within_arrow_batches(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by non-null key within each Arrow batch (10,000 rows by default).

    Streaming ``dropDuplicates`` shuffles every row, and Spark allows no aggregation before it. This function
    reduces its input without a shuffle or state, and keeps at least one row per key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(keys.drop_null().unique(), keys))
            if keys.null_count:
                yield batch.filter(keys.is_null())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
