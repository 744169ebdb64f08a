"""Range partitioning with explicit boundaries, so that computations can continue across partitions."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, get, lit, when
from pyspark.sql.types import ArrayType

from tillflow.functions.arrays import let
from tillflow.storage import estimate_partition_count

SAMPLES_PER_RANGE = 200
MAX_SAMPLES = 1_000_000
# Fewer than 20 samples per range would cause skew, so beyond this cap the ranges grow in size instead of number.
MAX_RANGES = MAX_SAMPLES // 20


@dataclass(frozen=True)
class Splitters:
    """Range boundaries as a constant, ascending array. Range n holds the keys in (boundary n - 1, boundary n]."""

    keys: Column
    count: int

    def at(self, index: Column) -> Column:
        """Return the boundary at ``index``, or null if the index is out of bounds."""
        return get(self.keys, index)

    def range_of(self, key: Column) -> Column:
        """Return the number of boundaries less than ``key``, using binary search."""
        strides = lit([1 << bit for bit in range(self.count.bit_length(), -1, -1)])

        def binary_search(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    self.at(index + stride - 1) < target, index + stride
                ).otherwise(index)

            return aggregate(strides, lit(0), advance)

        return let(key, binary_search)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` with one partition per value of its ``range`` column."""
        return df.repartitionById(self.count + 1, "range")


def sample_splitters(
    df: DataFrame, key: Column, num_ranges: int | None = None
) -> Splitters:
    """Sample boundaries that split ``df`` into ranges of similar size. ``key`` must be short and non-null.

    Collects about SAMPLES_PER_RANGE keys per range, up to MAX_SAMPLES. The boundaries are literals, so they are
    stable across task retries. By default, the number of ranges is derived from the input size.
    """
    num_ranges = num_ranges or min(estimate_partition_count(df), MAX_RANGES)
    fraction = min(
        1.0, min(SAMPLES_PER_RANGE * num_ranges, MAX_SAMPLES) / max(df.count(), 1)
    )
    sample = df.sample(fraction, seed=0).select(key.alias("key"))
    keys = sorted(row.key for row in sample.collect())
    boundaries = (
        sorted({keys[i * len(keys) // num_ranges] for i in range(1, num_ranges)})
        if keys
        else []
    )
    # A single JSON literal, constant-folded by Catalyst, avoids one JVM call per element.
    return Splitters(
        from_json(
            lit(json.dumps(boundaries)), ArrayType(sample.schema["key"].dataType)
        ),
        len(boundaries),
    )
