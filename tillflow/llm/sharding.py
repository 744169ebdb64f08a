"""Partition a corpus into bounded-size shards by extendible hashing (Fagin et al., 1979), using DataFrame operations.

Each shard holds the documents with a given hash prefix. The table starts as one bucket with an empty prefix, and a
bucket splits on the next bit only if it exceeds the byte limit. Adding documents therefore never splits a shard
that still fits. The directory maps slots (fixed-length hash prefixes) to shards; a shard with a shorter prefix spans
several slots. If a slot itself is too large, an additional tier with longer prefixes covers only that slot.

The directory is materialized as a table and never collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    explode,
    floor,
    left,
    length,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from tillflow.llm.documents import text_or_empty, with_origin_hash
from tillflow.storage import materialize, scratch_tables

SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 62
# The low hash bits come from the row's storage location. Only buckets of duplicate rows split to that depth.
ORIGIN_BITS = 22
# Extra slot bits beyond what a uniform split needs, so that one tier is usually enough.
SPARE_BITS = 3

SHARD_COLUMNS = ("shard", "depth", "shard_bytes", "oversized")


def build_shard_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES
) -> dict[int, DataFrame]:
    """Return the directory tiers keyed by slot bit length. Each has (slot, shard, depth, shard_bytes, oversized)."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    documents, origin_hash = with_origin_hash(documents)
    is_leaf = (col("bytes") <= max_bytes) | (col("lowest") == col("highest"))
    common_prefix_bits = HASH_BITS - length(
        F.bin(col("lowest").bitwiseXOR(col("highest")))
    )
    tiers, slot_bits, min_prefix_bits = {}, 0, 0
    with scratch_tables(documents.sparkSession) as store:
        pending = store(
            documents.select(
                _shard_hash(origin_hash).alias("hash"), text_size_bytes().alias("bytes")
            )
        )
        largest_slot_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
        while largest_slot_bytes is not None:
            min_depth = slot_bits
            slot_bits = min(
                min_prefix_bits
                + math.ceil(math.log2(max(largest_slot_bytes / max_bytes, 1)))
                + SPARE_BITS,
                HASH_BITS,
            )
            pending = pending.withColumn(
                "slot", shiftright("hash", HASH_BITS - slot_bits)
            )
            slots = store(
                pending.groupBy("slot").agg(*_size_and_range_aggregates("hash", "hash"))
            )
            tiers[slot_bits] = materialize(
                _map_slots_to_shards(slots, min_depth, slot_bits, is_leaf, max_bytes)
            )
            largest_slot_bytes, min_prefix_bits = (
                slots.filter(~is_leaf)
                .agg(F.max("bytes"), F.min(common_prefix_bits))
                .first()
            )
            if largest_slot_bytes is not None:
                pending = store(
                    pending.join(slots.filter(~is_leaf), "slot", "left_semi")
                )
    return tiers


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` ("s" plus the hash prefix), ``depth`` (prefix length), ``shard_bytes`` and ``oversized``.

    Sizes are measured in UTF-8 bytes of text; null or empty text counts as zero. The hash covers ``doc_id`` and text,
    so null ids, duplicate ids and duplicate texts are spread across shards. Rows that match on both are co-located
    as long as they fit. A single text over the limit gets its own shard, which is flagged ``oversized``.

    Existing columns with these names are replaced, other columns pass through, and empty input stays empty.
    """
    documents, origin_hash = with_origin_hash(documents)
    return _join_shard_directory(
        documents, origin_hash, build_shard_directory(documents, max_bytes)
    )


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write the ``assign_shards`` output to a new directory ``path``, one Parquet file per shard, and read it back."""
    documents, origin_hash = with_origin_hash(documents)
    tiers = build_shard_directory(documents, max_bytes)
    assigned = _join_shard_directory(documents, origin_hash, tiers)
    num_partitions = max(
        1, sum(tier.select("shard").distinct().count() for tier in tiers.values())
    )
    partitioned = assigned.repartitionById(
        num_partitions, _write_partition_id(num_partitions)
    )
    partitioned.sortWithinPartitions("shard", "doc_id").write.partitionBy(
        "shard"
    ).parquet(path)
    return documents.sparkSession.read.schema(assigned.schema).parquet(path)


def text_size_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long")


def _shard_hash(origin_hash: Column) -> Column:
    high_bits = shiftrightunsigned(
        xxhash64("doc_id", text_or_empty()), 64 - HASH_BITS + ORIGIN_BITS
    )
    return shiftleft(high_bits, ORIGIN_BITS) + shiftrightunsigned(
        origin_hash, 64 - ORIGIN_BITS
    )


def _write_partition_id(num_partitions: int) -> Column:
    """Partition shards by the start of their hash range. Shards of a duplicated row are assigned round-robin."""

    def parse_prefix(skipped_bits: int) -> Column:
        return conv(
            concat(lit("0"), substring("shard", 2 + skipped_bits, HASH_BITS)), 2, 10
        ).cast("long")

    base_partition = floor(parse_prefix(0) / F.pow(lit(2), "depth") * num_partitions)
    return (
        (base_partition + parse_prefix(HASH_BITS - ORIGIN_BITS)) % num_partitions
    ).cast("int")


def _join_shard_directory(
    documents: DataFrame, origin_hash: Column, tiers: dict[int, DataFrame]
) -> DataFrame:
    df = documents.drop(*SHARD_COLUMNS).select(
        struct("*").alias("row"), _shard_hash(origin_hash).alias("hash")
    )
    for bits, tier in tiers.items():
        entries = tier.select("slot", struct(*SHARD_COLUMNS).alias(f"entry_{bits}"))
        df = df.withColumn("slot", shiftright("hash", HASH_BITS - bits)).join(
            entries, "slot", "left"
        )
    entry = coalesce(*(f"entry_{bits}" for bits in tiers))
    return df.select("row.*", *(entry[name].alias(name) for name in SHARD_COLUMNS))


def _size_and_range_aggregates(min_col: str, max_col: str) -> list[Column]:
    return [
        F.sum("bytes").alias("bytes"),
        F.min(min_col).alias("lowest"),
        F.max(max_col).alias("highest"),
    ]


def _map_slots_to_shards(
    slots: DataFrame, min_depth: int, slot_bits: int, is_leaf: Column, max_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix that needs no further split. Slots with no such prefix are omitted."""
    depths = slots.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(slot_bits)))
    )
    shard_name = concat(
        lit("s"), left(lpad(F.bin("slot"), slot_bits, "0"), col("depth"))
    )
    prefixes = depths.withColumn("shard", shard_name)
    buckets = (
        prefixes.groupBy("shard")
        .agg(*_size_and_range_aggregates("lowest", "highest"))
        .filter(is_leaf)
    )
    candidates = prefixes.select("slot", "shard", "depth").join(buckets, "shard")
    shortest_prefix = F.min(
        struct("depth", "shard", col("bytes").alias("shard_bytes"))
    ).alias("bucket")
    assignments = (
        candidates.groupBy("slot").agg(shortest_prefix).select("slot", "bucket.*")
    )
    return assignments.withColumn("oversized", col("shard_bytes") > max_bytes)
