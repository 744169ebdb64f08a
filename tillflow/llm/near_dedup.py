"""Near-duplicate detection using LSH banding over HyperMinHash sketches, verified against the full shingle sets.

1. Sketch every document. Documents with identical shingle sets are represented by the one with the smallest id.
2. Split the registers into bands. Representatives that share a band form a bucket, and buckets with the same minimum
   id (``leader``) form a candidate group.
3. Partition each group into bounded-size blocks. Each task estimates similarities within a block from the sketches,
   verifies the candidates, and emits at most one edge per document instead of all pairs. A few anchor documents are
   replicated to every block of their group, which connects a large cluster of near-duplicates in linear time.
4. Compute connected components from the edges.
5. In a multi-block group (``crowds`` in the code), documents outside the largest component may still have a match in
   another block. Those with too many unique shingles are pruned. The rest are compared exactly against the whole
   group, in large blocks, so no candidate is lost. This is the only superlinear step.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillflow.llm.components import find_connected_components
from tillflow.llm.documents import (
    deduplicate_documents,
    document_key,
    filter_documents_by_keys,
    text_or_empty,
)
from tillflow.llm.hyperminhash import BUCKETS, REGISTER_BYTES, choose_band_width
from tillflow.llm.tiles import SimilarityThreshold
from tillflow.session import get_shuffle_partitions
from tillflow.storage import (
    coalesce_by_input_size,
    materialize,
    scratch_tables,
    estimate_partition_count,
)

# Allowed probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-5
BLOCK_TEXTS = 128
# Exact comparison of two blocks is a matrix product, which is efficient with this many times more documents.
LARGE_BLOCK_FACTOR = 16
BLOCK_BYTES = 4 * 1024 * 1024
TEXTS_PER_ANCHOR = 8

_SKETCH_SCHEMA = "key string, doc_id long, n_bytes int, n_shingles long, set_digest binary, registers binary"


def find_near_duplicates(
    documents: DataFrame,
    threshold: SimilarityThreshold = SimilarityThreshold(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept, key) per row. A component's id is its minimum ``doc_id``.

    Text is split on ASCII whitespace, A to Z are lowercased, and nothing is truncated. A text shorter than one
    shingle yields a single shingle of all its words. ``kept`` is true when ``doc_id`` equals ``component_id``.

    Texts that are null or have no words never match. Nor do rows with a null id, which are kept with a null component.
    Duplicate rows get identical results, and different texts sharing an id may merge their components. Other columns
    are ignored, and empty input gives an empty result. ``key`` is the row's ``document_key``.
    """
    input_df = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with scratch_tables(documents.sparkSession) as write_scratch:

        def store(df: DataFrame) -> DataFrame:
            return write_scratch(coalesce_by_input_size(df))

        keyed = input_df.select(
            document_key().alias("key"),
            "doc_id",
            octet_length("text").alias("n_bytes"),
            "text",
        )
        sketches = store(keyed.mapInArrow(threshold.sketch_batches, _SKETCH_SCHEMA))
        first_doc = F.min(
            struct("doc_id", "key", "n_bytes", "n_shingles", "registers")
        ).alias("first")
        representatives = store(
            sketches.filter(is_matchable)
            .groupBy("set_digest")
            .agg(first_doc)
            .select("set_digest", "first.*")
        )

        components = _Search.of(
            input_df, representatives, threshold, block_texts, store
        ).components()
        component_lookup = _with_component(representatives, components).select(
            "set_digest", "component"
        )
        component = when(is_matchable, col("component")).otherwise(col("doc_id"))
        is_kept = component.eqNullSafe(col("doc_id")).alias("kept")
        joined = coalesce_by_input_size(
            sketches.join(component_lookup, "set_digest", "left")
        )
        return materialize(
            joined.select(
                "doc_id", "n_shingles", component.alias("component_id"), is_kept, "key"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Return the rows ``find_near_duplicates`` keeps, deduplicated, with all input columns regardless of name."""
    return filter_documents_by_keys(
        documents,
        find_near_duplicates(documents, threshold)
        .filter("kept")
        .select("key")
        .distinct(),
    )


def _group_members(
    representatives: DataFrame, band_width: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return distinct (leader, doc_id) for representatives that collide in a band of ``band_width`` registers."""
    band_bytes = band_width * REGISTER_BYTES
    band_hashes = (
        xxhash64(lit(n), substring("registers", 1 + n * band_bytes, band_bytes))
        for n in range(BUCKETS // band_width)
    )
    bands = representatives.select("doc_id", explode(array(*band_hashes)).alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    return (
        bands.join(store(buckets.filter("members > 1")), "band")
        .select("leader", "doc_id")
        .distinct()
    )


@dataclass(frozen=True)
class _Search:
    """Similarity search over ``members`` (leader, doc_id, n_bytes, n_shingles), with ``texts`` stored separately."""

    members: DataFrame
    texts: DataFrame
    resemblance: SimilarityThreshold
    block_texts: int
    store: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        representatives: DataFrame,
        threshold: SimilarityThreshold,
        block_texts: int,
        store: Callable[[DataFrame], DataFrame],
    ) -> "_Search":
        grouped = _group_members(
            representatives,
            choose_band_width(threshold.percent / 100, FALSE_NEGATIVE_RATE),
            store,
        )
        members = store(
            grouped.join(
                representatives.select("doc_id", "key", "n_bytes", "n_shingles"),
                "doc_id",
            )
        )
        texts = store(
            deduplicate_documents(documents)
            .join(members, "key", "left_semi")
            .select("row.*")
        )
        return cls(members.drop("key"), texts, threshold, block_texts, store)

    def components(self) -> DataFrame:
        """Return (node, smallest) from ``find_connected_components`` for all similar pairs within the groups."""
        group_sizes = self.members.groupBy("leader").agg(
            ceil(_load(self.block_texts)).alias("blocks"),
            F.min("n_shingles").alias("smallest_set"),
        )
        crowds = self.store(group_sizes.filter("blocks > 1"))
        components = find_connected_components(self._within_blocks(crowds), self.store)
        if crowds.isEmpty():
            return components
        cross_block_edges = self._across_blocks(
            self._possible_partners(crowds, components)
        )
        return (
            components
            if cross_block_edges.isEmpty()
            else find_connected_components(
                cross_block_edges.union(components), self.store
            )
        )

    def _within_blocks(self, crowds: DataFrame) -> DataFrame:
        num_blocks = coalesce("blocks", lit(1))
        is_anchor = pmod(F.hash("leader", "doc_id"), TEXTS_PER_ANCHOR * num_blocks) == 0
        block_ids = when(is_anchor, sequence(lit(0), num_blocks - 1)).otherwise(
            array(_hash_to_block(num_blocks))
        )
        assignments = self.members.join(crowds, "leader", "left").select(
            "leader", "doc_id", explode(block_ids).alias("tile")
        )
        return self._link_tiles(assignments, self.resemblance.link_block)

    def _possible_partners(self, crowds: DataFrame, components: DataFrame) -> DataFrame:
        """Return (leader, doc_id, n_bytes, component) for multi-block groups, pruning members that cannot match.

        A document's overlap is bounded by its non-unique shingles, and any match is at least as large as the group's
        smallest set. This bound prunes documents that only share a passage, in linear time.

        Many bands yield nearly the same group, so each group is merged under the minimum leader of any of its members.
        """
        members = self.members.join(crowds, "leader")
        batch_id_ranges = self.texts.join(members, "doc_id", "left_semi").mapInArrow(
            self.resemblance.shingle_owners, "shingle long, first long, last long"
        )
        id_ranges = batch_id_ranges.groupBy("shingle").agg(
            F.min("first").alias("doc_id"), F.max("last").alias("last")
        )
        unique_counts = (
            id_ranges.filter("doc_id = last")
            .groupBy("doc_id")
            .agg(count("*").alias("own"))
        )
        num_unique = coalesce("own", lit(0))
        max_overlap = col("n_shingles") - num_unique
        can_match = 100 * max_overlap >= self.resemblance.percent * (
            num_unique + greatest("smallest_set", max_overlap)
        )
        candidates = _with_component(
            members.join(unique_counts, "doc_id", "left").filter(can_match), components
        )

        candidates = self.store(
            candidates.withColumn(
                "first", F.min("leader").over(Window.partitionBy("doc_id"))
            )
        )
        merged = candidates.join(
            self.store(candidates.groupBy("leader").agg(F.min("first").alias("crowd"))),
            "leader",
        )
        return self.store(
            merged.select(
                col("crowd").alias("leader"), "doc_id", "n_bytes", "component"
            ).distinct()
        )

    def _across_blocks(self, candidates: DataFrame) -> DataFrame:
        """Compare all block pairs in each group, skipping pairs within its largest component (``core``)."""
        target_blocks = math.isqrt(get_shuffle_partitions(candidates.sparkSession))

        def count_blocks(load: Column) -> Column:
            """Return the block count, using larger blocks only once there are enough tiles for full parallelism."""
            return ceil(
                greatest(load, least(load * LARGE_BLOCK_FACTOR, lit(target_blocks)))
            )

        component_loads = candidates.groupBy("leader", "component").agg(
            _load(self.block_texts * LARGE_BLOCK_FACTOR).alias("load")
        )
        group_stats = component_loads.groupBy("leader").agg(
            max_by("component", "load").alias("core"),
            count_blocks(F.sum("load") - F.max("load")).alias("outer_blocks"),
            count_blocks(F.max("load")).alias("core_blocks"),
        )
        in_core = col("component") == col("core")
        num_outer = col("outer_blocks")
        num_core = col("core_blocks")
        block = when(in_core, num_outer + _hash_to_block(num_core)).otherwise(
            _hash_to_block(num_outer)
        )
        other_block = col("other")
        other_blocks = sequence(
            lit(0), when(in_core, num_outer).otherwise(num_outer + num_core) - 1
        )
        block_pairs = candidates.join(
            self.store(group_stats.filter(num_outer > 0)), "leader"
        ).withColumn("other", explode(other_blocks))
        tile_id = (
            greatest(block, other_block) * num_outer + least(block, other_block)
        ).alias("tile")
        side_flags = (
            (block <= other_block).alias("is_left"),
            (block >= other_block).alias("is_right"),
        )
        assignments = block_pairs.select(
            "leader", "doc_id", "component", tile_id, *side_flags
        )
        return self._link_tiles(assignments, self.resemblance.link_two_blocks)

    def _link_tiles(
        self, assignments: DataFrame, find_edges: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        # Assign a group's tiles to consecutive partitions. Hash partitioning would put several in the same task.
        num_partitions = estimate_partition_count(self.texts)
        partition_id = pmod(F.hash("leader") + col("tile"), lit(num_partitions)).cast(
            "int"
        )
        partitioned = (
            assignments.join(self.texts, "doc_id")
            .withColumn("task", partition_id)
            .repartitionById(num_partitions, "task")
        )
        tiles = partitioned.groupBy("task", "leader", "tile")
        return self.store(
            tiles.applyInArrow(lambda tile: find_edges(tile), "high long, low long")
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _load(block_texts: int) -> Column:
    """Aggregate the fractional block count, with blocks capped at ``block_texts`` documents or BLOCK_BYTES."""
    return F.sum(greatest(col("n_bytes") / BLOCK_BYTES, lit(1 / block_texts)))


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), num_blocks)
