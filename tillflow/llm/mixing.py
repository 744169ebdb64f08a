"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each document's expected copy count is target / source_size. These counts are summed cumulatively within each source
and shifted by one random offset. A document is emitted once for each integer in its interval of the sum, so its copy
count is the expected count rounded up or down. Sorting documents by size makes the rounding errors cancel out:
a source deviates from its target by less than the size of its largest document.

The running sums use exact decimals and are computed in blocks with a carry, so no single task processes all of a
large source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillflow.llm.documents import document_key, with_origin_hash, word_count
from tillflow.operators.lookup import lookup
from tillflow.operators.running import (
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from tillflow.storage import materialize

_DECIMALS = 15
_DECIMAL_TYPE = f"decimal(30, {_DECIMALS})"
_ROW_KEY_COLUMNS = ["source_key", "key", "origin"]


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    sources_df = with_row_number(
        documents.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    index = ((col("place") - 1) % len(weights)).cast("int")
    return sources_df.select(
        "source", get(lit([float(weight) for weight in weights]), index).alias("weight")
    )


def build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, copies, source) for every row. Sizes are word counts.

    The budget is ``budget_share`` of the total word count, allocated according to ``weights`` (source, weight).
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to other sources.
    The plan is deterministic for the same rows and seed.

    Null or empty text has size 0, and texts of any length are counted in full. Null is treated as a regular source.
    A source with no words or no positive weight gets no copies; multiple weights for a source are summed. Ties in
    size are broken by a seeded hash. Rows with the same source, ``doc_id`` (including null) and text are sampled
    consecutively as separate rows. Other columns are ignored, and empty input gives an empty plan.
    """
    row_sizes_df = _materialize_row_sizes(*with_origin_hash(documents))
    plan_df = row_sizes_df.join(
        _compute_copy_counts(row_sizes_df, weights, budget_share, max_copies, seed),
        _ROW_KEY_COLUMNS,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to ``build_mix_plan``, with all columns unchanged regardless of their names."""
    documents, origin_hash = with_origin_hash(documents)
    copy_counts_df = _compute_copy_counts(
        _materialize_row_sizes(documents, origin_hash),
        weights,
        budget_share,
        max_copies,
        seed,
    ).filter("copies > 0")
    keyed_df = documents.select(*_identity(origin_hash), struct("*").alias("row"))
    copy_number = explode(sequence(lit(1), "copies"))
    return (
        keyed_df.join(copy_counts_df, _ROW_KEY_COLUMNS)
        .select("row", copy_number)
        .select("row.*")
    )


def with_capped_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add a capped ``target`` column to ``sources`` (source_size, weight).

    Uses water-filling: the number of words per unit of weight is raised until the budget is met or all weighted
    sources are capped.
    """
    weight = col("weight")
    cap = col("source_size") * max_copies
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        stats = sources.agg(
            count_if(is_capped).alias("capped"),
            (
                budget_share * F.sum("source_size")
                - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("open_words"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.capped <= num_capped or not stats.open_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = stats.open_words / stats.open_weight
        num_capped = stats.capped


def _source_key() -> Column:
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _identity(origin_hash: Column) -> list[Column]:
    return [_source_key(), document_key().alias("key"), origin_hash.alias("origin")]


def _materialize_row_sizes(documents: DataFrame, origin_hash: Column) -> DataFrame:
    return materialize(
        documents.select(
            "doc_id", "source", *_identity(origin_hash), word_count().alias("size")
        )
    )


def _compute_copy_counts(
    row_sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Return (source_key, key, origin, source_size, target, copies) for every materialized row."""
    source_sizes_df = row_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    weighted_df = source_sizes_df.join(
        weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight")),
        "source_key",
        "left",
    )
    sources_df = materialize(
        weighted_df.withColumn("weight", greatest("weight", lit(0.0)))
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _DECIMAL_TYPE
    )

    distinct_df = row_sizes.groupBy(*_ROW_KEY_COLUMNS).agg(F.sum("size").alias("words"))
    cumulative_df = with_running_aggregates(
        lookup(
            distinct_df,
            with_capped_targets(sources_df, budget_share, max_copies),
            ["source_key"],
        ),
        ["source_key"],
        ["words", xxhash64(lit(seed), "key"), "key", "origin"],
        {"expected_so_far": running_sum(expected_copies)},
    )
    offset = (
        pmod(xxhash64(lit(seed), "source_key"), lit(10**_DECIMALS)) / 10**_DECIMALS
    ).cast(_DECIMAL_TYPE)
    interval_end = col("expected_so_far").cast(_DECIMAL_TYPE) + offset
    copies = (floor(interval_end) - floor(interval_end - expected_copies)).cast("int")
    return cumulative_df.select(
        *_ROW_KEY_COLUMNS, "source_size", "target", copies.alias("copies")
    )
