"""Sort-based exact deduplication using only DataFrame operations.

Normalized texts are range-partitioned by sampled splitters. Spark's external sort makes equal texts adjacent within a
range, and each text is compared in full with the previous one. Equality never depends on a hash alone.

A splitter can fall inside a large duplicate group, spreading it over many ranges even if its rows share one ID.
Each range emits one row for its part of such a group, and these rows are then merged, again by their full text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lag,
    lit,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillflow.functions.arrays import let
from tillflow.llm.documents import (
    WHITE_SPACE,
    document_key,
    tiebreak_key,
    text_or_empty,
    with_origin_hash,
)
from tillflow.llm.splitters import Splitters, sample_splitters
from tillflow.storage import coalesce_by_input_size, materialize

# Splitters store only this many prefix bytes to stay short. A hash of the full text orders texts with equal prefixes.
SPLITTER_BYTES = 16

# Matches any run of whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))"


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming or case folding."""
    return regexp_replace(text_or_empty(text), _IRREGULAR_WHITESPACE, " ")


def find_exact_duplicates(
    documents: DataFrame, num_ranges: int | None = None
) -> DataFrame:
    """Group by normalized text and return (doc_id, keep_id, group_size, kept, text_sha256, key) for every row.

    Exactly one row per group is marked as kept: the one with the smallest ``doc_id``, or one of them if that ID
    repeats. Null IDs sort last. Null text is treated as empty, and texts of any length are compared in full.
    Other columns are ignored, and empty input gives an empty result. ``key`` is the row's ``document_key``.
    """
    ranged_df, splitters = _assign_ranges(
        documents.select("doc_id", "text"), num_ranges, "doc_id"
    )
    runs_df = materialize(
        coalesce_by_input_size(_assign_duplicate_runs(splitters.deal(ranged_df)))
    )
    text_window = Window.partitionBy("border_content")
    merged_runs_df = runs_df.filter(col("border_content").isNotNull()).select(
        "range",
        "run",
        F.min("first").over(text_window).alias("first_of_all"),
        F.sum("run_size").over(text_window).alias("size_of_all"),
        (row_number().over(text_window.orderBy("first", "key", "range")) == 1).alias(
            "opens_group"
        ),
    )
    return runs_df.join(
        materialize(coalesce_by_input_size(merged_runs_df)), ["range", "run"], "left"
    ).select(
        "doc_id",
        coalesce("first_of_all", "first")["doc_id"].alias("keep_id"),
        coalesce("size_of_all", "run_size").alias("group_size"),
        (col("opens_run") & coalesce("opens_group", lit(True))).alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_duplicates(
    documents: DataFrame, num_ranges: int | None = None
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged regardless of their names.

    Full rows go through the sort, so each text is shuffled once. Group sizes are not needed here, so a group that
    spans a range boundary is sorted and deduplicated map-side, and only one of its rows per task is shuffled.
    """
    ranged_df, splitters = _assign_ranges(
        documents, num_ranges, struct("*").alias("row")
    )
    interior_df = splitters.deal(ranged_df.filter(~col("at_border")).drop("content"))
    return _keep_first_per_text(interior_df, "range").union(
        _keep_first_per_text(ranged_df.filter("at_border"))
    )


def _normalized_bytes(text: str = "text") -> Column:
    return normalize_whitespace(text).cast("binary")


def _text_place(content: Column) -> Column:
    prefix = rpad(F.hex(substring(content, 1, SPLITTER_BYTES)), 2 * SPLITTER_BYTES, "0")
    return concat(prefix, lpad(F.hex(xxhash64(content)), 16, "0"))


def _assign_ranges(
    documents: DataFrame, num_ranges: int | None, payload: Column | str
) -> tuple[DataFrame, Splitters]:
    """Return (payload, key, content, range, at_border) for every row, along with the splitters.

    Only texts on a range boundary can have duplicates in other ranges.
    """
    documents, origin_hash = with_origin_hash(documents)
    salt = F.hex(F.hash(origin_hash))
    splitters = sample_splitters(
        documents, concat(_text_place(_normalized_bytes()), salt), num_ranges
    )

    def locate_range(sort_key: Column) -> Column:
        def with_boundary_flag(range_id: Column) -> Column:
            at_lower, at_upper = (
                splitters.at(index).startswith(sort_key)
                for index in (range_id - 1, range_id)
            )
            return struct(
                range_id.alias("range"),
                (at_lower | at_upper).eqNullSafe(True).alias("at_border"),
            )

        return let(splitters.range_of(concat(sort_key, "salt")), with_boundary_flag)

    salted_df = documents.select(
        payload,
        document_key().alias("key"),
        _normalized_bytes().alias("content"),
        salt.alias("salt"),
    )
    # Catalyst never inlines a generator into a filter, so each text is normalized once regardless of later filters.
    range_info = inline(transform(array(_text_place(col("content"))), locate_range))
    return salted_df.select("*", range_info).drop("salt"), splitters


def _keep_first_per_text(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep the first row for each normalized text within ``partition_cols``.

    Spark applies this window limit by sorting and comparing adjacent rows, before the shuffle as well as after it,
    so no group is buffered.
    """
    window = Window.partitionBy(*partition_cols, "content").orderBy(
        asc_nulls_last("row.doc_id"), "key", tiebreak_key()
    )
    ranked_df = df.withColumn("content", _normalized_bytes("row.text")).withColumn(
        "place", row_number().over(window)
    )
    return ranked_df.filter("place = 1").select("row.*")


def _assign_duplicate_runs(df: DataFrame) -> DataFrame:
    """Assign each row to a run of equal texts in its range. Only runs that may cross a boundary retain their text."""
    content = col("content")
    range_window = Window.partitionBy("range").orderBy(
        "content", asc_nulls_last("doc_id"), "key"
    )
    flagged_df = df.withColumns(
        {
            "opens_run": ~lag(content).over(range_window).eqNullSafe(content),
            "position": row_number().over(range_window),
        }
    )
    border_content = when(col("opens_run") & col("at_border"), content)
    hashed_df = flagged_df.withColumns(
        {"text_sha256": sha2(content, 256), "border_content": border_content}
    )
    pruned_df = hashed_df.drop("content", "at_border")

    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run_window = Window.partitionBy("range", "run")
    id_sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id")
    return (
        pruned_df.withColumn("run", count_if("opens_run").over(cumulative_window))
        .withColumns(
            {
                "first": F.min(id_sort_key).over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
        .drop("position")
    )
