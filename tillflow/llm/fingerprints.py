"""Column expressions for fingerprinting documents with scaled sketches (Broder, 1997; Irber et al., 2022).

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. It grows with its text, and all
sketches sample the same shingles. Unlike fixed-size sketches, they can therefore detect a paragraph inside a book.
The union of two sketches is the sketch of the union. Only compare or merge sketches built with the same parameters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillflow.functions.arrays import let
from tillflow.llm.documents import WORD_PATTERN, text_or_empty

SAMPLE_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def scaled_sketch(
    text: Column | str,
    fraction: float = SAMPLE_FRACTION,
    shingle_size: int = SHINGLE_WORDS,
) -> Column:
    """Return the sorted, distinct 63-bit shingle hashes of the lowercased text that fall below the threshold.

    A text with fewer than ``shingle_size`` words forms a single shingle. The sketch is empty if the text is null or
    has no words, and may be empty if it is short. Sketch size is unbounded for long texts.
    """
    if not 0 < fraction <= 1 or shingle_size < 1:
        raise ValueError(
            "fraction must be above 0 and at most 1, and shingles need at least one word"
        )
    max_hash = int(fraction * 2**63) - 1

    def sample_shingle_hashes(word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*(get(word_hashes, start + i) for i in range(shingle_size))), 1
            )

        hashes = transform(
            sequence(lit(0), greatest(size(word_hashes) - shingle_size, lit(0))),
            hash_shingle,
        )
        return when(
            size(word_hashes) > 0, F.filter(hashes, lambda value: value <= max_hash)
        ).otherwise(word_hashes)

    words = regexp_extract_all(lower(text_or_empty(text)), lit(WORD_PATTERN), 0)
    return sort_array(
        array_distinct(
            let(transform(words, lambda word: xxhash64(word)), sample_shingle_hashes)
        )
    )


def with_fingerprints(
    documents: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a ``sketch`` column containing the ``scaled_sketch`` of each text, without a shuffle.

    Equal texts and duplicate rows get equal sketches. An existing ``sketch`` column is replaced. All other columns
    pass through unchanged, including nulls, and empty input gives an empty result.
    """
    return documents.withColumn("sketch", scaled_sketch("text", fraction, shingle_size))


def merge(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return sort_array(array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``, regardless of relative size.

    An empty sketch is considered contained only in another empty sketch.
    """
    ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Return 1 if both sketches are empty."""
    jaccard = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(jaccard, lit(1.0))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Format the sketch as comma-separated hexadecimal values."""
    return array_join(transform(sketch, lambda value: F.hex(value)), ",")
