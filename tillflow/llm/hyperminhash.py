"""Vectorized HyperMinHash sketches (Yu and Weber, 2017) of shingle sets.

The leading bits of a hash select a bucket. The bucket's register stores its minimum hash as a compact floating-point
number: the count of leading zeros, and a few mantissa bits after the first set bit. A register of 0 is empty.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.batches import Ragged, mix64, hash_shingles, encode_utf8, hash_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_BYTES = 2

# The lower bound of each power-of-two interval below 1, which is also the interval's width.
_ORDERS = 0.5 ** np.arange(1, 41)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing."""
    shingles = hash_shingles(
        hash_words(encode_utf8(pc.ascii_lower(texts))), shingle_size
    )
    for row_hashes in shingles.parts():
        row_hashes.sort()
    row_indices = shingles.owners()
    is_first = _differs_from_previous(shingles.values) | _differs_from_previous(
        row_indices
    )
    return Ragged.of_sizes(
        shingles.values[is_first],
        np.bincount(row_indices[is_first], minlength=len(texts)),
    )


def sketch(shingle_sets: Ragged) -> np.ndarray:
    """Build one row of BUCKETS registers for each set returned by ``build_shingle_sets``."""
    register_indices = shingle_sets.owners() * BUCKETS + (
        shingle_sets.values >> (64 - BUCKET_BITS)
    ).view(np.int64)
    is_bucket_min = _differs_from_previous(register_indices)
    fraction, exponent = np.frexp(
        ((shingle_sets.values[is_bucket_min] << BUCKET_BITS >> 11) | 1) * 2.0**-53
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(shingle_sets.offsets) - 1, BUCKETS), "<u2")
    registers.ravel()[register_indices[is_bucket_min]] = (
        1 - exponent
    ) << MANTISSA_BITS | mantissa
    return registers


def densify(registers: np.ndarray) -> np.ndarray:
    """Return the sketches with every empty register filled from another bucket (Shrivastava, 2017).

    Each bucket probes the others in its own fixed pseudorandom order. Two short texts then match in a register as
    often as two long texts of the same similarity, rather than just because both registers are empty.
    """
    probe_order = (
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in probe_order:
        if not len(rows):
            break
        densified[rows, buckets] = probed_values = registers[
            rows, probe_buckets[buckets]
        ]
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return densified


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false negative rate at ``similarity`` is within the limit."""
    valid_widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - similarity**width) ** (BUCKETS // width) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint, non-empty sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. This integrates the product of the two densities
    over each power-of-two interval, weighted by the width of a mantissa step in that interval.
    """
    rate = (size + other_sizes[:, None]) / BUCKETS
    interval_mass = np.exp(-rate * _ORDERS) - np.exp(-2 * rate * _ORDERS)
    return (
        size
        * other_sizes
        / (size + other_sizes)
        * (interval_mass @ _ORDERS)
        / (1 << MANTISSA_BITS)
    )


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the collision-corrected Jaccard similarity of the ``query`` sketch to each candidate sketch.

    Return the estimates and the number of buckets that are non-empty in either sketch of each pair.
    """
    matches = ((candidates == query) & (query != 0)).sum(axis=1)
    num_occupied = ((candidates | query) != 0).sum(axis=1)
    return (
        np.maximum(matches - expected_collisions(query_size, candidate_sizes), 0)
        / num_occupied,
        num_occupied,
    )


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
