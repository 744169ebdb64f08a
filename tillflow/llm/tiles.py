"""Executor-side steps of near-duplicate detection: sketching batches and finding similarity edges within a tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from tillflow.llm.batches import Ragged, concat_ranges, split_batches
from tillflow.llm.hyperminhash import (
    densify,
    estimate_jaccard,
    build_shingle_sets,
    sketch,
)

# A pair is pruned only if its estimate is below the threshold by this many standard errors plus one register.
STANDARD_ERROR_MARGIN = 6
# Shingles in more than this many texts of a block are counted by matrix product; rarer ones are counted per text.
COMMON_SHINGLE_TEXTS = 32
COMMON_SHINGLES_AT_ONCE = 2048
RARE_SHINGLES_AT_ONCE = 32_768


@dataclass(frozen=True)
class SimilarityThreshold:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def sketch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with (n_shingles, set_digest, registers)."""
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], self.words)
            digests = [
                blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets.parts()
            ]
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(shingle_sets.sizes()))
                .append_column("set_digest", pa.array(digests))
                .append_column(
                    "registers",
                    pa.array([row.tobytes() for row in densify(sketch(shingle_sets))]),
                )
            )

    def shingle_owners(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield (shingle, first, last): the minimum and maximum ``doc_id`` containing each shingle, per batch."""
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], self.words)
            order = shingle_sets.values.argsort()
            shingles, starts = np.unique(shingle_sets.values[order], return_index=True)
            doc_ids = batch["doc_id"].to_numpy()[shingle_sets.owners()[order]]
            min_ids = np.minimum.reduceat(doc_ids, starts)
            max_ids = np.maximum.reduceat(doc_ids, starts)
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "first": min_ids, "last": max_ids}
            )

    def link_block(self, tile: pa.Table) -> pa.Table:
        """Return (high, low) edges from each id to its component's minimum id, excluding self-loops.

        ``tile`` has (doc_id, text). Sketches select the pairs to verify, and already connected texts are skipped.
        """
        doc_ids = tile["doc_id"].to_numpy()
        shingle_sets = build_shingle_sets(tile["text"].combine_chunks(), self.words)
        roots = doc_ids.copy()
        registers = sketch(shingle_sets)
        doc_shingles = shingle_sets.parts()
        sizes = shingle_sets.sizes()
        threshold = self.percent / 100
        for row, size in enumerate(sizes):
            passes_size_filter = self._is_link(
                np.minimum(sizes[:row], size), size, sizes[:row]
            )
            candidates = np.flatnonzero(
                passes_size_filter & (roots[:row] != roots[row])
            )
            if not len(candidates):
                continue
            estimate, num_registers = estimate_jaccard(
                registers[row], size, registers[candidates], sizes[candidates]
            )
            error_margin = (
                STANDARD_ERROR_MARGIN
                * np.sqrt(threshold * (1 - threshold) / num_registers)
                + 1 / num_registers
            )
            can_match = estimate + error_margin >= threshold
            candidates = candidates[can_match][np.argsort(-estimate[can_match])]
            # Verify the best candidate first: a match usually makes the remaining comparisons unnecessary.
            for to_verify in (candidates[:1], candidates[1:]):
                to_verify = to_verify[roots[to_verify] != roots[row]]
                if len(to_verify):
                    overlaps = _count_intersections_with_set(
                        doc_shingles[row], [doc_shingles[i] for i in to_verify]
                    )
                    _union_components(
                        roots,
                        row,
                        to_verify[self._is_link(overlaps, size, sizes[to_verify])],
                    )
        return _links(doc_ids, roots)

    def link_two_blocks(self, tile: pa.Table) -> pa.Table:
        """Return (high, low) edges as in ``link_block``, but between existing component ids.

        ``tile`` has (component, text, is_left, is_right). All left-right pairs are compared on their full shingle sets.
        """
        component_ids = tile["component"].to_numpy()
        shingle_sets = build_shingle_sets(tile["text"].combine_chunks(), self.words)
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        )
        roots = component_ids.copy()
        sizes = shingle_sets.sizes()
        is_match = self._is_link(
            count_intersections(shingle_sets.take(left), shingle_sets.take(right)),
            sizes[left, None],
            sizes[right],
        )
        is_match &= component_ids[left, None] != component_ids[right]
        for row in np.flatnonzero(is_match.any(axis=1)):
            _union_components(roots, left[row], right[is_match[row]])
        return _links(component_ids, roots)

    def _is_link(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def count_intersections(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    order = right.values.argsort()
    shingles = right.values[order]
    right_rows = right.owners()[order]
    left_rows = left.owners()
    starts = shingles.searchsorted(left.values)
    counts = shingles.searchsorted(left.values, "right") - starts
    overlaps = np.zeros((len(left.sizes()), len(right.sizes())), np.int64)

    rare_indices = np.flatnonzero((counts > 0) & (counts <= COMMON_SHINGLE_TEXTS))
    for chunk in _pieces(rare_indices, RARE_SHINGLES_AT_ONCE):
        flat_indices = (
            left_rows[chunk].repeat(counts[chunk]) * overlaps.shape[1]
            + right_rows[concat_ranges(starts[chunk], counts[chunk])]
        )
        np.add.at(overlaps.ravel(), flat_indices, 1)
    for chunk in _pieces(
        np.unique(left.values[counts > COMMON_SHINGLE_TEXTS]), COMMON_SHINGLES_AT_ONCE
    ):
        overlaps += (
            _build_incidence_matrix(left, chunk)
            @ _build_incidence_matrix(right, chunk).T
        ).astype(np.int32)
    return overlaps


def _pieces(values: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


def _build_incidence_matrix(shingle_sets: Ragged, shingles: np.ndarray) -> np.ndarray:
    positions = shingles.searchsorted(shingle_sets.values)
    found = shingles.take(positions, mode="clip") == shingle_sets.values
    matrix = np.zeros((len(shingle_sets.sizes()), len(shingles)), np.float32)
    matrix[shingle_sets.owners()[found], positions[found]] = 1
    return matrix


def _count_intersections_with_set(
    query_set: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    candidates = Ragged.of_sizes(
        np.concatenate(candidate_sets), [len(shingles) for shingles in candidate_sets]
    )
    found = (
        query_set.take(query_set.searchsorted(candidates.values), mode="clip")
        == candidates.values
    )
    return np.add.reduceat(found, candidates.offsets[:-1], dtype=np.int64)


def _union_components(roots: np.ndarray, row: int, matched_rows: np.ndarray) -> None:
    if len(matched_rows):
        merged_roots = np.append(roots[matched_rows], roots[row])
        roots[np.isin(roots, merged_roots)] = merged_roots.min()


def _links(node_ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    non_root_ids, indices = np.unique(node_ids[roots < node_ids], return_index=True)
    return pa.table({"high": non_root_ids, "low": roots[roots < node_ids][indices]})
