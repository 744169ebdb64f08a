"""Detect skew in a streaming join, and pin the hot cells to salt for the lifetime of the join state."""

from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from tillflow.operators.intervals import HotCells, IntervalJoin
from tillflow.storage import Location, cached

# A cell with at least this many rows is hot, regardless of table size.
HOT_CELL_MIN_ROWS = 100_000
# Expected number of sampled rows from the smallest hot cell. The detection threshold is half this number.
HOT_CELL_SAMPLE_ROWS = 64


def find_hot_cells(
    records: DataFrame, build_join: Callable[[DataFrame], IntervalJoin], min_rows: int
) -> HotCells:
    """Find a join's hot cells by sampling stored records. Each is one number, so a few bytes per ``min_rows`` rows."""
    sample_fraction = min(1.0, HOT_CELL_SAMPLE_ROWS / min_rows)
    with cached(records.sample(sample_fraction, seed=0)) as sample_df:
        return build_join(sample_df).crowds(round(sample_fraction * min_rows / 2))


def pin_hot_cells(
    location: Location,
    configured: HotCells,
    detect_fn: Callable[[], HotCells] = HotCells,
) -> HotCells:
    """Persist the configured and detected hot cells on first start, and return the persisted set.

    Rows in the join state keep their salt, so the hot cells cannot change across restarts.
    """

    def merge_hot_cells() -> dict:
        detected = detect_fn()
        merged_cells = {
            "first": configured.first + detected.first,
            "second": configured.second + detected.second,
        }
        return asdict(configured) | merged_cells

    stored_fields = location.remember(merge_hot_cells)
    pinned = HotCells(
        salts=stored_fields.pop("salts"),
        **{name: tuple(values) for name, values in stored_fields.items()},
    )
    if replace(pinned, first=configured.first, second=configured.second) != configured:
        raise ValueError(
            f"the join began with other crowds, kept in {location.path}; changing them needs a fresh start"
        )
    return pinned
