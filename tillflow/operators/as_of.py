"""As-of (point-in-time) joins between events and versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillflow.operators.running import running_max, with_running_aggregates


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    version_order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct ``output_col`` with the latest version effective at or before event_time. Null keys never match.

    The first column of ``version_order`` is the effective time; the rest break ties. Events and versions are
    unioned into one timeline instead of joined, so a hot key with many versions causes no row explosion.
    """
    value_cols = [
        column for column in versions.columns if column not in (*keys, *version_order)
    ]
    timeline = events.withColumn("_time", col("event_time")).unionByName(
        versions.dropna(subset=list(keys)).select(
            *keys,
            col(version_order[0]).alias("_time"),
            struct(*version_order, *value_cols).alias("_version")
        ),
        allowMissingColumns=True,
    )
    is_event = col("_version").isNull()
    forward_filled = with_running_aggregates(
        timeline, keys, ["_time", is_event], {output_col: running_max(col("_version"))}
    )
    return forward_filled.filter(is_event).drop("_time", "_version")
