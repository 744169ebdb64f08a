"""Join a large, skewed fact table to a file-backed lookup table of unknown size."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, when

from tillflow.operators.hot_keys import is_hot_key_candidate
from tillflow.session import broadcast_limit, get_shuffle_partitions
from tillflow.storage import Location, materialize

# Salt buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 8
MAX_SALT_BUCKETS = 1000


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to ``table``, which must have few rows per key and be no larger than its input files.

    The table is broadcast if those files fit within the session's broadcast threshold. Otherwise, a shuffle join is
    used and the hot keys of ``facts`` are salted. A stream cannot be profiled in advance, so its skew handling is
    left to adaptive query execution. ``how`` must be left, inner, left_semi or left_anti.
    """
    if _fits_size_limit(table, broadcast_limit(facts.sparkSession)):
        return facts.join(broadcast(table), list(keys), how)
    if facts.isStreaming:
        return facts.join(table, list(keys), how)
    # Hot key detection needs an extra pass, so materialize to avoid re-parsing payloads or repeating upstream joins.
    return _salted_join(materialize(facts), table, keys, how)


def _fits_size_limit(table: DataFrame, max_bytes: int) -> bool:
    files = table.inputFiles()
    sizes = (Location(table.sparkSession, unquote(file)).size() for file in files)
    return bool(files) and all(total <= max_bytes for total in accumulate(sizes))


def _salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_salts = min(
        SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession), MAX_SALT_BUCKETS
    )
    is_hot = is_hot_key_candidate(facts, keys, share=1 / num_salts)
    # Salt by the row's position in its file, which spreads identical rows and is deterministic across retries.
    position_hash = F.hash("_metadata.file_name", "_metadata.row_index")
    salted = facts.withColumn(
        "_salt", when(is_hot, pmod(position_hash, lit(num_salts))).otherwise(0)
    )
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
