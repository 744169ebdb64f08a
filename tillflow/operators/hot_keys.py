"""Detect hot keys without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def is_hot_key_candidate(df: DataFrame, keys: Sequence[str], share: float) -> Column:
    """Return a predicate matching every key with at least ``share`` of the rows, and at most 1 / share keys in total.

    Runs one pass with a fixed-size frequent-items sketch (Karp, Shenker and Papadimitriou, 2003).
    """
    key_hash = xxhash64(*keys)
    candidates = (
        df.select(key_hash.alias("key_hash")).freqItems(["key_hash"], share).first()[0]
    )
    return key_hash.isin(candidates)
