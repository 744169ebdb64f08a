"""Shared text handling, word counting and document keys for the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_count,
    row_number,
    struct,
    xxhash64,
)

from tillflow.storage import materialize

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str = "text") -> Column:
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return a compact, non-null join key built from ``doc_id`` and a hash of ``text``."""
    return concat_ws(":", "doc_id", F.hex(xxhash64(text_or_empty())))


def with_origin_hash(documents: DataFrame) -> tuple[DataFrame, Column]:
    """Return the documents and a 64-bit hash of each row's Parquet file path and row index.

    The hash distinguishes duplicate rows, so any number of them can be spread across partitions. Unlike a random or
    sequential ID, it is stable across passes and task retries. Input that does not map one-to-one to Parquet rows is
    materialized first.
    """
    if not _preserves_source_rows(documents):
        renamed_df = documents.toDF(
            *(f"column_{index}" for index in range(len(documents.columns)))
        )
        documents = materialize(renamed_df).toDF(*documents.columns)
    metadata = documents.metadataColumn("_metadata")
    return documents, xxhash64(metadata["file_path"], metadata["row_index"])


def tiebreak_key(row_col: str = "row") -> Column:
    """Cast the row struct, excluding ``text``, to a string that breaks ties within a ``document_key``."""
    return col(row_col).dropFields("text").cast("string")


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return (key, row) with one row per ``document_key``, keeping the first in ``tiebreak_key`` order.

    The columns are packed into the ``row`` struct to avoid name collisions in later joins.
    Duplicates are partially removed before the shuffle.
    """
    keyed_df = documents.select(document_key().alias("key"), struct("*").alias("row"))
    key_window = Window.partitionBy("key").orderBy(tiebreak_key())
    return (
        keyed_df.withColumn("place", row_number().over(key_window))
        .filter("place = 1")
        .drop("place")
    )


def filter_documents_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document, with all its columns, for each ``key`` in ``keys``. The keys must be distinct."""
    return deduplicate_documents(documents).join(keys, "key").select("row.*")


def _preserves_source_rows(df: DataFrame) -> bool:
    """Check whether the rows map one-to-one to Parquet rows and expose file metadata.

    Spark exposes this metadata even above operators that merge or multiply rows, so the plan has to be inspected.
    """
    node = plan = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Filter", "Project", "SubqueryAlias"):
        node = node.child()
    reads_parquet = (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
    return reads_parquet and plan.metadataOutput().nonEmpty()
