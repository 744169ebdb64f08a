"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the output of the previous stage, and all but the last preserve the input schema. Null texts are
treated as empty, other nulls and extra columns pass through, texts are never truncated, and empty input produces
empty output. See the operators' docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.exact_dedup import drop_exact_duplicates
from tillflow.llm.mixing import assign_cyclic_weights, mix_documents
from tillflow.llm.near_dedup import drop_near_duplicates
from tillflow.llm.quality import drop_low_quality
from tillflow.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    encode_with_digests,
    train_quality_model,
    read_corpus_table,
)
from tillflow.storage import coalesce_by_input_size, materialize, scratch_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``. Duplicates score the same."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id (nulls last)."""
    return coalesce_by_input_size(drop_exact_duplicates(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's smallest id and all null-id rows."""
    return coalesce_by_input_size(drop_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that word counts per source (including null) follow the source weights."""
    return coalesce_by_input_size(
        mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids) for every row, including duplicates."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as checkpoint:
        for stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
