"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``pages`` tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    crc32,
    greatest,
    length,
    regexp_extract,
    sha2,
)

from tillflow.llm.exact_dedup import find_exact_duplicates
from tillflow.llm.html_extraction import extract_main_text
from tillflow.llm.mixing import assign_cyclic_weights, build_mix_plan
from tillflow.llm.near_dedup import find_near_duplicates
from tillflow.llm.quality import QualityModel, fit_quality_model, score_quality
from tillflow.llm.sharding import SHARD_COLUMNS, text_size_bytes, write_shards
from tillflow.llm.tiles import SimilarityThreshold
from tillflow.llm.tokenizing import build_codec, encode_documents
from tillflow.llm.url_filter import VERDICT_COLUMNS, Rule, classify_urls
from tillflow.llm.urls import url_path
from tillflow.sources.tables import get_table_location
from tillflow.storage import resolve_work_folder

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
LABEL_FOLDS = 5
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"

# DuckDB equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same_text AS (PARTITION BY content)
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_location(spark, data_dir, table_name).path)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length and the extraction path used for its host."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def plan_source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, cycling source weights 5, 2, 1."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return build_mix_plan(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), seed=seed
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the stored labels, holding out one fifth for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    documents = read_corpus_table(spark, data_dir, "documents")
    return fit_quality_model(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it is in the holdout set."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        train_quality_model(spark, data_dir),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (url, bad) for pages with a labelled document, where ``bad`` means low quality or toxic.

    The join key is the document id at the end of the URL path, as in ``/en/1944.html``.
    """
    doc_id = regexp_extract(url_path(), r"/(\d+)(?:\.html?|/)?$", 1).try_cast("long")
    is_bad = bool_or(greatest(col("quality") == 0, col("toxic") == 1))
    keyed_pages = pages.select("url", doc_id.alias("doc_id"))
    return keyed_pages.join(
        labels.groupBy("doc_id").agg(is_bad.alias("bad")), "doc_id"
    ).select("url", "bad")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching URL rule, falling back to host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    url_labels = label_pages(pages, read_corpus_table(spark, data_dir, "labels"))
    return classify_urls(pages, url_labels, URL_RULES).select(
        "page_id", *VERDICT_COLUMNS
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and an 85% Jaccard threshold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, SimilarityThreshold(words=3, percent=85)
    ).drop("key")


def document_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the documents to bounded-size shards and return each document's shard assignment."""
    path = (resolve_work_folder(spark, work_dir) / "shards").path
    sharded = write_shards(read_corpus_table(spark, data_dir, "documents"), path)
    return sharded.select("doc_id", text_size_bytes().alias("n_bytes"), *SHARD_COLUMNS)


def encode_with_digests(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents and return (doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids).

    The default tokenizer is loaded from ``$TOKENIZER_DIR``.
    """
    codec = build_codec(
        documents,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return encode_documents(documents, codec, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_with_digests(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    ).drop("token_ids")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and flag the one to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "key"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(0)
