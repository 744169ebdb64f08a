from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm import sharding
from tillflow.llm.documents import with_origin_hash
from tillflow.llm.queries import document_shards
from tillflow.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_shard_directory,
    text_size_bytes,
    write_shards,
)


def compute_expected_shards(rows, max_bytes, prefix=""):
    """Return the expected (doc_id, shard, depth, shard_bytes, oversized) for each (doc_id, hash, bytes) row."""
    total_bytes = sum(row[2] for row in rows)
    if total_bytes <= max_bytes or len({row[1] for row in rows}) == 1:
        return [
            (row[0], f"s{prefix}", len(prefix), total_bytes, total_bytes > max_bytes)
            for row in rows
        ]
    rows_by_prefix = defaultdict(list)
    for row in rows:
        rows_by_prefix[f"{row[1]:0{HASH_BITS}b}"[: len(prefix) + 1]].append(row)
    return [
        assignment
        for child_prefix, child_rows in rows_by_prefix.items()
        for assignment in compute_expected_shards(child_rows, max_bytes, child_prefix)
    ]


def make_skewed_rows(num_rows=400):
    return [
        (n, generate_text(n % 300 if n % 3 else 0, 1 + n * n % 150))
        for n in range(num_rows)
    ]


@pytest.mark.parametrize(
    "rows, limit",
    [
        (make_skewed_rows(), 10**9),
        (make_skewed_rows(), 9000),
        (make_skewed_rows(), 700),
        (make_edge_case_rows(), 1000),
        ([], 10),
    ],
    ids=["all in one", "even", "deep", "odd", "empty"],
)
def test_shards_match_recursive_hash_prefix_splitting(spark, rows, limit):
    documents_df, origin_hash = with_origin_hash(create_documents_df(spark, rows))
    hashed_rows = documents_df.select(
        "doc_id", sharding._shard_hash(origin_hash), text_size_bytes()
    ).collect()
    assert collect_multiset(
        assign_shards(documents_df, limit).drop("text", "source")
    ) == Counter(compute_expected_shards(hashed_rows, limit))


def test_only_oversized_slots_get_another_directory_tier(spark):
    documents_df = create_documents_df(spark, [*make_skewed_rows(), (1000, "x" * 8990)])
    first_tier_count, *deeper_tier_counts = (
        tier.count() for tier in build_shard_directory(documents_df, 9000).values()
    )
    assert deeper_tier_counts and sum(deeper_tier_counts) < 10 < first_tier_count


def test_adding_rows_keeps_documents_in_same_or_descendant_shard(spark):
    before, after = (
        dict(
            assign_shards(create_documents_df(spark, make_skewed_rows(num_rows)), 9000)
            .select("doc_id", "shard")
            .collect()
        )
        for num_rows in (300, 400)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_writes_one_file_per_shard_and_preserves_rows(spark, tmp_path):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + make_skewed_rows()),
        "shard",
        "depth",
    )
    written_df = write_shards(documents_df, str(tmp_path / "shards"), 20_000)
    assert collect_multiset(written_df, "doc_id", "text", "source") == collect_multiset(
        documents_df, "doc_id", "text", "source"
    )
    assert preserves_conflicting_columns(written_df, documents_df)
    files_per_partition = Counter(
        Path(file).parent.name for file in written_df.inputFiles()
    )
    assert files_per_partition == {
        f"shard={shard}": 1 for (shard,) in collect_multiset(written_df, "shard")
    }


def test_heavily_duplicated_row_is_distributed_across_shards_and_tasks(spark, tmp_path):
    documents_df = create_documents_df(
        spark, [(None, generate_text("again"))] * 200 + make_skewed_rows()
    )
    written_df = write_shards(documents_df, str(tmp_path / "shards"), 20_000)
    assert collect_multiset(written_df, "doc_id", "text") == collect_multiset(
        documents_df, "doc_id", "text"
    )
    shard_sizes_df = (
        written_df.select("shard", text_size_bytes().alias("bytes"))
        .groupBy("shard")
        .sum("bytes")
    )
    assert max(size for _, size in shard_sizes_df.collect()) <= 20_000
    task_ids = {
        file_name.split("-")[1]
        for (file_name,) in collect_multiset(
            written_df.filter("doc_id IS NULL"), "_metadata.file_name"
        )
    }
    assert len(task_ids) >= 4


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(create_documents_df(spark, []), str(tmp_path / "shards")).collect()
        == []
    )


def test_document_shards_includes_every_sample_document(spark, sample, sample_dir):
    expected = Counter(
        (row["doc_id"], len(row["text"].encode()), False) for row in sample["documents"]
    )
    assert (
        collect_multiset(
            document_shards(spark, sample_dir), "doc_id", "n_bytes", "oversized"
        )
        == expected
    )
