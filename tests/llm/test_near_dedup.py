import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    collect_multiset,
    brute_force_components,
    create_documents_df,
    mutate_text,
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)
from tillflow.llm import near_dedup
from tillflow.llm.batches import Ragged
from tillflow.llm.components import find_connected_components
from tillflow.llm.hyperminhash import (
    choose_band_width,
    densify,
    estimate_jaccard,
    expected_collisions,
    build_shingle_sets,
    sketch,
)
from tillflow.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillflow.llm.queries import find_near_duplicate_groups
from tillflow.llm.tiles import SimilarityThreshold, count_intersections
from tillflow.storage import materialize


def components(df):
    return dict(df.select("doc_id", "component_id").collect())


def assign_random_ids(texts):
    return list(zip(random.Random(0).sample(range(10**6), len(texts)), texts))


def build_sketches(*hash_sets):
    return sketch(
        Ragged.of_sizes(
            np.concatenate([np.sort(hashes) for hashes in hash_sets]),
            [len(hashes) for hashes in hash_sets],
        )
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts in each tile, as one list per pass."""
    sizes_per_pass = []
    original_link_tiles = near_dedup._Search._link_tiles

    def link_tiles_spy(search, assignments_df, link_fn):
        sizes_per_pass.append(
            list(collect_multiset(assignments_df, "leader", "tile").values())
        )
        return original_link_tiles(search, assignments_df, link_fn)

    monkeypatch.setattr(near_dedup._Search, "_link_tiles", link_tiles_spy)
    return sizes_per_pass


def test_sample_matches_brute_force(spark, sample, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in sample["documents"]]
    component_ids = brute_force_components(rows, 3, 85)
    expected = Counter(
        (
            doc_id,
            len(get_shingles(text, 3)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in rows
    )
    assert collect_multiset(find_near_duplicate_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize("words, percent, block_texts", [(3, 85, 8), (5, 80, 24)])
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, tile_sizes, monkeypatch, words, percent, block_texts
):
    monkeypatch.setattr(near_dedup, "LARGE_BLOCK_FACTOR", 1)
    base_text = generate_text("crowd", 150)
    chain = [generate_text("chain", 150)]
    for step in range(40):
        chain.append(mutate_text(chain[-1], 2, step))
    cluster = [mutate_text(base_text, n % 8, n) for n in range(150)]
    # These texts are too far from the cluster centre to match it, but each is similar to one other outlier.
    outlier_pairs = [
        mutate_text(mutate_text(base_text, 6, f"couple{n // 2}"), n % 2, n)
        for n in range(40)
    ]
    shared_passage_texts = [
        f"{generate_text('passage', 80)} {generate_text(n, 5 + n % 25)}"
        for n in range(80)
    ]
    rows = assign_random_ids(
        cluster
        + outlier_pairs
        + chain
        + shared_passage_texts
        + [generate_text(n) for n in range(30)]
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = find_near_duplicates(
        create_documents_df(spark, rows),
        SimilarityThreshold(words, percent),
        block_texts,
    )
    assert components(result_df) == brute_force_components(rows, words, percent)
    assert len(tile_sizes) == 2 and max(map(max, tile_sizes)) <= 4 * block_texts


def test_finds_near_duplicates_across_blocks(spark, monkeypatch):
    def assign_single_group(classes_df, width, materialize_fn):
        return classes_df.select(lit(-1).cast("long").alias("leader"), "doc_id")

    monkeypatch.setattr(near_dedup, "_group_members", assign_single_group)
    rows = assign_random_ids(
        [mutate_text(generate_text(n % 50, 200), n // 50, n) for n in range(150)]
    )
    actual = components(
        find_near_duplicates(create_documents_df(spark, rows), block_texts=2)
    )
    assert (
        actual == brute_force_components(rows, 5, 80)
        and len(set(actual.values())) == 50
    )


def test_intersection_counts_include_rare_and_common_shingles(monkeypatch):
    monkeypatch.setattr("tillflow.llm.tiles.COMMON_SHINGLES_AT_ONCE", 50)
    monkeypatch.setattr("tillflow.llm.tiles.RARE_SHINGLES_AT_ONCE", 50)
    texts = [
        f"{mutate_text(generate_text('crowd'), n % 5, n)} {generate_text(n % 7, 20)}"
        for n in range(120)
    ]
    actual = count_intersections(
        build_shingle_sets(pa.array(texts[:40]), 3),
        build_shingle_sets(pa.array(texts[40:]), 3),
    )
    shingle_sets = [get_shingles(text, 3) for text in texts]
    assert actual.tolist() == [
        [len(left & right) for right in shingle_sets[40:]] for left in shingle_sets[:40]
    ]


def test_dense_cluster_requires_linear_work(spark, tile_sizes):
    rows = assign_random_ids(
        [mutate_text(generate_text("crowd", 300), 1, n) for n in range(2000)]
    )
    assert set(
        components(find_near_duplicates(create_documents_df(spark, rows))).values()
    ) == {min(rows)[0]}
    within_block_sizes, cross_block_sizes = tile_sizes
    assert (
        max(within_block_sizes) < 2 * near_dedup.BLOCK_TEXTS
        and sum(within_block_sizes) < 6 * len(rows)
        and not cross_block_sizes
    )


def test_similarity_threshold_is_exact(spark):
    words = [f"w{n}" for n in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:85])), (3, " ".join(words[16:]))]
    assert components(
        find_near_duplicates(
            create_documents_df(spark, rows), SimilarityThreshold(1, 85)
        )
    ) == {1: 1, 2: 1, 3: 3}


def test_short_texts_form_one_shingle_and_case_folding_is_ascii_only(spark):
    texts = [
        "Hello World",
        "hello\n\nWORLD ",
        "world hello",
        "hello",
        "Élan vital",
        "élan vital",
    ]
    actual = components(
        find_near_duplicates(
            create_documents_df(spark, enumerate(texts)), SimilarityThreshold(3, 85)
        )
    )
    assert [actual[doc_id] for doc_id in range(6)] == [0, 0, 2, 3, 4, 5]


def test_handles_edge_case_rows(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "kept", "component_id"
    )
    duplicate_of = {2: 1, 7: 6}
    expected = Counter(
        (
            doc_id,
            len(get_shingles(text, 5)),
            duplicate_of.get(doc_id, doc_id),
            doc_id not in duplicate_of,
        )
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert collect_multiset(find_near_duplicates(documents_df).drop("key")) == expected
    deduplicated_df = drop_near_duplicates(documents_df)
    assert (
        deduplicated_df.columns == documents_df.columns
        and preserves_conflicting_columns(deduplicated_df, documents_df)
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text", "source") == Counter(
        {row for row in make_edge_case_rows() if row[0] not in duplicate_of}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_hashing_preserves_intersection_sizes(width):
    rng = random.Random(width)
    fragments = [
        "a",
        "A",
        "b",
        "\x00",
        "é",
        "abcdefgh",
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\u00a0",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(150)),
    ]
    hashed = [
        set(part.tolist())
        for part in build_shingle_sets(pa.array(["cut off", *texts])[1:], width).parts()
    ]
    unhashed = [get_shingles(text, width) for text in texts]
    assert [[len(a & b) for b in hashed] for a in hashed] == [
        [len(a & b) for b in unhashed] for a in unhashed
    ]


@pytest.mark.parametrize("size", [30, 500, 20_000])
def test_jaccard_estimates_and_densified_registers_are_unbiased(size):
    rng = np.random.default_rng(size)
    estimates = []
    match_rates = []
    for _ in range(100):
        shared, left, right = rng.integers(2**64, size=(3, size // 2), dtype=np.uint64)
        registers = build_sketches(np.append(shared, left), np.append(shared, right))
        estimates.append(
            estimate_jaccard(registers[0], size, registers[1:], np.array([size]))[0]
        )
        match_rates.append(np.equal(*densify(registers)).mean())
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.01)
    assert np.mean(match_rates) == pytest.approx(1 / 3, abs=0.015)


@pytest.mark.parametrize("size, other_size", [(200, 200), (3000, 3000), (500, 4000)])
def test_expected_collisions_match_observed_for_disjoint_sets(size, other_size):
    rng = np.random.default_rng(0)
    left_sketches, right_sketches = (
        build_sketches(*rng.integers(2**64, size=(400, n), dtype=np.uint64))
        for n in (size, other_size)
    )
    observed = np.mean(
        [
            ((right_sketches == registers) & (registers != 0)).sum(axis=1)
            for registers in left_sketches
        ]
    )
    assert observed == pytest.approx(
        expected_collisions(size, np.array([other_size]))[0], rel=0.1
    )


def test_band_width_decreases_with_lower_threshold():
    assert [
        choose_band_width(similarity, 1e-5)
        for similarity in (1.0, 0.85, 0.8, 0.5, 0.01)
    ] == [256, 7, 6, 2, 1]


def test_connected_components_converge_quickly_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(1, 500), 499)
    materialized_dfs = []
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])] + [
        [2000, n] for n in range(1000, 1200)
    ]

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    actual = dict(
        find_connected_components(
            spark.createDataFrame(edges, "high long, low long"), materialize_spy
        ).collect()
    )
    assert actual == dict.fromkeys(range(2, 500), 1) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )
    assert len(materialized_dfs) <= 2 * 20
