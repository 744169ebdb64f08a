import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    get_executed_plan,
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm.quality import (
    TERM_FAMILIES,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    count_terms,
)
from tillflow.llm.queries import compute_quality_scores

LABEL_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed):
    """Generate synthetic text and corrupt it in one of three ways, selected by the seed."""
    words = generate_text(seed).split()
    return (
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:6] * 20)),
    )[seed % 3]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture
def model(spark):
    rows = [
        (n, generate_text(n) if n % 2 else generate_low_quality_text(n))
        for n in range(120)
    ]
    return fit_quality_model(
        create_documents_df(spark, rows),
        spark.createDataFrame([(n, n % 2) for n, _ in rows], LABEL_SCHEMA),
    )


def test_predicts_held_out_labels(spark, sample, sample_dir):
    scored_by_id = {
        row.doc_id: row for row in compute_quality_scores(spark, sample_dir).collect()
    }
    assert len(scored_by_id) == len(sample["documents"])
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_by_id.values())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_by_id.values()
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        class_rows = [
            scored_by_id[row["doc_id"]]
            for row in sample["labels"]
            if row["quality"] == label
        ]
        assert (
            np.mean([row.predicted == label for row in class_rows if row.held_out])
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample, sample_dir, tmp_path):
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in sample["labels"]
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(sample["documents"]), tmp_path / "documents.parquet"
    )
    assert collect_multiset(
        compute_quality_scores(spark, str(tmp_path))
    ) == collect_multiset(compute_quality_scores(spark, sample_dir))


def test_blockwise_knn_scores_match_brute_force(spark, model):
    texts = [
        (
            generate_text(n)
            if n % 4
            else generate_low_quality_text(n) + generate_text(n, n % 200)
        )
        for n in range(1000, 1300)
    ]
    scored_df = score_quality(
        create_documents_df(spark, enumerate(texts)).coalesce(1), model
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    for doc_id, text in enumerate(texts):
        weighted_terms = np.sqrt(count_terms(pa.array([text]))[0]) * model.term_weights
        families = np.split(weighted_terms, np.cumsum(TERM_FAMILIES)[:-1])
        embedding = (
            np.concatenate([family / np.linalg.norm(family) for family in families])
            @ model.basis
        )
        nearest_neighbours = sorted(
            zip(model.examples @ embedding / np.linalg.norm(embedding), model.labels)
        )[-model.neighbours :]
        similarities, labels = np.array(nearest_neighbours).T
        assert scores[doc_id] == pytest.approx(
            np.average(labels, weights=similarities**model.sharpness), abs=1e-8
        )


def test_long_text_is_scored_without_truncation(model):
    clean_text = generate_text("clean", 3000)
    clean_score, corrupted_score = model.scores(
        pa.array(
            [
                clean_text,
                clean_text
                + "\n"
                + "\n".join(generate_low_quality_text(3 * n) for n in range(300)),
            ]
        )
    )
    assert clean_score > 0.9 and corrupted_score < 0.3


def test_edge_case_scores_depend_only_on_text(spark, model):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "score"
    )
    scored_df = score_quality(documents_df, model)
    assert preserves_conflicting_columns(
        scored_df, documents_df
    ) and "Exchange" not in get_executed_plan(scored_df)
    expected = [
        model.scores(pa.array([text or ""]))[0] for _, text, _ in make_edge_case_rows()
    ]
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-8
    )
    filtered_df = drop_low_quality(documents_df, model, 0.3)
    assert filtered_df.schema == documents_df.schema and filtered_df.count() == sum(
        score >= 0.3 for score in expected
    )


def test_fit_caps_examples_and_ignores_invalid_labels(spark):
    documents_df = create_documents_df(spark, make_edge_case_rows())
    labels = [(1, 1), (1, 0), (3, 0), (10, 1), (4, None), (5, 7), (None, 1), (999, 0)]
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    assert fit_quality_model(documents_df, labels_df).labels.tolist() == [0.5, 0.0, 1.0]
    assert len(fit_quality_model(documents_df, labels_df, max_examples=2).examples) == 2


def test_score_defaults_to_half_without_training_examples(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_quality_model(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert collect_multiset(
        score_quality(create_documents_df(spark, make_edge_case_rows()), model), "score"
    ) == {(0.5,): len(make_edge_case_rows())}
    assert score_quality(empty_df, model).collect() == []
