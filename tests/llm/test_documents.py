import pytest

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    with_conflicting_columns,
)
from tillflow.llm.documents import with_origin_hash


@pytest.mark.parametrize("form", ["memory", "json", "parquet"])
def test_origin_hash_is_unique_and_stable_for_duplicate_rows(spark, tmp_path, form):
    input_df = with_conflicting_columns(
        create_documents_df(spark, [(None, "again")] * 40)
    )
    if form != "memory":
        input_df.write.save(str(tmp_path / form), form)
        input_df = spark.read.load(str(tmp_path / form), form, input_df.schema)
    df, origin = with_origin_hash(input_df)
    assert df.dtypes == input_df.dtypes
    assert len(collect_multiset(df, origin)) == 40 and collect_multiset(
        df, origin
    ) == collect_multiset(df.repartition(5), origin)
    assert (df is input_df) == (form == "parquet")


@pytest.mark.parametrize(
    "query, rows",
    [
        ("SELECT DISTINCT * FROM {}", 2),
        ("SELECT *, explode(array(1, 1, 1)) AS copy FROM {}", 120),
        ("SELECT * FROM (SELECT text FROM {} WHERE doc_id = 1) AS some", 20),
    ],
    ids=["merged", "multiplied", "nested"],
)
def test_origin_hash_is_unique_for_derived_rows(spark, tmp_path, query, rows):
    create_documents_df(spark, [(1, "again"), (2, "again")] * 20).write.parquet(
        str(tmp_path / "table")
    )
    df, origin = with_origin_hash(
        spark.sql(query.format(f"parquet.`{tmp_path / 'table'}`"))
    )
    assert list(collect_multiset(df, origin).values()) == [1] * rows
