"""Tests that a small single-file corpus is split losslessly and a directory is read in place."""

import pyarrow.parquet as pq

from orderloom.llm.tables import read_partitioned_documents
from tests.llm.corpus import corpus, make_edge_case_rows


def test_single_file_is_split_into_partitions(spark, tmp_path):
    docs_df = corpus(spark, make_edge_case_rows(10))
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    partitioned_df = read_partitioned_documents(spark, str(tmp_path))
    assert len(partitioned_df.inputFiles()) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert sorted(map(repr, partitioned_df.collect())) == sorted(
        map(repr, docs_df.collect())
    )


def test_empty_file_preserves_schema(spark, tmp_path):
    docs_df = corpus(spark, [])
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    partitioned_df = read_partitioned_documents(spark, str(tmp_path))
    assert (partitioned_df.dtypes, partitioned_df.collect()) == (docs_df.dtypes, [])


def test_directory_is_read_in_place(spark, tmp_path):
    path = f"{tmp_path}/documents.parquet"
    corpus(spark, make_edge_case_rows(10)).write.parquet(path)
    assert all(
        path in name
        for name in read_partitioned_documents(spark, str(tmp_path)).inputFiles()
    )
