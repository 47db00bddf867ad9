"""Test that the built-in queries match their reference SQL and return no rows for empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest

from gridledger.llm import queries, queries_sql
from gridledger.llm.token_counts import build_count_trees
from tests.llm.corpus import documents
from tests.support import assert_matches_sql, create_dataframe


@pytest.mark.parametrize("name", ["repeated_word_windows", "near_duplicate_documents"])
def test_document_query_matches_reference_sql(spark, data_dir, name):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        connection,
        getattr(queries_sql, name.upper()),
    )


def test_embedding_query_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((40, 16))[
        rng.integers(40, size=120)
    ] + 0.15 * rng.standard_normal((120, 16))
    rows = enumerate([*vectors.tolist(), None, [0.0] * 16, [None] * 16])
    create_dataframe(
        spark, "vec_id bigint, embedding array<float>", rows
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet/*.parquet'"
    )
    assert_matches_sql(
        queries.embedding_duplicates(spark, str(tmp_path)),
        connection,
        queries_sql.EMBEDDING_DUPLICATES,
    )


def test_queries_return_no_rows_for_empty_tables(
    spark, data_dir, tmp_path, byte_tokenizer
):
    for name in ("documents", "embeddings", "benchmark", "labels"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    all_queries = [
        queries.quality_scores,
        queries.packed_sequences,
        queries.token_file_round_trip,
        queries.benchmark_contamination,
        queries.embedding_duplicates,
        queries.repeated_word_windows,
        queries.repeated_byte_strings,
        queries.near_duplicate_documents,
        queries.stratified_shards,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), all_queries)
        )
    assert not build_count_trees(documents(spark, {}), byte_tokenizer).collect()
