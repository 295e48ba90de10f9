"""Tests that queries match their reference SQL and produce the expected physical plans."""

import duckdb
import pytest

from tests.support.compare import assert_same_rows
from waybill.llm import queries


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(queries.reference_sql()))
def test_query_matches_reference_sql(spark, small_dir, name):
    result_df = getattr(queries, name)(spark, small_dir)
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.reference_sql()[name])

        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_line_dedup_uses_partial_aggregation_and_no_python_udfs(spark, small_dir):
    plan = get_executed_plan(queries.line_dedup(spark, small_dir))

    assert "partial_min" in plan
    assert not [
        operator for operator in ("Python", "Arrow", "Pandas") if operator in plan
    ]


@pytest.mark.parametrize(
    "query",
    [queries.token_counts, queries.bpe_round_trip, queries.benchmark_contamination],
)
def test_per_document_operators_prune_columns_and_do_not_shuffle(
    spark, small_dir, query
):
    plan = get_executed_plan(query(spark, small_dir))

    assert "struct<doc_id:bigint,text:string>" in plan
    assert "Exchange" not in plan
