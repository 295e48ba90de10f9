"""Tests that multi-step operators return the same rows when executor loss is simulated after each step."""

import pytest

from tests.llm.corpus import edge_case_documents, generate_text
from tests.support.compare import assert_same_rows
from tests.support.failures import simulate_executor_loss
from waybill.llm import shuffles
from waybill.llm.exact_dedup import find_exact_copies
from waybill.llm.language_model import score_texts, train_language_model
from waybill.llm.near_dedup import find_near_copies
from waybill.llm.substring_dedup import remove_repeated_substrings
from waybill.scratch import scratch_table


def score_by_exchange(docs):
    return score_texts(docs, train_language_model(docs), most_broadcast_bytes=0)


def unrepeated_digests(docs):
    return remove_repeated_substrings(docs).selectExpr("doc_id", "sha2(kept, 256)")


@pytest.mark.parametrize(
    "operator",
    [find_exact_copies, find_near_copies, unrepeated_digests, score_by_exchange],
)
def test_executor_loss_does_not_affect_results(spark, documents, monkeypatch, operator):
    def materialize_and_simulate_loss(df):
        materialized_df = scratch_table(df)
        simulate_executor_loss(spark)
        return materialized_df

    docs = documents(
        edge_case_documents() + [(100 + i, generate_text(2, 200)) for i in range(12)]
    )
    expected = operator(docs).collect()
    monkeypatch.setattr(shuffles, "scratch_table", materialize_and_simulate_loss)

    result_df = operator(docs)
    result_df.collect()
    simulate_executor_loss(spark)

    assert_same_rows(result_df.collect(), expected)
