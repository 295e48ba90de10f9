"""End-to-end pipeline tests on a synthetic corpus with a test case for every stage."""

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import edge_case_documents, generate_text
from waybill.llm.queries import ENCODING_TOKENIZER
from waybill.llm.shuffles import stored
from waybill.llm.vocabulary import tokenizer_path


def write_side_tables(table, corpus_dir, labels, benchmark_items):
    table(labels, doc_id="int64", quality="int32").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(benchmark_items, item_id="int64", text="string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


def test_each_stage_drops_only_expected_rows_and_handles_edge_cases(
    spark, table, documents, out
):
    clean = {
        doc_id: generate_text(doc_id, 100 + doc_id % 40) for doc_id in range(100, 190)
    }
    low_quality = {
        doc_id: generate_text(doc_id, 100).upper().replace(" ", "!! ")
        for doc_id in range(200, 240)
    }
    stage_cases = {
        301: clean[100].replace(" ", "", 1),
        302: clean[101] + " So.",
        303: f"{generate_text(303, 96)}\n{generate_text(0, 12)}",
    }
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in clean | low_quality if doc_id % 4
    ]
    write_side_tables(table, out, labels, [(1, generate_text(0, 30))])
    docs = documents(
        [*(clean | low_quality | stage_cases).items(), *edge_case_documents()]
    )
    expected_dtypes = docs.dtypes
    remaining_ids = {*clean, *low_quality, *stage_cases}
    *filter_stages, (_, encode) = corpus_pipeline.PIPELINE_STAGES

    for (_, stage), dropped_ids in zip(
        filter_stages, [set(low_quality), {301}, {302}, {303}], strict=True
    ):
        docs = stored(stage(spark, docs, out))
        remaining_ids -= dropped_ids
        assert docs.dtypes == expected_dtypes
        assert sorted(
            row.doc_id for row in docs.where("doc_id BETWEEN 100 AND 999").collect()
        ) == sorted(remaining_ids)

    encoded_rows = encode(spark, docs, out).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_TOKENIZER))
    assert len(encoded_rows) == docs.count()
    assert {
        doc_id: tokenizer.decode(token_ids)
        for doc_id, token_ids in encoded_rows
        if doc_id in clean
    } == clean


def test_empty_corpus_produces_empty_output(spark, table, documents, out):
    write_side_tables(table, out, [], [])
    documents([]).write.parquet(f"{out}/documents.parquet")

    corpus_pipeline.main([out, f"{out}/tokens"], spark)

    encoded_df = spark.read.parquet(f"{out}/tokens")
    assert (encoded_df.columns, encoded_df.collect()) == (["doc_id", "token_ids"], [])
