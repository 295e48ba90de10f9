"""Text dominates corpus size, so a filter may shuffle the text column only once when dropping rows."""

from tests.llm.corpus import generate_text
from waybill.llm.near_dedup import drop_near_duplicates
from waybill.session import session_settings


def count_text_shuffles(plan):
    children = plan.children()
    child_shuffles = sum(
        count_text_shuffles(children.apply(i)) for i in range(children.size())
    )
    return child_shuffles + (
        plan.nodeName() == "Exchange" and "text:string" in plan.schema().catalogString()
    )


def test_drops_near_duplicates_and_duplicate_rows_with_one_text_shuffle(
    spark, documents
):
    rows = (
        [(1, generate_text(1, 90))] * 30
        + [(2, generate_text(1, 90) + " tail")] * 30
        + [(3, generate_text(3, 90)), (4, None), (None, None)]
    )
    docs = documents(rows).selectExpr(
        "*", "map('key', doc_id) AS `odd.name`", "true AS stays"
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(docs)
        assert (
            count_text_shuffles(
                deduped_df._jdf.queryExecution().executedPlan().executedPlan()
            )
            == 1
        )
        doc_ids = [row.doc_id for row in deduped_df.collect()]

    assert deduped_df.dtypes == docs.dtypes
    assert sorted(doc_ids, key=str) == [1, 3, 4, None]
