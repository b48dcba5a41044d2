import pytest

from airledger.llm import queries
from tests.support import to_sorted_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.repeated_passages,
        queries.quality_rule_verdicts,
        queries.near_duplicate_classes,
        queries.packed_pieces,
        queries.token_counts,
        queries.language_model_scores,
        queries.quality_scores,
        queries.personal_data_spans,
    ],
)
def test_returns_one_row_per_document_when_all_text_is_null_or_empty(
    spark, folder, query
):
    data_dir = folder(
        documents=[(None, None), (1, None), (2, ""), (2, "")],
        labels=[(None, None), (1, 1), (2, 1)],
        benchmark=[(None, None), (1, "word")],
    )
    assert to_sorted_tuples(query(spark, data_dir), "doc_id") == [
        (None,),
        (1,),
        (2,),
        (2,),
    ]
