from collections import defaultdict
from pathlib import Path

import numpy as np

import corpus_pipeline
from airledger.llm.frames import ARROW_BATCH_BYTES, with_small_batches
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import to_sorted_tuples


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, folder, tokenizer
):
    clean_docs = {k: generate_text(k, 90) for k in range(60)}
    dirty_docs = {
        **{
            k: generate_text(k, 90).upper().replace(" ", "!! ") for k in range(100, 110)
        },
        200: clean_docs[1],
        201: f"{clean_docs[2]} the end",
        202: f"{generate_text(202, 70)} {generate_text(999, 20)}",
        # The email address is synthetic.
        203: f"{generate_text(203, 90)} ann@mail.example.com",
    }
    input_dir = folder(
        documents=(clean_docs | dirty_docs).items(),
        labels=[(k, 1) for k in range(40)],
        benchmark=[(1, generate_text(999, 20))],
    )
    pieces = corpus_pipeline.run(spark, input_dir)
    ids_by_doc = defaultdict(list)
    work_dir = Path.from_uri(pieces.inputFiles()[0]).parents[1]
    assert [entry.name for entry in work_dir.iterdir()] == ["packing"]
    for doc_id, _, piece in to_sorted_tuples(pieces, "doc_id", "start", "ids"):
        ids_by_doc[doc_id] += np.frombuffer(piece, "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == clean_docs | {203: f"{generate_text(203, 90)} [EMAIL]"}


def test_all_stages_preserve_edge_case_rows_and_conflicting_columns(
    spark, folder, corpus
):
    docs = corpus(make_edge_case_rows())
    input_dir = folder(labels=[(None, 1), (9001, None)], benchmark=[(None, None)])
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        result = stage(spark, docs, input_dir)
        assert result.dtypes == docs.dtypes
        assert set(to_sorted_tuples(result, "doc_id", "text")) == set(
            make_edge_case_rows()
        ), name
    assert set(to_sorted_tuples(pack(spark, docs, input_dir), "doc_id")) == {
        row[:1] for row in make_edge_case_rows()
    }


def test_empty_input_returns_no_pieces_and_leaves_session_unchanged(spark, folder):
    pieces = corpus_pipeline.run(spark, folder())
    assert pieces.count() == 0
    assert pieces.sparkSession is spark
    assert spark.conf.get(ARROW_BATCH_BYTES, None) is None


def test_with_small_batches_limits_arrow_batch_size(spark):
    docs = spark.range(200, numPartitions=1).selectExpr("repeat('x', 50000) AS text")
    first_rows = with_small_batches(docs).mapInArrow(
        lambda batches: (batch[:1] for batch in batches), docs.schema
    )
    assert first_rows.count() == 3
    assert "Union" not in first_rows._jdf.queryExecution().simpleString()
