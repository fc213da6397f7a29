"""Tests for the end-to-end corpus pipeline and for every query on empty tables. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from caremart.llm import queries
from caremart.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_document_row,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
PIECES_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
EXPECTED_LEADING_COLUMNS = {
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.quality_scores: SCORES_SCHEMA,
    queries.main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.sampled_segmentations: "doc_id:bigint,ids:array<int>,n_pieces:bigint,lossless:boolean",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.packed_sequences: PIECES_SCHEMA,
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    corpus_pipeline.run: PIECES_SCHEMA,
}


@pytest.mark.parametrize(
    "query", EXPECTED_LEADING_COLUMNS, ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    assert (
        result_df.schema.simpleString().startswith(
            f"struct<{EXPECTED_LEADING_COLUMNS[query]}"
        )
        and not result_df.collect()
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, odd_rows):
    rng = random.Random(5)
    spam_rows = [
        make_document_row(200 + index, generate_text(rng, 50).replace(" ", "$$$ "))
        for index in range(21)
    ]
    pii_text = f"{generate_text(rng, 40)} jo@example.org {generate_text(rng, 40)}"
    injected_rows = [
        make_document_row(300, generate_text(rng, 60).upper()),
        make_document_row(301, pii_text),
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(70)] + [
        (doc_id, 0, 0) for doc_id, *_ in spam_rows[:-1]
    ]
    data_dir = write_corpus(
        tmp_path, documents=odd_rows + spam_rows + injected_rows, labels=labels
    )

    docs_df, ids_by_stage = (
        with_conflicting_columns(queries.read_table(spark, data_dir, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes or name == "best_fit_packing"
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]

    assert {0, 1, 106, 300} <= {
        *ids_by_stage["quality_classifier"]
    } and 220 not in ids_by_stage["quality_classifier"]
    assert {*ids_by_stage["quality_rules"]} - {105} == {*range(70), 106, 301, -5, None}
    assert [
        ids_by_stage["simhash_near_dedup"].count(doc_id) for doc_id in (0, 1, 2, 106)
    ] == [1, 1, 2, 0]
    assert ids_by_stage["pii_redaction"] == ids_by_stage["simhash_near_dedup"]
    redacted_text = pii_text.replace("jo@example.org", "[EMAIL]")
    assert collect_sorted_rows(input_df.filter("doc_id = 301"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    assert {*ids_by_stage["best_fit_packing"]} == {*ids_by_stage["pii_redaction"]}
