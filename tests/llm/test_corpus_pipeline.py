"""End-to-end pipeline tests on documents with one injected defect each. The credential is fake."""

from collections import Counter

import corpus_pipeline
from skytally.llm import queries, vocabulary
from tests.llm.corpus import (
    replace_words,
    edge_case_documents,
    generate_words,
    table,
    row_counts,
    generate_text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text("item", 20)


def write_data_dir(spark, data_dir, rows, benchmark_items):
    docs = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]
    table(spark, DOCUMENTS_SCHEMA, docs).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    table(spark, "doc_id long, quality int", []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [(1, generate_text(1, 3000)), (2, generate_text(2, 60))]
    defective_rows = [
        (3, "too short"),
        (4, replace_words(generate_words(1, 3000), 7)),
        (5, f"{generate_text(5, 60)} {BENCHMARK_TEXT}"),
        (6, f"{generate_text(6, 60)} password=made-up-for-the-test"),
    ]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        clean_rows + defective_rows + edge_case_documents(),
        [(1, BENCHMARK_TEXT)],
    )
    result = corpus_pipeline.run(spark, data_dir)

    retained_edge_cases = {
        row for row in edge_case_documents() if len((row[1] or "").split()) >= 50
    }
    expected = [
        *clean_rows,
        (6, f"{generate_text(6, 60)} [REDACTED]"),
        *retained_edge_cases,
    ]
    encode = vocabulary.build_encoder(queries.load_multilingual_ranks()).encode_ordinary
    assert row_counts(result, "doc_id", "token_ids") == Counter(
        (doc_id, tuple(encode(text))) for doc_id, text in expected
    )


def test_redaction_updates_n_chars_only_for_changed_text(spark):
    rows = [
        (1, "token=made-up-for-the-test!", "en", "s", 27),
        (2, "clean", "en", "s", None),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    result = corpus_pipeline.redact_secrets(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert row_counts(result, "text", "n_chars") == Counter(
        [("[REDACTED]!", 11), ("clean", None)]
    )


def test_empty_inputs(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
