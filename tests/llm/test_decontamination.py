"""Test decontamination against a brute-force sliding-window reference implementation."""

import re
from collections import Counter
from math import ceil

import pytest

from skytally.llm import frames, queries
from skytally.llm.decontamination import detect_contamination, drop_contaminated
from skytally.session import session_settings
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents_df,
    replace_words,
    edge_case_documents,
    generate_words,
    table,
    row_counts,
    generate_text,
)

QUESTION_WORDS = generate_words("question", 25)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[5:17])),
    (2, "Two words"),
    (2, "Two words"),
    (3, "Étude"),
    (4, "la " * 12),
    (5, "?!"),
    (6, None),
    (None, "an item that has no id"),
]
ROWS = [
    (
        1,
        f"{generate_text(1, 30)} {', '.join(QUESTION_WORDS).replace('k', 'K')}. {generate_text(-1, 5)}",
    ),
    (2, " ".join(QUESTION_WORDS[:10])),
    (3, " ".join(QUESTION_WORDS[:9] + QUESTION_WORDS[16:])),
    (4, replace_words(QUESTION_WORDS[:12], 0, 9)),
    (5, "TWO_words, étude and two other words"),
    (6, "Étude"),
    (7, "la " * 40 + "lo " + "la " * 9),
    (8, "An item that has no id."),
    (None, "two words"),
    (None, "two words"),
    *edge_case_documents(),
]


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowercased)


def brute_force_contamination(doc_id, text, containment):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        for window in (
            item_words[i : i + 10]
            for i in range(max(len(item_words) - 9, 1))
            if item_words
        ):
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                doc_window = words[start : start + len(window)]
                num_matches = sum(
                    doc_window[i : i + ngram_size] == window[i : i + ngram_size]
                    for i in offsets
                )
                if num_matches >= ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        tuple(sorted(hit_positions)),
    )


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", items)


def test_hits_match_brute_force(spark):
    actual = row_counts(
        detect_contamination(make_documents_df(spark, ROWS), make_benchmark_df(spark))
    )
    assert actual == Counter(
        brute_force_contamination(*row, containment=1) for row in ROWS
    )
    assert {row[0]: row[2] for row in actual if row[2]} == {
        1: 25,
        2: 10,
        5: 2,
        6: 1,
        7: 40,
        8: 6,
        None: 2,
    }


def test_partial_containment_with_benchmark_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rows = ROWS[:10]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = row_counts(
            detect_contamination(
                make_documents_df(spark, rows),
                make_benchmark_df(spark),
                containment=0.6,
            )
        )
    assert actual == Counter(
        brute_force_contamination(*row, containment=0.6) for row in rows
    )
    assert any(row[0] == 4 and row[2] for row in actual)


def test_drops_contaminated_rows_and_preserves_schema(spark):
    docs = make_documents_df(spark, ROWS)
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark))
    assert clean_docs.dtypes == docs.dtypes
    assert row_counts(clean_docs, "doc_id", "text") == Counter(
        [*ROWS[2:4], *edge_case_documents()]
    )


@pytest.mark.parametrize(("rows", "items"), [([], BENCHMARK_ITEMS), (ROWS[:2], [])])
def test_empty_inputs(spark, rows, items):
    result = detect_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert [row.n_hit for row in result.collect()] == [0] * len(rows)


def test_query_matches_reference_sql(spark, sample_dir):
    tables = {
        name: queries.read_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    }
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, queries.BENCHMARK_CONTAMINATION_SQL, **tables)


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark):
    docs = make_documents_df(
        spark, [(code, f"{chr(code)}a{2 * chr(code)}B") for code in range(256)]
    )
    benchmark = table(spark, "item_id long, text string", [(1, "A b")])
    delimiters = {
        *range(0x30),
        *range(0x3A, 0x41),
        *range(0x5B, 0x61),
        *range(0x7B, 0x80),
    }
    expected = Counter(
        (code, 2, 2) if code in delimiters else (code, 1, 0) for code in range(256)
    )
    result = detect_contamination(docs, benchmark)
    assert row_counts(result, "doc_id", "n_words", "n_hit") == expected
