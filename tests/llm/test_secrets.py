"""Test secret scanning against a brute-force regex scan. All credentials are fake."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import queries, secrets, trigrams
from skytally.llm.secrets import RULES, SecretRule
from skytally.llm.trigrams import MATCH_ALL, regex_to_query
from skytally.session import session_settings
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    get_executed_plan,
    row_counts,
    generate_text,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP123456"
ROWS = [
    (1, f'\U0001f6eb é Password = "made-up-1" and {ACCESS} then {HEX}.'),
    (2, f"token={HEX}{ACCESS} API_KEY':'made.up.2"),
    (3, f"token=token: made-up-3 {ACCESS[:-1]} {HEX[:-1]} {HEX.upper()} secret: short"),
    (4, f"x{HEX}x" * 700),
    (5, "see https://someone:made-up-4@example.org/ and ghp_" + "x" * 36),
    (
        6,
        "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY----- after",
    ),
    (7, "a secret token, and a password that is never given"),
    (8, f"\ufeff{HEX}\ufeff \u017fecret=made-up-5 to\u212aen=made-up-6"),
    (None, ACCESS),
    (None, ACCESS),
    *edge_case_documents(),
]

# The base rules as (regex, capture group to check, minimum group length).
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def brute_force_secret_spans(text, rules=RULES):
    spans = []
    for rule in rules:
        pattern, group, min_length = REFERENCE_RULES.get(rule.kind, rule[1:])
        matches = re.finditer(pattern, text or "", re.ASCII)
        spans += [
            (rule.kind, *match.span())
            for match in matches
            if len(match[group]) >= min_length
        ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def test_spans_match_full_scan(spark):
    expected = Counter(
        (doc_id, brute_force_secret_spans(text)) for doc_id, text in ROWS
    )
    assert row_counts(secrets.find_secrets(make_documents_df(spark, ROWS))) == expected
    assert [len(brute_force_secret_spans(text)) for _, text in ROWS[:8]] == [
        3,
        4,
        0,
        700,
        2,
        1,
        0,
        1,
    ]


def test_prebuilt_index_supports_new_rules(spark):
    docs = make_documents_df(spark, ROWS)
    rules = [SecretRule("never", "(?i)NEVER (given|taken)")]
    result = secrets.find_secrets(docs, rules, index=trigrams.build_postings(docs))
    assert row_counts(result) == Counter(
        (doc_id, brute_force_secret_spans(text, rules)) for doc_id, text in ROWS
    )


def test_only_documents_with_matching_trigrams_are_candidates(spark):
    rows = [(1, generate_text(1, 200)), (2, "a TOKEN"), (3, "tok"), (4, "akia")]
    candidates = secrets.find_candidates(make_documents_df(spark, rows), RULES)
    assert row_counts(candidates, "doc_key.doc_id", "suspected") == Counter(
        [(2, (0,)), (4, (1,))]
    )


def test_rules_without_trigrams_scan_every_document(spark):
    result = secrets.find_secrets(make_documents_df(spark, ROWS[:3]), RULES[2:3])
    assert row_counts(result) == Counter(
        (doc_id, brute_force_secret_spans(text, RULES[2:3]))
        for doc_id, text in ROWS[:3]
    )


def test_redaction_replaces_only_secret_spans(spark):
    def redact(text):
        parts, last_end = [], 0
        for _, start, end in brute_force_secret_spans(text):
            parts += (
                [text[last_end:start], secrets.PLACEHOLDER] if start >= last_end else []
            )
            last_end = max(last_end, end)
        return "".join([*parts, text[last_end:]]) if parts else text

    docs = make_documents_df(spark, ROWS)
    result = secrets.redact_secrets(docs)
    assert result.dtypes == docs.dtypes
    expected = Counter((doc_id, redact(text), "spans") for doc_id, text in ROWS)
    assert row_counts(result, "doc_id", "text", "spans") == expected


def test_small_candidate_set_joins_documents_without_shuffle(spark, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = secrets.find_secrets(make_documents_df(spark, ROWS[:3]))
        assert len(result.collect()) == 3
    assert "hashpartitioning" not in get_executed_plan(result, capsys)


def test_empty_input(spark):
    assert secrets.find_secrets(make_documents_df(spark, [])).collect() == []


def test_query_hashes_base_rule_spans(spark, sample_dir):
    expected = Counter()
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        spans = brute_force_secret_spans(row.text)
        serialized_base_spans = ",".join(
            ":".join(map(str, span)) for span in spans if span[0] in REFERENCE_RULES
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected[
            row.doc_id,
            *counts,
            sha256(serialized_base_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    assert row_counts(queries.secret_spans(spark, sample_dir)) == expected


def test_derives_trigram_queries_from_patterns():
    assert regex_to_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert regex_to_query("ab[cd]e?").trigrams() == {"abc", "abd"}
    assert not matches_query("abc xyz", regex_to_query("(abc|xyz).*(foo)+"))
    assert [
        rule.kind for rule in RULES if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|.", "(abc)*", r"\p{L}abc", "[a-c&&b]xyz", "[a[b]]xyz", "(?iu)secret"],
)
def test_pattern_without_guaranteed_trigrams_falls_back_to_match_all(pattern):
    assert regex_to_query(pattern) == MATCH_ALL


patterns = st.recursive(
    st.sampled_from(["a", "B", "abc", "é", "[ab]", "[^a]", "[a-z]", ".", r"\d", "c-d"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,3}"])
    ),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(patterns, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(text, regex_to_query(pattern))
