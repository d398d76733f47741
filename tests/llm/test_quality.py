"""Test quality metrics against a Python reference, and calibrated rules on held-out documents."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest

from skytally.llm import frames, quality
from skytally.llm.quality import RiskBudget
from skytally.session import session_settings
from tests.llm.corpus import (
    edge_case_documents,
    generate_words,
    table,
    row_counts,
    generate_text,
)
from tests.support import get_physical_plan, to_records

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SYMBOL_RULE = {"symbols": quality.RULES["symbols"]}


def expected_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def make_documents_df(spark, rows):
    return table(spark, "doc_id long, text string, lang string", rows)


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def generate_text_with_symbols(seed, num_symbols):
    return " ".join(generate_words(seed, 55)) + "#" * num_symbols


def test_metrics_match_reference_and_only_base_rule_applies_with_few_labels(spark):
    rows = [
        (1, f"a b c\n \n \na b c\na b c \n#*$%&|<>@\n{generate_text(1, 50)}"),
        (2, f"{generate_text(2, 15)} {generate_text(2, 15)} {generate_text('2b', 30)}"),
        (3, f"{generate_text(3, 15)} {generate_text(3, 15)} {generate_text('3b', 29)}"),
        (4, generate_text(4, 49)),
        (5, generate_text_with_symbols(5, 900)),
        *edge_case_documents(),
    ]
    labels = make_labels_df(
        spark, [(1, 1), (1, 0), (2, None), (None, 1), (5, 0), (9004, 1), (77, 1)]
    )
    docs = make_documents_df(spark, [(*row, "en" if row[0] else None) for row in rows])
    expected = [(doc_id, *expected_counts(text or "")) for doc_id, text in rows]
    actual = row_counts(
        quality.evaluate_quality(docs, labels), "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert actual == Counter((*row, not row[-1]) for row in expected)

    filtered = quality.drop_low_quality(docs, labels)
    assert filtered.dtypes == docs.dtypes
    assert row_counts(filtered, "doc_id") == Counter(
        row[:1] for row in expected if not row[-1]
    )


def test_each_stratum_meets_risk_budget_on_held_out_documents(spark):
    rng, rows, ground_truth = random.Random(6), [], {}
    # Symbol counts that signal low quality in prose are normal in code, and the classes overlap.
    for lang, mean_symbols, count in (
        ("prose", 20, 2400),
        (None, 120, 2400),
        ("rare", 20, 30),
    ):
        for _ in range(count):
            is_good, doc_id = rng.random() < 0.6, len(rows)
            num_symbols = max(
                0,
                int(
                    rng.gauss(
                        mean_symbols if is_good else 2.2 * mean_symbols,
                        mean_symbols / 3,
                    )
                ),
            )
            rows.append((doc_id, generate_text_with_symbols(doc_id, num_symbols), lang))
            ground_truth[doc_id] = is_good
    labels = make_labels_df(
        spark, [(n, int(is_good)) for n, is_good in ground_truth.items() if n % 2]
    )
    risk_budget = RiskBudget(false_rejection=0.03, caught_per_lost=0)
    evaluated = to_records(
        quality.evaluate_quality(
            make_documents_df(spark, rows), labels, "lang", risk_budget, SYMBOL_RULE
        )
    )

    def compute_rejection_rate(lang, is_good):
        held_out = [
            r for r in evaluated if r["doc_id"] % 2 == 0 and r["stratum"] == lang
        ]
        rejection_flags = [
            not r["kept"] for r in held_out if ground_truth[r["doc_id"]] == is_good
        ]
        return sum(rejection_flags) / len(rejection_flags)

    for lang in ("prose", None):
        assert (
            compute_rejection_rate(lang, True) <= 0.03
            and compute_rejection_rate(lang, False) > 0.6
        )
    assert compute_rejection_rate("rare", False) == 0


def test_filter_matches_evaluation_without_shuffling_corpus(spark, monkeypatch, capsys):
    rows = [
        (n, generate_text_with_symbols(n, 0 if n % 3 else 300), "en")
        for n in range(600)
    ]
    docs = make_documents_df(
        spark, rows + [(*row, None) for row in edge_case_documents()]
    )
    labels = make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(300)])
    # Large enough to broadcast the cutoffs, but not the labelled or rejected IDs.
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 500)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered = quality.drop_low_quality(docs, labels, rules=SYMBOL_RULE)
        assert "hashpartitioning" not in get_physical_plan(filtered, capsys)
    evaluated = quality.evaluate_quality(docs, labels, rules=SYMBOL_RULE)
    assert row_counts(filtered, "doc_id") == row_counts(
        evaluated.filter("kept"), "doc_id"
    )
    assert row_counts(filtered.filter("lang = 'en'")) == row_counts(
        docs.filter("lang = 'en' AND doc_id % 3 > 0")
    )


def test_duplicates_of_one_labelled_text_produce_no_cutoffs(spark):
    rows = [
        (
            n,
            (
                generate_text_with_symbols(0, 0)
                if n
                else generate_text_with_symbols(1, 500)
            ),
            "en",
        )
        for n in range(900)
    ]
    labels = make_labels_df(spark, [(n, int(n > 0)) for n in range(900)])
    assert (
        quality.calibrate_cutoffs(
            quality.compute_text_metrics(make_documents_df(spark, rows)), labels
        ).collect()
        == []
    )


@pytest.mark.parametrize("trials", [0, 1, 89, 90, 400, 1500])
def test_max_allowed_failures_matches_exact_binomial_bound(trials):
    rate = Fraction(1, 20)
    alpha = Fraction(1, 100)
    cdf = 0
    expected = -1
    for failures in range(trials + 1):
        cdf += (
            comb(trials, failures) * rate**failures * (1 - rate) ** (trials - failures)
        )
        if cdf > alpha:
            break
        expected = failures
    assert quality.max_allowed_failures(trials, 0.05, 0.01) == expected


def test_empty_inputs(spark):
    assert (
        quality.evaluate_quality(
            make_documents_df(spark, []), make_labels_df(spark, [])
        ).collect()
        == []
    )
    assert (
        quality.drop_low_quality(
            make_documents_df(spark, []), make_labels_df(spark, [])
        ).collect()
        == []
    )
