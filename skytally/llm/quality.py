"""Quality filters with cutoffs calibrated to bound the false rejection rate.

The calibration follows Learn then Test (Angelopoulos, Bates, Candès, Jordan and Lei, 2021). For
each stratum and rule, cutoffs on a fixed grid are tested from lenient to strict with an exact
binomial test on the documents labelled good. The significance level is split across all strata and
rules (Bonferroni correction), and the false rejection budget is split across the rules. With the
given confidence, the combined rules therefore reject at most the given fraction of the good
documents they evaluate, in all strata simultaneously.
"""

from collections import Counter
from collections.abc import Mapping
from math import log, log1p
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.batches import map_rows
from skytally.llm.frames import (
    DOC_KEY,
    broadcast_if_small,
    doc_key,
    join_with_prefilter,
    materialize,
    with_doc_id,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule computes a score from 0 to 1 from the text metrics; higher suggests lower quality.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}

_GRID_SIZE = 1000
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per character in a word.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long"
)


class RiskBudget(NamedTuple):
    """The maximum false rejection rate and the confidence level at which it must hold.

    Among the cutoffs that satisfy this bound, each good document rejected must be offset by
    ``caught_per_lost`` bad documents rejected. A rule with no net gain is disabled.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    caught_per_lost: int = 5


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskBudget = RiskBudget(),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return ``stratum``, ``compute_text_metrics`` counts, ``failed_rules`` and ``kept`` per document.

    A document is kept unless it fails the base rule or a calibrated rule. Strata with too few
    labels for a guarantee use only the base rule. Null is treated as its own stratum.
    """
    metrics = materialize(compute_text_metrics(docs, stratum), "measured")
    return with_doc_id(
        _with_verdict(metrics, calibrate_cutoffs(metrics, labels, risk, rules), rules)
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskBudget = RiskBudget(),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``.

    Cutoffs are calibrated on the labelled documents first. Each row is then evaluated in the task
    that reads it, so the corpus is not shuffled regardless of how many rows are dropped.
    """
    doc_id = F.col("doc_id").cast("long")
    stratum_column = F.col(stratum).alias("stratum")
    labelled_ids = labels.select(doc_id).distinct()
    labelled = join_with_prefilter(
        docs.select(doc_id, stratum_column, "text"), labelled_ids, "doc_id"
    )
    cutoffs = calibrate_cutoffs(
        compute_text_metrics(labelled, "stratum"), labels, risk, rules
    )

    # The text is passed as its own column, so blank it in the struct to avoid serializing it twice.
    row = F.struct("*").withField("text", F.lit("")).alias("row")
    metrics = _with_counts(docs.select(row, stratum_column, "text"), keep_text=True)
    accepted = _with_verdict(metrics, cutoffs, rules).filter("kept")
    return accepted.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def compute_text_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the counts used by the quality rules, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words in
    trigrams that occur more than once. ``base_failed`` is true if a document has fewer than 50
    words or more than half of them are repeated.
    """
    return _with_counts(docs.select(doc_key(), F.col(stratum).alias("stratum"), "text"))


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    risk: RiskBudget = RiskBudget(),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return the ``cutoff`` and calibration statistics for each ``stratum`` and enabled ``rule``.

    A rule rejects scores at or above its cutoff. The holdout set is every document in ``metrics``
    that passes the base rule and has a ``quality`` of 0 or 1 in ``labels``. Duplicate texts are not
    independent samples, so they count once, as good if any copy is labelled good.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("quality").alias("quality"))
    eligible = metrics.filter(~F.col("base_failed")).select(
        f"{DOC_KEY}.doc_id",
        f"{DOC_KEY}.text_hash",
        "stratum",
        _grid_cells(rules).alias("cells"),
    )
    holdout = eligible.join(valid_labels, "doc_id").groupBy(
        "stratum", "text_hash", "cells"
    )
    holdout = holdout.agg((F.max("quality") == 1).alias("is_good"))
    histogram = holdout.select("stratum", "is_good", F.inline("cells"))
    histogram = histogram.groupBy("stratum", "rule", "cell").agg(
        F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad")
    )
    histogram = materialize(histogram, "holdout")

    n_tests = max(1, histogram.select("stratum").distinct().count()) * len(rules)
    rate_per_rule = risk.false_rejection / len(rules)
    alpha = (1 - risk.confidence) / n_tests

    # Each window partition has at most one row per grid cell, regardless of the holdout size.
    rule_window = Window.partitionBy("stratum", "rule")
    cumulative_window = rule_window.orderBy(F.desc("cell"))
    # All cutoffs in the gap below a cell reject the same labelled texts; the midpoint is the safest.
    next_cell = F.lead("cell", 1, -1).over(cumulative_window)
    candidates = histogram.select(
        "stratum",
        "rule",
        (F.ceil((F.col("cell") + next_cell + 1) / 2) / _GRID_SIZE).alias("cutoff"),
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(cumulative_window).alias("n_lost"),
        F.sum("bad").over(cumulative_window).alias("n_caught"),
    ).withColumn("gain", F.col("n_caught") - risk.caught_per_lost * F.col("n_lost"))
    positive_gain = candidates.filter(F.col("gain") > 0).groupBy(
        "stratum", "rule", "n_good"
    )
    positive_gain = positive_gain.agg(
        F.collect_list(F.struct("gain", "cutoff", "n_lost", "n_caught")).alias(
            "options"
        )
    )
    with_limits = map_rows(
        positive_gain,
        lambda n_good: (max_allowed_failures(n_good, rate_per_rule, alpha),),
        ["n_good"],
        "may_lose long",
        keep_inputs=True,
    )
    valid_cutoffs = F.filter(
        "options", lambda candidate: candidate["n_lost"] <= F.col("may_lose")
    )
    best_cutoffs = with_limits.withColumn("best", F.array_max(valid_cutoffs)).filter(
        F.col("best").isNotNull()
    )
    return best_cutoffs.select(
        "stratum",
        "rule",
        "best.cutoff",
        "n_good",
        "may_lose",
        "best.n_lost",
        "best.n_caught",
    )


def max_allowed_failures(trials: int, rate: float, alpha: float) -> int:
    """Return the critical value of a one-sided binomial test for a failure rate below ``rate``.

    This is the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.
    """
    counts = np.arange(min(trials, int(trials * rate) + 1))
    log_ratios = np.log((trials - counts) / (counts + 1)) + log(rate) - log1p(-rate)
    log_pmf = trials * log1p(-rate) + np.append(0, np.cumsum(log_ratios))
    return int((np.logaddexp.accumulate(log_pmf) <= log(alpha)).sum()) - 1


def _grid_cells(rules: Mapping[str, str]) -> Column:
    """Bin a document's score for each rule into a grid cell."""
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("rule"),
                F.floor(F.expr(score_expr) * _GRID_SIZE).alias("cell"),
            )
            for name, score_expr in rules.items()
        )
    )


def _with_counts(df: DataFrame, keep_text: bool = False) -> DataFrame:
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    counts = map_rows(
        df, _compute_text_counts, ["text"], _COUNTS_SCHEMA, keep_inputs=keep_text
    )
    return counts.withColumn("base_failed", too_short | too_repetitive)


def _with_verdict(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    cutoffs = cutoffs.groupBy(F.col("stratum").alias("of_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    cutoffs = broadcast_if_small(materialize(cutoffs, "cutoffs"))
    failed_rules = F.filter(
        _grid_cells(rules),
        lambda entry: entry["cell"] / _GRID_SIZE
        >= F.try_element_at("cutoffs", entry["rule"]),
    )
    evaluated = metrics.join(
        cutoffs, F.col("stratum").eqNullSafe(F.col("of_stratum")), "left"
    )
    evaluated = evaluated.select(
        *metrics.columns, failed_rules["rule"].alias("failed_rules")
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _compute_text_counts(text: bytes | None) -> tuple:
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _NON_WORD_BYTES))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
