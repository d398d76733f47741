"""Detect and redact credentials with a trigram index, using only Spark SQL.

Each rule's regex is converted to a Boolean trigram query. Posting lists are intersected per
document, and the regex runs only on documents that satisfy its query. A rule with no required
trigrams runs on every document.
"""

import codecs
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import (
    DOC_KEY,
    broadcast_if_small,
    select_keyed_rows,
    materialize,
    text_or_empty,
)
from skytally.llm.trigrams import MATCH_ALL, build_postings, regex_to_query

PLACEHOLDER = "[REDACTED]"

_SCAN_CHUNK_SIZE = 256


class SecretRule(NamedTuple):
    """A rule that detects one kind of secret as leftmost, non-overlapping Java regex matches.

    A match is reported if its capture ``group`` has at least ``min_chars`` characters; the span
    covers the whole match. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Values assigned to credential-like names, AWS access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``).

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by position
    in ``rules``; spans from different rules may overlap. ``index`` is the optional precomputed
    ``trigrams.build_postings`` output for ``docs``; if omitted, the required postings are built.
    """
    return _with_spans(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``, merging overlapping spans.

    Rows without secrets, including those with null text, are unchanged. In redacted rows,
    ``length_column`` is set to the new text length if ``docs`` has that column.
    """
    spans, text = F.col("spans"), F.col("row.text")
    gap_ends = F.array_append(spans["start"], F.length(text))
    gap_starts = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
    gaps = F.arrays_zip(gap_starts.alias("start"), gap_ends.alias("end"))
    gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    def extract_gaps(utf32: Column) -> Column:
        """Extract the text around the spans. Fixed-width UTF-32 avoids scanning from the start."""
        return F.transform(
            gaps,
            lambda gap: F.decode(
                F.concat(
                    F.lit(codecs.BOM_UTF32_BE),
                    F.substring(
                        utf32, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
                    ),
                ),
                "UTF-32",
            ),
        )

    redacted = F.array_join(_bind(F.encode(text, "UTF-32"), extract_gaps), placeholder)
    redacted = _prevent_inlining(F.when(F.size(spans) > 0, redacted)).alias("redacted")
    row = F.col("row").withField("text", F.coalesce("redacted", text))
    if length_column in docs.columns:
        length = F.coalesce(F.length("redacted"), F.col("row")[length_column])
        row = row.withField(length_column, length)
    return (
        _with_spans(docs, rules, index)
        .select("row", redacted)
        .select(F.inline(F.array(row)))
    )


def find_candidates(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_key`` and ``suspected``, the indices of rules whose trigram query matches."""
    queries = {i: regex_to_query(rule.pattern) for i, rule in enumerate(rules)}
    queries = {i: query for i, query in queries.items() if query != MATCH_ALL}
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    postings = (
        build_postings(docs, trigrams)
        if index is None
        else index.filter(F.col("trigram").isin(trigrams))
    )
    doc_trigrams = postings.groupBy(DOC_KEY).agg(
        F.collect_set("trigram").alias("present")
    )
    rule_matches = (
        F.when(query.holds(F.col("present")), i) for i, query in queries.items()
    )
    candidate_rules = F.array_compact(F.array(*rule_matches).cast("array<int>")).alias(
        "suspected"
    )
    return doc_trigrams.select(DOC_KEY, candidate_rules).filter(F.size("suspected") > 0)


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return ``row``, a struct of all ``docs`` columns, and its regex-verified ``spans``."""
    candidates = broadcast_if_small(
        materialize(find_candidates(docs, rules, index), "suspects")
    )
    text = text_or_empty("row.text")
    spans_by_rule = []
    for rule_index, rule in enumerate(rules):
        has_match = text.rlike(rule.pattern)
        if regex_to_query(rule.pattern) != MATCH_ALL:
            has_match = F.when(F.array_contains("suspected", rule_index), has_match)
        spans_by_rule.append(F.when(has_match, _match_spans(text, rule, rule_index)))
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule)))),
        lambda span: F.struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return (
        select_keyed_rows(docs)
        .join(candidates, DOC_KEY, "left")
        .select("row", _prevent_inlining(spans).alias("spans"))
    )


def _match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return one rule's spans, computing offsets from cumulative match and gap lengths."""
    pattern = F.lit(rule.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            matches,
            _prefix_scan(lengths, lambda acc, length: acc + length),
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rule_index).alias("rule"),
                end.alias("end"),
            ),
        )

    spans = _bind(F.regexp_extract_all(text, pattern, 0), build_spans)
    groups = F.regexp_extract_all(text, pattern, rule.group)
    valid_spans = F.zip_with(
        spans,
        groups,
        lambda span, group: F.when(F.length(group) >= rule.min_chars, span),
    )
    return F.array_compact(valid_spans)


def _prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer does not inline it into later expressions."""
    return F.explode(F.array(value))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of ``numbers`` with an initial value of 0.

    Appending copies the array, so results are accumulated in small chunks.
    """

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        results = F.aggregate(
            chunk,
            F.array(initial),
            lambda acc, number: F.array_append(
                acc, combine(F.element_at(acc, -1), number)
            ),
        )
        return F.slice(results, 2, _SCAN_CHUNK_SIZE)

    def scan_all_chunks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
        )
        return F.aggregate(
            starts,
            F.array().cast("array<int>"),
            lambda acc, start: F.concat(
                acc,
                scan_chunk(
                    F.slice(values, start, _SCAN_CHUNK_SIZE),
                    F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)),
                ),
            ),
        )

    return _bind(numbers, scan_all_chunks)
