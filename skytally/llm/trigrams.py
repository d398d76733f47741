"""Build a trigram inverted index over documents and translate regexes into Boolean index queries.

The query is a necessary condition: a text that fails it cannot match (Cox, "Regular Expression
Matching with a Trigram Index", 2012). Index and queries ignore case and use only ASCII trigrams.
"""

import operator
import re
import warnings
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import DOC_KEY, doc_key, text_or_empty

# Limits on the number of alternatives tracked per subpattern. Exceeding them relaxes the query,
# which can add false positives but never drops a match.
_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and nested queries."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a predicate that checks whether the ``doc_trigrams`` array satisfies the query."""
        conditions = [
            (
                F.array_contains(doc_trigrams, part)
                if isinstance(part, str)
                else part.holds(doc_trigrams)
            )
            for part in self.parts
        ]
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, F.lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())


def build_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return one (``trigram``, ``doc_key``) row per distinct ASCII trigram in each document.

    Stored sorted by ``trigram``, the full index can be reused for any rule. If the rules are known
    in advance, pass ``trigrams`` to build only the posting lists they need.
    """
    texts = docs.select(
        doc_key(), F.lower(text_or_empty()).cast("binary").alias("bytes")
    )
    last_position = F.greatest(F.length("bytes") - 2, F.lit(1))
    positions = texts.withColumn(
        "place", F.explode(F.sequence(F.lit(1), last_position))
    )
    trigram = F.substring("bytes", F.col("place"), F.lit(3)).cast("string")
    is_indexed = (
        trigram.rlike(r"\p{ASCII}{3}")
        if trigrams is None
        else trigram.isin(sorted(trigrams))
    )
    return (
        positions.filter(is_indexed)
        .select(trigram.alias("trigram"), DOC_KEY)
        .distinct()
    )


def regex_to_query(pattern: str) -> Query:
    """Translate a Java regex into a trigram query that every matching text satisfies.

    Returns ``MATCH_ALL`` if no trigram is required, or if the pattern uses syntax that Python's
    regex parser interprets differently from Java's.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL


def _all_of(parts: Iterable[Query | str]) -> Query:
    flattened = set()
    for part in parts:
        flattened |= (
            part.parts if isinstance(part, Query) and part.needs_all else {part}
        )
    return Query(True, frozenset(flattened))


def _any_of(queries: Iterable[Query]) -> Query:
    queries = {_all_of([query]) for query in queries}
    minimal = [
        query
        for query in queries
        if not any(other.parts < query.parts for other in queries)
    ]
    return minimal[0] if len(minimal) == 1 else Query(False, frozenset(minimal))


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the set of strings a node sequence can match, or a query if there are too many."""
    exact, required = {""}, []
    for result in (_analyze_node(*node) for node in nodes):
        if isinstance(result, Query):
            required += [exact, result]
            exact = {""}
        elif len(exact) * len(result) > _MAX_EXACT_STRINGS:
            required.append(exact)
            exact = result
        else:
            exact = {prefix + suffix for prefix in exact for suffix in result}
    return _all_of(map(_as_query, [*required, exact])) if required else exact


def _analyze_node(opcode: int, value) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case syntax.IN:
            if (syntax.LITERAL, ord("[")) in value:
                raise ValueError("Java reads a bracket in a class as a nested class")
            return _analyze_char_class(value)
        case syntax.SUBPATTERN:
            _, added_flags, _, nodes = value
            return MATCH_ALL if added_flags & re.UNICODE else _analyze_sequence(nodes)
        case syntax.BRANCH:
            branches = [_analyze_sequence(nodes) for nodes in value[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_as_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, nodes = value
            if min_count == 0:
                inner = _analyze_sequence(nodes)
                return (
                    inner | {""}
                    if max_count == 1 and isinstance(inner, set)
                    else MATCH_ALL
                )
            prefix = _analyze_sequence(list(nodes) * min(min_count, 3))
            return prefix if min_count == max_count <= 3 else _as_query(prefix)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_char_class(members: list[tuple]) -> set[str] | Query:
    code_points: set[int] = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = value if opcode is syntax.RANGE else (value, value)
        # In Java, \v matches any vertical whitespace, not just the vertical tab.
        if high > 127 or low == ord("\v"):
            return MATCH_ALL
        code_points.update(range(low, high + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL
