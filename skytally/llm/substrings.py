"""Substring deduplication: keep only the first occurrence of repeated paragraphs and passages."""

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import map_rows
from skytally.llm.frames import DOC_KEY, select_keyed_texts, materialize, with_doc_id
from skytally.llm.paragraphs import (
    BLOCK_SIZE,
    TARGET_RECALL,
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    find_duplicate_paragraphs,
)
from skytally.llm.passages import find_duplicate_passages

MIN_WORDS = 50

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_SPAN_COLUMNS = ("start", "end", "is_first")
_RESULT_SCHEMA = (
    "n_words long, n_repeated_words long, n_removed_words long,"
    " removed_spans array<struct<start: int, end: int>>, text string"
)


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    recall: float = TARGET_RECALL,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Remove text duplicated from earlier documents and report the removed spans per document.

    Two kinds of duplicates are removed. Lines are clustered by the Jaccard ``similarity`` of their
    shingles. The first member of each cluster is kept, and the others are removed where adjacent
    duplicates total at least ``min_words`` words. Any sequence of ``min_words`` words that also
    appears under a smaller ``doc_id`` is removed too, even within a line.

    ``n_repeated_words`` counts words in duplicates of either kind, including first occurrences, and
    ``n_removed_words`` counts those removed. ``removed_spans`` holds code point offsets into the
    original text, end exclusive. Rows with the same id and text are treated as one document, not as
    duplicates of each other.
    """
    texts = select_keyed_texts(docs)
    passages = find_duplicate_passages(texts, min_words)
    paragraphs = find_duplicate_paragraphs(
        texts, min_words, shingle_words, similarity, recall, block_size
    )
    duplicates = paragraphs.unionByName(passages).groupBy(DOC_KEY)
    spans = F.collect_set(F.struct(*_SPAN_COLUMNS))
    duplicates = materialize(
        duplicates.agg(*(spans[name].alias(name) for name in _SPAN_COLUMNS)), "repeats"
    )
    return with_doc_id(
        map_rows(
            texts.join(duplicates, DOC_KEY, "left"),
            _remove_spans,
            ["text", *_SPAN_COLUMNS],
            _RESULT_SCHEMA,
        )
    )


def _remove_spans(
    data: bytes, starts: np.ndarray | None, ends: np.ndarray, is_first: np.ndarray
) -> tuple:
    text = data.decode(errors="replace")
    n_words = len(data.split())
    if starts is None:
        return n_words, 0, 0, [], text
    is_repeated = _build_coverage_mask(starts, ends, n_words)
    is_removed = _build_coverage_mask(starts[~is_first], ends[~is_first], n_words)
    runs = np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).reshape(
        -1, 2
    )
    word_spans = (
        list(map(re.Match.span, _WORD_PATTERN.finditer(text))) if len(runs) else []
    )
    removed_spans = [
        (word_spans[start][0], word_spans[end - 1][1]) for start, end in runs
    ]
    bounds = [0, *(offset for span in removed_spans for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return n_words, is_repeated.sum(), is_removed.sum(), removed_spans, remaining_text


def _build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, n_words: int
) -> np.ndarray:
    """Return a Boolean mask of the words covered by at least one span."""
    deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        ends, minlength=n_words + 1
    )
    return deltas.cumsum()[:n_words] > 0
