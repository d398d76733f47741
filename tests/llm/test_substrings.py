"""Test substring deduplication against a brute-force comparison of all paragraphs and windows."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.paragraphs import tune_bands
from skytally.llm.substrings import remove_duplicate_spans
from skytally.llm.words import rolling_hashes, sliding_minimum, hash_words
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    brute_force_components,
    id_order,
    edge_case_documents,
    generate_words,
    generate_text,
)
from tests.support import to_records

PARAGRAPH = generate_words("paragraph", 99)
PASSAGE = generate_text("passage", 51)
CROWD = generate_words("crowd", 98)
OPENING = generate_text("opening", 31)
MIDDLE = generate_words("middle", 26)
CLOSING = generate_text("closing", 10)
FILLER = generate_text("filler", 24)
SHORTER_FILLER = generate_text("shorter filler", 23)

ROWS = [
    (1, f"{generate_text(1, 20)}\n{replace_words(PARAGRAPH)}\n{generate_text(-1, 60)}"),
    # One edit in the middle breaks every 50-word match, but the paragraph is still a near-duplicate.
    (2, f"{replace_words(PARAGRAPH, 49)}\n{generate_text(2, 8)}"),
    # Document 3 is similar only to document 2; document 4 is similar to neither.
    (3, replace_words(PARAGRAPH, 20, 49, 80)),
    (4, replace_words(PARAGRAPH, 10, 30, 60, 90)),
    (5, f"{generate_text(5, 80)} {PASSAGE} {generate_text('5b', 70)}"),
    (
        6,
        f"{generate_text(6, 90)} {PASSAGE.replace(' ', chr(10), 1).replace('k', 'K')} end",
    ),
    (7, f"{generate_text(7, 90)} {' '.join(PASSAGE.split()[:49])} other"),
    (8, f"{generate_text(8, 60)}\nshort line\n{generate_text(8, 60)}\nshort line"),
    (9, "short line"),
    (None, f"{generate_text(10, 30)} {PASSAGE}"),
    *((100 + n, replace_words(CROWD, 49, n)) for n in range(40)),
    # These share LSH buckets with the cluster above, but are similar only to each other.
    *(
        (200 + n, replace_words(CROWD, 30 + n // 2, 60 + n // 2, 80 + n // 2, n % 2))
        for n in range(12)
    ),
    (
        300,
        f"{OPENING}\n{replace_words(MIDDLE)}\n{CLOSING}\na heading\n{FILLER}\n{SHORTER_FILLER}",
    ),
    # Near-duplicates made of short paragraphs. No two share 50 consecutive words.
    (
        301,
        f"{OPENING}\n{replace_words(MIDDLE, 0)}\n\n{CLOSING}\n{generate_text(301, 15)}",
    ),
    (302, f"{OPENING}\na heading\n{replace_words(MIDDLE, 1)}"),
    (303, f"{OPENING}\nits own heading\n{replace_words(MIDDLE, 25)}"),
    (304, f"{FILLER}\n{replace_words(MIDDLE, 24)}"),
    # Runs below the minimum length: 305 is one word short despite its duplicate row; 306 is split.
    *[(305, f"{SHORTER_FILLER}\n{replace_words(MIDDLE, 24)}")] * 2,
    (306, f"{OPENING}\n{generate_text(306, 5)}\n{replace_words(MIDDLE)}"),
    # Boilerplate next to the first occurrence of a long paragraph.
    (307, f"{CLOSING}\n{generate_text(307, 60)}"),
    (308, generate_text(307, 60)),
    *edge_case_documents(),
]


def brute_force_duplicate_positions(rows):
    """Return the positions of the repeated words and the removed words for each distinct row."""
    rows = sorted(set(rows), key=lambda row: id_order(row[0]))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    paragraphs = []
    window_index = defaultdict(list)
    for row in rows:
        text_bytes = (row[1] or "").encode().lower()
        start = 0
        for words in map(bytes.split, text_bytes.split(b"\n")):
            if words:
                shingles = {
                    tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))
                }
                paragraphs.append((row, range(start, start + len(words)), shingles))
            start += len(words)
        words = text_bytes.split()
        for pos in range(len(words) - 49):
            window_index[b" ".join(words[pos : pos + 50])].append(
                (row, range(pos, pos + 50))
            )

    def is_similar(i, j):
        return 5 * len(paragraphs[i][2] & paragraphs[j][2]) >= 4 * len(
            paragraphs[i][2] | paragraphs[j][2]
        )

    def mark_long_runs(marked_positions, match_flags):
        for row in rows:
            runs, pending_positions = [[]], []
            for (source_row, positions, _), matched in zip(paragraphs, match_flags):
                if source_row == row and len(positions) < 5:
                    pending_positions += positions if matched and runs[-1] else ()
                elif source_row == row:
                    runs.append(
                        [*runs.pop(), *pending_positions, *positions] if matched else []
                    )
                    pending_positions = []
            marked_positions[row].update(
                pos for run in runs if len(run) >= 50 for pos in run
            )

    components = brute_force_components(len(paragraphs), is_similar)
    mark_long_runs(repeated, [len(component) > 1 for component in components])
    mark_long_runs(
        removed, [index > min(component) for index, component in enumerate(components)]
    )
    for occurrences in window_index.values():
        for row, positions in (
            occurrences if occurrences[0][0][0] != occurrences[-1][0][0] else ()
        ):
            repeated[row].update(positions)
            removed[row].update(positions if row[0] != occurrences[0][0][0] else ())
    return repeated, removed


@pytest.fixture(scope="module")
def result(spark):
    return to_records(
        remove_duplicate_spans(make_documents_df(spark, ROWS), block_size=8)
    )


def test_removals_match_brute_force(result):
    repeated, removed = brute_force_duplicate_positions(ROWS)
    expected = Counter()
    for row in ROWS:
        words = (row[1] or "").encode().split()
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed[row]
        )
        expected[
            row[0], len(words), len(repeated[row]), len(removed[row]), remaining_words
        ] += 1
    columns = "doc_id", "n_words", "n_repeated_words", "n_removed_words"
    actual = (
        (*map(row.get, columns), tuple(row["text"].encode().split())) for row in result
    )
    assert Counter(actual) == expected


def test_removes_duplicates_and_keeps_first_occurrences(result):
    removed = {row["doc_id"]: row["n_removed_words"] for row in result}
    assert [removed[n] for n in range(1, 10)] == [0, 99, 99, 0, 0, 51, 0, 60, 0]
    assert [removed[n] for n in range(100, 140)] == [0] + [98] * 39
    assert [removed[n] for n in range(201, 212, 2)] == [98] * 6 and removed[200] == 0


def test_removes_near_duplicates_made_of_short_paragraphs(result):
    rows_by_id = {row["doc_id"]: row for row in result}
    assert [rows_by_id[n]["n_removed_words"] for n in range(300, 305)] == [
        0,
        67,
        59,
        57,
        50,
    ]
    assert rows_by_id[300]["n_repeated_words"] == 116
    assert rows_by_id[301]["text"].strip() == generate_text(301, 15)
    assert rows_by_id[303]["text"].strip() == "its own heading"


def test_keeps_short_runs_of_matched_paragraphs(result):
    rows_by_id = {row["doc_id"]: row for row in result}
    texts = dict(ROWS)
    assert all(rows_by_id[n]["text"] == texts[n] for n in (305, 306, 307))
    assert [rows_by_id[n]["n_repeated_words"] for n in (305, 306)] == [0, 0]


def test_spans_use_code_point_offsets_and_texts_without_removals_are_unchanged(result):
    rows_by_id = {row["doc_id"]: row for row in result}
    texts = dict(ROWS)
    [span] = rows_by_id[6]["removed_spans"]
    assert (
        texts[6][span["start"] : span["end"]].replace("K", "k").split()
        == PASSAGE.split()
    )
    assert all(rows_by_id[n]["text"] == texts[n] for n in (1, 4, 5, 7, 9002, -(2**63)))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []


def test_documents_shorter_than_a_shingle_are_unchanged(spark):
    deduplicated_df = remove_duplicate_spans(
        make_documents_df(spark, [(1, "two words"), (2, "two words")])
    )
    assert [row["text"] for row in deduplicated_df.collect()] == ["two words"] * 2


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95, 1])
def test_tuned_bands_meet_target_recall(similarity):
    bands, rows_per_band = tune_bands(similarity, 0.999)
    assert (
        1 - (1 - similarity**rows_per_band) ** bands >= 0.999
        and bands * rows_per_band <= 128
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=30), st.integers(1, 9))
def test_rolling_hashes_match_iff_windows_are_equal(words, length):
    hashes = rolling_hashes(hash_words(words), length).tolist()
    windows = [
        tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 99), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [
        min(values[pos : pos + width]) for pos in range(len(values) - width + 1)
    ]
    assert sliding_minimum(np.array(values), width).tolist() == expected
