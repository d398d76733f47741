"""Test byte-level BPE against tiktoken on full texts and with encode/decode round trips."""

from collections import Counter
from hashlib import sha256

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import bpe, queries, vocabulary
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    row_counts,
    generate_text,
)
from tests.support import get_physical_plan

RANKS = queries.load_multilingual_ranks()
LIBRARY = vocabulary.build_encoder(RANKS)
WHOLE_WORDS = vocabulary.build_encoder(RANKS, "(?s).+")
ROWS = [
    *((n, generate_text(n % 7, 5 * n)) for n in range(30)),
    (30, "<|endoftext|> 12345 " + "ab" * 3000 + " " * 500),
    *edge_case_documents(),
]


@pytest.mark.parametrize("block_bytes", [1, bpe.BLOCK_BYTES])
def test_token_ids_match_tiktoken_and_round_trip(spark, block_bytes):
    encoded = bpe.encode(make_documents_df(spark, ROWS), RANKS, block_bytes=block_bytes)
    texts = ((doc_id, text or "") for doc_id, text in ROWS)
    expected = (
        (doc_id, tuple(LIBRARY.encode_ordinary(text)), text.encode())
        for doc_id, text in texts
    )
    assert row_counts(bpe.decode(encoded, RANKS)) == Counter(expected)


def test_encode_shuffles_only_words_and_ids_and_leaves_no_temp_views(spark, capsys):
    initial_table_count = spark.sql("SHOW TABLES").count()
    plan = get_physical_plan(
        bpe.encode(make_documents_df(spark, ROWS[:5]), RANKS), capsys
    )
    shuffle_inputs = regex.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert len(shuffle_inputs) == 2 and not any(
        "positions" in columns for columns in shuffle_inputs
    )
    assert spark.sql("SHOW TABLES").count() == initial_table_count


def test_null_or_unknown_token_ids_decode_to_null(spark):
    token_id = RANKS[b"a"]
    sequences = [
        [token_id] * 2,
        None,
        [],
        [token_id, None],
        [-1],
        [len(RANKS)],
        [10**6, token_id],
        [token_id],
    ]
    encoded = spark.createDataFrame(
        list(enumerate(sequences)), "n int, token_ids array<int>"
    )
    decoded = [
        row.decoded for row in sorted(bpe.decode(encoded.coalesce(1), RANKS).collect())
    ]
    assert decoded == [b"aa", None, b"", None, None, None, None, b"a"]


def test_empty_input(spark):
    assert queries.encode_and_decode(make_documents_df(spark, [])).collect() == []


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, sample_dir):
    expected = Counter()
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        token_ids = LIBRARY.encode_ordinary(row.text)
        serialized_ids = ",".join(map(str, token_ids))
        digests = (
            sha256(text.encode()).hexdigest() for text in (serialized_ids, row.text)
        )
        expected[row.doc_id, len(token_ids), *digests] += 1
    assert row_counts(queries.bpe_round_trip(spark, sample_dir)) == expected


def encode_word_by_word(text):
    words = regex.findall(vocabulary.SPLIT_PATTERN, text)
    return [token for word in words for token in WHOLE_WORDS.encode_ordinary(word)]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("ab'sS1٣² \n\t\r.\x1c\x85\xa0 \u200bé\u0301七\U0001f6eb"))
def test_pretokenization_matches_tiktoken(text):
    assert encode_word_by_word(text) == LIBRARY.encode_ordinary(text)
