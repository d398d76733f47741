"""Round-trip tests for token files, using whole-text tokenization as the reference."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from skytally.llm import queries, token_files
from skytally.llm.tokenizing import BlockEncoder
from skytally.llm.vocabulary import get_tokenizer_path
from skytally.session import session_settings
from tests.llm.corpus import (
    make_documents_df,
    id_order,
    edge_case_documents,
    row_counts,
    generate_text,
)
from tests.support import to_records

TOKENIZER_PATH = get_tokenizer_path(queries.TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = BlockEncoder(TOKENIZER_PATH.read_text("utf-8"))
LIBRARY.encode_special_tokens = True
SEQUENCE_LENGTH = 16

# The EOS token ID (2) is also the ID of "#", so it cannot be used to find document boundaries.
ROWS = [
    *((n, generate_text(n, n % 9)) for n in range(700)),
    (700, "# <|endoftext|>#"),
    *edge_case_documents(),
]


def ids_of(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens") / "with space")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_token_files(
            make_documents_df(spark, ROWS),
            output_dir,
            TOKENIZER_PATH,
            2,
            SEQUENCE_LENGTH,
            300,
        )
    return output_dir


@pytest.fixture(scope="module")
def read_back(spark, folder):
    return to_records(token_files.read_token_files(spark, folder).orderBy("start"))


def test_round_trip_preserves_documents_and_order(read_back):
    actual = Counter((row["doc_id"], tuple(row["token_ids"])) for row in read_back)
    assert actual == Counter((doc_id, (*ids_of(text), 2)) for doc_id, text in ROWS)
    assert [row["doc_id"] for row in read_back] == sorted(
        (doc_id for doc_id, _ in ROWS), key=id_order
    )
    lengths = (len(row["token_ids"]) for row in read_back[:-1])
    assert [row["start"] for row in read_back] == list(accumulate(lengths, initial=0))


def test_sequences_are_fixed_length_masked_and_zero_copy(spark, folder, read_back):
    manifest = sorted(spark.read.parquet(f"{folder}/manifest").collect())
    unmasked_ids = []
    assert len(manifest) > 1
    for entry in manifest:
        allocated_before = pa.total_allocated_bytes()
        token_file = token_files.TokenFile(f"{folder}/{entry.file}")
        sequences = [token_file[index] for index in range(len(token_file))]
        assert (
            pa.total_allocated_bytes() <= allocated_before
            and len(token_file) == entry.n_sequences
        )
        assert all(mask.true_count == SEQUENCE_LENGTH for _, mask in sequences[:-1])
        for ids, mask in sequences:
            assert len(ids) == len(mask) == SEQUENCE_LENGTH and ids.dtype == np.uint16
            unmasked_ids += ids[mask.to_pylist()].tolist()
    assert unmasked_ids == [token for row in read_back for token in row["token_ids"]]


def test_ignores_orphan_file_from_failed_task(spark, folder, read_back):
    with open(f"{folder}/part-000000-lost.arrows", "wb") as orphan_file:
        orphan_file.write(b"cut off")
    assert token_files.read_token_files(spark, folder).count() == len(read_back)


def test_completed_output_is_not_overwritten(spark, folder):
    with pytest.raises(AnalysisException):
        token_files.write_token_files(
            make_documents_df(spark, ROWS[:1]), folder, TOKENIZER_PATH, 2
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_eos_id_exceeding_uint16(spark, tmp_path, rows):
    token_files.write_token_files(
        make_documents_df(spark, rows), str(tmp_path), TOKENIZER_PATH, 70_000
    )
    actual = token_files.read_token_files(spark, str(tmp_path)).collect()
    assert actual == [(1, 0, [70_000])] * len(rows)


def test_index_query_returns_offset_and_checksum_per_document(spark, sample_dir):
    expected, start = Counter(), 0
    for row in sorted(queries.read_table(spark, sample_dir, "documents").collect()):
        ids = np.array([*ids_of(row.text), 2], "<u4")
        expected[row.doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert row_counts(queries.token_file_index(spark, sample_dir)) == expected


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("abst'l1.,!  \n\n\t\r\x00\x1c\x85\xa0é七\U0001f6eb"), min_size=1)
)
def test_chunked_encoding_preserves_token_ids(texts):
    [encoded] = ENCODER.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["It's  A test.\nSo", ""]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    [encoded] = BlockEncoder(path.read_text("utf-8")).encode(pa.array(texts))
    assert encoded.to_pylist() == [encoding.ids for encoding in expected]
