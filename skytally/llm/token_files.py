"""Store a corpus as fixed-length token sequences in Arrow stream files a trainer can memory-map.

Each file holds one ``doc_id`` range, concatenated and split into sequences. Its columns are:

- ``input_ids``: a fixed-size list of uint16, or of uint32 for a larger vocabulary;
- ``attention_mask``: a fixed-size list of bits, false in the padding of a file's last sequence;
- ``doc_ids`` and ``doc_ends``: the documents ending in the sequence, with exclusive end offsets.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from skytally.llm import storage
from skytally.llm.batches import to_binary_array, lengths_to_offsets, iter_text_blocks
from skytally.llm.frames import DOC_KEY, select_keyed_texts
from skytally.llm.tokenizing import BlockEncoder

SEQUENCE_LENGTH = 2048
BLOCK_BYTES = 24 * 1024**2

_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_sequences long"

# A chunk of consecutive documents: (document ids, concatenated tokens, document end offsets).
TokenChunk = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str | Path,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize ``docs``, append ``eos_id`` to each and write them in ascending ``doc_id`` order.

    Null ids sort last, rows sharing an id are ordered by text hash, and null text encodes to just
    the EOS token. Each non-empty shuffle partition becomes a file. Returns the manifest: one row
    per ``file`` with its counts and ``start``, the number of tokens in all preceding files.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = np.uint16 if max_token_id < 2**16 else np.uint32
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches, block_bytes)
        if (first := next(blocks, None)) is not None:
            chunks = _encode_blocks(
                chain([first], blocks), BlockEncoder(tokenizer.value), eos_id, dtype
            )
            yield _write_file(
                _pack_sequences(chunks, sequence_length, dtype), directory
            )

    sorted_docs = (
        select_keyed_texts(docs).orderBy(DOC_KEY).select(f"{DOC_KEY}.doc_id", "text")
    )
    # Each task returns at most one row to the driver, and file names sort in partition order.
    files = sorted(sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).collect())
    starts = accumulate((file.n_tokens for file in files), initial=0)
    rows = [(*file, start) for file, start in zip(files, starts)]
    manifest = spark.createDataFrame(rows, f"{_MANIFEST_SCHEMA}, start long").coalesce(
        1
    )
    return storage.write_manifest(manifest, directory)


def read_token_files(
    spark: SparkSession, directory: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` and ``token_ids``, including the EOS token.

    ``start`` counts the tokens of all earlier documents, without padding. With ``packed``, the ids
    are little-endian unsigned 32-bit integers in one binary value instead of an array.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            start = file["start"]
            for doc_ids, tokens, ends in _read_documents(f"{directory}/{file['file']}"):
                offsets = np.append(0, ends)
                tokens = tokens.astype("<i4")
                if packed:
                    ids = to_binary_array(4 * offsets, tokens.view(np.uint8)).cast(
                        pa.binary()
                    )
                else:
                    ids = pa.ListArray.from_arrays(offsets, tokens)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": start + offsets[:-1], "token_ids": ids}
                )
                start += len(tokens)

    files = storage.repartition_files(storage.read_manifest(spark, directory))
    return files.mapInArrow(
        read_partition,
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )


class TokenFile:
    """Random access to one file's sequences. Local files return memory-mapped, zero-copy views."""

    def __init__(self, location: str):
        self._batches = list(pa.ipc.open_stream(storage.open_file(location)))
        self._starts = lengths_to_offsets(list(map(len, self._batches))).tolist()

    def __len__(self) -> int:
        return self._starts[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the ``input_ids`` and ``attention_mask`` of the sequence at ``index``."""
        index = range(len(self))[index]
        batch_index = bisect_right(self._starts, index) - 1
        batch = self._batches[batch_index]
        row = index - self._starts[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _encode_blocks(
    blocks: Iterable[pa.RecordBatch], encoder: BlockEncoder, eos_id: int, dtype: type
) -> Iterator[TokenChunk]:
    for block in blocks:
        offset = 0
        for ids in encoder.encode(block["text"]):
            ends = ids.offsets.to_numpy()[1:].astype(np.int64)
            tokens = np.insert(ids.values.to_numpy().astype(dtype), ends, eos_id)
            yield block["doc_id"].slice(offset, len(ids)), tokens, ends + np.arange(
                1, len(ids) + 1
            )
            offset += len(ids)


def _pack_sequences(
    chunks: Iterable[TokenChunk], length: int, dtype: type
) -> Iterator[pa.RecordBatch]:
    """Pack chunks into batches of full sequences, carrying the remainder into the next batch."""
    doc_ids = pa.array([], pa.int64())
    tokens = np.zeros(0, dtype)
    ends = np.zeros(0, np.int64)
    for chunk_doc_ids, chunk_tokens, chunk_ends in chunks:
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        tokens, ends = np.append(tokens, chunk_tokens), np.append(
            ends, chunk_ends + len(tokens)
        )
        if n_tokens := len(tokens) // length * length:
            n_docs = np.searchsorted(ends, n_tokens, side="right")
            yield _build_batch(
                doc_ids[:n_docs], tokens[:n_tokens], ends[:n_docs], length
            )
            doc_ids = doc_ids[n_docs:]
            tokens = tokens[n_tokens:]
            ends = ends[n_docs:] - n_tokens
    if len(tokens):
        yield _build_batch(doc_ids, tokens, ends, length)


def _build_batch(
    doc_ids: pa.Array, tokens: np.ndarray, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(tokens) % length)
    ids = np.pad(tokens, padding)
    mask = np.pad(np.ones(len(tokens), bool), padding)
    offsets = np.searchsorted(ends, np.arange(0, len(ids) + 1, length), side="right")
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                offsets, ((ends - 1) % length + 1).astype(np.int32)
            ),
        }
    )


def _write_file(batches: Iterator[pa.RecordBatch], directory: str) -> pa.RecordBatch:
    first = next(batches)
    filename = storage.make_unique_filename(".arrows")
    manifest_row = {"file": filename, "n_documents": 0, "n_tokens": 0, "n_sequences": 0}
    with (
        storage.create_file(f"{directory}/{filename}") as sink,
        pa.ipc.new_stream(sink, first.schema) as writer,
    ):
        for batch in chain([first], batches):
            writer.write_batch(batch)
            manifest_row["n_documents"] += len(batch["doc_ids"].flatten())
            manifest_row["n_tokens"] += batch["attention_mask"].values.true_count
            manifest_row["n_sequences"] += len(batch)
    return pa.RecordBatch.from_pylist([manifest_row])


def _read_documents(location: str) -> Iterator[TokenChunk]:
    """Yield a file's documents, one chunk per batch in which at least one document ends."""
    pending_tokens: list[np.ndarray] = []
    with storage.open_file(location) as source:
        for batch in pa.ipc.open_stream(source):
            n_pending = sum(map(len, pending_tokens))
            pending_tokens.append(batch["input_ids"].values.to_numpy())
            rows = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            if len(rows):
                length = batch["input_ids"].type.list_size
                ends = (
                    n_pending + rows * length + batch["doc_ends"].flatten().to_numpy()
                )
                tokens = np.concatenate(pending_tokens)
                yield batch["doc_ids"].flatten(), tokens[: ends[-1]], ends
                pending_tokens = [tokens[ends[-1] :]]
