"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Texts are split into pre-tokens (*words*) and dictionary-encoded per block, so each text becomes
   a list of dictionary positions. Even the most frequent word is shuffled only once per block.
2. Words are hash-partitioned, so all copies of a word reach the same task, which encodes it once.
3. Token ids are joined back to their blocks, where each text is reassembled from its positions.

The positions make up most of the data, so they are stored bucketed by block and never shuffled.
Words and token ids are shuffled as one compressed payload per block and task.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.batches import (
    to_binary_array,
    to_offsets_and_bytes,
    concatenate_entries,
    lengths_to_offsets,
    iter_text_blocks,
)
from skytally.llm.frames import get_shuffle_partitions, text_or_empty
from skytally.llm.vocabulary import SPLIT_PATTERN, Ranks, build_encoder
from skytally.session import new_scratch_path

BLOCK_BYTES = 10 * 1024**2
DEFAULT_MAX_TASKS = 16_384

_ROWS_PER_BATCH = 512
# Each row holds either a text's dictionary positions or a compressed payload of words.
_SPLIT_SCHEMA = "block long, doc_id long, positions array<int>, task int, words binary"
_SPLIT_FIELDS = {
    "block": pa.int64(),
    "doc_id": pa.int64(),
    "positions": pa.list_(pa.int32()),
    "task": pa.int32(),
    "words": pa.binary(),
}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    num_tasks: int | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. Null or empty text produces no tokens.

    Each task holds its partition of the distinct words in memory. ``num_tasks`` defaults to the
    number of shuffle partitions, capped at ``DEFAULT_MAX_TASKS``, above which payloads become too
    small to compress.
    """
    spark = docs.sparkSession
    num_tasks = num_tasks or min(get_shuffle_partitions(spark), DEFAULT_MAX_TASKS)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    pretokenized = texts.mapInArrow(
        lambda batches: _split_batches(batches, pattern, block_bytes, num_tasks),
        _SPLIT_SCHEMA,
    )
    pretokenized = _materialize_bucketed(pretokenized, "block", num_tasks)

    word_payloads = pretokenized.filter(F.col("task").isNotNull()).select(
        "block", "task", "words"
    )
    broadcast_ranks = spark.sparkContext.broadcast(ranks)
    encoded = word_payloads.repartitionById(num_tasks, "task").mapInArrow(
        lambda batches: _encode_words(batches, broadcast_ranks),
        "block long, task int, ids binary",
    )
    positions = pretokenized.filter(F.col("task").isNull()).select(
        "block", "doc_id", "positions"
    )
    cogrouped = positions.groupBy("block").cogroup(encoded.groupBy("block"))
    return cogrouped.applyInArrow(_reassemble, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    Ids are looked up in a broadcast table of token bytes, which is the size of the vocabulary.
    The result is null if the array is null or contains a null or unknown id.
    """
    token_table = build_token_table(encoded.sparkSession, ranks).selectExpr(
        "id", "string(bytes) AS token"
    )
    sorted_vocab = F.sort_array(F.collect_list(F.struct("id", "token")))
    # A scalar subquery is sent to each task once, so the ids are not exploded or shuffled.
    with_vocab = encoded.withColumn(
        "decoded", token_table.agg(sorted_vocab["token"]).scalar()
    )
    tokens = F.transform("token_ids", lambda token_id: F.get("decoded", token_id))
    # Tokens are never empty, so searching for "" returns null if a lookup failed, otherwise false.
    decoded = F.transform(
        F.array(tokens),
        lambda arr: F.when(~F.array_contains(arr, ""), F.array_join(arr, "")),
    )
    return with_vocab.withColumn("decoded", decoded[0].cast("binary"))


def build_token_table(spark: SparkSession, ranks: Ranks) -> DataFrame:
    """Build a lookup table of ``bytes`` for every ``id`` up to the maximum, null for unused ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    ids = range(max(id_to_token) + 1)
    return spark.createDataFrame(
        pa.table({"id": ids, "bytes": list(map(id_to_token.get, ids))})
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], pattern: str, block_bytes: int, num_tasks: int
) -> Iterator[pa.RecordBatch]:
    find_words = regex.compile(pattern).findall
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, block in enumerate(
        iter_text_blocks(batches, block_bytes), first_block_id
    ):
        yield from _split_block(block_id, block, find_words, num_tasks)
        # Arrow would otherwise retain the block's memory for the lifetime of the reused worker.
        pa.default_memory_pool().release_unused()


def _split_block(
    block_id: int,
    block: pa.RecordBatch,
    find_words: Callable[[str], list[str]],
    num_tasks: int,
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a block, yielding its positions and then one word payload per task."""
    doc_words = [
        pa.array(find_words(text.as_py()), pa.string()) for text in block["text"]
    ]
    dict_encoded = pa.concat_arrays(doc_words).cast(pa.binary()).dictionary_encode()
    words = dict_encoded.dictionary
    task_ids = (
        np.fromiter(map(zlib.crc32, words.to_pylist()), np.uint32, len(words))
        % num_tasks
    )

    # Sort the dictionary by task so that the concatenated task results are in dictionary order.
    sort_keys = [("task", "ascending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.table({"task": task_ids, "word": words}), sort_keys
    ).to_numpy()
    flat_positions = np.argsort(order).astype(np.int32)[dict_encoded.indices.to_numpy()]
    positions = pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, doc_words))), flat_positions
    )
    yield _build_split_batch(block_id, doc_id=block["doc_id"], positions=positions)

    unique_task_ids, starts = np.unique(task_ids[order], return_index=True)
    payloads = [
        _pack(*to_offsets_and_bytes(words.take(indices)))
        for indices in np.split(order, starts)[1:]
    ]
    yield _build_split_batch(block_id, task=unique_task_ids.tolist(), words=payloads)


def _build_split_batch(block_id: int, **columns) -> pa.RecordBatch:
    count = len(next(iter(columns.values())))
    columns = (
        dict.fromkeys(_SPLIT_FIELDS, [None] * count)
        | columns
        | {"block": [block_id] * count}
    )
    return pa.RecordBatch.from_pydict(columns, pa.schema(_SPLIT_FIELDS))


def _materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``df`` in shared storage, bucketed so grouping by ``key`` avoids a shuffle."""
    spark = df.sparkSession
    table_name = f"skytally_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name, path=new_scratch_path(spark, "words"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame retains the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def _encode_words(
    batches: Iterator[pa.RecordBatch], broadcast_ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    token_cache: dict[str, list[int]] = {}
    word_encoder = None
    for batch in batches:
        word_encoder = word_encoder or build_encoder(broadcast_ranks.value, "(?s).+")
        id_payloads = []
        for payload in batch["words"]:
            words = to_binary_array(*_unpack(payload.as_py(), np.uint8))
            words = words.cast(pa.large_string()).to_pylist()
            for word in set(words).difference(token_cache):
                token_cache[word] = word_encoder.encode_ordinary(word)
            ids = list(map(token_cache.get, words))
            flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
            id_payloads.append(_pack(lengths_to_offsets(list(map(len, ids))), flat_ids))
        yield batch.drop_columns("words").append_column(
            "ids", pa.array(id_payloads, pa.binary())
        )


def _reassemble(texts: pa.Table, answers: pa.Table) -> pa.Table:
    unpacked = (
        _unpack(payload.as_py(), np.int32) for payload in answers.sort_by("task")["ids"]
    )
    ids = [pa.ListArray.from_arrays(*arrays) for arrays in unpacked]
    ids = pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks()
    output_batches = []
    for batch in texts.to_batches(_ROWS_PER_BATCH):
        row_offsets = lengths_to_offsets(batch["positions"].value_lengths().to_numpy())
        token_ids = concatenate_entries(ids, batch["positions"].flatten(), row_offsets)
        output_batches.append(
            pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})
        )
    return pa.Table.from_batches(output_batches)


def _pack(offsets: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize lists into a zstd-compressed payload: list count, lengths, then values."""
    header = np.append(len(offsets) - 1, np.diff(offsets)).astype(np.uint32)
    return zstandard.compress(header.tobytes() + values.tobytes())


def _unpack(payload: bytes, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data = zstandard.decompress(payload)
    header = np.frombuffer(
        data, np.uint32, 1 + int(np.frombuffer(data, np.uint32, 1)[0])
    )
    return lengths_to_offsets(header[1:]), np.frombuffer(
        data, dtype, offset=header.nbytes
    )
