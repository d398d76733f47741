"""Near-duplicate document detection using SimHash and multi-index hashing.

Fingerprints are split into segments, each with its own hash table. Two fingerprints within the
distance threshold nearly match in at least one segment, so it is enough to probe a small Hamming
ball around each segment and verify the full distance of the candidates (Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). No matching pair is missed.
"""

from itertools import combinations, islice, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import map_rows
from skytally.llm.components import EDGES_SCHEMA, find_spanning_edges, with_component
from skytally.llm.frames import (
    DOC_KEY,
    select_keyed_texts,
    materialize,
    select_deduplicated_docs,
    with_doc_id,
    with_group_aggregates,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1024

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 65_536
_SMALL_PAIR_COUNT = 64


class Segment(NamedTuple):
    """A contiguous range of fingerprint bits and the Hamming radius used to probe its table."""

    shift: int
    bits: int
    radius: int

    def flips(self) -> list[int]:
        """Return every XOR mask that flips at most ``radius`` bits of the segment."""
        positions = range(self.shift, self.shift + self.bits)
        subsets = (
            subset
            for size in range(self.radius + 1)
            for subset in combinations(positions, size)
        )
        return [
            _to_signed(sum(1 << position for position in subset)) for subset in subsets
        ]

    def mask(self) -> int:
        """Return the bitmask that selects this segment."""
        return _to_signed(((1 << self.bits) - 1) << self.shift)

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the cost per fingerprint as lookups plus expected random collisions."""
        n_probes = sum(comb(self.bits, size) for size in range(self.radius + 1))
        return n_probes * (1 + n_fingerprints / 2**self.bits)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are connected when their Hamming distance is at most ``max_distance``. The component
    id is the smallest ``doc_id`` in the connected component, and is null only if all its ids are
    null. A text with no words has fingerprint zero and is matched like any other.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, block_size
    )
    groups = representatives.select(
        "fingerprint", F.col("first.doc_id").alias("component_id")
    )
    return with_doc_id(fingerprints.join(materialize(groups, "groups"), "fingerprint"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep one row per group: the one with the smallest ``doc_id``, dropping any copies of it."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, block_size
    )
    return select_deduplicated_docs(
        docs, representatives.filter(F.col(DOC_KEY) == F.col("first")), fingerprints
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def plan_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the cheapest split of a fingerprint into 1 to ``max_distance // 2 + 1`` segments.

    The sum of ``radius + 1`` over all segments exceeds ``max_distance``, so a matching pair is
    within the radius of at least one segment. More fingerprints favor fewer, longer segments.
    """

    def build_plan(count: int) -> list[Segment]:
        bounds = [-(-_FINGERPRINT_BITS * index // count) for index in range(count + 1)]
        return [
            Segment(start, end - start, (max_distance - index) // count)
            for index, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]

    plans = map(build_plan, range(1, max_distance // 2 + 2))
    return min(
        plans, key=lambda plan: sum(segment.cost(n_fingerprints) for segment in plan)
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    segments: list[Segment],
    max_distance: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (a, b) connecting all distinct ``fingerprint`` values within ``max_distance``.

    Skewed hash buckets are split into blocks. Each pair of blocks is compared in one vectorized
    operation and yields a spanning forest instead of every matching pair.
    """
    table = materialize(
        _build_hash_tables(fingerprints, segments, block_size), "segments"
    )
    flip_masks = F.array(
        *(F.lit(np.array(segment.flips(), np.int64)) for segment in segments)
    )
    exploded = table.withColumn("flip", F.explode(flip_masks[F.col("segment")]))
    probes = exploded.select(
        "segment",
        F.col("value").bitwiseXOR(F.col("flip")).alias("value"),
        F.col("value").alias("own_value"),
        F.col("block").alias("own_block"),
        F.col("members").alias("own"),
    ).filter(F.col("own_value") <= F.col("value"))
    candidates = probes.join(table, ["segment", "value"])
    candidates = candidates.filter("own_value < value OR own_block <= block")

    # Most candidates are small blocks of unrelated fingerprints, so filter them out in the JVM.
    is_near = f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}"
    has_edge = f"exists(own, a -> exists(members, b -> {is_near}))"
    is_large = F.size("own").cast("long") * F.size("members") > _SMALL_PAIR_COUNT
    block_pairs = (
        candidates.filter(is_large | F.expr(has_edge))
        .select("own", "members")
        .distinct()
    )

    def verify(left: np.ndarray, right: np.ndarray) -> tuple:
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        return (find_spanning_edges(left, right, distances <= max_distance),)

    return map_rows(block_pairs, verify, ["own", "members"], EDGES_SCHEMA).select(
        F.inline("links")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = map_rows(
        select_keyed_texts(docs),
        lambda text: (compute_simhash(text, shingle_words),),
        ["text"],
        "fingerprint long",
    )
    return materialize(fingerprints, "fingerprints")


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return the minimum ``doc_key`` of each distinct fingerprint and of its group (``first``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(DOC_KEY).alias(DOC_KEY)),
        "distinct",
    )
    segments = plan_segments(distinct.count(), max_distance)
    edges = find_hamming_edges(distinct, segments, max_distance, block_size)
    components = materialize(
        with_component(distinct, "fingerprint", edges), "components"
    )
    return with_group_aggregates(
        components, ["component"], {"first": F.min(DOC_KEY)}, ["fingerprint"]
    )


def _build_hash_tables(
    fingerprints: DataFrame, segments: list[Segment], block_size: int
) -> DataFrame:
    """Build the hash tables, with one ``members`` array per (``segment``, ``value``, ``block``)."""
    values = (F.col("fingerprint").bitwiseAND(segment.mask()) for segment in segments)
    entries = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*values)).alias("segment", "value")
    )
    with_block_counts = with_group_aggregates(
        entries,
        ["segment", "value"],
        {"blocks": F.ceil(F.count("*") / block_size)},
        ["fingerprint"],
        having=F.col("blocks") > 1,
        how="left",
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).alias(
        "block"
    )
    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    return with_block_counts.groupBy("segment", "value", block).agg(members)


def _to_signed(bits: int) -> int:
    return bits - (bits >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)
