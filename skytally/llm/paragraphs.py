"""Cluster near-duplicate paragraphs with MinHash LSH banding.

Exact duplicates are merged first. Distinct paragraphs that collide in a band are compared by the
exact Jaccard similarity of their word shingles. The clusters are the connected components of the
verified edges.

A skewed bucket is split into blocks, each of which is compared with the first. This connects a
large group of near duplicates to one hub in linear time. Further edges within that group would be
redundant, so only the members not linked to the hub are then compared with the whole bucket.

Paragraphs of every length are clustered. The minimum length is applied afterwards to each run of
adjacent matched paragraphs, so a duplicated sequence of short paragraphs is detected while an
isolated boilerplate phrase is not.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.llm.batches import map_rows, lengths_to_offsets, iter_text_blocks
from skytally.llm.components import EDGES_SCHEMA, find_spanning_edges, with_component
from skytally.llm.frames import DOC_KEY, materialize, with_group_aggregates
from skytally.llm.words import rolling_hashes, split_words, hash_words

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
TARGET_RECALL = 0.999
BLOCK_SIZE = 512

_MAX_HASHES = 128
_SHINGLES_PER_BATCH = 8192
# Longer paragraphs count as several entries toward the block size, which bounds memory per block.
_WORDS_PER_PLACE = 200
_BYTES_PER_BATCH = 256 * 1024
# Shuffle a few bands at a time to limit the disk space used by shuffle files.
_BANDS_PER_BATCH = 6
_LINES_SCHEMA = "lines array<struct<start: int, end: int, number: int, text: binary, digest: binary>>"
_SPANS_SCHEMA = "spans array<struct<start: int, end: int, is_first: boolean>>"


def tune_bands(similarity: float, recall: float) -> tuple[int, int]:
    """Choose ``(bands, rows)`` so a pair at ``similarity`` collides with probability >= ``recall``.

    Among the configurations that fit in 128 hashes, pick the one with the most rows per band, which
    gives the fewest false positives.
    """

    def required_bands(rows: int) -> int:
        return (
            1 if similarity == 1 else ceil(log(1 - recall) / log(1 - similarity**rows))
        )

    rows = 1
    while (rows + 1) * required_bands(rows + 1) <= _MAX_HASHES:
        rows += 1
    return required_bands(rows), rows


def find_duplicate_paragraphs(
    texts: DataFrame,
    min_words: int,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    recall: float = TARGET_RECALL,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find exact or near-duplicate lines that form runs of at least ``min_words`` words.

    ``texts`` has ``doc_key`` and ``text`` columns. The result has ``doc_key``, the word offsets
    ``start`` and ``end``, and ``is_first``. ``is_first`` is false where the run is still long enough
    after excluding each cluster's first occurrence, ordered by document and position.

    A line shorter than one shingle neither starts nor breaks a run. It is included in the
    surrounding run only if it has an exact duplicate.
    """
    if min_words < shingle_words:
        raise ValueError("min_words must be at least shingle_words")
    paragraphs = map_rows(
        texts,
        lambda text: (_split_lines(text, shingle_words),),
        ["text"],
        _LINES_SCHEMA,
    )
    paragraphs = paragraphs.select(DOC_KEY, F.inline("lines"))
    paragraphs = materialize(
        paragraphs.withColumn("id", F.monotonically_increasing_id()), "paragraphs"
    )

    position = F.struct(DOC_KEY, "start")
    distinct = paragraphs.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.first("text").alias("text"),
        F.first(F.ceil((F.col("end") - F.col("start")) / _WORDS_PER_PLACE)).alias(
            "places"
        ),
        F.min(position).alias("earliest"),
        F.max(position).alias("latest"),
    )
    hasher = _MinHasher(shingle_words, *tune_bands(similarity, recall))
    signature_schema = StructType(
        [*distinct.drop("text").schema, *StructType.fromDDL("bands array<long>")]
    )
    distinct = materialize(distinct.mapInArrow(hasher, signature_schema), "distinct")

    def verify_candidates(blocks: DataFrame) -> DataFrame:
        verified = map_rows(
            _build_block_pairs(blocks, paragraphs),
            lambda sides: (_find_similarity_edges(sides, shingle_words, similarity),),
            ["sides"],
            EDGES_SCHEMA,
            rows_at_once=32,
        )
        return materialize(verified.select("bucket", F.inline("links")), "verified")

    blocks = materialize(
        _build_candidate_blocks(distinct, hasher.bands, block_size), "blocks"
    )
    edges = verify_candidates(blocks.withColumn("leading", F.lit(1)))
    skewed_blocks = blocks.filter("blocks > 1")
    if not skewed_blocks.isEmpty():
        edges = edges.union(
            verify_candidates(_reblock_skewed_buckets(skewed_blocks, edges))
        )

    components = with_component(distinct.drop("bands"), "id", edges)
    clustered = with_group_aggregates(
        materialize(components, "components"),
        ["component"],
        {"first": F.min("earliest"), "last": F.max("latest")},
        ["id"],
        having=F.col("first") != F.col("last"),
    )
    members = paragraphs.join(clustered.select("digest", "first"), "digest")
    line = F.struct(
        "start", "end", "number", (position == F.col("first")).alias("is_first")
    )
    matched = members.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set(line)).alias("lines")
    )

    def build_spans(lines: list[dict]) -> tuple:
        duplicate_spans = _iter_long_run_spans(lines, min_words, shingle_words)
        non_first_lines = [line for line in lines if not line["is_first"]]
        non_first_spans = set(
            _iter_long_run_spans(non_first_lines, min_words, shingle_words)
        )
        return ([(*span, span not in non_first_spans) for span in duplicate_spans],)

    return map_rows(matched, build_spans, ["lines"], _SPANS_SCHEMA).select(
        DOC_KEY, F.inline("spans")
    )


def _split_lines(text: bytes, shingle_words: int) -> list[tuple]:
    """Return the lines that contain words. ``number`` counts the preceding lines with a shingle."""
    lines, start, line_number = [], 0, 0
    for words in filter(None, map(split_words, text.split(b"\n"))):
        line = b" ".join(words)
        lines.append(
            (start, start + len(words), line_number, line, xxhash.xxh3_128_digest(line))
        )
        start = start + len(words)
        line_number = line_number + (len(words) >= shingle_words)
    return lines


def _iter_long_run_spans(
    lines: list[dict], min_words: int, shingle_words: int
) -> Iterator[tuple]:
    """Yield the spans of a document's sorted ``lines`` in runs of at least ``min_words`` words."""
    spans = [(line["start"], line["end"]) for line in lines]
    runs = []
    next_number = None
    for index, line in enumerate(lines):
        if line["end"] - line["start"] >= shingle_words:
            run_start = runs.pop().start if line["number"] == next_number else index
            runs.append(slice(run_start, index + 1))
            next_number = line["number"] + 1
    for run in runs:
        if sum(end - start for start, end in spans[run]) >= min_words:
            yield from spans[run]


class _MinHasher:
    """Replace each paragraph's ``text`` with its LSH band keys, empty if it has no shingles."""

    def __init__(self, shingle_words: int, bands: int, rows: int):
        self.shingle_words = shingle_words
        self.bands = bands
        coefficients = np.random.default_rng(0).integers(
            2**64, size=(2, bands * rows), dtype=np.uint64
        )
        self.weights = coefficients[0] | np.uint64(1)
        self.permutations = coefficients[1].astype(np.uint32) | np.uint32(1)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BYTES_PER_BATCH):
            texts = block["text"].to_pylist()
            lengths = np.array([text.count(b" ") + 1 for text in texts])
            keys = self._band_keys(b" ".join(texts).split(), lengths)
            offsets = lengths_to_offsets(
                (lengths >= self.shingle_words) * self.bands
            ).astype(np.int32)
            bands = pa.ListArray.from_arrays(offsets, keys)
            yield block.drop_columns("text").append_column("bands", bands)

    def _band_keys(self, words: list[bytes], lengths: np.ndarray) -> np.ndarray:
        """Return a flat array of band keys for the paragraphs concatenated in ``words``."""
        shingles = (rolling_hashes(hash_words(words), self.shingle_words) >> 32).astype(
            np.uint32
        )
        remaining_words = np.repeat(lengths.cumsum(), lengths) - np.arange(len(words))
        shingles = shingles[np.flatnonzero(remaining_words >= self.shingle_words)]
        counts = lengths - self.shingle_words + 1
        starts = lengths_to_offsets(counts[counts > 0])[:-1]
        minhashes = [
            np.minimum.reduceat(shingles * factor, starts)
            for factor in self.permutations
        ]
        weighted = np.column_stack(minhashes) * self.weights
        return (
            weighted.reshape(-1, len(minhashes) // self.bands)
            .sum(axis=1)
            .view(np.int64)
        )


def _build_candidate_blocks(
    signatures: DataFrame, bands: int, block_size: int
) -> DataFrame:
    """Run ``_find_colliding_blocks`` over all ``bands`` in batches and return the distinct blocks."""
    batch_results = []
    for first_band in range(1, bands + 1, _BANDS_PER_BATCH):
        band_batch = signatures.withColumn(
            "bands", F.slice("bands", first_band, _BANDS_PER_BATCH)
        )
        batch_results.append(
            materialize(_find_colliding_blocks(band_batch, block_size), "banded")
        )
    return reduce(DataFrame.union, batch_results).distinct()


def _find_colliding_blocks(signatures: DataFrame, block_size: int) -> DataFrame:
    """Split LSH buckets that contain multiple paragraphs into blocks.

    The result has ``bucket``, the block count ``blocks``, the index ``block`` and its ``ids``.
    """
    collisions = with_group_aggregates(
        signatures.select("id", "places", F.explode("bands").alias("band")),
        ["band"],
        {"members": F.count("*"), "blocks": F.ceil(F.sum("places") / block_size)},
        ["id"],
        having=F.col("members") > 1,
    )
    block = F.pmod(F.xxhash64("id"), "blocks").alias("block")
    ids = F.sort_array(F.collect_list("id")).alias("ids")
    blocks = collisions.groupBy("band", "blocks", block).agg(ids)
    # The same few paragraphs tend to collide in most bands, so key on their ids to compare them once.
    bucket = F.when(F.col("blocks") > 1, F.col("band").cast("string"))
    bucket = F.coalesce(bucket, F.md5(F.to_json("ids"))).alias("bucket")
    return blocks.select(bucket, "blocks", "block", "ids").distinct()


def _reblock_skewed_buckets(skewed_blocks: DataFrame, edges: DataFrame) -> DataFrame:
    """Reblock skewed buckets, putting members with no edge to the hub in the leading blocks."""
    hubs = edges.groupBy("bucket", "a").count().groupBy("bucket")
    hubs = hubs.agg(F.max(F.struct("count", "a"))["a"].alias("a"))
    linked = edges.join(hubs, ["bucket", "a"]).select(
        "bucket", F.explode(F.array("a", "b"))
    )
    linked = linked.toDF("bucket", "id").distinct().withColumn("is_tied", F.lit(True))
    members = skewed_blocks.select("bucket", "blocks", F.explode("ids").alias("id"))
    members = materialize(members.join(linked, ["bucket", "id"], "left"), "crowded")

    is_unlinked = F.col("is_tied").isNull()
    id_hash = F.xxhash64("id")
    aggregates = {"leading": F.ceil(F.max("blocks") * F.avg(is_unlinked.cast("int")))}
    candidates = with_group_aggregates(
        members, ["bucket"], aggregates, ["id"], having=F.col("leading") > 0
    )
    candidates = candidates.withColumn("blocks", F.col("blocks") + 1)
    trailing_block = F.col("leading") + F.pmod(
        id_hash, F.col("blocks") - F.col("leading")
    )
    block = (
        F.when(is_unlinked, F.pmod(id_hash, "leading"))
        .otherwise(trailing_block)
        .alias("block")
    )
    blocks = candidates.groupBy("bucket", "blocks", "leading", block)
    return blocks.agg(F.collect_list("id").alias("ids"))


def _build_block_pairs(blocks: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Pair each ``leading`` block with itself and with every other block in its ``bucket``.

    ``sides`` holds the texts of each block, with a single entry for a self-pair. Each pair is
    bounded in size, and a bucket's pairs are distributed across all tasks.
    """
    members = blocks.withColumn("id", F.explode("ids")).drop("ids")
    member_texts = members.join(paragraphs.select("id", "text"), "id")
    block_texts = member_texts.groupBy("bucket", "blocks", "leading", "block").agg(
        F.sort_array(F.collect_list(F.struct("id", "text"))).alias("side")
    )
    other_blocks = F.sequence(
        F.lit(0), F.expr("if(block < `leading`, blocks, `leading`) - 1")
    )
    replicated = block_texts.withColumn("other", F.explode(other_blocks))
    block_pairs = replicated.groupBy(
        "bucket", F.least("block", "other"), F.greatest("block", "other")
    )
    sides = F.sort_array(F.collect_list(F.struct("block", "side")))["side"]
    return block_pairs.agg(sides.alias("sides")).select("bucket", "sides")


def _find_similarity_edges(
    sides: list[list[dict]], shingle_words: int, similarity: float
) -> list[tuple]:
    def build_shingle_set(member: dict) -> np.ndarray:
        shingles = np.sort(
            rolling_hashes(hash_words(member["text"].split()), shingle_words)
        )
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    ids = [np.array([member["id"] for member in side]) for side in sides]
    shingle_sets = [list(map(build_shingle_set, side)) for side in sides]
    sizes = [np.array(list(map(len, side))) for side in shingle_sets]
    overlap = _count_shared_shingles(shingle_sets)
    is_similar = overlap / (sizes[0][:, None] + sizes[-1] - overlap) >= similarity
    return find_spanning_edges(ids[0], ids[-1], is_similar)


def _count_shared_shingles(sides: list[list[np.ndarray]]) -> np.ndarray:
    """Return pairwise intersection sizes between the shingle sets of the first and last sides."""
    shingle_sets = [shingles for side in sides for shingles in side]
    set_indices = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
    _, columns, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[columns]
    set_indices = set_indices[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[columns[shared_mask]]

    overlap = np.zeros((len(sides[0]), len(sides[-1])))
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _SHINGLES_PER_BATCH):
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_BATCH, n_shared - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        overlap += incidence[: len(sides[0])] @ incidence[-len(sides[-1]) :].T
    return overlap
