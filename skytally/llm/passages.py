"""Find long passages duplicated across documents, regardless of paragraph boundaries.

A passage pasted into unrelated paragraphs does not make those paragraphs similar. Each sliding
window of ``min_words`` words therefore gets its own MinHash: the minimum hash of its half-length
shingles. Identical windows always collide, and consecutive windows with the same MinHash are
shuffled as a single *segment*. If all colliding segments are identical, so are their windows. Only
the remaining segments, at passage boundaries, are compared window by window.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import map_rows
from skytally.llm.frames import DOC_KEY, materialize, with_group_aggregates
from skytally.llm.words import rolling_hashes, sliding_minimum, split_words, hash_words

_MAX_RANK = 2**63 - 1
_SEGMENTS_SCHEMA = (
    "start array<int>, end array<int>, minimum array<long>, digest array<long>"
)


def find_duplicate_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return spans covering every window of ``min_words`` words shared with another ``doc_id``.

    ``texts`` has ``doc_key`` and ``text`` columns. The result has ``doc_key``, the word offsets
    ``start`` and ``end``, and ``is_first``, which is true if no document with a smaller id contains
    the span's windows.
    """

    def hash_windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_words(split_words(text))
        shingle_words = min_words // 2 + 1
        minhashes = sliding_minimum(
            rolling_hashes(hashes, shingle_words), min_words - shingle_words + 1
        )
        return minhashes.view(np.int64), rolling_hashes(hashes, min_words).view(
            np.int64
        )

    def build_segments(text: bytes) -> tuple:
        minhashes, digests = hash_windows(text)
        starts = np.flatnonzero(np.diff(minhashes, prepend=~minhashes[:1])).astype(
            np.int32
        )
        ends = np.append(starts, len(minhashes))[1:].astype(np.int32) + (min_words - 1)
        return starts, ends, minhashes[starts], np.add.reduceat(digests, starts)

    def expand_to_windows(text: bytes, segments: list[dict]) -> tuple:
        minhashes, digests = hash_windows(text)
        ranges = [
            np.arange(span["start"], span["end"] - min_words + 1) for span in segments
        ]
        starts = np.concatenate(ranges).astype(np.int32)
        return starts, starts + min_words, minhashes[starts], digests[starts]

    # Use a compact surrogate key instead of the document key in the large shuffles.
    segmented = map_rows(texts, build_segments, ["text"], _SEGMENTS_SCHEMA)
    segmented = materialize(
        segmented.withColumn("row", F.monotonically_increasing_id()), "stretches"
    )
    all_equal = F.min("digest") == F.max("digest")
    collisions = _find_shared_segments(
        _explode_segments(segmented, "row"), "row", ["minimum"], all_equal=all_equal
    )
    collisions = materialize(
        collisions.join(segmented.select("row", DOC_KEY), "row"), "colliding"
    )

    # Among identical segments, only the first can hold a window's first occurrence, so expand only it.
    mismatched = collisions.filter(~F.col("all_equal")).drop(*_rank_bounds())
    mismatched = materialize(
        with_group_aggregates(mismatched, ["digest"], _rank_bounds(), ["row"]), "mixed"
    )
    candidates = mismatched.filter("rank = first").groupBy(DOC_KEY)
    candidates = candidates.agg(
        F.collect_set(F.struct("start", "end")).alias("stretches")
    )
    windows = map_rows(
        texts.join(candidates, DOC_KEY),
        expand_to_windows,
        ["text", "stretches"],
        _SEGMENTS_SCHEMA,
    )
    windows = _find_shared_segments(
        _explode_segments(materialize(windows, "windows"), DOC_KEY),
        DOC_KEY,
        ["minimum", "digest"],
    )

    match_dfs = (
        collisions.filter("all_equal"),
        mismatched.filter("first < last"),
        windows,
    )
    spans = (
        df.selectExpr(DOC_KEY, "start", "end", "rank = first AS is_first")
        for df in match_dfs
    )
    return reduce(DataFrame.union, spans)


def _explode_segments(df: DataFrame, id_column: str) -> DataFrame:
    rank = F.coalesce(f"{DOC_KEY}.doc_id", F.lit(_MAX_RANK)).alias("rank")
    return df.select(
        id_column, rank, F.inline(F.arrays_zip("start", "end", "minimum", "digest"))
    )


def _rank_bounds() -> dict[str, Column]:
    return {"first": F.min("rank"), "last": F.max("rank")}


def _find_shared_segments(
    segments: DataFrame, id_column: str, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Return segments whose ``keys`` also occur in another ``doc_id``, with group aggregates."""
    in_multiple_docs = F.col("first") < F.col("last")
    return with_group_aggregates(
        segments,
        keys,
        _rank_bounds() | aggregates,
        [id_column, "start"],
        having=in_multiple_docs,
    )
