"""Shared DataFrame helpers for document keys, materialization and skew handling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.session import new_scratch_path, session_settings

DOC_KEY = "doc_key"
BROADCAST_BYTES = 32 * 1024**2

_NUM_SALTS = 64
# Bloom filter rows, 16 bytes each (32 MB at most). The false positive rate is 1% at 10M keys.
_FILTER_WORDS = 2**21
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_key() -> Column:
    """Build the key that identifies a document. It is never null and sorts by ``doc_id``, nulls last."""
    key_struct = F.struct(
        F.col("doc_id").isNull(), "doc_id", F.xxhash64(text_or_empty())
    )
    # Match the exact type of a materialized key so joins need no cast and can reuse a prior shuffle.
    return key_struct.cast(
        "struct<unnumbered: boolean, doc_id: long, text_hash: long>"
    ).alias(DOC_KEY)


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_key`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(doc_key(), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and ``row``, a struct that preserves all input columns through joins."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is not in ``excluded``.

    The documents are shuffled only if there are too many excluded keys to broadcast.
    """
    keys = broadcast_if_small(
        materialize(excluded.select(DOC_KEY).distinct(), "unwanted")
    )
    return select_keyed_rows(docs).join(keys, DOC_KEY, "left_anti").select("row.*")


def select_deduplicated_docs(
    docs: DataFrame, retained_keys: DataFrame, row_keys: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_key`` in ``retained_keys``.

    ``row_keys`` holds the key of every row in ``docs``. Most rows are retained and unique, and go
    through ``exclude_docs``. Only potential duplicates are grouped, and they are partially
    aggregated before the shuffle.
    """
    retained_keys = retained_keys.select(DOC_KEY, F.lit(True).alias("is_wanted"))
    key_counts = row_keys.groupBy(DOC_KEY).count().join(retained_keys, DOC_KEY, "left")
    excluded_keys = materialize(
        key_counts.filter("is_wanted IS NULL OR count > 1"), "set-aside"
    )
    duplicate_keys = excluded_keys.filter("is_wanted").select(DOC_KEY)
    deduplicated = apply_bloom_filter(
        select_keyed_rows(docs), duplicate_keys, DOC_KEY
    ).dropDuplicates([DOC_KEY])
    return exclude_docs(docs, excluded_keys).union(
        deduplicated.join(duplicate_keys, DOC_KEY, "left_semi").select("row.*")
    )


def with_doc_id(rows: DataFrame) -> DataFrame:
    """Replace ``doc_key`` with ``doc_id`` as the first column."""
    return rows.select(
        f"{DOC_KEY}.doc_id", *(name for name in rows.columns if name != DOC_KEY)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage, clean up their shuffle files and read them back.

    Unlike a checkpoint, the Parquet table supports column pruning and gives the planner its size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the JSON-serialized size of ``rows`` is at most ``BROADCAST_BYTES``."""
    size_bytes = rows.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough; otherwise joins fall back to a shuffle."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def join_with_prefilter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join a large table on ``key`` with a lookup table that matches few of its rows.

    ``lookup`` is broadcast if it fits. Otherwise only the rows that pass ``apply_bloom_filter`` are
    shuffled.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key)
    return apply_bloom_filter(rows, lookup, key).join(lookup, key)


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep ``rows`` whose ``key`` is in ``lookup``, plus false positives, without shuffling them.

    Each lookup key sets four bits in one word of a Bloom filter. The number of words is fixed, so
    more keys raise the false positive rate but the broadcast size stays bounded.
    """
    if rows.schema[key].dataType != lookup.schema[key].dataType:
        raise TypeError(
            f"{key} must have one type in both tables, or equal keys hash differently"
        )
    key_hash = F.xxhash64(key).alias("key_hash")
    word_index = F.col("key_hash").bitwiseAND(_FILTER_WORDS - 1)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(key_hash >> {n} & 63))" for n in (40, 46, 52, 58)
        )
    )
    bloom_filter = lookup.select(key_hash).groupBy(word_index.alias("filter_word"))
    bloom_filter = F.broadcast(bloom_filter.agg(F.bit_or(mask).alias("filter_bits")))
    might_contain = (word_index == F.col("filter_word")) & (
        mask.bitwiseAND(F.col("filter_bits")) == mask
    )
    return (
        rows.select("*", key_hash)
        .join(bloom_filter, might_contain)
        .select(*rows.columns)
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_columns: Sequence[str],
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add group-level ``aggregates`` to each row without sending a whole group to one task.

    This is a skew-tolerant equivalent of a window partitioned by ``keys``. Groups are partially
    aggregated before the shuffle and record which salts they use. The results are joined back on
    key and salt, so a hot key spans many partitions, which adaptive execution can split further.

    Rows of groups that fail ``having`` are dropped, or get null aggregates with ``how="left"``.
    """
    salted = rows.withColumn("salt", F.pmod(F.hash(*salt_columns), F.lit(_NUM_SALTS)))
    groups = salted.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        F.sequence(F.min("salt"), F.max("salt")).alias("salt_range"),
        F.expr("bit_or(shiftleft(1L, salt))").alias("salts_used"),
    )
    if having is not None:
        groups = groups.filter(having)
    replicated = groups.withColumn("salt", F.explode_outer("salt_range"))
    replicated = replicated.filter(F.getbit("salts_used", "salt") == 1).select(
        *keys, "salt", *aggregates
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
