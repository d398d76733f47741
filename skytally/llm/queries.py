"""Named queries that run the text operators on a data directory and summarize results as digests.

Queries that can be expressed in SQL are followed by the equivalent DuckDB statement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import (
    bpe,
    chat,
    decontamination,
    quality,
    secrets,
    simhash,
    substrings,
    token_files,
    urls,
    warc,
)
from skytally.llm.vocabulary import Ranks, read_ranks, get_tokenizer_path
from skytally.session import new_scratch_path
from skytally.sources.datasets import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

URL_RULES = (
    (urls.ALLOW, "org/"),
    (urls.BLOCK, "example.org/es/"),
    (urls.BLOCK, "example.org/en/1"),
    (urls.ALLOW, "com/fr/"),
    (urls.BLOCK, "com/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_multilingual_ranks() -> Ranks:
    """Load the BPE vocabulary used to encode documents and conversations."""
    return read_ranks(get_tokenizer_path(RANKS_FILE))


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long paragraphs and passages that already appear in an earlier document."""
    deduplicated = substrings.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.withColumn("has_repeats", F.col("n_repeated_words") > 0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark text and summarize the matching items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS line, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE kind = 'item' AND len(words) > 0
), runs AS (
    SELECT kind, id, line, size, len(words) AS n_words,
           unnest(range(1, len(words) - size + 2)) AS i,
           unnest([array_to_string(words[j:j + size - 1], ' ')
                   FOR j IN range(1, len(words) - size + 2)]) AS run
    FROM split JOIN sizes ON size <= len(words)
), hits AS (
    SELECT d.line, w.id AS item_id, unnest(range(d.i, d.i + d.size)) AS word
    FROM runs d JOIN runs w USING (run)
    WHERE d.kind = 'document' AND w.kind = 'item' AND w.size = least(w.n_words, 10)
), found AS (
    SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (line) WHERE kind = 'document'
"""


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read them back as one row per record."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages")), output_dir
    )
    records = warc.read_archives(
        warc.list_archive_paths(spark, output_dir), with_payloads=False
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return warc.resolve_revisits(records).select(*columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ``doc_id`` in its group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as prefix trees, then flatten and summarize each one."""
    return chat_round_trip(read_table(spark, data_dir, "conversations"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees and hash each one's turns and loss text."""
    ranks = load_multilingual_ranks()
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return chat.flatten_trees(chat.build_prefix_trees(turns, ranks), ranks).select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the language-calibrated rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    evaluated = quality.evaluate_quality(docs, labels)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).drop("token_ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each row's ``token_ids``, with digests of the ids and the decoded bytes."""
    ranks = load_multilingual_ranks()
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the base rules."""
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _digest(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read them back to get each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(TOKENIZER_FILE), END_ID
    )
    return token_files.read_token_files(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES`` and return the verdict and matching rule."""
    return urls.evaluate_urls(
        read_table(spark, data_dir, "pages"), urls.build_rule_table(spark, URL_RULES)
    )


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id, row_number() OVER () AS line,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
  ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(r.host || r.path) DESC) = 1
"""


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _digest(strings: Column) -> Column:
    return F.sha2(F.concat_ws(",", strings), 256)
