"""Match URLs against allowlists and blocklists using hashed expressions, in pure Spark SQL.

Each URL is expanded into the cross product of its host suffixes and path prefixes. These are joined
to the rules on the first four bytes of their SHA-256, matches are verified on the full digest, and
the most specific rule applies. This avoids a cross join, so lists can have millions of entries.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.frames import join_with_prefilter, materialize, text_or_empty

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``evaluate_urls`` from a few ``(verdict, rule)`` pairs."""
    pairs = F.array(*(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules))
    rows = pairs.cast("array<struct<verdict: string, rule: string>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(rows))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each page (``page_id``, ``url``).

    The host follows the first ``://``, ends at ``/``, ``?`` or ``#``, and is ASCII-lowercased. The
    path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``verdict`` (allow or block) and ``rule``, a host plus a path prefix such as
    ``example.org/es/``. A rule matches its host and all subdomains; a bare host matches any path.
    The longest rule takes precedence, with ties going to the longer host, then to block. Rules with
    no host or an unknown verdict are ignored. Unmatched URLs get a null ``rule`` and the
    ``default`` verdict.

    Rows with null IDs and duplicate rows are preserved. Other input columns are ignored.
    """
    hashed_rules = materialize(_hash_rules(rules, prefix_bytes), "rules")
    host = _ascii_lower(
        F.regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, 1)
    ).alias("host")
    path = F.regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, 2).alias("path")
    urls = pages.select("page_id", host, path)

    # Deduplicate URLs so that each is evaluated only once.
    expressions = _build_url_expressions(
        urls.select("host", "path").distinct(), hashed_rules, prefix_bytes
    )
    candidates = join_with_prefilter(
        expressions, hashed_rules.select("prefix", "entry"), "prefix"
    )
    verified_entry = F.when(F.col("digest") == F.col("entry.digest"), F.col("entry"))
    matches = candidates.groupBy("host", "path").agg(
        F.max(verified_entry).alias("best")
    )
    matches = materialize(
        matches.select("host", "path", "best.rule", "best.verdict"), "verdicts"
    )

    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return urls.join(matches, ["host", "path"], "left").select(
        *urls.columns, "rule", verdict
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256)).alias("digest")


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each valid rule's hash ``prefix``, host label count, path length and ``entry``.

    The ``entry`` struct sorts by rule precedence.
    """
    host = _ascii_lower(F.substring_index("rule", "/", 1)).alias("host")
    path = F.regexp_extract("rule", r"(?s)/.*", 0).alias("path")
    valid_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict", host, path
    )
    valid_rules = valid_rules.filter(F.col("host") != "").distinct()
    rule = F.concat("host", "path")
    entry = F.struct(
        F.length(rule).alias("chars"),
        F.length("host").alias("host_chars"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule.alias("rule"),
        _digest(rule),
    )
    return valid_rules.select(
        F.substring(_digest(rule), 1, prefix_bytes).alias("prefix"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_chars"),
        entry.alias("entry"),
    )


def _build_url_expressions(
    urls: DataFrame, hashed_rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Expand each URL into hashed combinations of host suffix and path prefix.

    Only label counts and path lengths that occur in the rules are generated. The number of each is
    bounded by the length of the longest rule.
    """
    rule_sizes = hashed_rules.select(
        F.collect_set("labels"), F.collect_set("path_chars")
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    host = F.col("host")
    path = F.col("path")
    dot = F.lit(".")
    suffixes = F.transform(
        label_counts, lambda n: F.call_function("substring_index", host, dot, -n)
    )
    path_prefixes = F.transform(path_lengths, lambda n: F.left(path, n))
    expanded = urls.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    expanded = expanded.withColumn("start", F.explode(F.array_distinct(path_prefixes)))
    hashed = expanded.select("host", "path", _digest(F.concat("suffix", "start")))
    return hashed.withColumn("prefix", F.substring("digest", 1, prefix_bytes))
