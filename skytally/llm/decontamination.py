"""Detect benchmark contamination with a prefix-filtered set similarity join in pure Spark SQL.

Each window of a benchmark item is a set of positional shingles, ordered by ascending corpus
frequency. A document span that matches enough of them must match one of the first few, the
*prefix*, so only those are joined with the corpus (Xiao, Wang, Lin and Yu, "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Candidates are then pruned by length and
position, and the rest are verified word by word over a span of the same length as the window.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.frames import (
    DOC_KEY,
    doc_key,
    join_with_prefilter,
    materialize,
    text_or_empty,
    with_doc_id,
    exclude_docs,
)

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, sorted ``item_ids`` and ``hit_words`` for each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive
    words of an item, with A-Z lowercased. A shorter item forms a single window, and an item with no
    words has none. A window matches when at least a ``containment`` fraction of its shingles appear
    at the same relative positions, so 1.0 requires a word-for-word match. ``hit_words`` holds the
    zero-based positions of the words covered by any match.

    Rows with the same ``item_id`` are treated as one item. An item with a null id still produces
    hits but is omitted from ``item_ids``.
    """
    windows = materialize(_build_windows(benchmark, window_words), "windows")
    matches = _find_occurrences(docs, windows, window_words, shingle_words, containment)
    matches = materialize(matches, "occurrences")

    hit_position = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("word")
    hits = (
        matches.select(DOC_KEY, hit_position)
        .groupBy(DOC_KEY)
        .agg(F.collect_set("word").alias("hit_words"))
    )
    items = matches.select(DOC_KEY, "window_id").distinct().join(windows, "window_id")
    items = items.groupBy(DOC_KEY).agg(F.collect_set("item_id").alias("item_ids"))

    n_words = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words")
    )
    report = docs.select(doc_key(), n_words).join(
        hits.join(items, DOC_KEY), DOC_KEY, "left"
    )
    report = report.withColumns(
        {
            name: F.sort_array(F.coalesce(name, F.array()))
            for name in ("hit_words", "item_ids")
        }
    )
    n_hit = F.size("hit_words").cast("long").alias("n_hit")
    return with_doc_id(
        report.select(DOC_KEY, "n_words", n_hit, "item_ids", "hit_words")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows of ``docs`` for which ``detect_contamination`` reports no hits."""
    windows = materialize(_build_windows(benchmark, window_words), "windows")
    return exclude_docs(
        docs, _find_occurrences(docs, windows, window_words, shingle_words, containment)
    )


def _words() -> Column:
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id``, ``window_id`` and ``words``. Equal windows share an id across items."""
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
    windows = starts.select(
        "item_id", F.slice("words", "start", window_words).alias("words")
    )
    return windows.distinct().withColumn(
        "window_id", F.unhex(F.md5(F.array_join("words", " ")))
    )


def _explode_shingles(df: DataFrame, sizes: list[int]) -> DataFrame:
    """Explode ``words`` into one hashed ``shingle`` per ``position`` and ``size``."""
    slot = F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") * len(sizes) - 1, F.lit(0)))
    )
    exploded = df.withColumn("slot", slot).withColumns(
        {
            "position": F.expr(f"int(slot div {len(sizes)})"),
            "size": F.lit(sizes)[F.col("slot") % len(sizes)],
        }
    )
    words = (
        F.when(F.col("size") > index, F.get("words", F.col("position") + index))
        for index in range(max(sizes))
    )
    return exploded.withColumn("shingle", F.xxhash64("size", *words)).drop("slot")


def _select_prefix_shingles(
    shingles: DataFrame, corpus: DataFrame, containment: float
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of mismatches allowed."""
    shingle_keys = shingles.select("shingle").distinct()
    counts = (
        join_with_prefilter(corpus.select("shingle"), shingle_keys, "shingle")
        .groupBy("shingle")
        .count()
    )
    frequency_window = Window.partitionBy("window_id").orderBy(
        F.asc_nulls_first("count"), "position"
    )
    ranked = shingles.join(counts, "shingle", "left").select(
        "shingle",
        "size",
        "window_id",
        "count",
        F.col("words").alias("window"),
        F.size("words").alias("length"),
        F.col("position").alias("offset"),
        F.ceil(F.round(F.col("tokens") * containment, 9)).alias("needed"),
        (F.col("tokens") - F.row_number().over(frequency_window) + 1).alias(
            "from_here"
        ),
    )
    return ranked.filter("from_here >= needed AND count > 0").drop("from_here", "count")


def _find_occurrences(
    docs: DataFrame,
    windows: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> DataFrame:
    """Return ``doc_key``, ``window_id``, and the ``start`` and ``length`` in words of each match."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    shingle_size = F.least(F.size("words"), F.lit(shingle_words))
    sizes = sorted(windows.select(F.collect_set(shingle_size)).first()[0]) or [
        shingle_words
    ]
    shingles = _explode_shingles(windows.select("window_id", "words").distinct(), sizes)
    shingles = shingles.withColumn("tokens", F.size("words") - shingle_size + 1)
    shingles = shingles.filter(
        (F.col("size") == shingle_size) & (F.col("position") < F.col("tokens"))
    )

    corpus = _explode_shingles(docs.select(doc_key(), _words()), sizes)
    prefixes = materialize(
        _select_prefix_shingles(shingles, corpus, containment), "prefixes"
    )

    # Keep only the context words that a window containing the shingle could cover. They are sliced
    # only for likely matches, so the full corpus is not shuffled even if the prefixes are.
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    probes = corpus.select(
        DOC_KEY,
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        context_start.alias("near_start"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("near"),
    )
    start = F.col("position") - F.col("offset")
    candidates = join_with_prefilter(probes, prefixes, "shingle")
    candidates = candidates.filter(F.col("length") <= F.col("n_words"))
    candidates = candidates.filter(start.between(0, F.col("n_words") - F.col("length")))
    candidate_span = F.slice("near", start - F.col("near_start") + 1, "length")
    candidates = candidates.withColumns({"start": start, "stretch": candidate_span})

    matching_positions = F.filter(
        F.sequence(F.lit(1), F.col("length") - F.col("size") + 1),
        lambda pos: F.slice("stretch", pos, "size") == F.slice("window", pos, "size"),
    )
    # A filter would be pushed into the join and disable codegen for the scan, so use explode.
    verified = F.explode(
        F.when(F.size(matching_positions) >= F.col("needed"), F.array("start"))
    )
    return candidates.select(DOC_KEY, "window_id", verified.alias("start"), "length")
