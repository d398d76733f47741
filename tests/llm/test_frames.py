"""Test shared helpers for skewed groups, broadcast limits, text blocks and connected components."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.llm import frames
from skytally.llm.batches import iter_text_blocks
from skytally.llm.components import connected_components, find_spanning_edges
from skytally.session import session_settings
from tests.llm.corpus import make_documents_df, brute_force_components, row_counts
from tests.support import get_physical_plan

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_skewed_group_is_aggregated_and_spread_across_partitions(spark):
    df = spark.range(9000).withColumn(
        "k", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1)
    )
    with session_settings(
        spark, STATIC_PLAN_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        with_counts = frames.with_group_aggregates(
            df, ["k"], {"n": F.count("*")}, ["id"]
        )
        actual = with_counts.select("n", F.spark_partition_id()).collect()
    assert Counter(n for n, _ in actual) == {3000: 3000, 1: 6000}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 1000


def test_fits_broadcast_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 100)
    assert frames.fits_broadcast(spark.range(0)) and frames.fits_broadcast(
        spark.range(10)
    )
    assert not frames.fits_broadcast(spark.range(100))


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_excluded_keys_are_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    docs = make_documents_df(spark, [(1, "a"), (1, "b"), (None, None)])
    with session_settings(spark, STATIC_PLAN_CONF):
        filtered = frames.exclude_docs(
            docs, frames.select_keyed_texts(docs).filter("text != 'a'")
        )
        assert join in get_physical_plan(filtered, capsys) and [
            row.text for row in filtered.collect()
        ] == ["a"]


@pytest.mark.parametrize("limit", [0, 10**6])
def test_keeps_one_row_per_selected_key_with_saturated_bloom_filter(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(frames, "_FILTER_WORDS", 1)
    distinct_rows = [
        (n or None, text) for n in range(200) for text in ("wanted", "other", None)
    ]
    docs = make_documents_df(spark, distinct_rows + 3 * distinct_rows[:300])
    keys = frames.select_keyed_texts(docs)
    deduplicated = frames.select_deduplicated_docs(
        docs, keys.filter("text = 'wanted'"), keys
    )
    assert deduplicated.dtypes == docs.dtypes
    assert row_counts(deduplicated, "doc_id", "text") == Counter(distinct_rows[::3])


@pytest.mark.parametrize("limit", [0, 10**6])
def test_prefiltered_join_matches_inner_join_at_any_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    df = spark.range(3000).selectExpr("nullif(id % 1000, 7) AS k", "id")
    lookup_df = spark.range(-70, 700, 7).selectExpr(
        "nullif(abs(id), 14) AS k", "id AS entry"
    )
    with session_settings(spark, STATIC_PLAN_CONF):
        actual = frames.join_with_prefilter(df, lookup_df, "k").collect()
    assert Counter(actual) == Counter(df.join(lookup_df, "k").collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    # Use the same keys-per-word ratio as ten million keys in the full-size filter.
    monkeypatch.setattr(frames, "_FILTER_WORDS", 2**10)
    filtered = frames.apply_bloom_filter(spark.range(104_883), spark.range(4883), "id")
    counts = dict(filtered.groupBy(F.col("id") < 4883).count().collect())
    assert counts[True] == 4883 and counts[False] < 1200


def test_bloom_filter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        frames.apply_bloom_filter(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id"
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(max_size=30), max_size=6), max_size=5),
    st.integers(1, 120),
)
def test_text_blocks_preserve_row_order_and_have_bounded_size(batches, limit):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    blocks = [
        block["text"].to_pylist() for block in iter_text_blocks(record_batches, limit)
    ]
    assert sum(blocks, []) == sum(batches, [])
    assert all(block and len("".join(block[:-1]).encode()) < limit for block in blocks)


@settings(deadline=None, database=None)
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(6, 11))))
def test_spanning_edges_preserve_components_with_fewer_edges_than_nodes(pairs):
    adjacency = np.array([[(a, b) in pairs for b in range(6, 12)] for a in range(6)])
    edges = find_spanning_edges(np.arange(6), np.arange(6, 12), adjacency)
    assert len(edges) < 12
    assert brute_force_components(
        12, lambda a, b: (a, b) in edges or (b, a) in edges
    ) == brute_force_components(12, lambda a, b: (b, a) in pairs)


def test_long_chain_star_and_pair_form_three_components(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(5000, n) for n in range(1000, 1400)]
    pair_and_self_loop = [(-1, -2), (-2, -1), (7000, 7000)]
    edges = spark.createDataFrame(chain + star + pair_and_self_loop, "a long, b long")
    members = defaultdict(set)
    for node, component in connected_components(edges).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {-1, -2},
        set(range(301)),
        {5000, *range(1000, 1400)},
    ]
