"""Pack conversations into prefix trees so that shared leading turns are computed once.

Sorting conversations by their turns yields the leaves of the prefix tree in depth-first order. The
sort uses range partitioning, which also spreads a very common prefix across partitions. Each task
then scans its partition and splits it into trees the size of a training sample.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.llm import chat_template
from skytally.llm.batches import map_rows
from skytally.llm.chat_template import ChatTemplate
from skytally.llm.frames import text_or_empty
from skytally.llm.vocabulary import Ranks

MAX_TREE_TOKENS = 8192
MAX_TREE_CONVERSATIONS = 256

_TREES_PER_BATCH = 32
_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, weight: int,
        attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, node: int>>
"""
_FLATTENED_SCHEMA = """
    unfolded array<struct<
        conv_id: long, formatted: string, turns: array<struct<role: string, text: string>>,
        loss_text: string>>
"""


def build_prefix_trees(
    turns: DataFrame,
    ranks: Ranks,
    tree_tokens: int = MAX_TREE_TOKENS,
    tree_conversations: int = MAX_TREE_CONVERSATIONS,
    learn_end: bool = False,
) -> DataFrame:
    """Pack ``turns`` (conv_id, turn, role, text) into prefix trees, one training sample per row.

    ``token_ids`` holds each turn of the tree once, in depth-first order, and ``position_ids`` are
    relative to the start of the conversation. ``loss_mask`` covers assistant text, plus its end
    token if ``learn_end`` is set. Each entry in ``nodes`` describes a turn: its token span
    (``start``, ``end``), its ``parent``, its ``weight`` (the number of conversations sharing it)
    and the ancestor spans it ``attends`` to in addition to its own preceding tokens.
    ``conversations`` maps each conversation to its last node.

    A new tree starts before ``tree_tokens`` or ``tree_conversations`` would be exceeded.
    Conversations are never truncated: an oversized one gets its own tree.

    Null roles and texts are treated as empty strings. Rows are ordered by ``turn`` (nulls last),
    role and text; duplicate rows become repeated turns. Rows with a null ``conv_id`` form a single
    conversation.
    """
    turn = F.struct(
        F.col("turn").isNull(),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    messages = F.transform(
        F.sort_array(F.collect_list(turn)),
        lambda row: F.array(row["role"], row["text"]),
    )
    conversations = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    conversations = conversations.agg(messages.alias("said"))
    sorted_df = conversations.orderBy(
        F.transform("said", lambda msg: F.xxhash64(msg)), "conv_id"
    )

    template = _LazyTemplate(turns.sparkSession.sparkContext.broadcast(ranks))
    schema = StructType.fromDDL(_TREE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        trees = _build_trees(rows, template, tree_tokens, tree_conversations, learn_end)
        for tree_batch in batched(trees, _TREES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(map(vars, tree_batch)), arrow_schema)

    return sorted_df.mapInArrow(pack_partition, schema)


def flatten_trees(trees: DataFrame, ranks: Ranks) -> DataFrame:
    """Reconstruct each conversation as the model sees it by following the attention spans.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``:
    all text covered by the loss mask, unescaped.
    """
    template = _LazyTemplate(trees.sparkSession.sparkContext.broadcast(ranks))

    def decode_conversation(
        token_ids: np.ndarray, loss_mask: np.ndarray, node: dict
    ) -> tuple:
        spans = (*node["attends"], node)
        indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in spans]
        )
        ids = token_ids[indices].tolist()
        decode = template.value.decode
        loss_bounds = np.flatnonzero(
            np.diff(loss_mask[indices], prepend=False, append=False)
        )
        loss_texts = (
            chat_template.unescape(decode(ids[slice(*span)]))
            for span in loss_bounds.reshape(-1, 2)
        )
        formatted = decode(ids)
        return formatted, chat_template.parse(formatted), "".join(loss_texts)

    def decode_tree(
        ids: np.ndarray, mask: np.ndarray, nodes: list, conversations: list
    ) -> tuple:
        leaves = {row["node"] for row in conversations}
        decoded_by_leaf = {
            leaf: decode_conversation(ids, mask, nodes[leaf]) for leaf in leaves
        }
        return (
            [(row["conv_id"], *decoded_by_leaf[row["node"]]) for row in conversations],
        )

    input_cols = ["token_ids", "loss_mask", "nodes", "conversations"]
    decoded_df = map_rows(
        trees.select(input_cols),
        decode_tree,
        input_cols,
        _FLATTENED_SCHEMA,
        rows_at_once=4,
    )
    return decoded_df.select(F.inline("unfolded"))


class _LazyTemplate:
    """A chat template built lazily in each task from the broadcast vocabulary."""

    def __init__(self, ranks: Broadcast):
        self._ranks = ranks

    @cached_property
    def value(self) -> ChatTemplate:
        return ChatTemplate(self._ranks.value)


class _PrefixTree:
    """A prefix tree for one training sample, built by appending along its rightmost path."""

    def __init__(self):
        self.token_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes, self.conversations = [], []
        self._path: list[int] = []

    def add(
        self, conv_id: int | None, prefix_len: int, turns: list[tuple[list, list]]
    ) -> None:
        """Add a conversation that shares its first ``prefix_len`` turns with the previous one."""
        del self._path[prefix_len:]
        for ids, mask in turns[len(self._path) :]:
            self._add_node(ids, mask)
        for node_index in self._path:
            self.nodes[node_index]["weight"] += 1
        self.conversations.append((conv_id, self._path[-1]))

    def _add_node(self, ids: list[int], mask: list[bool]) -> None:
        start, parent_index, spans = len(self.token_ids), None, []
        if self._path:
            parent_index = self._path[-1]
            parent = self.nodes[parent_index]
            spans = list(parent["attends"])
            is_contiguous = spans and spans[-1][1] == parent["start"]
            spans.append(
                (spans.pop()[0] if is_contiguous else parent["start"], parent["end"])
            )
        position = sum(span_end - span_start for span_start, span_end in spans)
        self.token_ids += ids
        self.position_ids += range(position, position + len(ids))
        self.loss_mask += mask
        self._path.append(len(self.nodes))
        node = {
            "start": start,
            "end": start + len(ids),
            "parent": parent_index,
            "attends": spans,
        }
        self.nodes.append(node | {"weight": 0})


def _build_trees(
    rows: Iterable[dict],
    template: _LazyTemplate,
    max_tokens: int,
    max_conversations: int,
    learn_end: bool,
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    prev_turns = []
    encoded_turns = []
    for row in rows:
        turns, prefix_len = row["said"], 0
        while (
            prefix_len < min(len(turns), len(prev_turns))
            and turns[prefix_len] == prev_turns[prefix_len]
        ):
            prefix_len += 1
        suffix = [
            template.value.encode_turn(role, text, learn_end)
            for role, text in turns[prefix_len:]
        ]
        prev_turns = turns
        encoded_turns = encoded_turns[:prefix_len] + suffix
        overflows = (
            suffix
            and len(tree.token_ids) + sum(len(ids) for ids, _ in suffix) > max_tokens
        )
        if tree.conversations and (
            overflows or len(tree.conversations) >= max_conversations
        ):
            yield tree
            tree = _PrefixTree()
        tree.add(row["conv_id"], prefix_len, encoded_turns)
    if tree.conversations:
        yield tree
