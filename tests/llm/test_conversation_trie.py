"""Tests for the conversation trie. All conversations are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, floor, lit, when

from tallyhouse.llm import conversation_trie
from tallyhouse.llm.conversation_trie import (
    FREE,
    ROOT,
    build_trie,
    add_ending_digests,
    pack_double_array,
)
from tests.comparing import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_prefixes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    subtree_nodes = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        prefixes = [tuple(turns[:depth]) for depth in range(len(turns) + 1)]
        for depth, prefix in enumerate(prefixes):
            ids_by_prefix[prefix].append(conv_id)
            children[prefix].update(prefixes[depth + 1 : depth + 2])
            subtree_nodes[prefix].update(prefixes[depth:])

    def count_saved_tokens(node: tuple) -> int:
        return (
            (len(ids_by_prefix[node]) - 1)
            * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            if node
            else 0
        )

    rows = []
    for node, ids in ids_by_prefix.items():
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        leaf_count = sum(not children[descendant] for descendant in subtree_nodes[node])
        stats = (
            len(ids),
            len(children[node]),
            leaf_count,
            sum(map(count_saved_tokens, subtree_nodes[node])),
        )
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                *stats,
                sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def test_double_array_stores_exact_prefix_set_with_few_free_slots(rng):
    paths = [
        rng.choices(range(rng.choice([3, 200])), k=rng.randint(0, 8))
        for _ in range(2000)
    ]
    base, check = pack_double_array(paths)
    stored_prefixes, stack = set(), [(ROOT, ())]
    while stack:
        state, prefix = stack.pop()
        stored_prefixes.add(prefix)
        transitions = ((base[state] + turn, (*prefix, turn)) for turn in range(200))
        stack += [
            (slot, child)
            for slot, child in transitions
            if 0 < slot < len(check) and check[slot] == state
        ]
    assert stored_prefixes == {
        tuple(path[:depth]) for path in paths for depth in range(9)
    }
    assert check.count(FREE) < 0.1 * len(check)


@pytest.mark.parametrize(
    ("subtree_paths", "shard_turns", "segment_turns"),
    [
        (1, 1, 256),
        (6, 40, 256),
        (10_000, 100_000, 256),
        (1, 1, 1),
        (6, 40, 3),
        (10_000, 100_000, 2),
    ],
)
def test_nodes_match_brute_force_regardless_of_sharding(
    spark, rng, many_slices, monkeypatch, subtree_paths, shard_turns, segment_turns
):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    messages = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "two words"),
        ("use", "rhi"),
        ("", ""),
        ("x", "a\x0bb\xa0c"),
    ]
    shared_prefix = [("system", "be very brief")] * 3
    ids = rng.sample(range(-20_000, 20_000), 400)
    conversations = {
        c: rng.choice([[], shared_prefix]) + rng.choices(messages, k=rng.randint(0, 5))
        for c in ids
    }
    rows = [
        (c, 10 * index, *turn)
        for c, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    trie = build_trie(
        turns,
        spark.createDataFrame([(c,) for c in ids], "conv_id long"),
        subtree_paths,
        segment_turns,
    )
    assert collect_sorted_rows(add_ending_digests(trie)) == brute_force_prefixes(
        conversations
    )


def test_handles_nulls_ties_duplicates_long_text_and_column_name_collisions(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 1, "", ""),
        (2, 2, "user", long_text),
        (2, 2, "user", long_text),
    ]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "nobody's")], TURNS_SCHEMA)
    turns = turns.withColumns(
        {name: lit(1) for name in ("node", "step", "depth", "words")}
    )
    expected = brute_force_prefixes(
        {
            1: [("", ""), ("user", long_text)],
            2: [("", ""), ("user", long_text), ("user", long_text)],
        }
    )
    assert collect_sorted_rows(add_ending_digests(build_trie(turns))) == expected
    assert (
        collect_sorted_rows(add_ending_digests(build_trie(turns, segment_turns=2)))
        == expected
    )

    tied = spark.createDataFrame(
        [(1, 0, "a", "x"), (1, 0, "b", "y"), (2, 5, "b", "y"), (2, 5, "a", "x")],
        TURNS_SCHEMA,
    )
    assert collect_sorted_rows(build_trie(tied).nodes, "depth", "n_convs") == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_shared_prefix_does_not_cause_shard_skew(spark, monkeypatch):
    original_traverse = conversation_trie.traverse_shard

    def traverse_with_size_limit(paths: list[dict]) -> list[dict]:
        if len(paths) > 100:
            raise MemoryError(f"{len(paths)} paths in one shard")
        return original_traverse(paths)

    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 200)
    monkeypatch.setattr(conversation_trie, "traverse_shard", traverse_with_size_limit)
    conv_id = floor(col("id") / 3)
    turn = col("id") % 3
    text = when((turn < 2) | (conv_id % 3 == 0), "the same words").otherwise(
        conv_id.cast("string")
    )
    turns = (
        spark.range(27_000)
        .select(conv_id, turn, lit("user"), text)
        .toDF("conv_id", "turn", "role", "text")
    )
    shared_nodes = build_trie(turns).nodes.where(col("n_convs") > 1)
    assert collect_sorted_rows(
        shared_nodes, "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"
    ) == [
        (0, 9000, 1, 6001, 3 * (2 * 8999 + 2999)),
        (1, 9000, 1, 6001, 3 * (2 * 8999 + 2999)),
        (2, 9000, 6001, 6001, 3 * (8999 + 2999)),
        (3, 3000, 0, 1, 3 * 2999),
    ]


def test_long_conversation_is_split_across_shards(spark, many_slices, monkeypatch):
    """Conversation 2 has 20,000 identical turns. Conversation 1 shares the first 10,000, then diverges for one turn."""
    original_traverse = conversation_trie.traverse_shard

    def traverse_with_size_limit(paths: list[dict]) -> list[dict]:
        if (turn_count := sum(len(path["digests"]) for path in paths)) > 2_000:
            raise MemoryError(f"{turn_count} turns in one shard")
        return original_traverse(paths)

    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 1_000)
    monkeypatch.setattr(conversation_trie, "traverse_shard", traverse_with_size_limit)
    rows = (
        [(2, 0, "user", "two words")] * 20_000
        + [(1, 0, "user", "two words")] * 10_000
        + [(1, 1, "user", "bye")]
    )
    nodes = build_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).nodes.drop("node")

    shared = [
        (1, depth, 1, 2, 1 + (depth == 10_000), 2, 2 * (10_001 - depth))
        for depth in range(1, 10_001)
    ]
    tail = [
        (2, depth, 1 + (depth > 10_001), 1, int(depth < 20_000), 1, 0)
        for depth in range(10_001, 20_001)
    ]
    assert collect_sorted_rows(nodes) == [
        (1, 0, None, 2, 1, 2, 20_000),
        *shared,
        (1, 10_001, 1, 1, 0, 1, 0),
        *tail,
    ]


def test_empty_input_has_no_root_node(spark):
    assert (
        add_ending_digests(
            build_trie(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
