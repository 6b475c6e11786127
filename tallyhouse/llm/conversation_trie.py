"""Build a prefix trie of conversations to find shared prefixes and measure the savings from prefix caching.

Each distinct prefix of turns is a node, identified by its depth and the minimum id of its conversations. Texts are
hashed to 128-bit digests on read, and identical conversations are deduplicated into one path.

Nodes shared by many paths are called upper nodes. Every subtree below them is small, however common a prefix is, and
a shard is a group of such subtrees. Each shard packs its paths into a double-array trie (Aoe, 1989) over dense turn
ids and traverses it. This yields final aggregates for its lower nodes and partial aggregates for the upper nodes,
whose metrics are defined to be additive across shards.

Very long conversations are split into segments. Each segment is a separate path whose root (``top``) is the last
node of the previous segment (the boundary, or ``cut``). The shards then hold a forest, and the subtree sums below
each boundary are propagated to its ancestors afterwards.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import accumulate, count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    first,
    least,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_count,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128

from tallyhouse.operators.ordered import add_running_aggregates
from tallyhouse.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROOT, FREE = 0, -1
MAX_PLACEMENT_ATTEMPTS = 64
SHARD_TURNS = 100_000
SEGMENT_TURNS = 256
ROWS_PER_BATCH = 1024

# A node's conversation ids are bucketed into ranges of this many bits, so tasks can serialize them in parallel.
ID_RANGE_BITS = 12

SUBTREE_SUM_COLUMNS = ["n_leaves", "saved_tokens"]
SUM_COLUMNS = ["n_convs", "n_children", *SUBTREE_SUM_COLUMNS]
NODE_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        **dict.fromkeys(
            ["conv_id", "depth", "parent_conv_id", *SUM_COLUMNS], pa.int64()
        ),
    }
)
ENDING_DIGEST_SCHEMA = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})


class Trie(NamedTuple):
    """A trie as two tables: one row per node, and one row per ``conv_id`` with its terminal ``node``."""

    nodes: DataFrame
    endings: DataFrame


def pack_double_array(paths: list[list[int]]) -> tuple[list[int], list[int]]:
    """Build the BASE and CHECK arrays of a double-array trie over the paths.

    A turn transitions from ``state`` to ``base[state] + turn``, and is valid if ``check`` holds ``state`` at that
    index. Children are placed first-fit, or appended after the last state if ``MAX_PLACEMENT_ATTEMPTS`` probes fail.
    """
    base = [0]
    check = [ROOT]
    occupied = bytearray([1, 0])
    stack, first_free = [(ROOT, 0, paths)], 1
    while stack:
        state, depth, state_paths = stack.pop()
        children = defaultdict(list)
        for path in state_paths:
            if len(path) > depth:
                children[path[depth]].append(path)
        if not children:
            continue

        min_turn = min(children)
        position = first_free = occupied.index(0, first_free)
        for _ in range(MAX_PLACEMENT_ATTEMPTS):
            slots = (position + turn - min_turn for turn in children)
            if not any(slot < len(occupied) and occupied[slot] for slot in slots):
                break
            position = occupied.index(0, position + 1)
        else:
            position = len(check)

        base[state] = position - min_turn
        n_new_slots = max(base[state] + max(children) + 1 - len(check), 0)
        base.extend([0] * n_new_slots)
        check.extend([FREE] * n_new_slots)
        occupied.extend(bytes(n_new_slots))
        for turn, child_paths in children.items():
            child = base[state] + turn
            check[child], occupied[child] = state, 1
            stack.append((child, depth + 1, child_paths))
    return base, check


def compute_prefix_digests(top: bytes, turn_digests: Iterable[bytes]) -> list[bytes]:
    """Return the digest that identifies each node on a path, starting with its root ``top``."""
    hasher, digests = xxh3_128(top), [top]
    for digest in turn_digests:
        hasher.update(digest)
        digests.append(hasher.digest())
    return digests


def traverse_shard(paths: list[dict]) -> list[dict]:
    """Return the nodes of a shard's tries. Upper nodes hold only this shard's partial sums.

    A node is owned by the shard that holds its minimum ``conv_id``. Only the owner counts it as a child of its parent
    and subtracts the words of the one uncached occurrence from its savings. A boundary node gets its words and parent
    from the path that ends there, and its conversations and children from the paths that start there.
    """
    paths = sorted(paths, key=itemgetter("conv_id"))
    turn_ids = defaultdict(count().__next__)
    encoded_paths = [
        [turn_ids[digest] for digest in (path["prefixes"][0], *path["digests"])]
        for path in paths
    ]
    base, check = pack_double_array(encoded_paths)

    nodes = {}
    upper_states = set()
    boundary_states = set()
    for path, turns in zip(paths, encoded_paths):
        _, *states = accumulate(
            turns, lambda state, turn: base[state] + turn, initial=ROOT
        )
        upper_states.update(states[: len(path["upper_ids"])])
        if path["is_cut"]:
            boundary_states.add(states[-1])
        for offset, (state, digest, n_words) in enumerate(
            zip(states, path["prefixes"], [0, *path["words"]])
        ):
            if state not in nodes:
                min_conv_id = (
                    path["upper_ids"][offset]
                    if state in upper_states
                    else path["conv_id"]
                )
                is_owner = min_conv_id == path["conv_id"]
                depth = path["top_depth"] + offset
                nodes[state] = {
                    "node": digest,
                    "conv_id": min_conv_id,
                    "depth": depth,
                    **dict.fromkeys(SUM_COLUMNS, 0),
                }
                nodes[state]["saved_tokens"] -= is_owner * n_words
                if offset:
                    nodes[state]["parent_conv_id"] = nodes[check[state]]["conv_id"]
                    nodes[check[state]]["n_children"] += is_owner
            nodes[state]["n_convs"] += path["copies"] * (state not in boundary_states)
            nodes[state]["saved_tokens"] += path["copies"] * n_words

    # Nodes are inserted after their parents, so reverse order completes each subtree before adding it to its parent.
    for state, node in reversed(nodes.items()):
        node["n_leaves"] += (
            state not in upper_states
            and state not in boundary_states
            and not node["n_children"]
        )
        if check[state] != ROOT:
            nodes[check[state]]["n_leaves"] += node["n_leaves"]
            nodes[check[state]]["saved_tokens"] += node["saved_tokens"]
    return list(nodes.values())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(offset, ROWS_PER_BATCH).to_pylist()


def _traverse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group a partition's sorted paths into shards of complete subtrees and yield each shard's nodes."""
    shard, n_turns = [], 0
    for _, subtree in groupby(_iter_rows(batches), itemgetter("subtree")):
        for path in subtree:
            shard.append(path)
            n_turns += len(path["prefixes"])
        if n_turns >= SHARD_TURNS:
            yield pa.RecordBatch.from_pylist(traverse_shard(shard), NODE_SCHEMA)
            shard, n_turns = [], 0
    yield pa.RecordBatch.from_pylist(traverse_shard(shard), NODE_SCHEMA)


def find_long_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return ``conv_id`` and ``n_turns`` for conversations with at least ``segment_turns`` turns.

    The result is materialized so that Spark has accurate size statistics for it.
    """
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    return materialize(lengths.where(col("n_turns") >= segment_turns))


def _collect_segment_turns(hashed_turns: DataFrame) -> DataFrame:
    """Collect the ordered turn ``digests`` and ``words`` of each segment, keyed by ``conv_id`` and ``top_depth``."""
    grouped = hashed_turns.groupBy("conv_id", "top_depth").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    return grouped.select(
        "conv_id", "top_depth", col("steps.digest").alias("digests"), "steps.words"
    )


def _split_conversations(
    hashed_turns: DataFrame, lengths: DataFrame, segment_turns: int
) -> DataFrame:
    """Split the conversations in ``lengths`` into segments with root (``top``) and boundary (``cut``) digests.

    The last segment is never full, may be empty, and has a null ``cut``. A boundary digest is the XOR of the preceding
    segments' digests, which unlike a running hash can be computed in slices. No segment precedes the trie root, so
    its digest is zero.
    """

    def get_root_depth(turn_index: Column) -> Column:
        return (turn_index - turn_index % segment_turns).alias("top_depth")

    def pack_digest(*halves: Column) -> Column:
        return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))

    # Use the file row index as a tiebreaker so that even duplicates of one turn can be spread across slices.
    indexed = hashed_turns.select(
        "*", "_metadata.row_index", lit(1).cast("long").alias("depth")
    )
    indexed = indexed.join(lengths, "conv_id", "left_semi")
    numbered = add_running_aggregates(
        indexed, ["conv_id"], ["step", "row_index"], {"depth": F.sum}
    )
    segmented_turns = numbered.select(
        "conv_id", get_root_depth(col("depth") - 1), "step"
    )
    last_segments = lengths.select("conv_id", get_root_depth(col("n_turns")))
    segments = _collect_segment_turns(
        segmented_turns.unionByName(last_segments, allowMissingColumns=True)
    )

    hashes = {
        half: xxhash64(lit(half), "top_depth", "digests") for half in ("high", "low")
    }
    running_xor = add_running_aggregates(
        segments.withColumns(hashes),
        ["conv_id"],
        ["top_depth"],
        dict.fromkeys(hashes, bit_xor),
    )
    root_digest = pack_digest(*(col(half).bitwiseXOR(hashes[half]) for half in hashes))
    boundary_digest = when(
        size("digests") == segment_turns, pack_digest(*map(col, hashes))
    )
    return running_xor.select(
        *segments.columns, root_digest.alias("top"), boundary_digest.alias("cut")
    )


def _build_segments(
    turns: DataFrame, conv_ids: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Build each conversation's segments, with node digests (``prefixes``) and an ends-at-boundary flag (``is_cut``)."""
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    digest = unhex(md5(concat(octet_length(role).cast("string"), lit(":"), role, text)))
    turn_struct = struct(
        "turn",
        digest.alias("digest"),
        regexp_count(text, lit(WORD_PATTERN)).alias("words"),
    )
    conv_id = col("conv_id").cast("long").alias("conv_id")
    hashed_turns = materialize(
        turns.select(conv_id, turn_struct.alias("step")).dropna(subset="conv_id")
    )
    lengths = find_long_conversations(hashed_turns, segment_turns)

    all_convs = hashed_turns
    if conv_ids is not None:
        all_convs = hashed_turns.unionByName(
            conv_ids.select(conv_id).dropna(), allowMissingColumns=True
        )
    short_convs = all_convs.join(lengths, "conv_id", "left_anti").withColumn(
        "top_depth", lit(0).cast("long")
    )
    segments = _collect_segment_turns(short_convs).withColumns(
        {"top": lit(bytes(16)), "cut": lit(None).cast("binary")}
    )
    if not lengths.isEmpty():
        segments = segments.unionByName(
            _split_conversations(hashed_turns, lengths, segment_turns)
        )

    @arrow_udf("array<binary>")
    def hash_prefixes(
        roots: pa.Array, paths: pa.Array, boundaries: pa.Array
    ) -> pa.Array:
        def hash_path(
            top: bytes, path: pa.Scalar, boundary: bytes | None
        ) -> list[bytes]:
            *ancestors, last = compute_prefix_digests(top, path.as_py())
            return [*ancestors, boundary or last]

        return pa.array(
            map(hash_path, roots.to_pylist(), paths, boundaries.to_pylist()),
            pa.list_(pa.binary()),
            size=len(paths),
        )

    derived_columns = {
        "prefixes": hash_prefixes("top", "digests", "cut"),
        "is_cut": col("cut").isNotNull(),
    }
    return segments.withColumns(derived_columns).drop("top", "cut")


def _propagate_subtree_sums(partial_sums: DataFrame, segments: DataFrame) -> DataFrame:
    """Return partial sums that add the leaves and saved tokens below each segment boundary to its ancestors.

    Each subtree's sums are propagated along the conversation with its minimum ``conv_id``, so they reach every
    ancestor exactly once.
    """
    subtree_roots = partial_sums.where(
        col("parent_conv_id").isNull() & (col("depth") > 0)
    )
    ancestors = F.slice("prefixes", 1, size("digests")).alias("nodes")
    roots_and_ancestors = subtree_roots.select(
        "conv_id", "depth", *SUBTREE_SUM_COLUMNS
    ).unionByName(
        segments.where("is_cut").select(
            "conv_id", col("top_depth").alias("depth"), ancestors
        ),
        allowMissingColumns=True,
    )
    bottom_up_order = [desc("depth"), col("nodes").isNull()]
    running_sums = add_running_aggregates(
        roots_and_ancestors,
        ["conv_id"],
        bottom_up_order,
        dict.fromkeys(SUBTREE_SUM_COLUMNS, F.sum),
    )
    return running_sums.dropna(subset=SUBTREE_SUM_COLUMNS).select(
        explode("nodes").alias("node"), *SUBTREE_SUM_COLUMNS
    )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    subtree_paths: int = 32,
    segment_turns: int = SEGMENT_TURNS,
) -> Trie:
    """Build the conversation trie from ``turns``, which has columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Each node has a digest ``node``, its minimum ``conv_id``, its ``depth``, ``parent_conv_id`` (null for the root),
    its conversation count ``n_convs``, and ``n_children``. Two metrics are summed over its subtree: ``n_leaves`` and
    ``saved_tokens``, the word count of each node's last turn times ``n_convs - 1``. ``conv_ids`` may list additional
    conversations that have no turns. A node with more than ``subtree_paths`` distinct paths is an upper node, and a
    path has at most ``segment_turns`` turns. Both settings bound task memory and do not affect the results.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. A null role or text is treated as empty,
    duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped. Other columns are ignored.
    Each turn takes 40 bytes regardless of text length, and a long conversation is spread across as many tasks as it
    needs. With no conversations, the trie has no root.
    """
    if min(subtree_paths, segment_turns) < 1:
        raise ValueError("subtree_paths and segment_turns must be at least 1")
    segments = materialize(
        _build_segments(turns, conv_ids, segment_turns).withColumn(
            "node", element_at("prefixes", -1)
        )
    )

    # A boundary node is on both the paths that end there and those that start there; top_depth distinguishes them.
    node_key = ["node", "top_depth"]
    segment_key = ["conv_id", "top_depth"]
    passthrough_aggs = [
        first(name).alias(name) for name in ("digests", "words", "prefixes", "is_cut")
    ]
    paths = segments.groupBy(node_key).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("copies"),
        *passthrough_aggs,
    )
    paths = materialize(paths.drop("node"))

    # There are few upper nodes. Materializing them gives Spark their size, so the join can avoid shuffling path_nodes.
    path_nodes = paths.select(*segment_key, explode("prefixes").alias("node"))
    upper_nodes = path_nodes.groupBy(node_key).agg(
        F.min("conv_id").alias("least"), F.count("*").alias("paths")
    )
    upper_nodes = materialize(upper_nodes.where(col("paths") > subtree_paths))

    # Upper nodes form a prefix of each path and their minimum ids never decrease with depth, so sorting gives path order.
    upper_ids = (
        path_nodes.join(upper_nodes, node_key)
        .groupBy(segment_key)
        .agg(sort_array(collect_list("least")).alias("ids"))
    )
    first_lower_index = least(size("upper_ids"), size("digests"))
    partial_sums = (
        paths.join(upper_ids, segment_key, "left")
        .select(*paths.columns, coalesce("ids", array()).alias("upper_ids"))
        .withColumn("subtree", col("prefixes")[first_lower_index])
        .repartition("subtree")
        .sortWithinPartitions("subtree")
        .mapInArrow(_traverse_shards, from_arrow_schema(NODE_SCHEMA))
    )
    if not segments.where("is_cut").isEmpty():
        partial_sums = materialize(partial_sums)
        partial_sums = partial_sums.unionByName(
            _propagate_subtree_sums(partial_sums, segments), allowMissingColumns=True
        )
    nodes = partial_sums.groupBy("node").agg(
        *(F.max(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id")),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    )
    return Trie(nodes, segments.where(~col("is_cut")).select("conv_id", "node"))


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_ids(node: bytes, id_chunks: Iterator[dict]) -> dict:
        hasher = sha256(next(id_chunks)["ids"].encode())
        for chunk in id_chunks:
            hasher.update(b"," + chunk["ids"].encode())
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    digests = (
        hash_ids(*group) for group in groupby(_iter_rows(batches), itemgetter("node"))
    )
    while rows := list(islice(digests, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, ENDING_DIGEST_SCHEMA)


def add_ending_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the digest of the ascending, comma-separated conversation ids that end there.

    Hashing is sequential, so the ids are first sorted and serialized in parallel, one chunk per id range. The chunks
    are then streamed through the hash, which avoids holding all of a node's ids in memory.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    digests = (
        trie.endings.groupBy(
            "node", shiftright("conv_id", ID_RANGE_BITS).alias("id_range")
        )
        .agg(joined_ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "id_range")
        .mapInArrow(_hash_id_lists, from_arrow_schema(ENDING_DIGEST_SCHEMA))
    )
    return (
        trie.nodes.join(digests, "node", "left")
        .fillna({"ends_sha256": sha256().hexdigest()})
        .drop("node")
    )


def conversation_prefixes(spark: SparkSession, source: str) -> DataFrame:
    """Return every conversation prefix with the number of conversations sharing it and the words saved by caching."""
    return add_ending_digests(
        build_trie(spark.read.parquet(f"{source}/conversations.parquet"))
    )
