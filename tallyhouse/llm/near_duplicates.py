"""Self-join a corpus on the Jaccard similarity of word n-grams, and cluster the near duplicates.

Every text gets a MinHash signature for each tree of an LSH forest (Bawa, Condie and Ganesan, 2005). A tree is the
trie of these signatures, and texts with a common prefix share a subtree. The corpus is matched on the longest prefixes
first, and each candidate pair is verified on its shingle sets. Pairs that reach the threshold are links, and their
similarities give a recall estimate. While it is below target, the prefix is shortened and the new pairs are verified.

Pairs are never materialised as rows. Texts that share a subtree are partitioned into tiles of bounded size, with each
pair assigned to exactly one, and a tile outputs only a link count and a local component root per text. Large groups
are first compared with a few pivot members. This resolves most highly similar pairs without comparing them, so such
a group has roughly linear rather than quadratic cost. Unresolved pairs are spread across tasks, and no link is skipped.
"""

import logging
import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    UNSPACED_SCRIPTS,
    document_key,
    fetch_texts,
    apply_bloom_filter,
    union_with_originals,
)
from tallyhouse.operators.graph import connected_components
from tallyhouse.storage import new_scratch_path

UNSPACED_CHARACTER = re.compile(f"[{UNSPACED_SCRIPTS}]")

# Per-node output of a tile: its component root within the tile, the number of documents it links to, the number of
# candidate pairs verified for it, and its minimum link similarity.
LINK_SCHEMA = "node long, root long, links long, candidates long, weakest double"

# A text occupies one slot in a tile, plus one for every this many shingles.
SHINGLES_PER_TILE_SLOT = 1024

# Maximum number of pivot members that a large group is compared with.
NUM_PIVOTS = 31


class LshForestConfig(NamedTuple):
    """Near-duplicate similarity criteria and LSH forest parameters."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    depth: int = 8
    target_recall: float = 0.9999


class DescentStep(NamedTuple):
    """Metrics for one search step: prefix length, number of new candidate pairs, and estimated recall so far."""

    prefix_length: int
    candidates: int
    recall: float


def log_step(step: DescentStep) -> None:
    logging.getLogger(__name__).info(
        "prefixes of %d added %d candidates, for a recall of %.6f", *step
    )


def collision_probability(
    similarity: float | Column, length: int, forest: LshForestConfig
) -> float | Column:
    """Return the probability that a pair with this similarity shares a prefix of ``length`` in at least one tree."""
    return 1 - (1 - similarity**length) ** forest.trees


def get_prefix_lengths(forest: LshForestConfig) -> list[int]:
    """Return the prefix lengths to search, longest first. The last meets the target recall even at the threshold."""
    lengths = []
    for length in range(forest.depth, 0, -1):
        lengths.append(length)
        if (
            collision_probability(forest.threshold, length, forest)
            >= forest.target_recall
        ):
            return lengths
    raise ValueError(
        f"{forest.trees} trees cannot reach a recall of {forest.target_recall}"
    )


def compute_shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """Return sorted 64-bit hashes of the distinct lowercased word n-grams. A text under n words is one shingle."""
    encoded = (text or "").lower().encode()
    # Scripts without spaces need at least three UTF-8 bytes per character, so most texts can skip the regex.
    if np.frombuffer(encoded, np.uint8).max(initial=0) >= 0xE0:
        encoded = UNSPACED_CHARACTER.sub(r" \g<0> ", encoded.decode()).encode()
    words = encoded.split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes[: max(len(words) - shingle_words + 1, 1)]
    for offset in range(1, min(shingle_words, len(words))):
        shingles = (shingles ^ shingles >> 29) * np.uint64(
            0x9E3779B97F4A7C15
        ) + word_hashes[offset:][: len(shingles)]
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def compute_minhash_signature(
    shingles: np.ndarray, permutations: np.ndarray
) -> np.ndarray:
    """Return the minimum shingle hash under each permutation, which is a multiplication by an odd 32-bit integer."""
    values = (shingles >> 32).astype(np.uint32)
    chunks = (values[start : start + 512, None] for start in range(0, len(values), 512))
    return np.min(
        [(chunk * permutations.ravel()).min(axis=0) for chunk in chunks], axis=0
    ).reshape(permutations.shape)


def compute_common_prefix_lengths(
    signatures: np.ndarray, lengths: Sequence[int]
) -> np.ndarray:
    """For each pair of texts, return the longest prefix length in ``lengths`` that matches in any tree.

    ``signatures`` is indexed by (text, tree, position). Sorting a tree's signatures makes each subtree contiguous.
    """
    texts, n_trees, depth = signatures.shape
    leaves = np.column_stack(
        [np.tile(np.arange(n_trees), texts), signatures.reshape(-1, depth)]
    )
    order = np.lexsort(leaves.T[::-1])
    leaves = leaves[order]
    text_indices = order // n_trees
    adjacent_lengths = (leaves[1:] == leaves[:-1]).cumprod(axis=1).sum(axis=1) - 1

    match_lengths = np.zeros((texts, texts), np.int16)
    for length in sorted(lengths):
        boundaries = np.flatnonzero(
            np.diff(adjacent_lengths >= length, prepend=False, append=False)
        )
        for first, last in boundaries.reshape(-1, 2).tolist():
            subtree = text_indices[first : last + 1]
            match_lengths[subtree[:, None], subtree] = length
    return match_lengths


def compute_jaccard_matrix(
    shingle_sets: list[np.ndarray], candidates: np.ndarray
) -> np.ndarray:
    """Return a symmetric matrix of exact Jaccard similarities for the candidate pairs, with zero elsewhere.

    Each set is encoded as a bitset over the shingles found in two or more sets, so intersection size is a popcount.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[shingle_ids]]
    bit_indices = (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (row_indices, bit_indices // 64),
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    similarity = np.zeros(candidates.shape)
    for i in np.flatnonzero(candidates.any(axis=1)):
        candidate_indices = np.flatnonzero(candidates[i])
        overlap = np.bitwise_count(bitsets[candidate_indices] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        similarity[i, candidate_indices] = overlap / (
            sizes[i] + sizes[candidate_indices] - overlap
        )
    return np.maximum(similarity, similarity.T)


def _verify_tile_pairs(
    tile: pa.Table, forest: LshForestConfig, permutations: np.ndarray, length: int
) -> pa.Table:
    """Verify the tile's unresolved pairs whose longest common prefix equals ``length``; return ``LINK_SCHEMA`` rows."""
    tile = tile.sort_by("node")
    node, copies, group, is_primary, is_row_node, in_row, in_column = (
        tile[name].to_numpy()
        for name in (
            "node",
            "copies",
            "group",
            "at_home",
            "leads",
            "in_row",
            "in_column",
        )
    )
    shingle_sets = [
        compute_shingle_hashes(text.as_py(), forest.shingle_words)
        for text in tile["text"]
    ]
    assigned_pairs = (
        in_row[:, None]
        & in_column
        & (~is_row_node | (node[:, None] < node))
        & (is_primary[:, None] | is_primary)
    )
    match_lengths = compute_common_prefix_lengths(
        np.stack(
            [
                compute_minhash_signature(shingles, permutations)
                for shingles in shingle_sets
            ]
        ),
        [length, length + 1],
    )
    candidates = assigned_pairs & (group[:, None] != group) & (match_lengths == length)
    similarity = compute_jaccard_matrix(shingle_sets, candidates)
    adjacency = similarity >= forest.threshold

    root = np.arange(len(node))
    while (
        (min_neighbour_root := np.where(adjacency, root, root[:, None]).min(axis=1))
        < root
    ).any():
        root = min_neighbour_root[min_neighbour_root]
    node_stats = {
        "node": node,
        "root": node[root],
        "links": adjacency @ copies,
        "candidates": candidates.sum(axis=1),
    }
    min_similarity = pa.array(
        similarity.min(axis=1, where=adjacency, initial=1), mask=~adjacency.any(axis=1)
    )
    return pa.table({**node_stats, "weakest": min_similarity}).filter(
        (adjacency | candidates).any(axis=1)
    )


def _find_tile_core(tile: pa.Table, forest: LshForestConfig) -> pa.Table:
    """Return the tile's core: column nodes close enough to the pivots' consensus set that any two must be linked.

    If two sets together lack m of the consensus's c shingles and add e others, their similarity is at least
    (c - m) / (c + e). Each set must therefore deviate by less than half of what the threshold allows.
    """
    shingle_sets = [
        compute_shingle_hashes(text.as_py(), forest.shingle_words)
        for text in tile["text"]
    ]
    pivots = [
        shingles
        for shingles, in_row in zip(shingle_sets, tile["in_row"].to_pylist())
        if in_row
    ]
    shingles, doc_freq = np.unique(np.concatenate(pivots), return_counts=True)
    consensus = shingles[2 * doc_freq > len(pivots)]
    overlap = np.array(
        [
            np.isin(shingle_set, consensus, assume_unique=True).sum()
            for shingle_set in shingle_sets
        ]
    )
    deviation = (
        len(consensus)
        - overlap
        + forest.threshold * (np.array(list(map(len, shingle_sets))) - overlap)
    )
    is_core = 2 * deviation < (1 - forest.threshold) * len(consensus)
    return tile.filter(is_core & tile["in_column"].to_numpy()).select(
        ["host", "node", "copies"]
    )


def _materialise(df: DataFrame) -> DataFrame:
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def _find_shared_subtrees(nodes: DataFrame, subtrees: Column) -> DataFrame:
    """Return each ``node`` of every multi-node ``subtree``, with the subtree's ``size`` and minimum node (``least``)."""
    memberships = nodes.select("node", explode(subtrees).alias("subtree"))
    subtree_stats = memberships.groupBy("subtree").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return memberships.join(
        subtree_stats.where(col("size") > 1).hint("rebalance"), "subtree"
    )


def _assign_hosts(shared_subtrees: DataFrame) -> DataFrame:
    """Assign nodes to buckets (hosts) so that any two sharing a subtree are co-located on the primary host of one.

    A node's primary host (``home``) is the minimum node across its subtrees, which near duplicates usually share.
    The node is also replicated to any lower-numbered primary hosts of the other nodes in its subtrees.
    """
    hosts = shared_subtrees.select("subtree", col("home").alias("host")).distinct()
    return (
        shared_subtrees.join(hosts.hint("rebalance"), "subtree")
        .where(col("host") <= col("home"))
        .select("node", "host", (col("host") == col("home")).alias("at_home"))
        .distinct()
    )


def _assign_tiles(assignments: DataFrame, tile_texts: int) -> DataFrame:
    """Assign each host's nodes to tiles so that every unresolved pair is compared in exactly one tile.

    A pair is unresolved if its nodes are in different groups and at least one is on its primary host. It therefore
    includes a primary node and a node outside the host's largest group. The smaller of those two sets (``leads``) is
    split into rows, all of the host's nodes are split into columns, and each tile holds one row and one column.
    """
    slots = col("places")
    non_main_slots = col("outsiders")
    primary_slots = col("residents")
    host_stats = (
        assignments.groupBy("host", "group")
        .agg(
            F.sum(slots).alias("places"),
            F.sum(when(col("at_home"), slots)).alias("residents"),
        )
        .groupBy("host")
        .agg(
            F.max(struct(slots, "group"))["group"].alias("main"),
            (F.sum(slots) - F.max(slots)).alias("outsiders"),
            F.sum(primary_slots).alias("residents"),
            ceil(F.sum(slots) / tile_texts).alias("columns"),
        )
        .where(non_main_slots > 0)
    )
    n_rows = ceil(least(non_main_slots, primary_slots) / tile_texts)
    n_columns = col("columns")
    tile = col("tile")
    is_row_node = when(
        non_main_slots < primary_slots, col("group") != col("main")
    ).otherwise(col("at_home"))
    row_start = pmod(xxhash64("node"), n_rows) * n_columns
    column_index = pmod(xxhash64("node"), n_columns)
    column_tiles = sequence(column_index, n_rows * n_columns - 1, n_columns)
    row_tiles = when(
        is_row_node, sequence(row_start, row_start + n_columns - 1)
    ).otherwise(array())
    in_row = is_row_node & tile.between(row_start, row_start + n_columns - 1)
    role_flags = {
        "leads": is_row_node,
        "in_row": in_row,
        "in_column": tile % n_columns == column_index,
    }
    return (
        assignments.join(host_stats.hint("rebalance"), "host")
        .withColumn("tile", explode(array_union(column_tiles, row_tiles)))
        .withColumns(role_flags)
        .select(*assignments.columns, tile, *role_flags)
    )


def _assign_pivot_tiles(assignments: DataFrame, tile_texts: int) -> DataFrame:
    """Build one row of tiles per large host, pairing all its primary nodes with the first few of them (the pivots)."""
    primary_nodes = assignments.where(col("at_home"))
    n_columns = col("columns")
    host_stats = primary_nodes.groupBy("host").agg(
        ceil(F.sum("places") / min(tile_texts, NUM_PIVOTS + 1)).alias("columns")
    )
    node_rank = row_number().over(Window.partitionBy("host").orderBy("node"))
    pivots = primary_nodes.withColumn("seniority", node_rank).where(
        col("seniority") <= NUM_PIVOTS
    )
    pivots = pivots.where(col("seniority") * col("places") <= tile_texts).select(
        "node", "seniority"
    )

    is_pivot = col("seniority").isNotNull()
    column_index = pmod(xxhash64("node"), n_columns)
    role_flags = {
        "leads": is_pivot,
        "in_row": is_pivot,
        "in_column": col("tile") == column_index,
    }
    return (
        primary_nodes.join(host_stats.where(n_columns > 1).hint("rebalance"), "host")
        .join(pivots, "node", "left")
        .withColumn(
            "tile",
            explode(
                when(is_pivot, sequence(lit(0), n_columns - 1)).otherwise(
                    array(column_index)
                )
            ),
        )
        .withColumns(role_flags)
        .select(*assignments.columns, col("node").alias("group"), "tile", *role_flags)
    )


def tile_partition_id(tasks: int) -> Column:
    """Assign a host's consecutively numbered tiles to partitions round-robin, avoiding the skew of hashing them."""
    return ((pmod(xxhash64("host"), lit(tasks)) + col("tile")) % tasks).cast("int")


def _in_tiles(
    texts: DataFrame,
    tiles: DataFrame,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join each node's text to its tiles, apply ``work`` to each tile, and materialise the result."""
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = _materialise(tiles)
    return _materialise(
        apply_bloom_filter(texts.select("node", "text"), tiles.select("node"))
        .join(tiles, "node")
        .withColumn("task", tile_partition_id(tasks))
        .repartitionById(tasks, col("task"))
        .groupBy("task", "host", "tile")
        .applyInArrow(lambda tile: work(tile), schema)
    )


def _search_lsh_forest(
    texts: DataFrame,
    forest: LshForestConfig,
    permutations: np.ndarray,
    tile_texts: int,
    count_links: bool,
    on_step: Callable,
) -> DataFrame:
    """Find links between texts as ``LINK_SCHEMA`` rows, shortening the prefix until recall reaches its target.

    Pairs within a group need no comparison. A group is a core, whose links are counted in bulk, or a component connected
    by the pivots if links are not counted. Other nodes are grouped by a subtree already checked in the previous step.
    """
    links = known_roots = previous_subtrees = None
    for step_index, length in enumerate(get_prefix_lengths(forest)):
        verify_pairs = partial(
            _verify_tile_pairs, forest=forest, permutations=permutations, length=length
        )
        primary_host = F.min("least").over(Window.partitionBy("node"))
        shared_subtrees = _materialise(
            _find_shared_subtrees(texts, col("prefixes")[step_index])
            .withColumn("home", primary_host)
            .drop("least")
        )
        assignments = _assign_hosts(shared_subtrees).join(
            texts.select("node", "copies", "places"), "node"
        )

        if step_index == 0:
            assignments = _materialise(assignments)
            pivot_tiles = _assign_pivot_tiles(assignments, tile_texts)
            if count_links:
                find_core = partial(_find_tile_core, forest=forest)
                core_members = _in_tiles(
                    texts, pivot_tiles, find_core, "host long, node long, copies long"
                )
                cores = core_members.groupBy("host").agg(
                    F.min("node").alias("root"), F.sum("copies").alias("documents")
                )
                link_count = (col("documents") - col("copies")).alias("links")
                links = _materialise(
                    core_members.join(cores.hint("rebalance"), "host").select(
                        "node", "root", link_count
                    )
                )
            else:
                pivot_edges = _in_tiles(
                    texts, pivot_tiles, verify_pairs, LINK_SCHEMA
                ).select("node", "root")
                links = connected_components(pivot_edges).toDF("node", "root")
            known_roots = links.select("node", "root")
            assignments = assignments.withColumn("subtree", col("node"))
        else:
            assignments = assignments.join(previous_subtrees, "node", "left")

        grouped = assignments.join(known_roots, "node", "left").withColumn(
            "group", coalesce("root", "subtree", "node")
        )
        new_links = _in_tiles(
            texts,
            _assign_tiles(_materialise(grouped.drop("root", "subtree")), tile_texts),
            verify_pairs,
            LINK_SCHEMA,
        )
        links = links.drop("candidates").unionByName(
            new_links, allowMissingColumns=True
        )
        on_step(step := _estimate_recall(links, length, forest))
        if step.recall >= forest.target_recall:
            break
        previous_subtrees = shared_subtrees.groupBy("node").agg(
            F.max(struct("size", "subtree"))["subtree"].alias("subtree")
        )
    return links


def _estimate_recall(
    links: DataFrame, length: int, forest: LshForestConfig
) -> DescentStep:
    """Estimate the fraction of linked texts whose lowest-similarity link has been found.

    Uses inverse probability weighting: a link found with probability p represents 1 / p links. A pseudo-count is added
    at the threshold so that finding only a few highly similar pairs, or none, cannot stop the search early.
    """
    node_stats = links.groupBy("node").agg(
        F.min("weakest").alias("weakest"), F.sum("candidates").alias("candidates")
    )
    weight = 1 / collision_probability(col("weakest"), length, forest)
    n_found, n_expected, candidates = node_stats.agg(
        count("weakest"), F.sum(weight), F.sum("candidates")
    ).first()
    recall = (n_found + 1) / (
        (n_expected or 0) + 1 / collision_probability(forest.threshold, length, forest)
    )
    return DescentStep(length, candidates or 0, recall)


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LshForestConfig = LshForestConfig(),
    tile_texts: int = 256,
    count_links: bool = True,
    on_step: Callable[[DescentStep], None] = log_step,
    within: str | None = None,
) -> DataFrame:
    """Return each input row's ``doc_id``, document key, cluster representative (``leader``), ``class_id`` and ``n_links``.

    Two rows are linked if their Jaccard similarity reaches the threshold. ``n_links`` counts the other rows linked to a
    row, including exact copies and duplicate rows. A cluster is a connected component of linked rows. ``leader`` is the
    key of its member with the smallest id, which is the ``class_id``; null ids sort last. Null or blank texts have no
    links. In scripts without spaces every character is a word. Other columns are ignored, and empty input returns no rows.

    ``tile_texts`` bounds task memory, with a very long text counting as several, and does not affect the result.
    Disabling ``count_links`` omits ``n_links`` and finds the same clusters with fewer comparisons. If ``within`` names
    a column, only rows with the same value in it are compared.
    """
    lengths = get_prefix_lengths(forest)
    rng = np.random.default_rng(0)
    permutations = (
        rng.integers(1 << 32, size=(forest.trees, forest.depth), dtype=np.uint32) | 1
    )
    prefix_weights = rng.integers(1 << 64, size=permutations.shape, dtype=np.uint64) | 1

    def hash_prefixes(shingles: np.ndarray, length: int) -> np.ndarray:
        """Hash the signature's prefix in every tree, for each prefix length up to ``length``."""
        weighted = (
            compute_minhash_signature(shingles, permutations[:, :length])
            * prefix_weights[:, :length]
        )
        return weighted.cumsum(axis=1).view(np.int64).T

    @arrow_udf("fingerprint binary, places long, subtrees array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketch_rows = []
        for text in texts:
            shingles = compute_shingle_hashes(text.as_py(), forest.shingle_words)
            if len(shingles):
                slots = min(1 + len(shingles) // SHINGLES_PER_TILE_SLOT, tile_texts)
                sketch_rows.append(
                    (
                        xxh3_128_digest(shingles),
                        slots,
                        hash_prefixes(shingles, lengths[-1])[-1].copy(),
                    )
                )
            else:
                sketch_rows.append((None, None, None))
        fields = {
            "fingerprint": pa.binary(),
            "places": pa.int64(),
            "subtrees": pa.list_(pa.int64()),
        }
        return pa.array(sketch_rows, pa.struct(fields))

    @arrow_udf("array<array<long>>")
    def compute_prefixes(texts: pa.Array) -> pa.Array:
        prefix_hashes = (
            hash_prefixes(
                compute_shingle_hashes(text.as_py(), forest.shingle_words), forest.depth
            )
            for text in texts
        )
        return pa.array(
            [[hashes[length - 1] for length in lengths] for hashes in prefix_hashes],
            pa.list_(pa.list_(pa.int64())),
        )

    def apply_scope(hashes: Column | str) -> Column:
        return transform(hashes, lambda subtree: subtree.bitwiseXOR(col("scope")))

    scope = xxhash64(within or lit(0)).alias("scope")
    sketches = docs.select(
        "doc_id", *document_key(), scope, compute_sketches("text").alias("sketch")
    )
    sketches = _materialise(
        sketches.select("doc_id", *DOCUMENT_KEY, "scope", "sketch.*")
    )

    # Deduplicate identical shingle sets into one node each. Materialise the result so the generated ids are stable.
    nodes = _materialise(
        sketches.where(col("fingerprint").isNotNull())
        .groupBy("scope", "fingerprint", "places")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*DOCUMENT_KEY)).alias("first"),
            F.first("subtrees").alias("subtrees"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    # Most nodes have no collisions even at the shortest prefix length, so prune them before the search.
    candidate_nodes = (
        _find_shared_subtrees(nodes, apply_scope("subtrees")).select("node").distinct()
    )
    candidate_nodes = _materialise(
        nodes.join(candidate_nodes, "node").select(
            "node", "first.*", "scope", "copies", "places"
        )
    )
    texts = fetch_texts(docs, candidate_nodes).join(candidate_nodes, DOCUMENT_KEY)
    texts = _materialise(
        texts.withColumn("prefixes", transform(compute_prefixes("text"), apply_scope))
    )
    links = _search_lsh_forest(
        texts, forest, permutations, tile_texts, count_links, on_step
    )

    clustered_nodes = (
        nodes.select("node", "scope", "fingerprint", "copies", "first")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(links.select("node", "root")), "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .where(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "scope",
            "fingerprint",
            "first",
            "n_links",
            coalesce("component", "node").alias("component"),
        )
    )
    representatives = clustered_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    clusters = clustered_nodes.join(representatives.hint("rebalance"), "component")
    representative = coalesce("leader", struct(*DOCUMENT_KEY))
    clustered_docs = sketches.join(clusters, ["scope", "fingerprint"], "left").select(
        "doc_id",
        *DOCUMENT_KEY,
        representative.alias("leader"),
        nullif(representative["doc"], lit(NULL_ID_SENTINEL)).alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return clustered_docs if count_links else clustered_docs.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForestConfig = LshForestConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each ``cluster_near_duplicates`` cluster.

    If lines were removed from the texts, pass their ``originals``, because line deduplication removes exactly what made
    them similar. A document then also belongs to its original's cluster. Only rows of ``docs`` can represent a cluster.
    """
    texts, versions = union_with_originals(docs, originals)
    clusters = (
        cluster_near_duplicates(texts, forest, count_links=False, within="is_original")
        .select(*DOCUMENT_KEY, "leader")
        .distinct()
    )
    members = _materialise(
        clusters.join(versions, DOCUMENT_KEY).select("leader", "document")
    )
    representatives = members.groupBy("leader").agg(F.min("document").alias("first"))
    duplicates = members.join(representatives.hint("rebalance"), "leader").where(
        col("document") != col("first")
    )
    distinct_docs = docs.select(
        *document_key(), struct("*").alias("row")
    ).dropDuplicates(DOCUMENT_KEY)
    return distinct_docs.join(
        duplicates.select("document.*"), DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster id and the number of documents it is similar to."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return cluster_near_duplicates(docs).select("doc_id", "class_id", "n_links")
