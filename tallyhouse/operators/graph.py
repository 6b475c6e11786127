"""Graph traversal and connected components using iterative joins, for lineage, class hierarchies and record linkage."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.storage import new_scratch_path

# A branching node whose in-degree times out-degree exceeds this is a hub. No shortcuts are built through hubs.
PAIRS_PER_NODE = 16

# Allow broadcast joins only for frontiers up to this many rows. Node names compress well in Parquet, so Spark would
# otherwise broadcast far larger frontiers and the edges too, sending the graph through the driver on every iteration.
SMALL_FRONTIER_SIZE = 2_000


def _write_two_hop_shortcuts(hops: DataFrame, folder: str) -> DataFrame | None:
    """Write and return two-hop shortcut edges that do not pass through a hub. Return None if there are none."""
    endpoints = hops.unpivot([], ["src", "dst"], "end", "via")
    out_degree = count_if(col("end") == "src")
    in_degree = count_if(col("end") == "dst")
    is_hub = (out_degree > 1) & (out_degree.cast("double") * in_degree > PAIRS_PER_NODE)
    hubs = endpoints.groupBy("via").agg(is_hub.alias("is_hub")).where(col("is_hub"))
    second_hops = hops.toDF("via", "dst", "further").join(
        hubs.hint("rebalance"), "via", "left_anti"
    )
    (
        hops.toDF("src", "via", "length")
        .join(second_hops.hint("rebalance").hint("merge"), "via")
        .where(col("src") != col("dst"))
        .select("src", "dst", (col("length") + col("further")).alias("length"))
        .distinct()
        .write.parquet(folder)
    )
    shortcuts = hops.sparkSession.read.schema(hops.schema).parquet(folder)
    return None if shortcuts.isEmpty() else shortcuts


def find_reachable_nodes(
    edges: DataFrame, origins: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Return every ``node`` reachable from each ``origin`` with its minimum ``depth``, including the origin at depth 0.

    ``edges`` has two columns, source and destination, and ``origins`` has one. Cycles, self-loops and duplicates are
    allowed, and there is no depth limit. With ``nearest_only``, each node keeps only its nearest origin (the smallest
    on a tie), so a hub between many origins and many consumers has a cost linear in its edge count.

    Each iteration expands the frontier and writes only new or improved paths. Origins with no such paths drop out
    of the search. Concurrently, path doubling adds shortcuts of 2, 4, 8 and more edges, so a chain of n edges takes
    O(log n) iterations. Hubs get no shortcuts, which adds an iteration only for paths through them.
    Every iteration is checkpointed to shared storage, so executor loss recomputes at most part of one iteration.
    """
    spark = edges.sparkSession
    scratch_path = new_scratch_path(spark)
    hops = (
        edges.toDF("src", "dst")
        .where(col("src") != col("dst"))
        .distinct()
        .withColumn("length", lit(1))
    )
    hops.write.parquet(f"{scratch_path}/hops-0")
    hops = longest_hops = spark.read.schema(hops.schema).parquet(
        f"{scratch_path}/hops-0"
    )

    key, rank_columns = (
        (["node"], ["depth", "origin"])
        if nearest_only
        else (["origin", "node"], ["depth"])
    )
    seed_paths = (
        origins.toDF("origin")
        .distinct()
        .select("origin", col("origin").alias("node"), lit(0).alias("depth"))
    )
    visited = seed_paths.limit(0)
    frontier = seed_paths.hint("merge")
    checkpoints = []
    for iteration in count(1):
        # The next iteration's shortcuts do not depend on this iteration, so build them concurrently.
        with ThreadPoolExecutor(1) as pool:
            if longest_hops is not None:
                shortcuts_future = pool.submit(
                    inheritable_thread_target(spark)(_write_two_hop_shortcuts),
                    longest_hops,
                    f"{scratch_path}/hops-{iteration}",
                )
            expanded = frontier.join(hops, col("node") == col("src"))
            candidate_paths = expanded.select(
                "origin", "dst", col("depth") + col("length")
            ).toDF(*seed_paths.columns)
            active_origins = frontier.select("origin").distinct()
            existing_paths = (
                visited
                if nearest_only
                else visited.join(active_origins, "origin", "left_semi")
            )
            (
                (candidate_paths if checkpoints else candidate_paths.union(seed_paths))
                .withColumn("is_new", lit(True))
                .union(existing_paths.withColumn("is_new", lit(False)))
                .groupBy(key)
                .agg(F.min(struct(*rank_columns, "is_new")).alias("best"))
                .where(col("best.is_new"))
                .select(*key, *(col("best")[name].alias(name) for name in rank_columns))
                .write.parquet(f"{scratch_path}/found-{iteration}")
            )
            checkpoints.append(f"{scratch_path}/found-{iteration}")
            frontier = spark.read.schema(seed_paths.schema).parquet(checkpoints[-1])
            visited = spark.read.schema(seed_paths.schema).parquet(*checkpoints)
            if not (frontier_size := frontier.count()):
                shortest_paths = visited.groupBy(key).agg(
                    F.min(struct(*rank_columns)).alias("best")
                )
                return shortest_paths.select(*key, "best.*").select(seed_paths.columns)
            if frontier_size > SMALL_FRONTIER_SIZE:
                frontier = frontier.hint("merge")
        if (
            longest_hops is not None
            and (longest_hops := shortcuts_future.result()) is not None
        ):
            hops = hops.union(longest_hops)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in the two-column ``edges`` with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Neither adds edges, and each component converges to a star in a few iterations. Every step is
    checkpointed to shared storage, so executor loss recomputes at most part of one step. The star centres
    become skewed join keys, which Spark can split only because the aggregated side of each join is reshuffled.
    """
    spark = edges.sparkSession
    scratch_path = new_scratch_path(spark)
    high = col("high")
    low = col("low")
    min_neighbour = col("least")

    links = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    for iteration in count():
        links.where(high != low).distinct().write.parquet(
            f"{scratch_path}/links-{iteration}"
        )
        links = spark.read.schema(links.schema).parquet(
            f"{scratch_path}/links-{iteration}"
        )

        # All components have converged to stars once every node with a smaller neighbour has degree 1.
        by_node = links.unpivot([], ["high", "low"], "end", "node").groupBy("node")
        degrees = by_node.agg(
            bool_or(col("end") == "high").alias("hangs"), F.count("*").alias("links")
        )
        if degrees.where(col("hangs") & (col("links") > 1)).isEmpty():
            return links.union(links.select(low.alias("high"), low).distinct()).toDF(
                "node", "component"
            )

        # Large star: connect each node's larger neighbours to the smallest node in its neighbourhood.
        min_neighbours = links.groupBy(high.alias("low")).agg(F.min(low).alias("least"))
        links = links.join(min_neighbours.hint("rebalance"), "low", "left").select(
            high, least(min_neighbour, low).alias("low")
        )
        links.write.parquet(f"{scratch_path}/large-{iteration}")
        links = spark.read.schema(links.schema).parquet(
            f"{scratch_path}/large-{iteration}"
        )

        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = links.groupBy(high).agg(F.min(low).alias("least"))
        links = links.join(min_neighbours.hint("rebalance"), "high").select(
            when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
