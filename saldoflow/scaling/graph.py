"""Connected components, shortest paths and cycle detection on a `src`, `dst` edge list.

Advancing one hop per Spark job would take as many jobs as a path has edges. Instead, in each
iteration a task traverses its local chunk of edges as far as possible, and the shuffle between
iterations propagates the results to other chunks. Each iteration is materialized to truncate the
lineage.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.scaling.combine import skew_safe_join, union_all
from saldoflow.scaling.scratch import materialize

# Approximate number of edges a task holds in memory at once, regardless of partition size.
EDGES_PER_SHARE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node in the edge list, ignoring edge direction.

    `component` is an arbitrary representative node. Each iteration contracts the nodes connected
    within a chunk, then continues on the much smaller graph of contracted nodes that overlap
    across chunks. Representatives are chosen in a new pseudo-random order each time, so even a
    long chain converges in a logarithmic number of iterations.
    """
    node_type = _node_type(edges)
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        merge_chunk = partial(merge_nodes, seed=len(levels))
        local_roots = _map_edge_chunks(
            symmetric_edges, merge_chunk, f"node {node_type}, root {node_type}"
        )
        # A node has one root per chunk it appears in, so this set is small even for a hub.
        roots = materialize(
            local_roots.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            ),
            "components",
        )
        levels.append(roots.selectExpr("node", "roots[0] AS component"))
        edges = roots.selectExpr("roots[0] AS src", "explode(roots) AS dst").where(
            "src != dst"
        )

    components = levels.pop()
    for level in reversed(levels):
        parent_components = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        components = skew_safe_join(
            level, parent_components, ["component"], "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return components


def merge_nodes(edges: pd.DataFrame, seed: int = 0) -> pd.DataFrame:
    """Run vectorized union-find, rooting each set at its first node in the order set by `seed`."""
    endpoints, nodes = _factorize_nodes(edges)
    priority_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    left, right = np.argsort(priority_order)[endpoints]
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    ranked_nodes = nodes[priority_order]
    return pd.DataFrame({"node": ranked_nodes, "root": ranked_nodes[root]})


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every `node` reachable from `sources`, with no depth limit.

    `hops` is the shortest path length and `via` is the smallest predecessor on any shortest path.
    The edges are sorted and materialized once. Each iteration starts only from the frontier (nodes
    whose distance improved in the previous iteration) and traverses as far as possible within
    each chunk.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    partitioned_edges = edges.repartitionByRange(
        1 + edges.count() // EDGES_PER_SHARE, "src", "dst"
    )
    edges = materialize(partitioned_edges.sortWithinPartitions("src", "dst"), "edges")
    traverse_chunks = partial(_apply_in_chunks, work=_local_shortest_paths)

    distances = frontier = materialize(
        sources.select("node", F.lit(0).alias("hops")), "hops"
    )
    while frontier_size := frontier.count():
        start_nodes = frontier.withColumnRenamed("node", "src")
        start_nodes = (
            F.broadcast(start_nodes)
            if frontier_size <= EDGES_PER_SHARE
            else start_nodes
        )
        edges_with_hops = skew_safe_join(edges, start_nodes, ["src"], "left")
        candidates = edges_with_hops.mapInPandas(
            traverse_chunks, f"node {_node_type(edges)}, hops int"
        )
        min_distances = materialize(
            union_all([distances.withColumn("before", F.col("hops")), candidates])
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("before").alias("before")),
            "hops",
        )
        distances = min_distances.drop("before")
        frontier = min_distances.where("hops IS DISTINCT FROM before").drop("before")

    last_hops = skew_safe_join(
        edges, distances.selectExpr("node AS src", "hops + 1 AS hops"), ["src"]
    )
    predecessors = last_hops.groupBy(F.col("dst").alias("node"), "hops").agg(
        F.min("src").alias("via")
    )
    return distances.join(predecessors, ["node", "hops"], "left")


def _local_shortest_paths(edges: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm within a chunk, starting from `src` nodes with non-null `hops`.

    Each edge is visited at most once.
    """
    if edges["hops"].isna().all():
        return pd.DataFrame({"node": edges["dst"][:0], "hops": np.int32(0)})
    (src, dst), nodes = _factorize_nodes(edges)
    src_order = np.argsort(src, kind="stable")
    targets = dst[src_order]
    offsets = np.searchsorted(src[src_order], np.arange(len(nodes) + 1))

    start_mask = edges["hops"].notna().to_numpy()
    distances = dict(
        zip(src[start_mask].tolist(), edges["hops"][start_mask].astype(int))
    )
    heap = sorted((hops, node) for node, hops in distances.items())
    updated = {}
    while heap:
        hops, node = heapq.heappop(heap)
        for target in (
            targets[offsets[node] : offsets[node + 1]].tolist()
            if hops == distances[node]
            else ()
        ):
            if hops + 1 < distances.get(target, hops + 2):
                distances[target] = updated[target] = hops + 1
                heapq.heappush(heap, (hops + 1, target))
    return pd.DataFrame(
        {"node": nodes[list(updated)], "hops": np.array([*updated.values()], np.int32)}
    )


def find_directed_triangles(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find every cycle `a` -> `b` -> `c` -> `a` among the distinct, weighted edges of each `scope`.

    `a` is the cycle's smallest node and `weight` is its minimum edge weight. Each cycle is found
    once, from the edge opposite its highest-degree node, so adjacency lists only need neighbours
    that rank higher by degree. With m edges, a node has at most sqrt(2m) such neighbours, and a
    hub has almost none.
    """
    degrees = (
        edges.selectExpr(*scope, "explode(array(src, dst)) AS node")
        .groupBy(*scope, "node")
        .count()
    )
    ranks = degrees.selectExpr(*scope, "node", "struct(count, node) AS rank")
    ranked_edges = _join_node_attribute(edges, ranks, "rank", scope)

    closing_edges = edges
    for endpoint, opposite, map_column in (
        ("src", "dst", "onward"),
        ("dst", "src", "back"),
    ):
        adjacency = (
            ranked_edges.where(f"{opposite}_rank > {endpoint}_rank")
            .groupBy(*scope, endpoint)
            .agg(
                F.map_from_entries(F.collect_list(F.struct(opposite, "weight"))).alias(
                    map_column
                )
            )
        )
        closing_edges = skew_safe_join(
            closing_edges,
            adjacency.withColumnRenamed(endpoint, opposite),
            [*scope, opposite],
        )

    rotations = [
        ("src", "dst", "third"),
        ("dst", "third", "src"),
        ("third", "src", "dst"),
    ]
    cycles = [F.expr(f"struct({a} AS a, {b} AS b, {c} AS c)") for a, b, c in rotations]
    common_neighbours = F.array_intersect(F.map_keys("onward"), F.map_keys("back"))
    return (
        closing_edges.withColumn("third", F.explode(common_neighbours))
        .withColumn("cycle", F.least(*cycles))
        .selectExpr(
            *scope, "cycle.*", "least(weight, onward[third], back[third]) AS weight"
        )
    )


def _map_edge_chunks(
    edges: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply `work` to bounded-size chunks of the edges.

    Sorting keeps a node's edges together and makes the chunks deterministic across task retries.
    """
    sorted_edges = edges.hint("rebalance", "src").sortWithinPartitions("src", "dst")
    return sorted_edges.mapInPandas(partial(_apply_in_chunks, work=work), schema)


def _apply_in_chunks(
    batches: Iterator[pd.DataFrame], work: Callable[[pd.DataFrame], pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_SHARE:
            yield work(pd.concat(buffer))
            buffer = []
    if buffer:
        yield work(pd.concat(buffer))


def _join_node_attribute(
    edges: DataFrame, nodes: DataFrame, column: str, scope: Sequence[str]
) -> DataFrame:
    """Join a column of `nodes` onto the edges as `src_<column>` and `dst_<column>`."""
    for endpoint in ("src", "dst"):
        attributes = nodes.selectExpr(
            *scope, f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
        )
        edges = skew_safe_join(edges, attributes, [*scope, endpoint], "left")
    return edges


def _factorize_nodes(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge endpoints as zero-based integer codes, along with the node for each code."""
    codes, nodes = pd.factorize(np.concatenate([edges["src"], edges["dst"]]))
    return codes.reshape(2, -1), nodes


def _node_type(edges: DataFrame) -> str:
    return edges.schema["src"].dataType.simpleString()
