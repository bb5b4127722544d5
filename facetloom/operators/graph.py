"""Graph algorithms over nodes that are linked by sharing a group.

The input is a membership table of ``node`` and ``group``. It is never expanded into all node pairs, so a
group with a million nodes takes a million rows. Each iteration is materialized to shared storage, which
truncates the query plan and lets the job survive executor loss.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from facetloom.operators.relational import lookup_join, union_all
from facetloom.sources.workspace import run_concurrently, materialize


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Label each non-isolated node with its connected ``component``, identified by one of its node IDs.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into
    a representative: the node with the lowest hash among itself and its neighbours. The graph shrinks by
    a constant factor, so even a long chain takes a logarithmic number of iterations.
    """
    hubs = memberships.groupBy("group").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    star_edges = lookup_join(
        memberships, hubs.where(col("a") < col("last")), "group", "inner"
    )
    edges = _deduplicate_edges(star_edges, "a", "node")
    leader_mappings = []
    while not edges.isEmpty():
        # Use each seed twice: a hub selects its lowest-hash leaf in one iteration, the other leaves in the next.
        leaders = _select_leaders(edges, seed=len(leader_mappings) // 2)
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = edges.join(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
        edges = _deduplicate_edges(edges, "a_leader", "b_leader")

    labels = edges.toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labels = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = labels.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each source and each reachable node.

    Ties are broken by the smallest source ID.

    Breadth-first search takes one iteration per hop, so paths and trees are contracted first (Miller and Reif,
    1985). Each iteration replaces a constant fraction of the nodes and groups of degree at most two with shortcut
    edges, propagating their labels to their neighbours. The search runs on the remaining graph, then removed
    vertices are labelled from their neighbours in reverse order. A chain takes a logarithmic number of iterations.
    """

    def make_vertex(node: Column, group: Column) -> Column:
        return struct(
            node.cast("bigint").alias("node"), group.cast("string").alias("group")
        )

    node = make_vertex(col("node"), lit(None))
    group = make_vertex(lit(None), col("group"))
    memberships = memberships.distinct()
    shared_memberships = lookup_join(
        memberships,
        memberships.groupBy("group").count().where(col("count") > 1),
        "group",
        "left_semi",
    )
    bidirectional_links = shared_memberships.select(
        stack(lit(2), node, group, group, node).alias("vertex", "next")
    )
    links = materialize(bidirectional_links.withColumn("length", lit(1).cast("bigint")))
    labels = materialize(
        sources.select(node, lit(0).cast("bigint"), "node").toDF(
            "vertex", "distance", "source"
        )
    )

    contractions = []
    while not (
        out_links := materialize(
            links.join(_find_contractible_vertices(links, len(contractions)), "vertex")
        )
    ).isEmpty():
        contractions.append(out_links)
        updated_dfs = _contract_vertices(links, out_links), _select_nearest_labels(
            labels, _propagate_labels(labels, out_links)
        )
        links, labels = run_concurrently(
            links.sparkSession, *(partial(materialize, df) for df in updated_dfs)
        )

    frontier = labels
    while not (
        frontier := materialize(
            _select_nearest_labels(labels, _propagate_labels(frontier, links)).subtract(
                labels
            )
        )
    ).isEmpty():
        labels = materialize(_select_nearest_labels(labels, frontier))
    for out_links in reversed(contractions):
        labels = materialize(
            _select_nearest_labels(
                labels,
                _propagate_labels(labels, out_links.toDF("next", "vertex", "length")),
            )
        )

    # One hop spans two edges of the bipartite graph: node -> group -> node.
    hops = (col("distance") / 2).cast("int").alias("hops")
    return labels.where(col("vertex.node").isNotNull()).select(
        "vertex.node", hops, "source"
    )


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    canonical_edges = edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return materialize(canonical_edges.where(col("a") < col("b")).distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("rank"), col(node_col).alias("id")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_rank("a"), hash_rank("b")).alias("best"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("best")["id"].alias("leader"))
    )


def _find_contractible_vertices(links: DataFrame, seed: int) -> DataFrame:
    """Return an independent set of vertices with degree at most two, preferring leaves."""
    degrees = links.groupBy("vertex").agg(
        count("*").alias("degree"), F.min("next"), F.max("next")
    )
    low_degree_vertices = degrees.toDF("vertex", "degree", "one", "other").where(
        col("degree") <= 2
    )
    rank = struct("degree", xxhash64("vertex", lit(seed)), "vertex").alias("rank")
    candidate_ranks = low_degree_vertices.select(
        rank, explode(array("vertex", "one", "other")).alias("vertex")
    )
    min_ranks = candidate_ranks.groupBy("vertex").agg(F.min("rank").alias("rank"))
    return min_ranks.where(col("rank.vertex") == col("vertex")).select("vertex")


def _contract_vertices(links: DataFrame, out_links: DataFrame) -> DataFrame:
    """Remove the start vertices of ``out_links`` and add shortcut edges between their neighbours."""
    removed_vertices = out_links.select("vertex")
    remaining_links = links.join(removed_vertices, "vertex", "left_anti").join(
        removed_vertices.toDF("next"), "next", "left_anti"
    )
    neighbour_pairs = out_links.join(
        out_links.toDF("vertex", "start", "before"), "vertex"
    ).where(col("start") != col("next"))
    shortcuts = neighbour_pairs.select(
        "start", "next", col("before") + col("length")
    ).toDF(*links.columns)
    return (
        remaining_links.unionByName(shortcuts)
        .groupBy("vertex", "next")
        .agg(F.min("length").alias("length"))
    )


def _propagate_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate each label along its vertex's outgoing edges, adding the edge length to the distance."""
    labelled_links = links.join(labels, "vertex")
    return labelled_links.select(
        "next", col("distance") + col("length"), "source"
    ).toDF(*labels.columns)


def _select_nearest_labels(*labels: DataFrame) -> DataFrame:
    nearest = (
        union_all(labels)
        .groupBy("vertex")
        .agg(F.min(struct("distance", "source")).alias("best"))
    )
    return nearest.select("vertex", "best.*")
