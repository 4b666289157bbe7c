"""Graph algorithms on an edge table (``src``, ``dst``).

Each iteration is a few joins and aggregations, and lineage is truncated by checkpointing to the shared
directory. Adjacency lists are never collected, so even a hub with a third of all edges is only a skewed
join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from tideweir.operators.joins import lookup_join
from tideweir.session import materialize, materialize_with_metrics

# The steps between two checkpoints run as one query, so they reuse a single shuffle of the edges.
STEPS_PER_CHECKPOINT = 7


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``, omitting that smallest node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until the edges stop changing. The number of iterations is
    logarithmic in the chain length, and the number of edges never grows.
    """
    links_df = (
        edges_df.where("src != dst")
        .selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
        .distinct()
    )
    metric_exprs = {
        "n_links": expr("count(*)"),
        "checksum": expr("bit_xor(xxhash64(high, low))"),
    }
    prev_metrics = None
    while True:
        links_df, metrics = materialize_with_metrics(links_df, **metric_exprs)
        if metrics == prev_metrics or not metrics["n_links"]:
            return links_df.toDF("node", "component")
        links_df = _small_star(_large_star(links_df))
        prev_metrics = metrics


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    min_neighbour_df = (
        links_df.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(links_df, min_neighbour_df, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = links_df.groupBy("high").agg(F.min("low").alias("smallest"))
    relinked_df = lookup_join(links_df, min_neighbour_df, "high").selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )
    return relinked_df.distinct()


def resolve_chain_roots(edges_df: DataFrame) -> DataFrame:
    """Add each chain's terminal node ``root`` and the distance ``n_hops`` to it. Requires one ``dst`` per ``src``.

    Both are null for chains that lead into a cycle. Pointer jumping doubles the distance covered in each
    iteration. If an iteration resolves no new chains, all remaining chains lead into cycles.
    """
    chains_df = edges_df.selectExpr(
        "src", "dst", "dst AS root", "1L AS n_hops", "false AS is_done"
    )
    prev_n_open = None
    while True:
        chains_df, metrics = materialize_with_metrics(
            chains_df, n_open=expr("count_if(NOT is_done)")
        )
        if metrics["n_open"] in (0, prev_n_open):
            return chains_df.selectExpr(
                "src",
                "dst",
                "if(is_done, root, NULL) AS root",
                "if(is_done, n_hops, NULL) AS n_hops",
            )
        prev_n_open = metrics["n_open"]
        successors_df = chains_df.selectExpr(
            "src AS root", "struct(root, n_hops, is_done) AS onward"
        )
        # Exclude resolved chains: many share the same root, which would skew the join.
        extended_df = chains_df.where("NOT is_done").join(successors_df, "root", "left")
        extended_df = extended_df.selectExpr(
            "src",
            "dst",
            "coalesce(onward.root, root) AS root",
            "n_hops + coalesce(onward.n_hops, 0) AS n_hops",
            "coalesce(onward.is_done, true) AS is_done",
        )
        chains_df = chains_df.where("is_done").union(extended_df)


def page_rank(
    edges_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank (``node``, ``in_degree``, ``score``) from distinct edges with a ``weight``.

    Teleportation and dangling-node mass is redistributed uniformly through a virtual node, the pool.
    Each iteration is therefore one join and one sum, with no global aggregation.
    """
    edges_df = materialize(edges_df)
    endpoints_df = edges_df.selectExpr(
        "stack(2, src, weight, dst, NULL) AS (node, weight)"
    )
    nodes_df, metrics = materialize_with_metrics(
        endpoints_df.groupBy("node").agg(
            expr("count_if(weight IS NULL) AS in_degree"),
            F.sum("weight").alias("out_weight"),
        ),
        n_nodes=expr("greatest(count(*), 1)"),
        pool=expr("coalesce(try_subtract(min(node), 1), max(node) + 1, 0)"),
    )
    transitions_df = materialize(
        _build_transition_matrix(edges_df, nodes_df, damping, **metrics)
    )
    scores_df = edges_df.sparkSession.range(1).select(
        lit(metrics["pool"]).cast("bigint"), lit(1 / metrics["n_nodes"])
    )
    # The first step only distributes the initial scores from the pool to the nodes.
    for n_steps_left in reversed(range(iterations + 1)):
        contributions_df = lookup_join(
            transitions_df, scores_df.toDF("src", "score").hint("shuffle_hash"), "src"
        )
        scores_df = contributions_df.groupBy(col("dst").alias("node")).agg(
            expr("sum(score * share) AS score")
        )
        if n_steps_left % STEPS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df)
    return nodes_df.join(scores_df, "node").select("node", "in_degree", "score")


def _build_transition_matrix(
    edges_df: DataFrame, nodes_df: DataFrame, damping: float, pool: int, n_nodes: int
) -> DataFrame:
    """Compute the ``share`` of its score that each node, including the pool, passes to another per iteration.

    The pool's score is the amount every node receives from it in the next iteration. Each contribution to a
    node therefore also credits the pool with the portion that the node's outgoing edges will not propagate.
    """
    edge_shares_df = edges_df.join(
        nodes_df.withColumnRenamed("node", "src"), "src"
    ).select("src", "dst", (damping * col("weight") / col("out_weight")).alias("share"))
    node_shares_df = edge_shares_df.union(nodes_df.select(lit(pool), "node", lit(1.0)))
    teleport_share = when(isnotnull("out_weight"), 1 - damping).otherwise(1.0) / n_nodes
    pool_shares_df = (
        node_shares_df.join(nodes_df.withColumnRenamed("node", "dst"), "dst")
        .groupBy("src")
        .agg(
            lit(pool).alias("dst"), F.sum(col("share") * teleport_share).alias("share")
        )
    )
    return node_shares_df.union(pool_shares_df)
