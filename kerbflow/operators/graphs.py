"""Graph algorithms built from iterative joins and aggregations. Each iteration is materialized before the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.aggregates import top_n_per_key
from kerbflow.operators.skew import prepare_for_skew_join
from kerbflow.session import materialize

# Number of PageRank steps chained into one query plan before materializing and checking convergence.
_STEPS_PER_PASS = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge ``(src, dst, ...)`` in both directions."""
    both_directions = F.array(
        F.struct(F.col("src"), F.col("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(F.inline(both_directions), *attribute_cols)


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label`` from ``labels (node, label)``, if any."""
    for endpoint in ("src", "dst"):
        mapping = labels.select(F.col("node").alias(endpoint), "label")
        edges = (
            edges.join(mapping, endpoint, "left")
            .withColumn(endpoint, F.coalesce("label", endpoint))
            .drop("label")
        )
    return edges


def compose_labels(first: DataFrame, then: DataFrame) -> DataFrame:
    """Compose two ``(node, label)`` mappings: apply ``first``, followed by ``then`` where it has an entry."""
    next_labels = then.select(
        F.col("node").alias("label"), F.col("label").alias("later")
    )
    joined = first.join(next_labels, "label", "left")
    return joined.select("node", F.coalesce("later", "label").alias("label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each node the ``label`` of its connected component, which is one of the component's node IDs.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node takes the ID with the
    lowest hash within two hops, and nodes with the same label are merged. A star contracts in one
    iteration, a path shrinks by a constant factor per iteration, and adjacency lists are never
    collected. Nodes that have only self-loops are omitted.
    """
    remaining_edges = materialize(_normalize_edges(edges))
    label_maps = []
    while not remaining_edges.isEmpty():
        label_maps.append(
            materialize(
                _min_label_within_two_hops(
                    symmetrize_edges(remaining_edges), seed=len(label_maps)
                )
            )
        )
        remaining_edges = materialize(
            _normalize_edges(relabel(remaining_edges, label_maps[-1]))
        )

    # Later mappings are smaller, so composing in reverse order keeps the joins small.
    labels = remaining_edges.select(
        F.col("src").alias("node"), F.col("dst").alias("label")
    )
    for label_map in reversed(label_maps):
        labels = compose_labels(label_map, labels)
    return materialize(labels)


def _min_label_within_two_hops(links: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, label)``, where the label is the node with the lowest hash within two hops.

    This includes the node itself, which is two hops away via any neighbour.
    """

    def node_hash(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    min_endpoint = F.when(node_hash("dst") < node_hash("src"), F.col("dst")).otherwise(
        F.col("src")
    )
    candidates = links.select(F.col("src").alias("dst"), min_endpoint.alias("label"))
    one_hop = candidates.groupBy("dst").agg(
        F.min_by("label", node_hash("label")).alias("label")
    )
    two_hops = links.join(prepare_for_skew_join(one_hop), "dst")
    return two_hops.groupBy(F.col("src").alias("node")).agg(
        F.min_by("label", node_hash("label")).alias("label")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return ordered.distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the weighted PageRank ``(node, score)`` over ``edges (src, dst, weight)``.

    With probability ``damping`` the random walk follows an edge in proportion to its weight;
    otherwise, and from a dangling node, it teleports to any of ``nodes``. Teleportation contributes
    equally to every node, so it is enough to solve ``x = 1 + damping * (x propagated along the
    edges)`` and normalize ``x`` to sum to 1.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transition_prob = damping * F.col("weight") / F.col("leaving")
    edge_transitions = edges.join(out_weights, "src").select(
        "src", "dst", transition_prob.alias("share")
    )
    # Zero-weight self-loops keep every node in the result and expose its score from the previous step.
    self_loops = nodes.select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(0.0).alias("share"),
    )
    transitions = materialize(edge_transitions.union(self_loops))

    scores = nodes.withColumn("x", F.lit(1 / (1 - damping)))
    while True:
        for _ in range(_STEPS_PER_PASS):
            scores = (
                transitions.join(
                    scores.select(F.col("node").alias("src"), "x").hint("shuffle_hash"),
                    "src",
                )
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    (1 + F.sum(F.col("share") * F.col("x"))).alias("x"),
                    F.max(F.when(F.col("src") == F.col("dst"), F.col("x"))).alias(
                        "before"
                    ),
                )
            )
        scores = materialize(scores)
        delta, total = scores.agg(
            F.sum(F.abs(F.col("x") - F.col("before"))), F.sum("x")
        ).first()
        if total is None or delta <= tolerance * total:
            return scores.select("node", (F.col("x") / F.lit(total)).alias("score"))


def detect_communities(links: DataFrame) -> DataFrame:
    """Return ``(node, label, strength)`` for the symmetric edge list ``links (src, dst, weight)``.

    Each node is first grouped with the neighbour for which their edge is the largest fraction of
    that neighbour's strength (weighted degree). Weaker communities are then merged into stronger
    ones until no merge increases modularity. Communities only grow along edges, so each is connected.
    """
    links = materialize(links)
    total = links.agg(F.sum("weight")).first()[0]
    strengths = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    relative_weight = F.col("weight") / F.col("strength")
    seed_edges = (
        links.join(strengths.withColumnRenamed("node", "dst"), "dst")
        .groupBy("src")
        .agg(F.min_by("dst", F.struct(-relative_weight, "dst")).alias("dst"))
    )
    labels = connected_components(seed_edges)
    community_edges = _contract(links, labels)
    while not (
        merges := materialize(_find_best_merges(community_edges, total))
    ).isEmpty():
        community_edges = _contract(community_edges, merges)
        labels = compose_labels(labels, merges)
    return materialize(labels.join(strengths, "node"))


def _contract(links: DataFrame, labels: DataFrame) -> DataFrame:
    return materialize(
        relabel(links, labels)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def _find_best_merges(links: DataFrame, total: int) -> DataFrame:
    """Return ``(node, label)`` mapping communities to the stronger neighbour with the highest modularity gain.

    A merge target is not itself merged in the same iteration. Its candidates are evaluated together,
    in descending order of relative edge weight, and each is accepted if its gain is still positive
    after adding the preceding candidates to the target.
    """
    strengths = links.groupBy("src").agg(
        F.sum("weight").cast("double").alias("strength")
    )
    with_strengths = links.join(strengths, "src").join(
        strengths.toDF("dst", "other_strength"), "dst"
    )
    weight = F.col("weight")
    strength = F.col("strength")
    other_strength = F.col("other_strength")

    def modularity_gain(target_strength: Column) -> Column:
        return weight - strength * target_strength / F.lit(total)

    is_weaker = (strength < other_strength) | (
        (strength == other_strength) & (F.col("src") < F.col("dst"))
    )
    candidates = with_strengths.where(is_weaker & (modularity_gain(other_strength) > 0))
    best_merges = materialize(
        top_n_per_key(
            candidates,
            ["src"],
            [modularity_gain(other_strength).desc(), F.asc("dst")],
            1,
        )
    )
    eligible_merges = best_merges.join(
        best_merges.select(F.col("dst").alias("src")).distinct(), "src", "left_anti"
    )
    # The window input has at most one row per community.
    target_window = Window.partitionBy("dst").orderBy((weight / strength).desc(), "src")
    cumulative_strength = other_strength + (
        F.sum(strength).over(target_window) - strength
    )
    accepted = eligible_merges.withColumn(
        "gain", modularity_gain(cumulative_strength)
    ).where(F.col("gain") > 0)
    return accepted.select(F.col("src").alias("node"), F.col("dst").alias("label"))
