"""Graph algorithms over the player/match bipartite graph, as iterative joins.

Players are linked through matches they share. Instead of materialising
player pairs (quadratic in a match's size), every step passes values from
players to their matches and back, which is linear in the (player, match)
incidences. Each iteration's state is checkpointed to the shared folder to
cut the lineage, and an iteration ends with one small aggregate action that
decides convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayout.session import scoped_settings


def flatten_forest(parents: DataFrame) -> DataFrame:
    """Point every root of a (root, parent) forest at the top of its tree.

    Each pass doubles the distance jumped, so a chain of n needs log2(n) passes.
    """
    while True:
        above = parents.select(F.col("root").alias("parent"), F.col("parent").alias("above"))
        parents = (
            parents.join(above, "parent", "left")
            .select("root", F.coalesce("above", "parent").alias("parent"), "above")
            .checkpoint()
        )
        if parents.where(F.col("above").isNotNull()).isEmpty():
            return parents.drop("above")
        parents = parents.drop("above")


def _moved(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace the roots in ``column`` by the roots they were hooked to."""
    step = parents.select(F.col("root").alias(column), F.col("parent").alias("new_root"))
    return df.join(step, column, "left").withColumn(
        column, F.coalesce("new_root", column)
    ).drop("new_root")


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node of its connected component.

    Each round hooks every root to its smallest neighbour, flattens the trees
    this makes and keeps the links between different roots. At least half of
    the linked roots vanish in a round, so even a chain of a million nodes
    ends after some twenty. Returns (node, component).
    """

    def ordered(df: DataFrame, a: str, b: str) -> DataFrame:
        pair = df.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        return pair.where(F.col("high") > F.col("low")).distinct().checkpoint()

    edges = ordered(links, left, right)
    nodes = edges.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not edges.isEmpty():
        parents = flatten_forest(
            edges.groupBy(F.col("high").alias("root")).agg(F.min("low").alias("parent"))
        )
        labels = _moved(labels, "component", parents).select("node", "component").checkpoint()
        edges = ordered(_moved(_moved(edges, "high", parents), "low", parents), "high", "low")
    return labels


def connected_components(incidence: DataFrame, node: str, hub: str) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``incidence`` holds (node, hub) pairs; two nodes are linked when they
    share a hub. Linking each node to the first one of its hub keeps the work
    linear in the incidences. Returns (node, component).
    """
    pairs = (
        incidence.select(F.col(node).alias("member"), F.col(hub).alias("hub"))
        .where(F.col("member").isNotNull())
        .distinct()
        .checkpoint()
    )
    firsts = pairs.groupBy("hub").agg(F.min("member").alias("first"))
    labels = link_components(pairs.join(firsts, "hub"), "member", "first")
    return (
        pairs.select(F.col("member").alias("node")).distinct()
        .join(labels, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
    )


def loser_winner_pagerank(
    outcomes: DataFrame,
    node: str,
    hub: str,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 300,
) -> DataFrame:
    """PageRank over edges from each loser to each winner of the same hub.

    ``outcomes`` holds (node, hub, lost, won) flags per incidence. The edge
    weight w(a, b) is the number of hubs where a lost and b won (a != b). A
    node's outflow is spread over its edges in proportion to weight, so a
    hub passes to each of its winners the sum of share(a) = s(a)/out(a) over
    its losers, minus the winner's own share when it also lost there. Nodes
    without out-edges spread their score evenly over all nodes. Iterates
    until no score moves by more than ``tolerance`` relative to itself.
    Returns (node, score).
    """
    parts = int(outcomes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hubs and nodes are numbered, so that every round moves numbers, not names.
    same_hub = Window.partitionBy(hub)
    flags = (
        outcomes.select(node, hub, "lost", "won")
        .repartition(hub)
        .groupBy(hub, node)
        .agg(F.max("lost").alias("lost"), F.max("won").alias("won"))
        .withColumn("place", F.monotonically_increasing_id())
        .select(
            F.col(node).alias("name"),
            F.when(F.col(hub).isNotNull(), F.min("place").over(same_hub)).alias("hub"),
            "lost",
            "won",
            (F.count_if("won").over(same_hub) - F.col("won").cast("int")).alias("edges"),
        )
        .checkpoint()
    )
    linked = F.col("lost") & F.col("hub").isNotNull()
    nodes = (
        flags.groupBy("name")
        .agg(F.sum(F.when(linked, F.col("edges"))).alias("out"), F.count_if(linked & F.col("won")).alias("both"))
        .withColumn("id", F.monotonically_increasing_id())
        .checkpoint()
    )
    incidences = flags.where(F.col("hub").isNotNull()).join(nodes.select("name", "id"), "name").drop("name").checkpoint()
    count = nodes.count()
    # Losses, wins and scores stay where they are from round to round; only sums per hub and per node
    # move. Adaptive execution would forget how checkpoints are partitioned and sorted.
    with scoped_settings(outcomes.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        losses = incidences.where("lost").select("id", "hub").repartition(parts, "id").sortWithinPartitions("id").checkpoint()
        wins = incidences.where("won").select("id", "hub").repartition(parts, "hub").sortWithinPartitions("hub").checkpoint()
        state = (
            nodes.select(
                "id",
                F.lit(1.0 / count).alias("score"),
                F.when(F.col("out") > 0, 1.0 / F.col("out")).alias("inv_out"),
                "both",
            )
            .repartition(parts, "id")
            .sortWithinPartitions("id")
            .checkpoint()
        )
        dangling = state.where(F.col("inv_out").isNull()).agg(F.sum("score")).first()[0] or 0.0
        base = (1.0 - damping) / count
        share = F.col("score") * F.col("inv_out")
        for _ in range(max_iterations):
            shares = state.where(F.col("inv_out").isNotNull()).select("id", share.alias("share"))
            per_hub = losses.join(shares, "id").groupBy("hub").agg(F.sum("share").alias("hub_share"))
            inflow = wins.join(per_hub, "hub").groupBy("id").agg(F.sum("hub_share").alias("inflow"))
            received = F.coalesce("inflow", F.lit(0.0)) - F.coalesce(F.col("both") * share, F.lit(0.0))
            state = (
                state.join(inflow, "id", "left")
                .withColumn("new_score", F.lit(base) + F.lit(damping) * (received + F.lit(dangling / count)))
                .select(
                    "id",
                    F.col("new_score").alias("score"),
                    "inv_out",
                    "both",
                    (F.abs(F.col("new_score") - F.col("score")) / F.col("new_score")).alias("moved"),
                )
                .checkpoint()
            )
            moved, dangling = state.agg(
                F.max("moved"), F.sum(F.when(F.col("inv_out").isNull(), F.col("score")))
            ).first()
            dangling = dangling or 0.0
            state = state.drop("moved")
            if moved is not None and moved < tolerance:
                return state.join(nodes, "id").select(F.col("name").alias(node), "score")
        raise RuntimeError(f"scores did not converge in {max_iterations} iterations")
