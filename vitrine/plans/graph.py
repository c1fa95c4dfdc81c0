"""PageRank over the site's navigation graph.

Nodes are pages, edges are consecutive page moves within sessions weighted by
their count. The events are read once, to count the moves; all else follows from
the stored counts. Ranks are iterated as DataFrame joins of the edge list with the
current ranks; the edge list is cached, and each iteration's rank table is
checkpointed to the shared checkpoint folder, so the plan never grows with
the iteration count and a lost executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.staging import materialize
from vitrine.plans.behaviour import transitions

DAMPING = 0.85


def navigation_graph(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes: uri, edges: src, dst, weight) from cleaned events in known sessions."""
    moves = materialize(transitions(clean, "uri").groupBy("uri", "next1_uri")
                        .agg(F.count(F.lit(1)).alias("weight")))
    edges = moves.filter(F.col("next1_uri").isNotNull()).select(
        F.col("uri").alias("src"), F.col("next1_uri").alias("dst"), "weight")
    return moves.select("uri").distinct(), edges


def page_rank(clean: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10,
              check_every: int = 10, max_iterations: int = 500) -> DataFrame:
    """uri, rank, out_transitions, in_transitions; ranks sum to 1.

    Dangling pages (no out-edges) spread their rank evenly over all pages.
    Iteration stops when no rank moved by more than ``tolerance`` relative to
    itself in the last step, and raises if that takes over ``max_iterations``; with damping 0.85 that is well inside 1e-6 of
    the fixed point.
    """
    nodes, edges = navigation_graph(clean)
    nodes = nodes.persist()
    n = nodes.count()
    if n == 0:
        return clean.sparkSession.createDataFrame(
            [], "uri string, rank double, out_transitions bigint, in_transitions bigint")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    probs = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
             .repartition("src").persist())
    dangling = nodes.join(out_w.withColumnRenamed("src", "uri"), "uri", "left_anti").persist()
    rank = nodes.select("uri", F.lit(1.0 / n).alias("rank")).checkpoint()
    for i in range(1, max_iterations + 1):
        lost = dangling.join(rank, "uri").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = (probs.join(rank.withColumnRenamed("uri", "src"), "src")
                .groupBy(F.col("dst").alias("uri")).agg(F.sum(F.col("p") * F.col("rank"))
                                                         .alias("inflow")))
        new = nodes.join(flow, "uri", "left").select(
            "uri", (F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + lost / F.lit(n)))
            .alias("rank"))
        new = new.checkpoint()
        if i % check_every == 0 or i == max_iterations:
            moved = (new.join(rank.withColumnRenamed("rank", "old"), "uri")
                     .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0])
            rank = new
            if moved is not None and moved <= tolerance:
                break
        else:
            rank = new
    else:
        raise RuntimeError(f"ranks still move by more than {tolerance} after {max_iterations} iterations")
    for frame in (nodes, probs, dangling):
        frame.unpersist()
    degree_out = out_w.select(F.col("src").alias("uri"), F.col("out_weight").alias("out_transitions"))
    degree_in = edges.groupBy(F.col("dst").alias("uri")).agg(
        F.sum("weight").alias("in_transitions"))
    return (rank.join(degree_out, "uri", "left").join(degree_in, "uri", "left")
            .select("uri", "rank",
                    F.coalesce("out_transitions", F.lit(0)).cast("bigint").alias("out_transitions"),
                    F.coalesce("in_transitions", F.lit(0)).cast("bigint").alias("in_transitions")))
