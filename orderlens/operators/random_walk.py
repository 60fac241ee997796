"""Stationary scores of a damped random walk over a weighted directed graph.

score_b = (1 - d) / N + d * (sum over a of score_a * P(a -> b) + dangling / N)

where P(a -> b) is a's link weight to b over its total out-weight, and
``dangling`` is the total score of nodes without out-links, which spread
evenly over all N nodes. Scores sum to 1.

Because dangling nodes spread their score uniformly, exactly like the
teleport term, the scores are proportional to the fixed point of
y = (1 - d) / N + d * P^T y with dangling rows left empty; that fixed
point is iterated with joins and grouped sums in Spark, checkpointed to
the shared checkpoint folder every ``check_every`` iterations (which also
keeps the lineage short), and normalised to sum to 1 at the end. Only
one number per checkpoint (the change since the last one) reaches the
driver, to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import shared_root


def walk_scores(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                tolerance: float = 1e-10, max_iterations: int = 2000,
                check_every: int = 10) -> DataFrame:
    """Scores per node.

    ``nodes``: column ``node``. ``edges``: columns ``src``, ``dst``,
    ``weight`` (> 0) between listed nodes. Returns ``node``, ``score``.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node int, score double")

    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = (edges.join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("out")).alias("p"))
             .checkpoint())
    teleport = (1.0 - damping) / n

    scores = nodes.select("node", F.lit(1.0 / n).alias("score"))
    checked = scores
    for iteration in range(1, max_iterations + 1):
        received = (links.join(scores.select(F.col("node").alias("src"), "score"), "src")
                    .groupBy("dst").agg(F.sum(F.col("score") * F.col("p")).alias("received")))
        scores = (nodes.join(received.withColumnRenamed("dst", "node"), "node", "left")
                  .select("node", (F.lit(teleport) + damping * F.coalesce("received", F.lit(0.0)))
                          .alias("score")))
        if iteration % check_every == 0 or iteration == max_iterations:
            scores = scores.checkpoint()
            change = (scores.join(checked.withColumnRenamed("score", "before"), "node")
                      .agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0])
            checked = scores
            if change < tolerance:
                break
    else:
        raise RuntimeError(f"scores still changed by {change} after {max_iterations} iterations")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(total)).alias("score"))
