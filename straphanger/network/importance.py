"""Weighted PageRank of stations in the passenger flow graph.

When both teleportation and dangling nodes distribute their score uniformly, PageRank is the
solution of ``score = 1 + damping * inflow``, normalised to sum to 1. Trips are aggregated into an
edge table once, and each iteration is a join with that table followed by a sum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straphanger.functions.arrays import following
from straphanger.operators.entries import explode_entries
from straphanger.scratch import materialise, scratch_space

# Iterations that run as one job, before the scores are checkpointed and convergence is tested.
ITERATIONS_PER_CHECKPOINT = 10


def _compute_station_flows(trips: DataFrame) -> DataFrame:
    """Sum passengers from each ``station`` to each next stop. Every station has at least one row."""
    entries = explode_entries(
        trips,
        "stop",
        target=following(F.col("stops.stop")),
        load=following(F.col("stops.load")),
    )
    segment_load = F.when(F.col("stop") != F.col("target"), F.col("load"))
    return (
        entries.filter(F.col("stop").isNotNull())
        .groupBy(F.col("stop").alias("station"), "target")
        .agg(F.sum(segment_load).alias("weight"))
    )


def _compute_transition_weights(flows: DataFrame) -> DataFrame:
    """Compute the ``share`` of a station's outflow that goes to each ``target``.

    Every station also gets a zero-weight self-loop, so stations without inflow are still scored.
    """
    outflows = flows.groupBy("station").agg(F.sum("weight").alias("outflow"))
    share = (F.col("weight") / F.col("outflow")).alias("share")
    edges = flows.filter(F.col("weight") > 0).join(outflows, "station")
    self_loops = outflows.select("station", "station", F.lit(0.0))
    return edges.select("station", "target", share).union(self_loops)


def compute_station_importance(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each station's PageRank ``score``, to a total error within ``tolerance``."""
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    updated_score = (1 + damping * F.sum(F.col("share") * F.col("score"))).alias(
        "score"
    )
    # Scores never decrease, and each checkpoint adds at most this fraction of the previous increase.
    decay = damping**ITERATIONS_PER_CHECKPOINT
    with scratch_space(trips.sparkSession) as scratch:
        edges = scratch.save(
            _compute_transition_weights(scratch.save(_compute_station_flows(trips)))
        )
        scores, total = (
            edges.select("station", F.lit(0.0).alias("score")).distinct(),
            0.0,
        )
        while True:
            for _ in range(ITERATIONS_PER_CHECKPOINT):
                contributions = scores.join(edges, "station")
                scores = contributions.groupBy(F.col("target").alias("station")).agg(
                    updated_score
                )
            scores, previous_total = scratch.save(scores), total
            total = scores.agg(F.sum("score")).first()[0] or 0.0
            if (total - previous_total) * decay / (1 - decay) <= tolerance * total:
                return materialise(scores.withColumn("score", F.col("score") / total))
