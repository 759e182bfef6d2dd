"""PageRank over a weighted graph, computed with iterative joins."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.rows import repartition_for_compute
from footfall.sources.scratch import IterationCheckpointer, materialize

_logger = logging.getLogger(__name__)

_STEPS_PER_CHECK = 6


def _join_keys(hubs: DataFrame | None) -> list[str]:
    return ["origin"] if hubs is None else ["origin", "part"]


def _propagate_weights(
    inflow: DataFrame, links: DataFrame, hubs: DataFrame | None
) -> DataFrame:
    """Run one PageRank iteration. A node's weight is 1 (the teleport term) plus its ``inflow`` from incoming links."""
    source_nodes = inflow.withColumnRenamed("node", "origin")
    if hubs is not None:
        salts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        source_nodes = source_nodes.join(hubs, "origin", "left").select(
            "origin", "inflow", F.explode(salts).alias("part")
        )
    # Each iteration outputs weights partitioned by node, so a hash join avoids reshuffling, sorting or broadcasting them.
    contribution = (1 + F.coalesce("inflow", F.lit(0.0))) * F.col("share")
    return (
        links.join(source_nodes.hint("shuffle_hash"), _join_keys(hubs), "left")
        .groupBy(F.col("target").alias("node"))
        .agg(F.sum(contribution).alias("inflow"))
    )


def _iterate_until_converged(
    nodes: DataFrame,
    links: DataFrame,
    hubs: DataFrame | None,
    damping: float,
    tolerance: float,
) -> DataFrame:
    teleport_prob = F.when(F.col("weight_out") > 0, 1 - damping).otherwise(1.0)
    state = nodes.select(
        "node", teleport_prob.alias("jump_chance"), F.lit(1.0).alias("weight")
    )
    scale, checkpointer = 1.0, IterationCheckpointer()
    while True:
        state = state.withColumn("previous", F.col("weight") * scale)
        inflow = state.select("node", (F.col("previous") - 1).alias("inflow"))
        for _ in range(_STEPS_PER_CHECK):
            inflow = _propagate_weights(inflow, links, hubs)
        weight = 1 + F.coalesce("inflow", F.lit(0.0))
        state = checkpointer.advance(
            state.join(inflow.hint("shuffle_hash"), "node", "left")
            .withColumn("weight", weight)
            .drop("inflow")
        )
        total_weight, scale, max_change = state.agg(
            F.sum("weight"),
            F.count("*") / F.sum(F.col("weight") * F.col("jump_chance")),
            F.max(F.abs(1 - F.col("previous") / F.col("weight"))),
        ).first()
        _logger.info("PageRank weights changed by at most %s", max_change)
        if max_change is None or max_change <= tolerance:
            return nodes.join(
                state.select(
                    "node", (F.col("weight") / total_weight).alias("importance")
                ),
                "node",
            )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    links_per_part: int = 1_000_000,
) -> DataFrame:
    """Add each node's PageRank as ``importance``: its stationary probability in a random walk with teleportation.

    Args:
        nodes: A materialized table with a unique integer ``node`` and its ``weight_out``, which is 0 for dangling nodes.
        edges: A table with ``origin``, ``target`` and ``weight`` columns.
        damping: The probability of following a link, in [0, 1). Dangling nodes always teleport.
        tolerance: Stop when no node's weight changes by more than this fraction between convergence checks.
        links_per_part: A hub with more outgoing links than this has its join key salted to reduce skew.

    Weights are checkpointed every few iterations to truncate the lineage. They are then rescaled to balance outgoing
    and incoming teleport mass, which avoids a global sum in every iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            f"The walk only settles for a damping from 0 to below 1, not {damping}"
        )

    num_salts = F.ceil(F.count("*") / links_per_part)
    origin_stats = materialize(
        edges.groupBy("origin").agg(
            F.sum("weight").alias("total"), num_salts.alias("parts")
        )
    )
    links = materialize(
        edges.join(origin_stats, "origin").select(
            "origin",
            "target",
            F.pmod(F.xxhash64("target"), "parts").alias("part"),
            (damping * F.col("weight") / F.col("total")).alias("share"),
        )
    )
    hubs = origin_stats.where(F.col("parts") > 1).select("origin", "parts")
    hubs = None if hubs.isEmpty() else hubs

    # Cache links partitioned by join key so they are shuffled once. Lost partitions are reread from the materialized table.
    links = repartition_for_compute(links, *_join_keys(hubs)).persist()
    try:
        return _iterate_until_converged(nodes, links, hubs, damping, tolerance)
    finally:
        links.unpersist()
