"""Approximate nearest-neighbour search over users, by the Jaccard similarity of their category codes.

Popular codes make millions of users similar, so enumerating all similar pairs is infeasible. Identical baskets are
first deduplicated and keyed by their hash, ``kind``. The unique baskets are then sorted in several passes, each by a
different MinHash signature, and compared with the next few in sort order. In denser regions, adjacent baskets share
more hashes, so the work per basket is the same for every basket size and table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.rows import (
    evaluate_once,
    top_n_per_group,
    repartition_for_compute,
)
from footfall.sources.scratch import materialize


def _find_similar_baskets(
    unique_baskets: DataFrame, min_jaccard: float, num_passes: int, lookahead: int
) -> DataFrame:
    """Return similar basket pairs (``kind``, ``other``) in both directions, with their exact ``jaccard``."""
    minhashes = F.sort_array(F.transform("hashes", lambda code: F.hash("order", code)))
    band_window = Window.partitionBy(
        "order", F.hash(F.slice("minhashes", 1, 2))
    ).orderBy("minhashes", "kind")
    next_baskets = F.array(
        *(
            F.lead(F.struct("kind", "hashes"), offset).over(band_window)
            for offset in range(1, lookahead + 1)
        )
    )
    candidates = (
        repartition_for_compute(
            unique_baskets, "kind", count=unique_baskets.count() * num_passes
        )
        .select(
            "kind", F.transform("codes", lambda code: F.xxhash64(code)).alias("hashes")
        )
        .withColumn("order", F.explode(F.lit(list(range(num_passes)))))
        .withColumn("minhashes", minhashes)
        .withColumn("following", next_baskets)
        .select("kind", "hashes", F.explode("following").alias("next"))
        .dropna(subset="next")
    )
    jaccard = F.col("shared") / (
        F.size("hashes") + F.size("next.hashes") - F.col("shared")
    )
    symmetric_pairs = F.stack(F.lit(2), "kind", "next.kind", "next.kind", "kind").alias(
        "kind", "other"
    )
    return (
        evaluate_once(
            candidates, "shared", F.size(F.array_intersect("hashes", "next.hashes"))
        )
        .where(jaccard >= min_jaccard)
        .select(symmetric_pairs, jaccard.alias("jaccard"))
        .distinct()
    )


def find_similar_users(
    baskets: DataFrame,
    max_neighbours: int,
    min_jaccard: float,
    *,
    num_passes: int = 48,
    lookahead: int = 4,
) -> DataFrame:
    """Find up to ``max_neighbours`` approximate nearest neighbours for each ``uida``, with their exact ``jaccard``.

    Args:
        baskets: One row per ``uida`` with sorted, distinct ``codes``.
        num_passes: Number of MinHash sort passes. More passes improve recall.
        lookahead: Number of following baskets that each basket is compared with in a pass.
    """
    pool_size = max_neighbours + 1
    baskets = materialize(baskets)
    unique_baskets = materialize(
        top_n_per_group(baskets, ["codes"], ["uida"], pool_size)
        .groupBy("codes")
        .agg(F.collect_list("uida").alias("members"))
        .withColumn("kind", F.xxhash64("codes"))
    )
    similar_pairs = _find_similar_baskets(
        unique_baskets, min_jaccard, num_passes, lookahead
    ).union(unique_baskets.select("kind", "kind", F.lit(1.0)))

    ranked_candidates = F.sort_array(
        F.collect_list(F.struct("jaccard", "neighbour")), asc=False
    )
    candidate_pools = materialize(
        top_n_per_group(
            similar_pairs, ["kind"], [F.desc("jaccard"), "other"], pool_size
        )
        .join(
            unique_baskets.select(
                F.col("kind").alias("other"), F.explode("members").alias("neighbour")
            ),
            "other",
        )
        .groupBy("kind")
        .agg(F.slice(ranked_candidates, 1, pool_size).alias("pool"))
    )

    without_self = F.filter(
        "pool", lambda candidate: candidate["neighbour"] != F.col("uida")
    )
    user_pools = baskets.withColumn("kind", F.xxhash64("codes")).join(
        candidate_pools, "kind"
    )
    return user_pools.select(
        "uida", F.inline(F.slice(without_self, 1, max_neighbours))
    ).select("uida", "neighbour", "jaccard")
