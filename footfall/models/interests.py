"""User interest models: clustering, category recommendations and lookalike audiences."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.text import is_non_empty
from footfall.models.classifier import write_evaluation_report
from footfall.operators.catalogs import LEAF_LEVELS, deduplicate_taxonomy
from footfall.operators.rows import top_n_per_group, rank_rows, repartition_for_compute
from footfall.period import ALL_DAYS, Period
from footfall.plans.interests.profiles import read_positive_signals
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import Inputs, read_table
from footfall.sources.versions import overwrite_versioned_table

# Prior strength, in users, for smoothing small-sample rates towards the overall rate.
_PRIOR_USERS = 20
_GLOBAL_PEER_GROUP = "everyone"


def _assign_clusters(users: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Fit k-means on all users, with one dimension per category, and add each user's ``cluster``."""
    num_users = users.count()
    if not num_users:
        return users.withColumn("cluster", F.lit(0))
    num_categories = users.select(F.explode("held")).distinct().count()
    stages = [
        CountVectorizer(vocabSize=num_categories, inputCol="held", outputCol="flags"),
        Normalizer(inputCol="flags", outputCol="features"),
        KMeans(k=clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster"),
    ]
    # The seed only reproduces the initial centroids if the row order is deterministic.
    model = Pipeline(stages=stages).fit(
        repartition_for_compute(users, "uida", count=num_users).sortWithinPartitions(
            "uida"
        )
    )
    return materialize(model.transform(users).select(*users.columns, "cluster"))


def interest_clusters(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
    clusters: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster users with k-means over the categories in which they have a positive signal.

    Vectors are L2-normalized, so a user's category count does not determine their cluster. ``distance`` is the squared
    distance to the centroid. Each cluster's ``size`` and per-category ``mean`` are written to ``<output>/model``.
    """
    signals = read_positive_signals(spark, inputs, period, rules).where(
        is_non_empty("uida")
    )
    users = materialize(
        signals.groupBy("uida").agg(F.collect_set("category").alias("held"))
    )
    assignments = _assign_clusters(users, clusters, seed)

    num_categories = F.size("held").cast("long").alias("categories")
    user_categories = assignments.select(
        "uida", num_categories, "cluster", F.explode("held").alias("category")
    )
    normalized_value = 1 / F.sqrt("categories")
    centroids = overwrite_versioned_table(
        user_categories.groupBy("cluster", "category")
        .agg(F.sum(normalized_value).alias("total"))
        .join(assignments.groupBy("cluster").agg(F.count("*").alias("size")), "cluster")
        .select(
            "cluster",
            "size",
            "category",
            (F.col("total") / F.col("size")).alias("mean"),
        ),
        f"{resolve_output_folder(spark, output)}/model",
    )

    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(F.col("mean") ** 2).alias("squared_length")
    )
    squared_distance = F.greatest(
        1 - 2 * F.col("dot_product") + F.col("squared_length"), F.lit(0.0)
    )
    return (
        user_categories.join(centroids, ["cluster", "category"])
        .groupBy("uida", "categories", "cluster")
        .agg(F.sum(normalized_value * F.col("mean")).alias("dot_product"))
        .join(squared_norms, "cluster")
        .select("uida", "categories", "cluster", squared_distance.alias("distance"))
    )


def _assign_peer_groups(user_categories: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Collect each user's categories (``held``) and assign a peer group (``peers``) by most frequent top-level category."""
    category_lookup = deduplicate_taxonomy(taxonomy, LEAF_LEVELS).select(
        "category", "depth1"
    )
    primary_category = F.mode("depth1", deterministic=True)
    return (
        user_categories.join(category_lookup, "category", "left")
        .groupBy("uida")
        .agg(
            F.collect_list("category").alias("held"),
            F.concat_ws(":", F.lit("top"), primary_category).alias("peers"),
        )
    )


def _rank_categories_by_popularity(users: DataFrame) -> DataFrame:
    """Rank categories by their smoothed share of users, within each peer group and globally."""
    num_users = users.count()
    group_sizes = users.groupBy("peers").agg(F.count("*").alias("size"))
    category_counts = (
        users.select("peers", F.explode("held").alias("category"))
        .groupBy("peers", "category")
        .count()
    )
    overall_rate = F.sum("count").over(Window.partitionBy("category")) / num_users

    peer_score = (F.col("count") + _PRIOR_USERS * F.col("overall")) / (
        F.col("size") + _PRIOR_USERS
    )
    # Never exceeds the category's score in a peer group where no user has it, so the global ranking is only a fallback.
    global_score = _PRIOR_USERS * F.col("overall") / (num_users + _PRIOR_USERS)
    scores = F.create_map("peers", peer_score, F.lit(_GLOBAL_PEER_GROUP), global_score)
    category_scores = (
        category_counts.withColumn("overall", overall_rate)
        .join(group_sizes, "peers")
        .select("category", F.explode(scores).alias("peers", "score"))
        .distinct()
    )
    return rank_rows(category_scores, ["peers"], [F.desc("score"), "category"]).drop(
        "group_size"
    )


def _get_candidate_categories(
    users: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Return candidate categories for each user, excluding those they already have.

    For a user with ``n`` categories, only the first ``n + top`` entries of each ranking need to be considered.
    """
    candidates = (
        users.withColumn(
            "peers", F.explode(F.array("peers", F.lit(_GLOBAL_PEER_GROUP)))
        )
        .select(
            "uida",
            "peers",
            F.explode(F.sequence(F.lit(0), F.size("held") + top - 1)).alias("rank"),
        )
        .join(rankings, ["peers", "rank"])
        .select("uida", "category", "score")
    )
    return (
        candidates.unionByName(
            users.select("uida", F.explode("held").alias("category")),
            allowMissingColumns=True,
        )
        .repartition("uida")
        .groupBy("uida", "category")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("is_held"),
        )
        .where(~F.col("is_held"))
    )


def category_recommendations(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
    top: int = 5,
) -> DataFrame:
    """Recommend the ``top`` most popular categories in each user's peer group that the user does not already have.

    Peers share the same most frequent top-level category. The latest week is held out so that the recommendations
    can be evaluated against it.
    """
    signals = read_positive_signals(spark, inputs, period, rules).where(
        is_non_empty("uida")
    )
    user_categories = materialize(
        signals.groupBy("uida", "category").agg(
            F.min("week").alias("first_week"), F.max("week").alias("last_week")
        )
    )
    held_out_week = user_categories.agg(F.max("last_week")).first()[0]
    training_data = user_categories.where(F.col("first_week") < F.lit(held_out_week))
    users = materialize(
        _assign_peer_groups(training_data, read_table(spark, inputs, "taxonomy"))
    )
    rankings = overwrite_versioned_table(
        _rank_categories_by_popularity(users),
        f"{resolve_output_folder(spark, output)}/model",
    )

    recommendations = top_n_per_group(
        _get_candidate_categories(users, rankings, top),
        ["uida"],
        [F.desc("score"), "category"],
        top,
    )
    return recommendations.select("uida", "position", "category", "score")


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _fit_lookalike_weights(
    user_features: DataFrame, seed_users: DataFrame, folds: int
) -> DataFrame:
    """Fit naive Bayes weights per ``fold``, ``department`` and ``trait``, using only users from the other folds."""
    group_keys = ["fold", "trait", "department"]
    departments = (
        seed_users.select("department")
        .distinct()
        .withColumn("fold", F.explode(F.lit(list(range(folds)))))
    )
    seed_counts = (
        user_features.join(seed_users, "uida")
        .groupBy(group_keys)
        .agg(F.count("*").alias("seeds"))
    )
    all_folds_window = Window.partitionBy("trait", "department")
    counts = materialize(
        user_features.groupBy("fold", "trait")
        .agg(F.count("*").alias("users"))
        .join(departments, "fold")
        .join(seed_counts, group_keys, "left")
        .fillna({"seeds": 0})
        .withColumns(
            {
                name: F.sum(name).over(all_folds_window) - F.col(name)
                for name in ("users", "seeds")
            }
        )
    )
    is_base = F.col("trait.is_base")
    prior = F.col("prior")
    base_rate = (F.col("seeds") + 1) / (F.col("users") + 2)
    priors = counts.where(is_base).select(
        "fold", "department", base_rate.alias("prior")
    )
    log_odds_ratio = _log_odds(
        (F.col("seeds") + _PRIOR_USERS * prior) / (F.col("users") + _PRIOR_USERS)
    ) - _log_odds(prior)
    weight = F.when(is_base, _log_odds(prior)).otherwise(log_odds_ratio)
    return counts.join(priors, ["fold", "department"]).select(
        *group_keys, weight.alias("weight")
    )


def lookalike_audiences(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    folds: int = 5,
) -> DataFrame:
    """Score how closely each user's service activity resembles that of each shop department's shoppers.

    High-scoring users who have not shopped in a department (``is_seed`` false) form its lookalike audience. Scores are
    computed out of fold to prevent target leakage from a user's own shopping. Evaluation metrics per department are
    written to ``<output>/quality``.
    """
    output = resolve_output_folder(spark, output)
    activity = read_table(spark, inputs, "service_activity", period).where(
        is_non_empty("uida")
    )
    shopping = read_table(spark, inputs, "shopping_logs", period).dropna(
        subset="accounts_category_1"
    )
    seed_users = materialize(
        shopping.select(
            "uida", F.col("accounts_category_1").alias("department")
        ).distinct()
    )

    # In addition to their categories, every user gets an intercept feature that captures the department's base rate.
    category = F.struct(F.lit(False).alias("is_base"), "category4")
    intercept = F.struct(
        F.lit(True).alias("is_base"), F.lit(None).cast("string").alias("category4")
    )
    user_features = materialize(
        activity.select("uida", F.explode(F.array(category, intercept)).alias("trait"))
        .distinct()
        .withColumn("fold", F.pmod(F.xxhash64("uida"), F.lit(folds)).cast("int"))
    )
    weights = overwrite_versioned_table(
        _fit_lookalike_weights(user_features, seed_users, folds), f"{output}/model"
    )

    predictions = materialize(
        user_features.repartition("uida")
        .join(weights, ["fold", "trait"])
        .groupBy("uida", "department")
        .agg((1 / (1 + F.exp(-F.sum("weight")))).alias("probability"))
        .join(
            seed_users.withColumn("is_seed", F.lit(True)),
            ["uida", "department"],
            "left",
        )
        .fillna({"is_seed": False})
    )
    write_evaluation_report(
        predictions,
        output,
        positives=F.col("is_seed"),
        trials=F.lit(1),
        by=["department"],
    )
    return predictions.select(
        "uida", "department", "is_seed", F.col("probability").alias("score")
    )
