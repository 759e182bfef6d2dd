"""Frequent route mining. A *route* is a contiguous sequence of pages within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.scratch import materialize


def _filter_frequent_routes(
    occurrences: DataFrame, min_sessions: int, *component_cols: str
) -> DataFrame:
    """Aggregate occurrences by route and ``component_cols``, keeping routes in at least ``min_sessions`` sessions."""
    route_keys = ["route", "n_pages", *component_cols]
    is_session_end = F.col("position") + F.col("n_pages") == F.col("length")
    return (
        occurrences.groupBy(*route_keys, "session")
        .agg(
            F.bool_or(F.col("position") == 0).alias("begins"),
            F.bool_or(is_session_end).alias("ends"),
        )
        .groupBy(route_keys)
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("begins").alias("entrances"),
            F.count_if("ends").alias("exits"),
        )
        .where(F.col("sessions") >= min_sessions)
    )


def find_frequent_routes(session_paths: DataFrame, min_sessions: int) -> DataFrame:
    """Find routes of two or more ``pages`` in at least ``min_sessions`` sessions, with entrance and exit counts.

    ``session_paths`` has one ``page`` per ``session`` and ``position``, plus the path ``length``. Given the frequent
    routes of up to k pages, each longer one of up to 2k is a k-page route followed by another known route, so the
    number of passes is logarithmic in the longest route. Routes are identified by hash, and page arrays are built
    only for frequent ones.
    """
    columns = ["session", "position", "length", "route", "n_pages"]

    def filter_occurrences(routes: DataFrame, occurrences: DataFrame) -> DataFrame:
        return materialize(
            occurrences.join(routes.select("route"), "route").select(columns)
        )

    unigrams = session_paths.withColumns(
        {"route": F.xxhash64("page"), "n_pages": F.lit(1)}
    )
    routes = materialize(
        _filter_frequent_routes(unigrams, min_sessions, "page")
        .withColumn("pages", F.array("page"))
        .drop("page")
    )
    occurrences, head_length = filter_occurrences(routes, unigrams), 1
    while not routes.where(F.col("n_pages") == head_length).isEmpty():
        heads = occurrences.where(F.col("n_pages") == head_length).select(
            "session", "position", F.col("route").alias("head")
        )
        tails = occurrences.withColumn(
            "position", F.col("position") - head_length
        ).withColumnRenamed("route", "tail")
        joined = heads.join(tails, ["session", "position"]).withColumn(
            "n_pages", F.col("n_pages") + head_length
        )
        candidates = materialize(joined.withColumn("route", F.xxhash64("head", "tail")))
        route_pages = routes.select("route", "pages")
        new_routes = materialize(
            _filter_frequent_routes(candidates, min_sessions, "head", "tail")
            .join(route_pages.toDF("head", "head_pages"), "head")
            .join(route_pages.toDF("tail", "tail_pages"), "tail")
            .withColumn("pages", F.concat("head_pages", "tail_pages"))
            .select(routes.columns)
        )
        routes, occurrences, head_length = (
            routes.union(new_routes),
            occurrences.union(filter_occurrences(new_routes, candidates)),
            2 * head_length,
        )
    return routes.where(F.col("n_pages") > 1).select(
        "pages", "n_pages", "sessions", "entrances", "exits"
    )
