"""Tests for audience ranking, tiers, exports and user similarity."""

import csv
import random
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from footfall.operators.similarity import find_similar_users
from footfall.plans.audiences.overlap import approx_similar_users
from footfall.plans.audiences.plain_sql import AUDIENCE_MEMBERS, tier_changes_sql
from footfall.plans.audiences.ranking import (
    audience_export,
    audience_ranking,
    audience_segment_sizes,
    audience_tier_changes,
)
from footfall.sources.legacy_csv import FeedCsv
from footfall.sources.versions import VersionedFolder
from tests.compare import assert_same_rows, run_sql, collect_sql_rows, collect_tuples
from tests.rows import make_inputs, taxonomy_leaf, score

FEED = [
    score("u1", "01", 3, 1, 115),
    score("u2", "01", 2, 2, 19),
    score("u3", "01", 1, 1, 5),
    score("u4", "01", 1, None, -10),
    score("u5", "01", 1, 0, 250),
    score("u6", None, 9, 9, "n/a"),
]


def test_ranking_by_activity_then_score(spark):
    ranking = audience_ranking(
        spark, make_inputs(spark, score_feed_a=FEED), tier_size=2
    )
    assert collect_tuples(
        ranking.select(
            "uida", "pvck", "rank", "rank_group", "score_scaling", "quantile"
        )
    ) == [
        ("u1", 4, 0, 1, 57, 1),
        ("u2", 4, 1, 1, 10, 4),
        ("u3", 2, 2, 2, 2, 5),
        ("u4", None, 3, 2, -5, 1),
        ("u5", 1, 0, -1, 125, 1),
        ("u6", 18, None, None, None, 1),
    ]


def test_equal_decimal_scores_tie(spark):
    inputs = make_inputs(
        spark,
        score_feed_a=[score("a", "01", 2, 2, "0.3"), score("b", "01", 1, 1, "0.1")],
        score_feed_b=[score("b", "01", 1, 1, "0.2")],
    )
    assert collect_tuples(audience_ranking(spark, inputs).select("uida", "rank")) == [
        ("a", 0),
        ("b", 1),
    ]


def test_ranking_and_tier_sizes_are_partitioned_by_date(spark, tmp_path):
    inputs = make_inputs(
        spark, score_feed_a=FEED, taxonomy=[taxonomy_leaf("01", "X", 1)]
    )
    for day, tier_size in [
        (date(2023, 7, 3), 1),
        (date(2023, 7, 10), 4),
        (date(2023, 7, 3), 3),
    ]:
        audience_segment_sizes(
            spark, inputs, str(tmp_path), output_date=day, tier_size=tier_size
        )

    sizes = spark.read.parquet(str(tmp_path / "segment_sizes")).selectExpr(
        "day(dt)", "rank_group", "count"
    )
    assert collect_tuples(sizes) == [
        (3, -1, 1),
        (3, 1, 3),
        (3, 2, 1),
        (10, -1, 1),
        (10, 1, 4),
    ]
    assert spark.read.parquet(str(tmp_path / "ranking")).count() == 2 * len(FEED)


def test_tier_changes_with_small_tiers(spark, awkward_tables):
    expected = run_sql(awkward_tables, tier_changes_sql(3))
    assert {"added", "activated", "up", "down"} <= set(expected["change"].to_pylist())
    assert_same_rows(
        audience_tier_changes(spark, awkward_tables, tier_size=3), expected
    )


def read_csv_records(folder: Path) -> list[dict]:
    return [
        record
        for file in sorted(folder.glob("*.csv"))
        for record in csv.DictReader(file.read_text().splitlines())
    ]


def test_export_has_contiguous_positions_and_replaces_previous_export(spark, tmp_path):
    taxonomy = [taxonomy_leaf("01", "X", 1), taxonomy_leaf("02", "Y", 2)]
    audience_export(
        spark,
        make_inputs(spark, score_feed_a=[score("old", "02")], taxonomy=taxonomy),
        str(tmp_path),
    )
    inputs = make_inputs(
        spark,
        score_feed_a=FEED,
        taxonomy=taxonomy,
        excluded_users=[{"uida": "u1"}, {"uida": None}],
    )
    audience_export(spark, inputs, str(tmp_path), top=2)

    export_dir = Path(VersionedFolder(spark, str(tmp_path)).latest())
    assert [folder.name for folder in export_dir.glob("audiences/audience=*")] == [
        "audience=01"
    ]
    exported = read_csv_records(export_dir / "audiences" / "audience=01")
    assert [(row["code"], row["position"], row["uida"]) for row in exported] == [
        ("01", "1", "u2"),
        ("01", "2", "u3"),
    ]
    assert read_csv_records(export_dir / "manifest") == [{"code": "01", "rows": "2"}]


def test_writing_ranking_requires_output_date_or_dated_feed(spark, tmp_path):
    inputs = make_inputs(spark, score_feed_a=[score("u", "01")])
    with pytest.raises(ValueError, match="give output_date"):
        audience_segment_sizes(spark, inputs, str(tmp_path))
    assert list(tmp_path.iterdir()) == []

    dated_feed = FeedCsv(str(tmp_path / "a_{dt}.csv"), date(2024, 2, 5))
    Path(dated_feed.path).write_text("uida,code,scoring\nu,01,5\n")
    ranking = audience_ranking(
        spark, inputs, str(tmp_path / "ranking"), score_feed_a=dated_feed
    )
    assert collect_tuples(ranking.select("dt")) == [("2024-02-05",)]


def validate_and_compute_recall(rows, baskets, max_neighbours, min_jaccard) -> float:
    """Validate each similar-user pair and return recall, with expected matches capped at ``max_neighbours`` per user."""

    def jaccard(user: str, other: str) -> float:
        return len(baskets[user] & baskets[other]) / len(baskets[user] | baskets[other])

    assert len({(user, other) for user, other, _ in rows}) == len(rows)
    assert all(
        user != other and value == jaccard(user, other) >= min_jaccard
        for user, other, value in rows
    )
    neighbour_counts = Counter(
        user
        for user in baskets
        for other in baskets
        if user != other and jaccard(user, other) >= min_jaccard
    )
    expected_counts = Counter(
        {user: min(max_neighbours, count) for user, count in neighbour_counts.items()}
    )
    assert Counter(user for user, _, _ in rows) <= expected_counts
    return len(rows) / expected_counts.total()


def test_similar_users_recall_against_brute_force(spark, medium_tables, empty_tables):
    baskets = defaultdict(set)
    for member in collect_sql_rows(medium_tables, AUDIENCE_MEMBERS):
        baskets[member["uida"]].add(member["code"])
    eligible = {user: codes for user, codes in baskets.items() if len(codes) >= 3}
    assert (
        validate_and_compute_recall(
            collect_tuples(approx_similar_users(spark, medium_tables)), eligible, 5, 0.5
        )
        > 0.995
    )
    assert collect_tuples(approx_similar_users(spark, empty_tables)) == []


@pytest.mark.parametrize("min_jaccard", [0.5, 0.7])
def test_full_recall_with_identical_and_large_baskets(spark, min_jaccard):
    rng = random.Random(3)
    codes = [f"{n:03}" for n in range(90)]
    baskets = {f"twin{n}": set(codes[:4]) for n in range(150)}
    for cluster in range(70):
        base_codes = rng.sample(codes, rng.choice([3, 5, 8, 11, 14, 60]))
        for member in range(rng.randrange(1, 7)):
            baskets[f"{cluster}-{member}"] = set(
                rng.sample(base_codes, len(base_codes) * 4 // 5)
                + rng.sample(codes[:6], 1)
            )

    baskets_df = spark.createDataFrame(
        pa.table(
            {
                "uida": list(baskets),
                "codes": [sorted(basket) for basket in baskets.values()],
            }
        )
    )
    rows = collect_tuples(find_similar_users(baskets_df, 3, min_jaccard))
    assert validate_and_compute_recall(rows, baskets, 3, min_jaccard) == 1
