"""Tests for persisted output after reruns, late-arriving data and interrupted jobs."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall import Inputs, Period
from footfall.plans.audiences import purge, weekly
from footfall.plans.audiences.feeds import (
    apply_delivery,
    audience_feed_upsert,
    totals_table,
)
from footfall.plans.campaigns import dwell
from footfall.plans.traffic.bounce import bounce_rate_daily, correct_bounce_report
from footfall.plans.traffic.visitors import (
    history_table,
    merge_visits,
    visit_history_upsert,
    visitor_recency_segments,
)
from footfall.rules import FRONT_PAGE, NEWS
from footfall.sources import files
from footfall.sources.legacy_csv import IncompleteFeedError
from footfall.sources.versions import LatestVersion, VersionedTable
from tests.compare import assert_same_rows, collect_tuples
from tests.faults import stopped_at
from tests.rows import (
    make_df,
    make_inputs,
    taxonomy_leaf,
    read_rows,
    score,
    service_event,
    view,
)

DAYS = ("2023-06-19", "2023-06-20", "2023-06-21")


def list_part_files(path: Path) -> set[Path]:
    return set(path.rglob("part-*"))


def read_stored_bounces(spark, path: Path) -> list[tuple]:
    return collect_tuples(
        spark.read.parquet(str(path)).selectExpr("day(dt)", "url", "sess_url_cnt")
    )


def test_rerun_overwrites_partitions_in_period_even_when_empty(spark, tmp_path):
    bounce_rate_daily(
        spark,
        make_inputs(spark, page_views=[view("a", "10:00:00", dt=dt) for dt in DAYS]),
        str(tmp_path),
    )
    rerun_inputs = make_inputs(
        spark, page_views=[view("a", "10:00:00", "news", dt=dt) for dt in DAYS[:2]]
    )
    bounce_rate_daily(
        spark,
        rerun_inputs,
        str(tmp_path),
        period=Period(date(2023, 6, 20), date(2023, 6, 21)),
    )
    assert read_stored_bounces(spark, tmp_path) == [(19, FRONT_PAGE, 1), (20, NEWS, 1)]


def test_unbounded_period_preserves_partitions_missing_from_input(spark, tmp_path):
    bounce_rate_daily(
        spark,
        make_inputs(spark, page_views=[view("a", "10:00:00", dt=dt) for dt in DAYS]),
        str(tmp_path),
    )
    rerun_inputs = make_inputs(
        spark,
        page_views=[
            view(None, "10:00:00", dt=DAYS[1]),
            view("a", "10:00:00", "news", dt=DAYS[2]),
        ],
    )
    bounce_rate_daily(spark, rerun_inputs, str(tmp_path))
    assert read_stored_bounces(spark, tmp_path) == [(19, FRONT_PAGE, 1), (21, NEWS, 1)]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (bounce_rate_daily, ["url"]),
        (dwell.campaign_dwell_daily, ["utm_source", "utm_medium"]),
    ],
)
def test_report_rows_are_sorted_within_partitions(
    spark, medium_tables, tmp_path, job, order
):
    job(spark, medium_tables, str(tmp_path))
    assert len(list(tmp_path.glob("dt=*"))) == 14
    for partition_dir in tmp_path.glob("dt=*"):
        rows = [
            tuple(row.values())
            for file in sorted(list_part_files(partition_dir))
            for row in pq.read_table(file, columns=order).to_pylist()
        ]
        assert rows == sorted(rows)


def test_correction_rewrites_only_partitions_with_new_late_rows(spark, tmp_path):
    on_time_views = [view("a", "10:00:00", dt=dt) for dt in DAYS]
    bounce_rate_daily(
        spark, make_inputs(spark, page_views=on_time_views), str(tmp_path)
    )
    unaffected_files = list_part_files(tmp_path) - list_part_files(
        tmp_path / "dt=2023-06-20"
    )

    inputs = make_inputs(
        spark,
        page_views=[
            *on_time_views,
            view("a", "09:59:00", "news", received="2023-06-21 00:00:00"),
        ],
    )
    for _ in range(2):
        correct_bounce_report(spark, inputs, str(tmp_path))
        assert read_stored_bounces(spark, tmp_path) == [
            (19, FRONT_PAGE, 1),
            (20, NEWS, 1),
            (21, FRONT_PAGE, 1),
        ]
    corrected_files = list_part_files(tmp_path)
    correct_bounce_report(
        spark, inputs, str(tmp_path), received_since=datetime(2023, 6, 21, 0, 0, 1)
    )
    assert unaffected_files < corrected_files == list_part_files(tmp_path)


def test_backfill_resumes_from_incomplete_partitions(spark, tmp_path):
    page_views = [
        view("a", time_of_day, dt=dt, tags="s/m/c")
        for dt in DAYS
        for time_of_day in ("10:00:00", "10:01:00")
    ]
    inputs = make_inputs(
        spark,
        page_views=page_views,
        visit_history=[{"zuid": "a", "last_visit": date(2023, 6, 21)}],
    )
    with stopped_at(dwell, "replace_partitions", call=2):
        dwell.campaign_dwell_backfill(spark, inputs, str(tmp_path), days_per_step=2)
    completed_files = list_part_files(tmp_path)
    assert {file.parent.name for file in completed_files} == {
        "dt=2023-06-19",
        "dt=2023-06-20",
    }

    for _ in range(2):
        report_df = dwell.campaign_dwell_backfill(spark, inputs, str(tmp_path))
        assert collect_tuples(report_df.select("dt", "user_seg")) == list(
            zip(DAYS, ["new", "active", "active"])
        )
        assert completed_files < list_part_files(tmp_path)


def test_versioned_table_ignores_uncommitted_versions_and_compacts_old_ones(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint, value string", keys=["id"], max_pending=2
    )

    def upsert(label: str, first_id: int, last_id: int) -> None:
        table.upsert(
            spark.range(first_id, last_id + 1).selectExpr("id", f"'{label}' AS value"),
            label,
        )

    assert collect_tuples(table.read()) == []
    upsert("a", 0, 2)
    with stopped_at(files, "touch"):
        upsert("b", 0, 9)
    assert collect_tuples(table.read()) == [(0, "a"), (1, "a"), (2, "a")]

    for label, first_id, last_id in [("b", 1, 3), ("c", 2, 2), ("a", 0, 9)]:
        upsert(label, first_id, last_id)
    assert collect_tuples(table.read()) == [(0, "a"), (1, "b"), (2, "c"), (3, "b")]
    assert table.superseded() == []
    with pytest.raises(ValueError, match="has upserts"):
        LatestVersion(str(tmp_path)).load(spark)

    upsert("d", 3, 4)
    assert collect_tuples(table.read()) == [
        (0, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
        (4, "d"),
    ]
    assert (len(table.in_force()), len(table.superseded())) == (1, 5)
    assert {file.parent.name for file in list_part_files(tmp_path)} == {
        "v00000006-whole-compacted"
    }
    assert table.has_applied("b")
    with pytest.raises(ValueError, match="label"):
        upsert("../e", 0, 0)


def test_compaction_preserves_versions_from_earlier_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint", keys=["id"]).upsert(
        spark.range(2), "earlier"
    )
    original_files = list_part_files(tmp_path)
    VersionedTable(
        spark, str(tmp_path), "id bigint", keys=["id"], max_pending=0
    ).upsert(spark.range(3), "later")
    assert original_files < list_part_files(tmp_path)


def test_interruption_between_history_merges_preserves_change_types(spark, tmp_path):
    initial_history = [
        {"zuid": zuid, "last_visit": date(2023, 6, 1)} for zuid in ("back", "away")
    ]
    page_views = [
        view("new", "", dt=DAYS[0]),
        view("back", "", dt=DAYS[0]),
        view("newest", "", dt=DAYS[1]),
    ]
    inputs = make_inputs(spark, visit_history=initial_history, page_views=page_views)
    with stopped_at(files, "touch", call=3):
        visit_history_upsert(spark, inputs, str(tmp_path))
    assert history_table(spark, str(tmp_path)).read().count() == 3

    changes = dict(
        collect_tuples(
            visit_history_upsert(spark, inputs, str(tmp_path)).select("zuid", "change")
        )
    )
    assert changes == {
        "away": "kept",
        "back": "updated",
        "new": "inserted",
        "newest": "inserted",
    }
    assert collect_tuples(
        visit_history_upsert(spark, inputs, str(tmp_path)).select("change").distinct()
    ) == [("kept",)]


def test_history_is_independent_of_merge_order_and_readable_by_reports(spark, tmp_path):
    initial_history = [
        {"zuid": "expires", "last_visit": date(2023, 2, 27)},
        {"zuid": "stays", "last_visit": date(2023, 2, 28)},
    ]
    inputs = make_inputs(
        spark,
        visit_history=initial_history,
        page_views=[view("new", "", dt="2023-08-31")],
    )
    history = history_table(spark, str(tmp_path))
    with stopped_at(files, "touch", call=2):
        visit_history_upsert(spark, inputs, str(tmp_path))
    assert_same_rows(history.read(), make_df(spark, "visit_history", initial_history))

    changes_df = visit_history_upsert(spark, inputs, str(tmp_path))
    assert collect_tuples(changes_df) == [
        ("new", date(2023, 8, 31), "inserted"),
        ("stays", date(2023, 2, 28), "kept"),
    ]
    merge_visits(
        history,
        make_df(
            spark,
            "page_views",
            [view(zuid, "", dt="2023-01-01") for zuid in ("new", "long gone")],
        ),
    )
    assert_same_rows(history.read(), changes_df.drop("change"))

    next_day_df = make_df(
        spark,
        "page_views",
        [view(zuid, "", dt="2023-09-01") for zuid in ("new", "stays", "expires")],
    )
    segments_df = visitor_recency_segments(
        spark,
        Inputs(page_views=next_day_df, visit_history=LatestVersion(str(tmp_path))),
    )
    assert collect_tuples(segments_df.select("user_seg", "visitors")) == [
        ("active", 1),
        ("new", 1),
        ("return", 1),
    ]


def test_feed_delivery_is_applied_exactly_once(spark, tmp_path):
    feed_a = [score("both", "01", 1, None, 1), score("a", "01"), score(None, "01")]
    feed_b = [score("both", "01", 2, 3, "0.5"), score("b", "01"), score("b", None)]
    inputs = make_inputs(spark, score_feed_a=feed_a, score_feed_b=feed_b)
    output_path = str(tmp_path)
    with stopped_at(files, "touch", call=2):
        audience_feed_upsert(spark, inputs, output_path)
    assert collect_tuples(
        totals_table(spark, output_path).read().select("uida", "pageview")
    ) == [("a", 1), ("both", 1)]

    apply_delivery(make_df(spark, "score_feed_b", feed_b), "feed-b", output_path)
    assert collect_tuples(audience_feed_upsert(spark, inputs, output_path)) == [
        ("a", "01", 1, 1, 10.0, 2, "kept"),
        ("b", "01", 1, 1, 10.0, 2, "inserted"),
        ("both", "01", 3, 3, 1.5, 6, "updated"),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{output_path}/set_aside").select("delivery", "uida")
    ) == [("feed-a", None), ("feed-b", "b")]


def test_weekly_pipeline_resumes_and_rejects_incomplete_feed(spark, tmp_path):
    tables = {
        "service_activity": [service_event("u", "X")],
        "taxonomy": [taxonomy_leaf("01", "X", 1)],
        "score_feed_b": [score("v", "01")],
    }
    inputs = make_inputs(spark, **tables)
    output_path = str(tmp_path)
    with stopped_at(weekly, "publish_dated"):
        weekly.logs_to_audience_tiers(spark, inputs, output_path)

    success_marker = tmp_path / "scores" / "date=2023-06-26" / "_SUCCESS"
    success_marker.unlink()
    with pytest.raises(IncompleteFeedError):
        weekly.logs_to_audience_tiers(spark, inputs, output_path)
    success_marker.touch()

    with stopped_at(weekly, "publish_dated", call=2):
        weekly.logs_to_audience_tiers(spark, inputs, output_path)
    completed_files = list_part_files(tmp_path)
    assert collect_tuples(
        weekly.logs_to_audience_tiers(spark, inputs, output_path)
    ) == [("2023-06-26", "01", 1, "X", 2, 2)]
    assert (
        list_part_files(tmp_path) - list_part_files(tmp_path / "tiers")
        == completed_files
    )

    tables["service_activity"] += [
        service_event(user, "X", dt="2023-06-27") for user in ("u", "w")
    ]
    assert collect_tuples(
        weekly.logs_to_audience_tiers(spark, make_inputs(spark, **tables), output_path)
    ) == [("2023-07-03", "01", 1, "X", 3, 2)]


def test_weekly_pipeline_rerun_applies_new_exclusions(spark, tmp_path):
    tables = {
        "service_activity": [service_event(user, "X") for user in "uvw"],
        "taxonomy": [taxonomy_leaf("01", "X", 1)],
    }
    for excluded_users, expected_count in [([], 3), ([{"uida": "v"}], 2)]:
        tiers_df = weekly.logs_to_audience_tiers(
            spark,
            make_inputs(spark, **tables, excluded_users=excluded_users),
            str(tmp_path),
        )
        assert collect_tuples(tiers_df.select("users")) == [(expected_count,)]


def read_user_ids_from_files(path: Path) -> set[str | None]:
    return {
        user
        for file in list_part_files(path)
        for user in pq.read_table(file)["uida"].to_pylist()
    }


def test_purge_removes_only_excluded_users(spark, awkward_tables, tmp_path):
    excluded_users = {
        row["uida"] for row in read_rows(awkward_tables, "excluded_users")
    } - {None}
    expected = []
    for table in sorted(purge.ACCOUNT_TABLES):
        users = [row["uida"] for row in read_rows(awkward_tables, table)]
        removed = [user for user in users if user in excluded_users]
        expected.append(
            (
                table,
                len(users),
                len(removed),
                len(users) - len(removed),
                len(set(removed)),
            )
        )
    assert sum(row[2] for row in expected) > 0

    with stopped_at(files, "touch", call=2):
        purge.excluded_user_purge(spark, awkward_tables, str(tmp_path))
    assert (
        collect_tuples(purge.excluded_user_purge(spark, awkward_tables, str(tmp_path)))
        == expected
    )
    assert not any(
        read_user_ids_from_files(tmp_path / table) & excluded_users
        for table in purge.ACCOUNT_TABLES
    )
    rerun_df = purge.excluded_user_purge(spark, awkward_tables, str(tmp_path))
    assert collect_tuples(rerun_df) == [
        (table, remaining, 0, remaining, 0) for table, _, _, remaining, _ in expected
    ]


def make_excluded_users_df(spark, users: str):
    return make_df(spark, "excluded_users", [{"uida": user} for user in users])


def test_purge_recovers_from_interrupted_rewrite_without_data_loss(spark, tmp_path):
    make_excluded_users_df(spark, "abcd").write.parquet(str(tmp_path / "rows"))
    with stopped_at(files, "touch", call=2):
        purge.purge_table(spark, str(tmp_path), make_excluded_users_df(spark, "a"))
    # Simulate a partially completed rewrite.
    make_excluded_users_df(spark, "b").write.mode("overwrite").parquet(
        str(tmp_path / "rows")
    )

    assert purge.purge_table(
        spark, str(tmp_path), make_excluded_users_df(spark, "ab")
    ) == (3, 1, 2, 1)
    assert collect_tuples(spark.read.parquet(str(tmp_path / "rows"))) == [
        ("c",),
        ("d",),
    ]
    assert read_user_ids_from_files(tmp_path) == {"c", "d"}


def test_purge_leaves_table_unchanged_when_validation_fails(
    spark, tmp_path, monkeypatch
):
    make_excluded_users_df(spark, "ab").write.parquet(str(tmp_path / "rows"))
    original_files = list_part_files(tmp_path / "rows")
    monkeypatch.setattr(purge, "exclude_users", lambda df, excluded_df: df.limit(0))
    with pytest.raises(purge.PurgeError):
        purge.purge_table(spark, str(tmp_path), make_excluded_users_df(spark, "a"))
    assert list_part_files(tmp_path / "rows") == original_files
