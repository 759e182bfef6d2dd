"""Tests for the CLI and configuration loading."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.cli import JOBS, build_parser, run
from footfall.config import load_config
from footfall.rules import FRONT_PAGE, DEFAULT_INTEREST_RULES, DEFAULT_TRAFFIC_RULES
from tests.compare import collect_tuples
from tests.rows import (
    make_arrow_table,
    taxonomy_leaf,
    service_event,
    view,
    write_tables,
)

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def footfall(spark):
    """Return a function that runs the CLI with the test SparkSession."""
    return lambda *args: run(spark, build_parser().parse_args(list(map(str, args))))


def test_example_config_matches_defaults(monkeypatch):
    # Dummy password for this test.
    monkeypatch.setenv("SHOP_DB_PASSWORD", "not-a-real-password")
    monkeypatch.setenv("FEED_B_DAY", "2023-07-02")
    config = load_config(REPO_ROOT / "examples" / "portal.toml")
    assert (config.traffic, config.interest) == (
        DEFAULT_TRAFFIC_RULES,
        DEFAULT_INTEREST_RULES,
    )
    assert config.sources["score_feed_b"].path.endswith("article_scores_20230702.csv")
    assert (
        config.sources["shopping_logs"].properties["password"] == "not-a-real-password"
    )
    assert "not-a-real-password" not in repr(config)


@pytest.mark.parametrize(
    "text",
    [
        "foldr = 'x'",
        "folder = '${NOT_SET}'",
        "[traffic]\ntimeout = 5",
        "[sources.taxonomy]\nkind = 'excel'",
    ],
)
def test_invalid_setting_raises(tmp_path, text):
    (tmp_path / "config.toml").write_text(text)
    with pytest.raises(ValueError, match="config.toml"):
        load_config(tmp_path / "config.toml")


def test_job_receives_period_options_and_rules(spark, footfall, tmp_path):
    views = [
        view("a", "10:00:00", dt=dt, device=device)
        for dt in ("2023-06-19", "2023-06-20")
        for device in ("mobile", "tablet")
    ]
    folder = write_tables(tmp_path / "tables", page_views=views)
    config_path = tmp_path / "config.toml"
    config_path.write_text(
        f"folder = '{folder}'\n[traffic]\nsites = [{{ site = 'home', hosts = ['{FRONT_PAGE}'] }}]"
    )

    footfall(
        "bounce_rate_daily",
        "--config",
        config_path,
        "--output",
        tmp_path / "out",
        "--start",
        "2023-06-20",
        "--no-merge-devices",
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        ("home", 2, 2, 100.0, date(2023, 6, 20))
    ]


def test_result_is_printed_or_written_to_new_folder(spark, footfall, tmp_path, capsys):
    folder = write_tables(
        tmp_path / "tables",
        service_activity=[service_event("u", "X", 1), service_event("v", "X", 8)],
        taxonomy=[taxonomy_leaf("01", "X", 1)],
    )
    footfall("interest_scores_weekly", "--inputs", folder, "--scorer", "share_of_peak")
    assert "12.5" in capsys.readouterr().out
    footfall("interest_signals", "--inputs", folder, "--output", tmp_path / "out")
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out")).select("uida", "ck")
    ) == [("u", 1), ("v", 8)]


def test_loader_error_names_missing_source(footfall):
    with pytest.raises(ValueError, match=r"\[sources.taxonomy\]"):
        footfall("load_taxonomy")


def test_stream_ingests_new_files_incrementally(spark, footfall, tmp_path):
    landing_dir = tmp_path / "page_views"
    landing_dir.mkdir()
    for i, time_of_day in enumerate(["10:00:00", "10:10:00"]):
        pq.write_table(
            make_arrow_table("page_views", [view("a", time_of_day)]),
            landing_dir / f"{i}.parquet",
        )
        footfall(
            "follow_page_views",
            "--keep",
            "sessions",
            "--landing",
            tmp_path,
            "--output",
            tmp_path / "out",
        )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out" / "sessions")).select("zuid", "views")
    ) == [("a", 2)]


def test_every_job_is_listed_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = (REPO_ROOT / "README.md").read_text()
    assert [
        job.__name__
        for job in JOBS
        if job.__name__ not in help_text or f"`{job.__name__}`" not in readme
    ] == []


def test_run_date_accepts_today():
    assert (
        build_parser()
        .parse_args(["campaign_dwell_daily", "--run-date", "today"])
        .run_date
        == date.today()
    )
