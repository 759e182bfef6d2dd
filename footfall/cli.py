"""Command-line interface: ``footfall <job> [options]``. Options are derived from each job's function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.config import Config, load_config
from footfall.models import ads as ad_models
from footfall.models import automation
from footfall.models import interests as interest_models
from footfall.models import visitors as visitor_models
from footfall.operators.scoring import SCORERS, Scorer
from footfall.period import Period
from footfall.plans.audiences import feeds, overlap, purge, ranking, weekly
from footfall.plans.campaigns import dwell, outcomes, touches
from footfall.plans.interests import (
    ads,
    conversions,
    loads,
    matrix,
    profiles,
    scores,
    signals,
)
from footfall.plans.traffic import (
    anomalies,
    bounce,
    estimates,
    journeys,
    nightly,
    quality,
    sessions,
    visitors,
)
from footfall.rules import InterestRules, TrafficRules
from footfall.session import build_session
from footfall.sources.schemas import TABLES
from footfall.sources.tables import Inputs
from footfall.streaming import commands as live

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    quality.parsed_page_views,
    quality.clean_page_views,
    quality.page_view_validation,
    quality.heavy_visitors,
    bounce.bounce_rate_daily,
    bounce.bounce_rate_devices_apart,
    bounce.correct_bounce_report,
    bounce.bounce_rate_late_rerun,
    bounce.bounce_rate_breakdown,
    bounce.bounce_rate_trend,
    sessions.sessionize_page_views,
    sessions.sessionize_events,
    sessions.session_summaries,
    sessions.session_timeout_sweep,
    journeys.site_transitions,
    journeys.site_funnel,
    journeys.page_engagement,
    journeys.page_importance,
    journeys.frequent_visit_paths,
    anomalies.site_traffic_anomalies,
    nightly.run_traffic_night,
    nightly.nightly_traffic_run,
    visitors.visit_history_upsert,
    visitors.visitor_recency_segments,
    visitors.visitor_retention,
    estimates.approx_rolling_visitors,
    estimates.approx_session_quantiles,
    estimates.approx_top_pages,
    touches.utm_touches,
    touches.views_after_touch,
    touches.last_touch_attribution,
    touches.approx_campaign_reach,
    dwell.campaign_dwell_daily,
    dwell.campaign_dwell_backfill,
    dwell.campaign_dwell_users,
    dwell.campaign_dwell_sessions,
    dwell.campaign_dwell_single_credit,
    outcomes.campaign_bounce_rate,
    outcomes.campaign_credit_models,
    outcomes.markov_medium_attribution,
    loads.load_taxonomy,
    loads.extract_shopping_logs,
    ads.ad_dimension_load,
    ads.ad_click_losses,
    ads.ad_click_rates,
    conversions.ad_shopping_conversions,
    signals.interest_signals,
    signals.interest_event_counts,
    signals.unmapped_categories,
    matrix.interest_matrix_weekly,
    matrix.unpivot_matrices,
    scores.interest_scores_weekly,
    scores.interest_percentile_scores,
    scores.interest_peak_scores,
    scores.interest_standard_scores,
    profiles.user_top_interests,
    profiles.interest_taxonomy_rollup,
    profiles.interest_weekly_drift,
    feeds.load_score_feeds,
    feeds.audience_totals,
    feeds.audience_feed_upsert,
    feeds.score_feed_agreement,
    ranking.audience_ranking,
    ranking.audience_segment_sizes,
    ranking.audience_export,
    ranking.audience_tier_changes,
    ranking.audience_decile_profile,
    ranking.approx_audience_ranks,
    overlap.audience_overlap,
    overlap.approx_audience_overlap,
    overlap.frequent_interest_sets,
    overlap.approx_similar_users,
    overlap.audience_reach_plan,
    weekly.logs_to_audience_tiers,
    purge.excluded_user_purge,
    visitor_models.bounce_prediction,
    visitor_models.return_visit_prediction,
    automation.automated_visitor_detection,
    automation.bounce_rate_people_only,
    ad_models.ad_click_prediction,
    ad_models.campaign_category_inference,
    interest_models.interest_clusters,
    interest_models.category_recommendations,
    interest_models.lookalike_audiences,
    live.follow_page_views,
    live.follow_activity,
)


def _config_file(path: str) -> Config:
    try:
        return load_config(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _scorer(name: str) -> Scorer:
    if name not in SCORERS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(SCORERS)}")
    return SCORERS[name]


def _day(text: str) -> date:
    days_ago = {"today": 0, "yesterday": 1}
    return (
        date.today() - timedelta(days=days_ago[text])
        if text in days_ago
        else date.fromisoformat(text)
    )


def _named_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": _day, "metavar": "YYYY-MM-DD|today|yesterday"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Sequence[str]: {"type": str, "nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[tuple[str, str]]: {
        "type": _named_value,
        "nargs": "+",
        "metavar": "NAME=VALUE",
    },
    Scorer: {"type": _scorer, "metavar": "|".join(SCORERS)},
}


def _option_type(annotation: Any) -> dict[str, Any]:
    if typing.get_origin(annotation) is typing.Literal:
        return {"choices": typing.get_args(annotation)}
    return _OPTION_TYPES[
        (
            typing.get_args(annotation)[0]
            if isinstance(annotation, types.UnionType)
            else annotation
        )
    ]


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    annotations = typing.get_type_hints(job)
    needs_output = (
        "output" in parameters
        and parameters["output"].default is inspect.Parameter.empty
    )
    parser.add_argument(
        "--config",
        type=_config_file,
        default=Config(),
        help="a TOML file of rules and sources",
    )
    parser.add_argument("--inputs", help="the folder of input tables")
    parser.add_argument(
        "--output",
        required=needs_output,
        help="where to store the result; without it, rows are shown",
    )
    for name, parameter in parameters.items():
        if name == "period":
            parser.add_argument(
                "--start", help="the first day to read", **_OPTION_TYPES[date]
            )
            parser.add_argument(
                "--end", help="the last day to read", **_OPTION_TYPES[date]
            )
        elif name not in ("spark", "inputs", "output", "rules", *TABLES):
            required = parameter.default is inspect.Parameter.empty
            help_text = (
                None
                if required
                else f"default: {getattr(parameter.default, '__name__', parameter.default)}"
            )
            flag = f"--{name.replace('_', '-')}"
            type_kwargs = _option_type(annotations[name])
            parser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                help=help_text,
                **type_kwargs,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Clickstream and audience analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job. Unless it writes its own output, save the result to ``--output`` as a new Parquet table."""
    config = options.config
    provided = {
        **vars(options),
        **config.sources,
        "inputs": Inputs(options.inputs or config.folder, **config.sources),
    }
    args_by_type = {
        SparkSession: spark,
        TrafficRules: config.traffic,
        InterestRules: config.interest,
        Period: Period(provided.get("start"), provided.get("end")),
    }
    job_kwargs = {}
    annotations = typing.get_type_hints(options.job)
    for name, parameter in inspect.signature(options.job).parameters.items():
        if annotations[name] in args_by_type:
            job_kwargs[name] = args_by_type[annotations[name]]
        elif name in provided:
            job_kwargs[name] = provided[name]
        elif parameter.default is inspect.Parameter.empty:
            raise ValueError(
                f"{options.job.__name__} needs a [sources.{name}] section in the file given as --config"
            )

    result_df = options.job(**job_kwargs)
    if options.output is None:
        result_df.show(truncate=False)
    elif "output" not in job_kwargs:
        result_df.write.parquet(options.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    run(
        build_session(f"footfall {options.job.__name__}", options.config.spark), options
    )
