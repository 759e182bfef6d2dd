"""Entry points that run the streaming jobs on Parquet landing folders."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.signals import ActivityLogs
from footfall.plans.interests.signals import read_catalogs
from footfall.rules import (
    DEFAULT_INTEREST_RULES,
    DEFAULT_TRAFFIC_RULES,
    InterestRules,
    TrafficRules,
)
from footfall.sources.tables import Inputs, read_table
from footfall.streaming.interests import LiveInterestSignals
from footfall.streaming.page_views import LiveSessions, LiveVisitHistory, PageViewIngest
from footfall.streaming.reports import (
    LiveBounceRate,
    LiveCampaignDwell,
    LiveSiteTraffic,
)
from footfall.streaming.runtime import read_stream


def follow_page_views(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str,
    *,
    keep: Literal[
        "views",
        "sessions",
        "site_traffic",
        "bounce_rate",
        "campaign_dwell",
        "visit_history",
    ],
    landing: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    in_order: bool = False,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Stream page views from ``<landing>/page_views`` to update the table selected by ``keep``.

    ``every`` is the trigger interval, such as "5 minutes". If omitted, the job processes available files and stops.
    Set ``in_order`` if files arrive in ``received_at`` order, so the three reports evict visitor state for closed days.
    """

    def read_history() -> DataFrame:
        return read_table(spark, inputs, "visit_history")

    job = {
        "views": lambda: PageViewIngest(spark, output, rules),
        "sessions": lambda: LiveSessions(spark, output, rules),
        "site_traffic": lambda: LiveSiteTraffic(
            spark, output, rules, in_order=in_order
        ),
        "bounce_rate": lambda: LiveBounceRate(spark, output, rules, in_order=in_order),
        "campaign_dwell": lambda: LiveCampaignDwell(
            spark, output, read_history(), rules, in_order=in_order
        ),
        "visit_history": lambda: LiveVisitHistory(spark, output, read_history(), rules),
    }[keep]()
    job.start(
        read_stream(spark, f"{landing}/page_views", "page_views", files_per_batch),
        every,
    ).awaitTermination()
    job.settle()
    return job.result()


def follow_activity(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str,
    *,
    landing: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Stream the three activity logs from ``<landing>/<table>`` to update the interest signals.

    ``every`` is the trigger interval, such as "5 minutes". If omitted, the job processes available files and stops.
    """
    log_streams = (
        read_stream(spark, f"{landing}/{table}", table, files_per_batch)
        for table in ActivityLogs._fields
    )
    job = LiveInterestSignals(spark, output, read_catalogs(spark, inputs), rules)
    job.start(ActivityLogs(*log_streams), every).awaitTermination()
    return job.result()
