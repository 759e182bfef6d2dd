"""Clickstream and audience analytics on Apache Spark."""

from footfall.period import ALL_DAYS, Period
from footfall.rules import InterestRules, SiteRule, TrafficRules
from footfall.session import build_session
from footfall.sources.tables import Inputs

__all__ = [
    "ALL_DAYS",
    "Inputs",
    "InterestRules",
    "Period",
    "SiteRule",
    "TrafficRules",
    "build_session",
]
