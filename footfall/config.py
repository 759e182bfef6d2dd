"""Load a deployment's rules and sources from a TOML file. See ``examples/portal.toml`` for all settings."""

from __future__ import annotations

import os
import re
import tomllib
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from typing import Any

from footfall.rules import (
    DEFAULT_INTEREST_RULES,
    DEFAULT_TRAFFIC_RULES,
    InterestRules,
    SiteRule,
    TrafficRules,
)
from footfall.sources.database import ShoppingDatabase
from footfall.sources.legacy_csv import FeedCsv, TaxonomyCsv
from footfall.sources.tables import CatalogTable, ExternalSource, Source
from footfall.sources.versions import LatestVersion

_SOURCE_KINDS = {
    "table": CatalogTable,
    "external": ExternalSource,
    "taxonomy_csv": TaxonomyCsv,
    "feed_csv": FeedCsv,
    "shopping_database": ShoppingDatabase,
    "latest_version": LatestVersion,
}


@dataclass(frozen=True)
class Config:
    """Deployment configuration: input directory, per-table source overrides, rules and Spark settings."""

    folder: str | None = None
    sources: dict[str, Source] = field(default_factory=dict)
    traffic: TrafficRules = DEFAULT_TRAFFIC_RULES
    interest: InterestRules = DEFAULT_INTEREST_RULES
    spark: dict[str, str] = field(default_factory=dict)


def _get_env_var(placeholder: re.Match) -> str:
    if placeholder[1] not in os.environ:
        raise ValueError(f"the environment variable {placeholder[1]} is not set")
    return os.environ[placeholder[1]]


def _resolve_config_value(value: Any) -> Any:
    """Convert lists to tuples and expand ``${NAME}`` environment variables, which keep passwords out of the file."""
    if isinstance(value, dict):
        return {key: _resolve_config_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return tuple(_resolve_config_value(item) for item in value)
    return (
        re.sub(r"\$\{(\w+)\}", _get_env_var, value) if isinstance(value, str) else value
    )


def _build_source(kind: str, **settings: Any) -> Source:
    if kind not in _SOURCE_KINDS:
        raise ValueError(
            f"Unknown kind of source {kind!r}; choose from {', '.join(_SOURCE_KINDS)}"
        )
    if isinstance(settings.get("day"), str):
        settings["day"] = date.fromisoformat(settings["day"])
    return _SOURCE_KINDS[kind](**settings)


def _build_config(settings: dict[str, Any]) -> Config:
    traffic = settings.pop("traffic", {})
    if "sites" in traffic:
        traffic["sites"] = tuple(SiteRule(**site) for site in traffic["sites"])
    sources = {
        name: _build_source(**source)
        for name, source in settings.pop("sources", {}).items()
    }
    interest = InterestRules(**settings.pop("interest", {}))
    return Config(
        sources=sources, traffic=TrafficRules(**traffic), interest=interest, **settings
    )


def load_config(path: str | Path) -> Config:
    """Load a configuration file. Unknown settings raise an error so that typos are not silently ignored."""
    try:
        return _build_config(
            _resolve_config_value(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        )
    except (TypeError, ValueError) as error:
        raise ValueError(f"Cannot use {path}: {error}") from error
