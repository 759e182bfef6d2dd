"""Deployment configuration: hosts, sites, devices, ad placements and thresholds."""

from __future__ import annotations

from dataclasses import dataclass

FRONT_PAGE = "www.portal.example"
MOBILE_FRONT_PAGE = "m.portal.example"
NEWS = "news.portal.example"
SEARCH = "search.portal.example"
MONEY = "money.portal.example"
SHOP = "shop.portal.example"
OTHER_SITES = "others"

SESSION_TIMEOUT_S = 1800


@dataclass(frozen=True)
class SiteRule:
    """Maps views on ``hosts`` to ``site``. If ``first_segment`` is set, the first path segment must also match."""

    site: str
    hosts: tuple[str, ...]
    first_segment: str | None = None


@dataclass(frozen=True)
class TrafficRules:
    """Rules for parsing, filtering and sessionizing the page-view log.

    Attributes:
        sites: Site mapping rules. The first match applies; unmatched views map to ``others``.
        test_hosts: LIKE patterns that identify test hosts.
        devices: Pairs of device class and user-agent substring. The first match applies.
        refresh_path: JSON path of the payload flag that marks a view as a page refresh.
        campaign_hosts: The hosts that campaigns link to.
        timeout_s: Maximum inactivity gap within a session, in seconds.
        active_days: A visitor last seen more than this many days ago is returning rather than active.
    """

    sites: tuple[SiteRule, ...] = (
        SiteRule(FRONT_PAGE, (FRONT_PAGE, MOBILE_FRONT_PAGE)),
        SiteRule(NEWS, (NEWS,)),
        SiteRule(SEARCH, (SEARCH,)),
        SiteRule(MONEY, (MONEY,)),
        SiteRule(SHOP, (SHOP,), first_segment="m"),
    )
    test_hosts: tuple[str, ...] = ("dev-%", "pip-%", "%preview%")
    devices: tuple[tuple[str, str], ...] = (("tablet", "Tablet"), ("mobile", "Mobile"))
    refresh_path: str = "$.properties.refresh"
    campaign_hosts: tuple[str, ...] = (FRONT_PAGE, MOBILE_FRONT_PAGE)
    timeout_s: int = SESSION_TIMEOUT_S
    active_days: int = 30

    @property
    def site_names(self) -> list[str]:
        """Return all site names, including ``others``, in sorted order."""
        return sorted({rule.site for rule in self.sites} | {OTHER_SITES})


@dataclass(frozen=True)
class InterestRules:
    """Rules for selecting the ad events that count as interest signals.

    Attributes:
        click_event: The event name of a click.
        impression_event: The event name of an ad that was shown and not clicked.
        placements: Only clicks in these placements count.
        ad_name_patterns: Only ads whose name matches one of these regular expressions count.
        unique_leaf: Deduplicate taxonomy leaves, keeping the first entry. By default a duplicated leaf is counted
            once per entry in ad interest and can map a score to several codes.
    """

    click_event: str = "click"
    impression_event: str = "impression"
    placements: tuple[str, ...] = ("bn_lefttop_big", "bn_brwidget_big")
    ad_name_patterns: tuple[str, ...] = ("banner", "widget")
    unique_leaf: bool = False


DEFAULT_TRAFFIC_RULES = TrafficRules()
DEFAULT_INTEREST_RULES = InterestRules()
