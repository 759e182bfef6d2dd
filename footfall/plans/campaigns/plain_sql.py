"""Reference DuckDB SQL for the campaign jobs with default rules, using plain joins between touches and views."""

from footfall.plans.traffic.plain_sql import (
    VALID_VIEWS,
    LAST_VISITS,
    PARSED_LOG,
    USER_SEGMENT,
    session_views_sql,
)

_UTM_COLUMNS = "utm_source, utm_medium, utm_campaign"
_IS_TAGGED = "utm_source <> '' AND utm_medium <> '' AND utm_campaign <> ''"

_CAMPAIGN_VIEWS = f"""
SELECT dt, zuid, host, view_time, {_UTM_COLUMNS}, received_at
FROM ({PARSED_LOG})
WHERE zuid IS NOT NULL AND host IN ('www.portal.example', 'm.portal.example')
"""

_TOUCHES = f"SELECT dt, zuid, host, view_time AS touch_time, {_UTM_COLUMNS} FROM ({_CAMPAIGN_VIEWS}) WHERE {_IS_TAGGED}"

_SHOP_VIEWS = f"SELECT * FROM ({VALID_VIEWS}) WHERE site = 'shop.portal.example' AND view_time IS NOT NULL"


def _touch_view_pairs_sql(condition: str) -> str:
    return f"""
    WITH views AS MATERIALIZED (SELECT * FROM ({_CAMPAIGN_VIEWS}) WHERE {condition})
    SELECT *
    FROM (SELECT DISTINCT dt, zuid, host, view_time AS touch_time, {_UTM_COLUMNS} FROM views WHERE {_IS_TAGGED})
    JOIN (SELECT dt, zuid, host, view_time FROM views) USING (dt, zuid, host)
    WHERE view_time >= touch_time
    """


def _last_touch_sql(condition: str) -> str:
    return f"""
    SELECT DISTINCT ON (dt, zuid, utm_medium, view_time)
           dt, zuid, utm_medium, view_time, touch_time, utm_source, utm_campaign
    FROM ({_touch_view_pairs_sql(condition)})
    ORDER BY touch_time DESC, utm_source DESC, utm_campaign DESC
    """


def _view_gaps_sql(condition: str) -> str:
    return f"""
    SELECT *, date_diff('second', lag(view_time) OVER in_campaign, view_time) AS pause
    FROM ({_last_touch_sql(condition)})
    WINDOW in_campaign AS (PARTITION BY dt, zuid, {_UTM_COLUMNS} ORDER BY view_time)
    """


def _user_dwell_sql(
    condition: str, last_visits_join: str = f"({LAST_VISITS}) USING (zuid)"
) -> str:
    return f"""
    SELECT dt, zuid, {USER_SEGMENT} AS user_seg, {_UTM_COLUMNS}, CAST(round(sum(pause) / 60) AS BIGINT) AS minutes
    FROM ({_view_gaps_sql(condition)}) LEFT JOIN {last_visits_join}
    WHERE pause <= 1800
    GROUP BY ALL
    """


def _dwell_totals_sql(user_dwell_query: str) -> str:
    return f"""
    SELECT dt, user_seg, {_UTM_COLUMNS}, count(*) AS uv, CAST(sum(minutes) AS DOUBLE) AS total_duration,
           avg(minutes) AS avg_duration
    FROM ({user_dwell_query})
    GROUP BY ALL
    """


def campaign_dwell_sql(condition: str) -> str:
    """Return SQL for the daily dwell report over the log rows matching ``condition``."""
    return _dwell_totals_sql(_user_dwell_sql(condition))


UTM_TOUCHES = f"""
SELECT dt, zuid, host, touch_time, {_UTM_COLUMNS}, {USER_SEGMENT} AS user_seg
FROM ({_TOUCHES}) LEFT JOIN ({LAST_VISITS}) USING (zuid)
"""

VIEWS_AFTER_TOUCH = f"""
SELECT dt, zuid, host, touch_time, {_UTM_COLUMNS}, count(*) AS later_views,
       count(*) FILTER (view_time <= touch_time + INTERVAL 30 MINUTE) AS views_30m, max(view_time) AS last_view_time
FROM ({_touch_view_pairs_sql("true")})
GROUP BY ALL
"""

LAST_TOUCH_ATTRIBUTION = _last_touch_sql("true")

CAMPAIGN_DWELL_USERS = _user_dwell_sql("true")

CAMPAIGN_DWELL_DAILY = campaign_dwell_sql("true")

_LAST_VISITS_BY_DAY = """
SELECT zuid, dt, max(day) AS last_visit
FROM (SELECT DISTINCT zuid, dt FROM page_views)
JOIN (SELECT zuid, last_visit AS day FROM visit_history UNION SELECT zuid, CAST(dt AS DATE) FROM page_views)
USING (zuid)
WHERE day < CAST(dt AS DATE)
GROUP BY zuid, dt
"""

CAMPAIGN_DWELL_BACKFILL = _dwell_totals_sql(
    _user_dwell_sql("true", f"({_LAST_VISITS_BY_DAY}) USING (zuid, dt)")
)

CAMPAIGN_DWELL_SESSIONS = f"""
SELECT dt, zuid, {_UTM_COLUMNS}, session_no, min(view_time) AS session_start, count(*) AS view_seconds,
       date_diff('second', min(view_time), max(view_time)) AS seconds, CAST(round(seconds / 60) AS BIGINT) AS minutes
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY dt, zuid, {_UTM_COLUMNS} ORDER BY view_time) AS session_no
    FROM ({_view_gaps_sql("true")})
)
GROUP BY dt, zuid, {_UTM_COLUMNS}, session_no
"""

CAMPAIGN_DWELL_SINGLE_CREDIT = f"""
WITH stays AS (
    SELECT *, date_diff('second', view_time, lead(view_time) OVER (PARTITION BY dt, zuid ORDER BY view_time)) AS stay
    FROM (SELECT DISTINCT dt, zuid, view_time FROM ({_CAMPAIGN_VIEWS}) WHERE view_time IS NOT NULL)
), credited AS (
    SELECT DISTINCT ON (dt, zuid, view_time) *
    FROM stays JOIN ({_TOUCHES}) USING (dt, zuid)
    WHERE stay <= 1800 AND touch_time <= view_time
    ORDER BY touch_time DESC, utm_source DESC, utm_medium DESC, utm_campaign DESC
)
SELECT dt, {_UTM_COLUMNS}, count(DISTINCT zuid) AS uv, CAST(sum(stay) AS BIGINT) AS seconds, seconds / 60 / uv AS avg_minutes
FROM credited
GROUP BY dt, {_UTM_COLUMNS}
"""

CAMPAIGN_BOUNCE_RATE = f"""
WITH views AS (
    SELECT *, min(view_time) OVER (PARTITION BY session) AS session_start FROM ({session_views_sql("true")})
), sessions AS (
    SELECT dt, zuid, count(*) AS views, date_diff('second', min(view_time), max(view_time)) AS seconds,
           max([{_UTM_COLUMNS}]) FILTER (view_time = session_start AND {_IS_TAGGED}) AS tags
    FROM views
    GROUP BY dt, zuid, session
)
SELECT {USER_SEGMENT} AS user_seg, tags[1] AS utm_source, tags[2] AS utm_medium, tags[3] AS utm_campaign,
       count(*) AS sessions, count(*) FILTER (views = 1) AS bounces, count(DISTINCT zuid) AS visitors,
       100 * count(*) FILTER (views = 1) / count(*) AS bounce_rate, avg(seconds) AS avg_seconds
FROM sessions LEFT JOIN ({LAST_VISITS}) USING (zuid)
GROUP BY ALL
"""

CAMPAIGN_CREDIT_MODELS = f"""
WITH served AS (
    SELECT {_UTM_COLUMNS}, row_number() OVER (PARTITION BY zuid, goal_time ORDER BY touch_time, {_UTM_COLUMNS}) AS place,
           count(*) OVER (PARTITION BY zuid, goal_time) AS touches
    FROM (SELECT zuid, min(view_time) AS goal_time FROM ({_SHOP_VIEWS}) GROUP BY zuid, dt)
    JOIN (SELECT DISTINCT zuid, touch_time, {_UTM_COLUMNS} FROM ({_TOUCHES})) USING (zuid)
    WHERE touch_time BETWEEN goal_time - INTERVAL 7 DAY AND goal_time
)
SELECT {_UTM_COLUMNS}, count(*) FILTER (place = 1) AS first_credit, count(*) FILTER (place = touches) AS last_credit,
       sum(1 / touches) AS even_credit
FROM served
GROUP BY ALL
"""

MEDIUM_JOURNEYS = f"""
SELECT list(utm_medium ORDER BY touch_time, utm_medium) AS mediums, goal_time IS NOT NULL AS converted
FROM (SELECT DISTINCT zuid, touch_time, utm_medium FROM ({_TOUCHES}) WHERE touch_time IS NOT NULL)
LEFT JOIN (SELECT zuid, min(view_time) AS goal_time FROM ({_SHOP_VIEWS}) GROUP BY zuid) USING (zuid)
WHERE goal_time IS NULL OR touch_time <= goal_time
GROUP BY zuid, goal_time
"""

EXACT_CAMPAIGN_REACH = f"""
SELECT 3 - bit_count(grouping({_UTM_COLUMNS})) AS level, {_UTM_COLUMNS}, count(*) AS touches, count(DISTINCT zuid) AS reach
FROM ({_TOUCHES})
GROUP BY ROLLUP ({_UTM_COLUMNS})
HAVING count(*) > 0
"""
