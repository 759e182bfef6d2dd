"""Reference DuckDB SQL for the traffic jobs under the default rules, at row level with no pre-aggregation."""


def _query_param_sql(key: str) -> str:
    return f"substr(list_filter(string_split(query, '&'), lambda p: starts_with(p, '{key}='))[1], {len(key) + 2})"


USER_SEGMENT = """
CASE WHEN last_visit IS NULL THEN 'new' WHEN last_visit < CAST(dt AS DATE) - 30 THEN 'return' ELSE 'active' END
"""

LAST_VISITS = (
    "SELECT zuid, max(last_visit) AS last_visit FROM visit_history GROUP BY zuid"
)

PARSED_LOG = f"""
WITH cut AS (
    SELECT *,
           CASE WHEN lower(prop_url[:7]) = 'http://' THEN split_part(prop_url[8:], '#', 1)
                WHEN lower(prop_url[:8]) = 'https://' THEN split_part(prop_url[9:], '#', 1) END AS address,
           substr(split_part(string_split(access_time, '/')[-1], ']', 1), 6, 8) AS clock
    FROM page_views
), with_authority AS (
    SELECT *, split_part(split_part(address, '?', 1), '/', 1) AS authority FROM cut
), with_host AS (
    SELECT *, nullif(regexp_replace(string_split(authority, '@')[-1], ':[^\\]]*$', ''), '') AS host FROM with_authority
), fields AS (
    SELECT *,
           CASE WHEN host IS NOT NULL THEN substr(split_part(address, '?', 1), length(authority) + 1) END AS path,
           CASE WHEN host IS NOT NULL AND contains(address, '?')
                THEN substr(address, strpos(address, '?') + 1) END AS query,
           CASE WHEN regexp_full_match(clock, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN CAST(dt || ' ' || clock AS TIMESTAMP) END AS view_time,
           coalesce(CASE WHEN json_valid(raw_json)
                         THEN json_extract_string(raw_json, '$.properties.refresh') = 'true' END, false) AS is_refresh,
           CASE WHEN coalesce(access_useragent, '') = '' THEN 'unknown'
                WHEN contains(access_useragent, 'Tablet') THEN 'tablet'
                WHEN contains(access_useragent, 'Mobile') THEN 'mobile'
                ELSE 'desktop' END AS device
    FROM with_host
)
SELECT *,
       {_query_param_sql("utm_source")} AS utm_source,
       {_query_param_sql("utm_medium")} AS utm_medium,
       {_query_param_sql("utm_campaign")} AS utm_campaign,
       CASE WHEN host IN ('www.portal.example', 'm.portal.example') THEN 'www.portal.example'
            WHEN host IN ('news.portal.example', 'search.portal.example', 'money.portal.example') THEN host
            WHEN host = 'shop.portal.example' AND (path = '/m' OR starts_with(path, '/m/')) THEN host
            ELSE 'others' END AS site,
       CASE WHEN zuid IS NULL THEN 'anonymous'
            WHEN coalesce(access_host, '') = '' THEN 'blank_access_host'
            WHEN host IS NULL THEN 'no_host'
            WHEN starts_with(host, 'dev-') OR starts_with(host, 'pip-') OR contains(host, 'preview') THEN 'test_host'
            WHEN is_refresh THEN 'refresh'
            ELSE 'kept' END AS verdict
FROM fields
"""

PARSED_PAGE_VIEWS = f"""
SELECT dt, zuid, device, site, host, path, view_time, string_split(path, '/')[2] AS section,
       utm_source, utm_medium, utm_campaign, is_refresh, verdict
FROM ({PARSED_LOG})
"""

VALID_VIEWS = f"SELECT * FROM ({PARSED_LOG}) WHERE verdict = 'kept'"

CLEAN_PAGE_VIEWS = (
    f"SELECT dt, zuid, device, site, host, path, view_time FROM ({VALID_VIEWS})"
)

PAGE_VIEW_VALIDATION = f"""
SELECT dt, verdict, count(*) AS views,
       count(*) FILTER (view_time IS NULL) AS no_time,
       count(*) FILTER (received_at >= CAST(dt AS DATE) + INTERVAL 1 DAY) AS late,
       count(*) - count(DISTINCT [zuid, prop_url, access_time, access_host, access_useragent, raw_json]) AS repeats
FROM ({PARSED_LOG})
GROUP BY dt, verdict
"""

HEAVY_VISITORS = f"""
SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY views DESC, zuid) AS INTEGER) AS position, zuid, views,
       views / sum(views) OVER (PARTITION BY dt) AS share, devices, active_hours
FROM (
    SELECT dt, zuid, count(*) AS views, count(DISTINCT device) AS devices,
           count(DISTINCT hour(view_time)) AS active_hours
    FROM ({VALID_VIEWS})
    GROUP BY dt, zuid
)
QUALIFY position <= 20
"""


def _sessionized_views_sql(
    condition: str, session_keys: str = "dt, zuid, number"
) -> str:
    return f"""
    WITH placed AS MATERIALIZED (
        SELECT dt, zuid, device, site, view_time,
               row_number() OVER (PARTITION BY dt, zuid ORDER BY view_time NULLS FIRST, site, device) AS place
        FROM ({VALID_VIEWS})
        WHERE {condition}
    ), paused AS (
        SELECT *, date_diff('second', lag(view_time) OVER on_device, view_time) AS pause
        FROM placed
        WINDOW on_device AS (PARTITION BY dt, zuid, device ORDER BY place)
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY dt, zuid, device ORDER BY place) AS number
        FROM paused
    )
    SELECT dt, zuid, device, site, view_time,
           CASE WHEN view_time IS NOT NULL THEN coalesce(pause, 0) END AS diff_ss,
           zuid || '_' || number AS session_id,
           row_number() OVER (PARTITION BY {session_keys} ORDER BY place) AS visit,
           count(*) OVER (PARTITION BY {session_keys}) AS pv
    FROM numbered
    """


def _bounces_by_landing_sql(sessionized_views_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (rate), CAST(round(CAST(CAST(rate AS VARCHAR) AS DECIMAL(38, 25)), 2) AS DOUBLE) AS bounce_rate
    FROM (
        SELECT dt, site AS url, count(*) AS sess_url_cnt, count(*) FILTER (pv = 1) AS bounce,
               bounce / sess_url_cnt * 100 AS rate
        FROM ({sessionized_views_sql})
        WHERE visit = 1
        GROUP BY dt, site
    )
    """


def bounce_rate_sql(condition: str) -> str:
    """Return SQL for the daily bounce report over the log rows matching ``condition``."""
    return _bounces_by_landing_sql(_sessionized_views_sql(condition))


def session_views_sql(condition: str, tie_breaker: str = "site") -> str:
    """Return SQL for matching valid, timestamped views with a time-ordered index (``place``) and a ``session`` key."""
    return f"""
    WITH placed AS MATERIALIZED (
        SELECT dt, zuid, device, site, host, path, view_time, utm_source, utm_medium, utm_campaign,
               row_number() OVER (ORDER BY dt, zuid, device, view_time, {tie_breaker}) AS place
        FROM ({VALID_VIEWS})
        WHERE view_time IS NOT NULL AND {condition}
    ), paused AS (
        SELECT *, date_diff('second', lag(view_time) OVER on_device, view_time) AS pause
        FROM placed
        WINDOW on_device AS (PARTITION BY dt, zuid, device ORDER BY place)
    )
    SELECT *, max(CASE WHEN pause IS NULL OR pause > 1800 THEN place END) OVER on_device AS session
    FROM paused
    WINDOW on_device AS (PARTITION BY dt, zuid, device ORDER BY place)
    """


def session_summaries_sql(condition: str) -> str:
    """Return SQL for the session summaries over the log rows matching ``condition``."""
    return f"""
    SELECT dt, zuid, device, min(view_time) AS session_start, max(view_time) AS session_end,
           date_diff('second', min(view_time), max(view_time)) AS seconds,
           count(*) AS views, count(DISTINCT site) AS sites,
           arg_min(site, place) AS landing_site, arg_max(site, place) AS exit_site
    FROM ({session_views_sql(condition)})
    GROUP BY dt, zuid, device, session
    """


SESSIONIZE_PAGE_VIEWS = _sessionized_views_sql("true")

SESSION_SUMMARIES = session_summaries_sql("true")

BOUNCE_RATE_DAILY = bounce_rate_sql("true")

BOUNCE_RATE_DEVICES_APART = _bounces_by_landing_sql(
    _sessionized_views_sql("true", "dt, zuid, device, number")
)

BOUNCE_RATE_LATE_RERUN = f"""
SELECT *, first_sessions <> sess_url_cnt OR first_bounce <> bounce AS changed
FROM (
    SELECT dt, url, coalesce(early.sess_url_cnt, 0) AS first_sessions, coalesce(early.bounce, 0) AS first_bounce,
           coalesce(corrected.sess_url_cnt, 0) AS sess_url_cnt, coalesce(corrected.bounce, 0) AS bounce
    FROM ({bounce_rate_sql("received_at < CAST(dt AS DATE) + INTERVAL 1 DAY")}) early
    FULL JOIN ({BOUNCE_RATE_DAILY}) corrected USING (dt, url)
)
"""

BOUNCE_RATE_BREAKDOWN = f"""
SELECT dt, device, landing_site, count(*) AS sessions, count(*) FILTER (views = 1) AS bounces,
       count(DISTINCT zuid) AS visitors, 100 * bounces / sessions AS bounce_rate
FROM ({SESSION_SUMMARIES})
GROUP BY CUBE (dt, device, landing_site)
HAVING count(*) > 0
"""

BOUNCE_RATE_TREND = f"""
WITH daily AS MATERIALIZED (
    SELECT *, CAST(dt AS DATE) AS day, 100 * bounce / sess_url_cnt AS rate FROM ({BOUNCE_RATE_DAILY})
), spans AS (
    SELECT d.dt, d.url, d.rate AS day_rate,
           CAST(sum(e.sess_url_cnt) FILTER (d.day - e.day < 7) AS BIGINT) AS sessions_7d,
           CAST(sum(e.bounce) FILTER (d.day - e.day < 7) AS BIGINT) AS bounces_7d,
           max(e.rate) FILTER (d.day - e.day = 7) AS week_ago_rate
    FROM daily d JOIN daily e ON d.url = e.url AND e.day <= d.day
    GROUP BY d.dt, d.url, d.rate
)
SELECT dt, url, day_rate, sessions_7d, bounces_7d, 100 * bounces_7d / sessions_7d AS rate_7d, week_ago_rate FROM spans
"""

SESSIONIZE_EVENTS = """
WITH cut AS (
    SELECT user_id, event_type, date_trunc('second', ts) AS moment
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), starts AS (
    SELECT user_id, moment, lag(moment) OVER (PARTITION BY user_id ORDER BY moment) AS previous
    FROM (SELECT DISTINCT user_id, moment FROM cut)
    QUALIFY previous IS NULL OR date_diff('second', previous, moment) > 1800
         OR CAST(previous AS DATE) <> CAST(moment AS DATE)
), numbered AS (
    SELECT user_id, moment, row_number() OVER (PARTITION BY user_id ORDER BY moment) - 1 AS number FROM starts
)
SELECT e.user_id || '_' || s.number AS session_id, e.user_id, min(e.moment) AS session_start,
       max(e.moment) AS session_end, count(*) AS n_events, count(DISTINCT e.event_type) AS n_types
FROM cut e ASOF JOIN numbered s ON e.user_id = s.user_id AND e.moment >= s.moment
GROUP BY e.user_id, s.number
"""

SESSION_TIMEOUT_SWEEP = f"""
WITH numbered AS (
    SELECT timeout_s, device, view_time,
           count(*) FILTER (pause IS NULL OR pause > timeout_s) OVER (PARTITION BY timeout_s ORDER BY place) AS number
    FROM (SELECT *, unnest([300, 900, 1800, 3600]) AS timeout_s FROM ({session_views_sql("true")}))
), sessions AS (
    SELECT timeout_s, device, count(*) AS size, date_diff('second', min(view_time), max(view_time)) AS length
    FROM numbered
    GROUP BY timeout_s, device, number
)
SELECT timeout_s, device, count(*) AS sessions, count(*) FILTER (size = 1) AS bounces,
       CAST(sum(size) AS BIGINT) AS views, CAST(sum(length) AS BIGINT) AS seconds
FROM sessions
GROUP BY timeout_s, device
"""

SITE_TRANSITIONS = f"""
WITH paths AS (
    SELECT dt, list(site ORDER BY place) AS sites FROM ({session_views_sql("true")}) GROUP BY dt, session
), steps AS (
    SELECT dt, unnest(['(start)'] || sites) AS from_site, unnest(sites || ['(exit)']) AS to_site FROM paths
)
SELECT dt, from_site, to_site, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY dt, from_site) AS share
FROM steps
GROUP BY dt, from_site, to_site
"""

SITE_FUNNEL = f"""
WITH views AS MATERIALIZED ({session_views_sql("true")}),
front AS (
    SELECT session, min(view_time) AS front_at FROM views WHERE site = 'www.portal.example' GROUP BY session
), searched AS (
    SELECT session, min(view_time) AS search_at FROM views JOIN front USING (session)
    WHERE site = 'search.portal.example' AND view_time > front_at GROUP BY session
), shopped AS (
    SELECT session, min(view_time) AS shop_at FROM views JOIN searched USING (session)
    WHERE site = 'shop.portal.example' AND view_time > search_at GROUP BY session
)
SELECT dt, device, count(*) AS sessions, count(front_at) AS reached_front, count(search_at) AS reached_search,
       count(shop_at) AS reached_shop, avg(date_diff('second', front_at, shop_at)) AS avg_seconds
FROM (SELECT DISTINCT dt, device, session FROM views)
LEFT JOIN front USING (session) LEFT JOIN searched USING (session) LEFT JOIN shopped USING (session)
GROUP BY dt, device
"""

PAGE_ENGAGEMENT = f"""
SELECT host, path, count(*) AS views, count(DISTINCT zuid) AS visitors,
       count(*) FILTER (is_first) AS entrances, count(*) FILTER (stay IS NULL) AS exits,
       count(*) FILTER (is_first AND stay IS NULL) AS bounces, avg(stay) AS avg_seconds
FROM (
    SELECT *, row_number() OVER in_session = 1 AS is_first,
           date_diff('second', view_time, lead(view_time) OVER in_session) AS stay
    FROM ({session_views_sql("true", "host, path")})
    WINDOW in_session AS (PARTITION BY session ORDER BY place)
)
GROUP BY host, path
"""

PAGE_SUCCESSORS = f"""
SELECT host, path, lead(host) OVER in_session AS next_host, lead(path) OVER in_session AS next_path
FROM ({session_views_sql("true", "host, path")})
WINDOW in_session AS (PARTITION BY session ORDER BY place)
"""

VISIT_HISTORY_UPSERT = f"""
WITH stored AS (
    SELECT zuid, last_visit AS stored FROM ({LAST_VISITS}) WHERE zuid IS NOT NULL AND last_visit IS NOT NULL
), seen AS (
    SELECT zuid, max(CAST(dt AS DATE)) AS seen FROM page_views WHERE zuid IS NOT NULL GROUP BY zuid
)
SELECT zuid, greatest(stored, seen) AS last_visit,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN seen > stored THEN 'updated' ELSE 'kept' END AS change
FROM stored FULL JOIN seen USING (zuid)
WHERE coalesce(last_visit >= (SELECT max(CAST(dt AS DATE)) - INTERVAL 6 MONTH FROM page_views), true)
"""

VISITOR_RECENCY_SEGMENTS = f"""
SELECT dt, device, {USER_SEGMENT} AS user_seg, count(DISTINCT zuid) AS visitors, count(*) AS views
FROM ({VALID_VIEWS}) LEFT JOIN ({LAST_VISITS}) USING (zuid)
GROUP BY ALL
"""

VISITOR_RETENTION = f"""
WITH visits AS MATERIALIZED (
    SELECT DISTINCT zuid, CAST(dt AS DATE) AS day, min(CAST(dt AS DATE)) OVER (PARTITION BY zuid) AS cohort
    FROM ({VALID_VIEWS}) ANTI JOIN (SELECT zuid FROM visit_history WHERE last_visit IS NOT NULL) USING (zuid)
), cohorts AS (
    SELECT cohort, count(DISTINCT zuid) AS cohort_size, (SELECT max(CAST(dt AS DATE)) FROM page_views) - cohort AS span
    FROM visits
    GROUP BY cohort
), grid AS (
    SELECT cohort, cohort_size, CAST(unnest(range(span + 1)) AS INTEGER) AS day_offset FROM cohorts
)
SELECT CAST(grid.cohort AS VARCHAR) AS cohort_dt, day_offset, cohort_size, count(zuid) AS returned,
       count(zuid) / cohort_size AS retention
FROM grid LEFT JOIN visits ON visits.cohort = grid.cohort AND visits.day = grid.cohort + day_offset
GROUP BY grid.cohort, day_offset, cohort_size
"""

EXACT_ROLLING_VISITORS = f"""
WITH views AS MATERIALIZED (SELECT dt, CAST(dt AS DATE) AS day, site, zuid FROM ({VALID_VIEWS}))
SELECT d.dt, d.site, count(*) FILTER (v.day = d.day) AS views,
       count(DISTINCT zuid) FILTER (v.day = d.day) AS visitors_1d,
       count(DISTINCT zuid) FILTER (v.day >= d.day - 6) AS visitors_7d,
       count(DISTINCT zuid) AS visitors_to_date
FROM (SELECT DISTINCT dt, day, site FROM views) d JOIN views v ON v.site = d.site AND v.day <= d.day
GROUP BY d.dt, d.site
"""

EXACT_PAGE_COUNTS = f"""
SELECT dt, host, path, count(*) AS views, CAST(sum(count(*)) OVER (PARTITION BY dt) AS BIGINT) AS day_views
FROM ({VALID_VIEWS})
GROUP BY dt, host, path
"""
