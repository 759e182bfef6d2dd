"""Reference DuckDB SQL implementations of the interest jobs under the default rules."""

_PARSED_AD_ID = "CASE WHEN regexp_full_match(trim(prop_adid, ' '), '[0-9]{1,18}') THEN CAST(prop_adid AS BIGINT) END"

_HAS_USER = r"regexp_matches(uida, '[a-zA-Z0-9\x{1100}-\x{1112}\x{1161}-\x{3163}\x{AC00}-\x{D7A3}]')"

_SCORE_BAND = """
CASE WHEN scoring < 20 THEN 5 WHEN scoring < 40 THEN 4 WHEN scoring < 60 THEN 3 WHEN scoring < 80 THEN 2 ELSE 1 END
"""

_WEEK = "CAST(date_trunc('week', day) AS DATE)"

AD_EVENTS = (
    f"SELECT *, CAST(dt AS DATE) AS day, {_PARSED_AD_ID} AS ads_id FROM ad_events"
)

_CLICKS = f"SELECT * FROM ({AD_EVENTS}) WHERE event = 'click' AND prop_pos IN ('bn_lefttop_big', 'bn_brwidget_big')"

AD_DIMENSION_LOAD = """
WITH ads AS (
    SELECT ads_id, company_name, string_split(ads_name, '_')[3] AS campaign
    FROM ad_catalog
    WHERE contains(ads_name, 'banner') OR contains(ads_name, 'widget')
), categorized AS (
    SELECT DISTINCT ads.*, business_cate_large AS category
    FROM ads
    LEFT JOIN campaign_catalog ON replace(campaign_name, ' ', '') = campaign AND business_cate_large IS NOT NULL
)
SELECT *, (SELECT count(*) FROM taxonomy WHERE depth4 = category) AS taxonomy_rows FROM categorized
"""

_SERVICE_AND_SHOPPING = """
SELECT used.*, coalesce(category_map.category, used.raw_category) AS category
FROM (
    SELECT CAST(dt AS DATE) AS day, uida, 'Sub service' AS type, category4 AS raw_category, value, NULL AS level_3
    FROM service_activity
    WHERE uida <> ''
    UNION ALL
    SELECT CAST(strptime(dt, '%Y%m%d') AS DATE), uida, 'Shopping MKTS', accounts_category_2, NULL, accounts_category_3
    FROM shopping_logs
    WHERE uida IS NOT NULL
) used
LEFT JOIN category_map USING (raw_category)
"""

_SIGNAL_METRICS = f"""
SELECT {_WEEK} AS week, uida, category, type,
       CAST(CASE WHEN type = 'Sub service' THEN coalesce(sum(value), 0)
                 ELSE count(DISTINCT [raw_category, level_3]) END AS BIGINT) AS ck,
       count(*) AS events, count(DISTINCT day) AS active_days
FROM ({_SERVICE_AND_SHOPPING})
WHERE category IS NOT NULL
GROUP BY week, uida, category, type
UNION ALL
SELECT {_WEEK} AS week, uida, category, 'Display AD',
       count(DISTINCT ads_id) * taxonomy_rows, count(*), count(DISTINCT day)
FROM ({_CLICKS}) JOIN ({AD_DIMENSION_LOAD}) USING (ads_id)
WHERE {_HAS_USER} AND taxonomy_rows > 0
GROUP BY week, uida, category, taxonomy_rows
"""

INTEREST_SIGNALS = f"SELECT week, uida, category, type, ck FROM ({_SIGNAL_METRICS})"

INTEREST_EVENT_COUNTS = (
    f"SELECT week, uida, category, type, events, active_days FROM ({_SIGNAL_METRICS})"
)

POSITIVE_SIGNALS = f"SELECT * FROM ({INTEREST_SIGNALS}) WHERE ck > 0"

UNMAPPED_CATEGORIES = f"""
WITH used AS (SELECT *, count(*) OVER (PARTITION BY type) AS type_rows FROM ({_SERVICE_AND_SHOPPING}))
SELECT type, raw_category, category, count(*) AS log_rows, count(DISTINCT uida) AS users, count(*) / type_rows AS share
FROM used
WHERE NOT EXISTS (SELECT 1 FROM taxonomy WHERE depth4 = category)
GROUP BY type, raw_category, category, type_rows
"""

_DENSE_SIGNALS = f"""
WITH signals AS MATERIALIZED ({INTEREST_SIGNALS})
SELECT week, uida, category, type, coalesce(ck, 0) AS ck
FROM (SELECT DISTINCT week, uida FROM signals)
JOIN (SELECT DISTINCT week, category, type FROM signals) USING (week)
LEFT JOIN signals USING (week, uida, category, type)
"""

INTEREST_MATRIX_WEEKLY = f"""
SELECT week, uida, list(ck ORDER BY category || '&' || type) AS cells, CAST(sum(ck) AS BIGINT) AS total
FROM ({_DENSE_SIGNALS})
GROUP BY week, uida
"""

INTEREST_STANDARD_SCORES = f"""
SELECT *, CASE WHEN min(ck) OVER feature < max(ck) OVER feature
               THEN (ck - avg(ck) OVER feature) / stddev_pop(ck) OVER feature END AS z_score
FROM ({_DENSE_SIGNALS})
WINDOW feature AS (PARTITION BY week, category, type)
QUALIFY ck <> 0
"""

INTEREST_PERCENTILE_SCORES = f"""
SELECT *, {_SCORE_BAND} AS quantile
FROM (
    SELECT *, 100 * count(*) OVER (feature ORDER BY ck) / count(*) OVER feature AS scoring
    FROM ({POSITIVE_SIGNALS})
    WINDOW feature AS (PARTITION BY week, category, type)
)
"""

INTEREST_PEAK_SCORES = f"""
SELECT *, {_SCORE_BAND} AS quantile
FROM (SELECT *, 100 * ck / max(ck) OVER (PARTITION BY week, category, type) AS scoring FROM ({POSITIVE_SIGNALS}))
"""

INTEREST_SCORES_WEEKLY = f"""
SELECT uida, code, scoring, quantile, type, CAST(week + 7 AS VARCHAR) AS dt, ck
FROM ({INTEREST_PERCENTILE_SCORES})
JOIN (SELECT DISTINCT ON (depth3, depth4) code, depth4 FROM taxonomy ORDER BY row_order) ON depth4 = category
ANTI JOIN excluded_users USING (uida)
"""

USER_TOP_INTERESTS = f"""
WITH categories AS (
    SELECT week, uida, category, CAST(sum(ck) AS BIGINT) AS ck, CAST(count(*) AS INTEGER) AS types
    FROM ({POSITIVE_SIGNALS}) ANTI JOIN excluded_users USING (uida)
    WHERE uida <> '' AND category IN (SELECT depth4 FROM taxonomy)
    GROUP BY week, uida, category
)
SELECT week, uida, CAST(row_number() OVER (profile ORDER BY ck DESC, types DESC, category) AS INTEGER) AS position,
       category, ck, types, ck / sum(ck) OVER profile AS share
FROM categories
WINDOW profile AS (PARTITION BY week, uida)
QUALIFY position <= 3
"""

INTEREST_TAXONOMY_ROLLUP = f"""
WITH placed AS (
    SELECT *, unnest([1, 2, 3, 4]) AS level
    FROM ({POSITIVE_SIGNALS})
    JOIN (SELECT DISTINCT ON (depth4) * FROM taxonomy ORDER BY row_order) ON depth4 = category
)
SELECT week, level, depth1, if(level > 1, depth2, NULL) AS depth2, if(level > 2, depth3, NULL) AS depth3,
       if(level > 3, depth4, NULL) AS depth4, count(DISTINCT uida) AS users, CAST(sum(ck) AS BIGINT) AS ck
FROM placed
GROUP BY ALL
"""

INTEREST_WEEKLY_DRIFT = f"""
WITH held AS MATERIALIZED (SELECT DISTINCT week, uida, category FROM ({POSITIVE_SIGNALS}))
SELECT week, category, count(*) FILTER (before IS NULL) AS gained, count(*) FILTER (now AND before) AS kept,
       count(*) FILTER (now IS NULL) AS lost, kept / nullif(kept + lost, 0) AS retention
FROM (SELECT *, true AS now FROM held)
FULL JOIN (SELECT week + 7 AS week, uida, category, true AS before FROM held) USING (week, uida, category)
WHERE week IN (SELECT week FROM held) AND week - 7 IN (SELECT week FROM held)
GROUP BY week, category
"""

AD_CLICK_LOSSES = f"""
WITH dimension AS MATERIALIZED ({AD_DIMENSION_LOAD}), outcomes AS (
    SELECT {_WEEK} AS week,
           CASE WHEN uida IS NULL OR NOT {_HAS_USER} THEN 'bad_user'
                WHEN ads_id IS NULL THEN 'bad_ad_id'
                WHEN ads_id NOT IN (SELECT ads_id FROM ad_catalog) THEN 'unknown_ad'
                WHEN ads_id NOT IN (SELECT ads_id FROM dimension) THEN 'other_format'
                WHEN ads_id IN (SELECT ads_id FROM dimension WHERE category IS NULL) THEN 'no_category'
                WHEN ads_id NOT IN (SELECT ads_id FROM dimension WHERE taxonomy_rows > 0) THEN 'unlisted_category'
                ELSE 'mapped' END AS outcome
    FROM ({_CLICKS})
)
SELECT week, outcome, count(*) AS n_clicks, count(*) / sum(count(*)) OVER (PARTITION BY week) AS share
FROM outcomes
GROUP BY week, outcome
"""

AD_CLICK_RATES = f"""
SELECT {_WEEK} AS week, category, prop_pos, count(*) AS shown, count(*) FILTER (event = 'click') AS n_clicks,
       count(DISTINCT uida) FILTER (event = 'click' AND uida <> '') AS clickers, n_clicks / shown AS click_rate
FROM ({AD_EVENTS}) JOIN ({AD_DIMENSION_LOAD}) USING (ads_id)
WHERE event IN ('impression', 'click')
GROUP BY week, category, prop_pos
"""

AD_SHOPPING_CONVERSIONS = f"""
WITH conversions AS (
    SELECT DISTINCT day, uida, category
    FROM ({_SERVICE_AND_SHOPPING})
    WHERE type = 'Shopping MKTS' AND uida <> '' AND category IS NOT NULL
), candidates AS (
    SELECT day AS event_day, uida, event, ads_id, category, campaign
    FROM ({AD_EVENTS}) JOIN ({AD_DIMENSION_LOAD}) USING (ads_id)
), credited AS (
    SELECT conversions.*, campaign, day - event_day AS days,
           CASE event WHEN 'click' THEN 'click' WHEN 'impression' THEN 'view' ELSE 'none' END AS route
    FROM conversions
    LEFT JOIN candidates ON candidates.uida = conversions.uida AND candidates.category = conversions.category
         AND (event = 'click' AND day - event_day BETWEEN 1 AND 7 OR event = 'impression' AND day - event_day = 1)
    QUALIFY row_number() OVER (
        PARTITION BY day, conversions.uida, conversions.category ORDER BY route, days, ads_id
    ) = 1
)
SELECT {_WEEK} AS week, category, route, campaign, count(*) AS conversions, count(DISTINCT uida) AS users,
       avg(days) AS avg_days
FROM credited
GROUP BY ALL
"""
