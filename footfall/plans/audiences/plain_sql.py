"""Reference DuckDB SQL for the audience jobs with default settings, using plain window functions and self-joins."""

from footfall.plans.interests.plain_sql import INTEREST_SCORES_WEEKLY

# All non-ASCII characters that EUC-KR can encode.
_KOREAN_CHARSET = "".join(
    bytes([lead, trail]).decode("euc-kr", "ignore")
    for lead in range(0xA1, 0xFF)
    for trail in range(0xA1, 0xFF)
)


def csv_round_trip_sql(column: str) -> str:
    """Return SQL that simulates writing a string column to an EUC-KR CSV file and reading it back."""
    return f"nullif(regexp_replace({column}, '[^\\x00-\\x7f{_KOREAN_CHARSET}]', '?', 'g'), '')"


def parse_count_sql(column: str) -> str:
    """Return SQL that parses a feed's string column as an integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({column}, ' *-?[0-9]{{1,9}} *') THEN CAST({column} AS BIGINT) END"


PARSED_SCORE = """
CASE WHEN regexp_full_match(scoring, ' *-?[0-9]{1,9}([.][0-9]{1,6})? *') THEN CAST(scoring AS DECIMAL(15, 6)) END
"""

_NUMERIC_COLUMNS = f"{parse_count_sql('pageview')} AS pageview, {parse_count_sql('click')} AS click, {PARSED_SCORE} AS scoring"

_FEED_A = f"SELECT uida, code AS unique_key, {_NUMERIC_COLUMNS} FROM score_feed_a"
_FEED_B = f"SELECT uida, unique_key, {_NUMERIC_COLUMNS} FROM score_feed_b"
_BOTH_FEEDS = f"{_FEED_A} UNION ALL {_FEED_B}"


def _totals_sql(feeds_sql: str) -> str:
    return f"""
    SELECT *, pageview + click AS pvck, coalesce(pvck <= 1, false) AS inactive
    FROM (
        SELECT uida, unique_key, CAST(sum(pageview) AS BIGINT) AS pageview, CAST(sum(click) AS BIGINT) AS click,
               sum(scoring) AS scoring
        FROM ({feeds_sql})
        GROUP BY ALL
    )
    """


def _ranking_sql(feeds_sql: str, tier_size: int) -> str:
    return f"""
    SELECT *, (rank // {tier_size} + 1) * if(inactive, -1, 1) AS rank_group,
           CAST(round_even(CAST(scoring AS DOUBLE) / 200 * 100, 0) AS BIGINT) AS score_scaling
    FROM (
        SELECT *, CASE WHEN unique_key IS NOT NULL THEN row_number() OVER by_priority - 1 END AS rank
        FROM ({_totals_sql(feeds_sql)})
        WINDOW by_priority AS (
            PARTITION BY unique_key, inactive ORDER BY pvck DESC NULLS LAST, scoring DESC NULLS LAST, uida NULLS LAST
        )
    )
    """


def tier_changes_sql(tier_size: int) -> str:
    """Return SQL for the tier changes caused by adding feed B, using the given tier size."""
    return f"""
    SELECT *, CASE WHEN old_group IS NULL THEN 'added'
                   WHEN sign(new_group) > sign(old_group) THEN 'activated'
                   WHEN sign(new_group) < sign(old_group) THEN 'deactivated'
                   WHEN abs(new_group) < abs(old_group) THEN 'up'
                   ELSE 'down' END AS change
    FROM (
        SELECT uida, unique_key, earlier.rank_group AS old_group, later.rank_group AS new_group
        FROM ({_ranking_sql(_BOTH_FEEDS, tier_size)}) later
        LEFT JOIN ({_ranking_sql(_FEED_A, tier_size)}) earlier USING (uida, unique_key)
    )
    WHERE uida IS NOT NULL AND unique_key IS NOT NULL AND old_group IS DISTINCT FROM new_group
    """


RANKED_TOTALS = _ranking_sql(_BOTH_FEEDS, 10_000)

AUDIENCE_TOTALS = f"SELECT * REPLACE (CAST(scoring AS DOUBLE) AS scoring) FROM ({_totals_sql(_BOTH_FEEDS)})"

AUDIENCE_RANKING = f"""
SELECT uida, unique_key, pageview, click, pvck, rank, rank_group, score_scaling,
       CAST(CASE WHEN score_scaling BETWEEN 0 AND 39 THEN 5 - score_scaling // 10 ELSE 1 END AS INTEGER) AS quantile,
       '2023-07-03' AS dt
FROM ({RANKED_TOTALS})
"""

AUDIENCE_SEGMENT_SIZES = f"""
SELECT code, rank_group, depth1, depth2, depth3, depth4, count(uida) AS count
FROM ({RANKED_TOTALS}) JOIN taxonomy ON code = unique_key
GROUP BY ALL
"""

AUDIENCE_EXPORT = f"""
SELECT code, depth4, row_number() OVER (PARTITION BY code ORDER BY rank) AS position, uida, pvck, score_scaling
FROM ({RANKED_TOTALS}) JOIN taxonomy ON code = unique_key ANTI JOIN excluded_users USING (uida)
WHERE rank_group > 0 AND uida <> ''
QUALIFY position <= 10000
"""

AUDIENCE_TIER_CHANGES = tier_changes_sql(10_000)

AUDIENCE_DECILE_PROFILE = f"""
WITH placed AS (
    SELECT *, CAST(10 * rank // count(*) OVER (PARTITION BY unique_key) + 1 AS INTEGER) AS decile
    FROM ({RANKED_TOTALS})
    WHERE rank_group > 0
), deciles AS (
    SELECT unique_key, decile, count(*) AS users, CAST(coalesce(sum(pvck), 0) AS BIGINT) AS pvck,
           avg(score_scaling) AS avg_score
    FROM placed
    GROUP BY ALL
)
SELECT *, sum(pvck) OVER (category ORDER BY decile) / nullif(sum(pvck) OVER category, 0) AS cumulative_share
FROM deciles
WINDOW category AS (PARTITION BY unique_key)
"""

_JOINED_FEEDS = f"""
SELECT uida, unique_key, a.inactive IS NOT NULL AS in_a, b.inactive IS NOT NULL AS in_b,
       a.scoring AS score_a, b.scoring AS score_b
FROM ({_totals_sql(_FEED_A)}) a FULL JOIN ({_totals_sql(_FEED_B)}) b USING (uida, unique_key)
WHERE uida IS NOT NULL AND unique_key IS NOT NULL
"""

AUDIENCE_FEED_UPSERT = f"""
SELECT uida, unique_key, pageview, click, scoring, pvck,
       CASE WHEN NOT in_b THEN 'kept' WHEN NOT in_a THEN 'inserted' ELSE 'updated' END AS change
FROM ({AUDIENCE_TOTALS}) JOIN ({_JOINED_FEEDS}) USING (uida, unique_key)
"""

SCORE_FEED_AGREEMENT = f"""
SELECT unique_key, count(*) FILTER (NOT in_b) AS only_a, count(*) FILTER (NOT in_a) AS only_b,
       count(*) FILTER (in_a AND in_b) AS in_both, count(score_a - score_b) AS compared,
       avg(abs(score_a - score_b)) AS mean_gap,
       CASE WHEN count(DISTINCT score_a) FILTER (score_b IS NOT NULL) > 1
             AND count(DISTINCT score_b) FILTER (score_a IS NOT NULL) > 1 THEN corr(score_a, score_b) END AS correlation
FROM ({_JOINED_FEEDS})
GROUP BY unique_key
"""

AUDIENCE_MEMBERS = f"""
SELECT DISTINCT uida, code FROM ({_BOTH_FEEDS}) JOIN taxonomy ON code = unique_key WHERE uida <> ''
"""

AUDIENCE_OVERLAP = f"""
WITH members AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY code) AS users FROM ({AUDIENCE_MEMBERS}))
SELECT *, shared / (users_a + users_b - shared) AS jaccard,
       shared * (SELECT count(DISTINCT uida) FROM members) / (users_a * users_b) AS lift
FROM (
    SELECT a.code AS code_a, b.code AS code_b, a.users AS users_a, b.users AS users_b, count(*) AS shared
    FROM members a JOIN members b ON a.uida = b.uida AND a.code < b.code
    GROUP BY ALL
)
"""

FREQUENT_INTEREST_SETS = f"""
WITH RECURSIVE members AS MATERIALIZED ({AUDIENCE_MEMBERS}),
population AS (SELECT count(DISTINCT uida) AS size FROM members),
holders AS (
    SELECT uida, [code] AS codes FROM members
    UNION ALL
    SELECT uida, list_append(codes, code)
    FROM holders JOIN members USING (uida)
    WHERE code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= greatest(5, (SELECT size / 200 FROM population))
)
SELECT codes, CAST(len(codes) AS INTEGER) AS set_size, count(*) AS users,
       count(*) / (SELECT size FROM population) AS support
FROM holders
WHERE len(codes) > 1
GROUP BY codes
"""

_LATEST_SCORES_AND_FEED_B = f"""
SELECT *
FROM (
    SELECT {csv_round_trip_sql("uida")} AS uida, code AS unique_key, NULL AS pageview, NULL AS click, scoring FROM latest
    UNION ALL {_FEED_B}
)
WHERE uida <> ''
"""

LOGS_TO_AUDIENCE_TIERS = f"""
WITH latest AS MATERIALIZED (SELECT * FROM ({INTEREST_SCORES_WEEKLY}) QUALIFY dt = max(dt) OVER ())
SELECT (SELECT max(dt) FROM latest) AS dt, code, rank_group, depth4,
       count(*) AS users, CAST(sum(pvck) AS BIGINT) AS pvck
FROM ({_ranking_sql(_LATEST_SCORES_AND_FEED_B, 10_000)}) JOIN taxonomy ON code = unique_key
WHERE EXISTS (SELECT 1 FROM latest)
GROUP BY code, rank_group, depth4
"""
