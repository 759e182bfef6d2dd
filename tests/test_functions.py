"""Edge-case tests for column expressions. The malformed strings are synthetic test data."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall import Period
from footfall.functions import dates, numbers, text, urls, weblog
from footfall.rules import DEFAULT_TRAFFIC_RULES


@pytest.fixture
def check(spark):
    """Return a function that asserts a column expression maps each input value to its expected output."""

    def assert_values(expression, expected: dict) -> None:
        df = spark.createDataFrame(pa.table({"value": list(expected)}))
        assert (
            dict(df.select("value", expression(F.col("value"))).collect()) == expected
        )

    return assert_values


def test_url_host(check):
    check(
        urls.url_host,
        {
            "HTTP://My_Page.example/a b|c": "My_Page.example",
            "https://user:pw@host.example:8443?x": "host.example",
            "https://host.example#a@b": "host.example",
            "https://[2001:db8::1]:80/": "[2001:db8::1]",
            "https://user@/path": None,
            "host.example/path": None,
            None: None,
        },
    )


def test_url_path_and_segments(check):
    check(
        urls.url_path,
        {
            "https://h": "",
            "https://h:1/a/b?c=/d": "/a/b",
            "https://h#/x": "",
            "https:///a": None,
        },
    )
    check(
        lambda url: urls.url_path_segment(url, 1),
        {"https://h/m/1": "m", "https://h/": "", "https://h": None},
    )


def test_url_param_returns_first_exact_match_without_decoding(check):
    check(
        lambda url: urls.url_param(url, "k.y"),
        {
            "https://h?k.y=a%20b=c&k.y=2": "a%20b=c",
            "https://h?k.y=&k.y=2": "",
            "https://h?xk.y=1&key=2&k.y&k.y=3#4": "3",
            "https://h?next=?k.y=1": None,
            "https://h#?k.y=1": None,
            "h?k.y=1": None,
        },
    )


def test_log_time_is_parsed_only_when_valid(check):
    check(
        lambda access_time: weblog.parse_second_of_day(
            weblog.extract_log_time(access_time)
        ),
        {
            "[19/Jun/2023:23:59:59 +0900]": 86_399,
            "2023:00:00:01": 1,
            "[19/Jun/2023:24:00:00 +0900]": None,
            "[19/Jun/2023:10:00]:00": None,
            "[19/Jun/2023:": None,
            None: None,
        },
    )


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    df = spark.range(1).select(F.lit("2023-03-12").alias("dt"))
    assert df.select(dates.timestamp_from_second(F.lit(9_000))).first()[0] == datetime(
        2023, 3, 12, 2, 30
    )


def test_device_class(check):
    expected = {
        "Tablet Mobile": "tablet",
        "x Mobile": "mobile",
        "mobile": "desktop",
        "": "unknown",
        None: "unknown",
    }
    check(
        lambda user_agent: weblog.device_class(
            user_agent, DEFAULT_TRAFFIC_RULES.devices
        ),
        expected,
    )


def test_json_flag_requires_valid_json(check):
    check(
        lambda payload: weblog.json_flag(payload, "$.on"),
        {
            '{"on":true}': True,
            '{"on":"true","note":"it\'s"}': True,
            '{"on":"\\u0074rue"}': True,
            '{"on":"TRUE"}': False,
            '{"on":true': False,
            '{"on":true} and more': False,
            "{'on':true}": False,
            "": False,
            None: False,
        },
    )


def test_recency_segment_changes_after_thirty_days(check):
    expected = {
        None: "new",
        date(2023, 5, 31): "active",
        date(2023, 5, 30): "return",
        date(2024, 1, 1): "active",
    }
    check(
        lambda last_visit: dates.recency_segment(last_visit, F.lit("2023-06-30"), 30),
        expected,
    )


def test_weeks_start_on_monday(check):
    expected = {
        "20230625": date(2023, 6, 19),
        "20230626": date(2023, 6, 26),
        "20230101": date(2022, 12, 26),
    }
    check(lambda day: dates.start_of_week(dates.parse_compact_date(day)), expected)


def test_wellformed_ids(check):
    check(
        text.is_wellformed_id,
        {
            "a-1": True,
            "가": True,
            "あ": True,
            "---": False,
            "🌧": False,
            "": False,
            None: False,
        },
    )


def test_campaign_token(check):
    check(
        text.campaign_token,
        {"banner_x_spring_v2": "spring", "banner_x_": "", "banner_x": None, None: None},
    )


def test_feature_names_split_at_the_last_ampersand(check):
    check(
        lambda name: F.array(*text.split_feature_name(name)),
        {"R&D&Ads": ["R&D", "Ads"], "&Ads": ["", "Ads"]},
    )


def test_numbers_are_parsed_strictly(check):
    check(
        numbers.ad_number,
        {
            " 007 ": 7,
            "9" * 18: 10**18 - 1,
            "9" * 19: None,
            "-1": None,
            "1\n": None,
            "": None,
        },
    )
    check(
        numbers.count_value,
        {" -12 ": -12, "1.0": None, "+1": None, "７": None, "1234567890": None},
    )
    check(
        lambda score: numbers.parse_score(score).cast("double"),
        {"-1.5": -1.5, "1.": None, "1e3": None, "NaN": None},
    )


def test_score_format_and_parse_round_trip(check):
    expected = {100.0: 100.0, 100 / 3: 33.333333, 1e-4: 1e-4, 1e-9: 1e-6}
    check(
        lambda score: numbers.parse_score(numbers.format_score(score)).cast("double"),
        expected,
    )


def test_rounding(check):
    check(numbers.whole_minutes, {29: 0, 30: 1, 150: 3})
    check(
        lambda score: numbers.scaled_score(score, 200),
        {115: 57, 109: 55, 5: 2, 250: 125, -10: -5, None: None},
    )


def test_scores_outside_lower_four_bands_default_to_top_band(check):
    expected = {0.0: 5, 19.9: 5, 20.0: 4, 40.0: 3, 79.9: 2, 80.0: 1, -1.0: 1, None: 1}
    check(lambda score: numbers.score_band(score, 20), expected)


def test_tier_numbers(check):
    check(
        lambda rank: numbers.tier_number(rank, F.lit(False), 10_000),
        {0: 1, 9_999: 1, 10_000: 2, None: None},
    )
    check(
        lambda rank: numbers.tier_number(rank, F.lit(True), 10_000), {0: -1, 10_000: -2}
    )


def test_periods():
    assert Period.day_before(date(2023, 7, 1)).days() == [date(2023, 6, 30)]
    assert Period(date(2023, 6, 25), date(2023, 6, 26)).whole_weeks() == Period(
        date(2023, 6, 19), date(2023, 7, 2)
    )
    assert Period(end=date(2023, 6, 26)).with_lead_in(7) == Period(
        end=date(2023, 6, 26)
    )
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2023, 6, 2), date(2023, 6, 1))
