"""Edge-case input tables that still conform to the schemas. All malformed text is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

from footfall.sources.schemas import TABLES
from tests.rows import (
    USER_AGENTS,
    ad_click,
    format_time_of_day,
    taxonomy_leaf,
    read_rows,
    score,
    shop_click,
    service_event,
    view,
    write_tables,
)

_NON_NULLABLE_COLUMNS = {
    "dt",
    "received_at",
    "log_name",
    "ads_id",
    "row_order",
    "raw_category",
    "category",
}
_TABLES_WITH_UNIQUE_KEYS = {"ad_catalog", "taxonomy", "category_map"}

_UTM_QUERY_STRING = "utm_source=s&utm_medium=m&utm_campaign=c"

EDGE_CASE_URLS = [
    "",
    "https://",
    "https:///path",
    "https://user@/path",
    "https://:80/",
    "ftp://www.portal.example/",
    " https://www.portal.example/",
    f"HTTPS://www.portal.example?{_UTM_QUERY_STRING}",
    f"https://user:pw@www.portal.example:8443/a b|c?{_UTM_QUERY_STRING}#part",
    f"https://a@b@m.portal.example/x@y?next=/z?q&{_UTM_QUERY_STRING}",
    f"https://www.portal.example/#?{_UTM_QUERY_STRING}",
    f"https://www.portal.example/?utm_source=&{_UTM_QUERY_STRING}",
    f"https://www.portal.example/?xutm_source=x&utm_source&{_UTM_QUERY_STRING}&utm_campaign=later",
    "https://www.portal.example/?utm_source=a=b&utm_medium=한글%20&utm_campaign=line\nbreak",
    "https://[2001:db8::1]:8080/v6",
    "https://shop.portal.example/m",
    "https://shop.portal.example/m?x=/",
    "https://shop.portal.example/mm/",
    "https://shop.portal.example//m/",
    "https://www.portal.example.evil.example/",
    "https://Dev-www.portal.example/preview",
]

EDGE_CASE_TIMESTAMPS = [
    "",
    "/",
    "2023:10:00:00",
    "[20/Jun/2023:24:00:00 +0900]",
    "[20/Jun/2023:23:59:60 +0900]",
    "[20/Jun/2023:23:59:59]",
    "[20/Jun/2023:00:00:00",
    "[20/Jun/2023:1:02:03 +0900]",
    "[20/Jun/2023:10:00:0]0",
    "[20/Jun/2023:１０:00:00 +0900]",
]

EDGE_CASE_PAYLOADS = [
    "true",
    '{"properties":{"refresh":true}}',
    '{"properties":{"refresh":"\\u0074rue"}}',
    '{"properties":{"refresh":true},"title":"it\'s"}',
    '{"v":1,"v":2,"properties":{"refresh":true}}',
    '{\n  "properties": {"refresh": true}\n}\n',
    '{"properties":{"refresh":true}} trailing',
    '{"properties":{"refresh":true}}]',
    '{"properties":{"refresh":true}',
    "{'properties':{'refresh':true}}",
    '{"properties":{"refresh":["true"]}}',
    '[{"properties":{"refresh":true}}]',
]


def _make_edge_case_views(rng: random.Random) -> list[dict]:
    def make_shared_cookie_view() -> dict:
        second_of_day = rng.choice([0, 9_000, 40_000, 84_598]) + rng.choice(
            [0, 0, 1, 300, 301, 1_800, 1_801]
        )
        tags = f"s{rng.randrange(2)}/m{rng.randrange(3)}/c{rng.randrange(3)}"
        return view(
            "shared",
            format_time_of_day(rng.choice([second_of_day, rng.randrange(86_400)])),
            rng.choice(["www", "m", "search", "shop", "blog"]),
            rng.choice(["", "/", "/m/1", "/m/2"]),
            dt=rng.choice(
                ["2023-03-12", "2023-06-20", "2023-06-21", "2023-06-27", "2023-06-28"]
            ),
            device=rng.choice(list(USER_AGENTS)),
            tags=rng.choice([None, None, None, tags]),
        )

    return [
        *(make_shared_cookie_view() for _ in range(1_500)),
        *(
            view("odd", format_time_of_day(36_000 + n), prop_url=url)
            for n, url in enumerate(EDGE_CASE_URLS)
        ),
        *(
            view("odd", "", access_time=timestamp, tags="s/m/c")
            for timestamp in EDGE_CASE_TIMESTAMPS
        ),
        *(view("odd", "11:00:00", raw_json=payload) for payload in EDGE_CASE_PAYLOADS),
        view("early", "10:00:00", dt="2023-07-02", received="2023-06-19 00:00:00"),
        view("late", "10:00:00", received="2023-06-21 00:00:00"),
        view("too late", "10:00:00", received="2023-06-22 00:00:00"),
    ]


def _make_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    names = [
        "",
        " ",
        "R&D",
        "r&d",
        "a.b `c`",
        'say "hi", twice',
        "line\nbreak",
        "🌧",
        "～",
        "é",
        "é",
    ]
    users = ["", " ", "---", "あ", "u1", "U1", "u1 ", "🌧", "🌤"]
    numbers = [
        "",
        " 7 ",
        "-0",
        "007",
        "1.5",
        "1.",
        ".5",
        "1e3",
        "+1",
        "NaN",
        "７",
        "1\n",
        "999999999",
        "1234567890",
    ]
    return {
        "page_views": _make_edge_case_views(rng),
        "visit_history": [
            {"zuid": "shared", "last_visit": date(2023, 5, 21)},
            {"zuid": "odd", "last_visit": date(2024, 1, 1)},
            {"zuid": "odd", "last_visit": date(2020, 1, 1)},
            {"zuid": "expired", "last_visit": date(2023, 1, 1)},
            {"zuid": "just kept", "last_visit": date(2023, 1, 2)},
        ],
        "service_activity": [
            service_event(user, name, rng.choice([None, 0, -3, 2, 10**12]), dt)
            for user in users
            for name in names
            for dt in ("2023-06-04", "2023-06-25", "2023-06-26")
        ],
        "shopping_logs": [
            shop_click(user, name, rng.choice([None, "", "x"]))
            for user in users
            for name in names * 2
        ],
        "ad_events": [
            ad_click(user, ad)
            for user in users
            for ad in ["1", " 01 ", "2", "3", "-1", "1" * 19, "1\n"]
        ],
        "ad_catalog": [
            {"ads_id": 1, "ads_name": "banner_x_twice"},
            {"ads_id": 2, "ads_name": "widget_x_"},
            {"ads_id": 3, "ads_name": "banner_x"},
        ],
        "campaign_catalog": [
            {"campaign_name": "tw ice", "business_cate_large": "R&D"},
            {"campaign_name": "twice", "business_cate_large": "R&D"},
            {"campaign_name": "twice", "business_cate_large": "unlisted"},
            {"campaign_name": " ", "business_cate_large": ""},
        ],
        "taxonomy": [
            taxonomy_leaf(f"0099{n}", name, -n - 1, rng.choice([None, "p"]))
            for n, name in enumerate(names * 2)
        ],
        "score_feed_a": [
            score(user, "00990", number, 1, number)
            for user in users
            for number in numbers
        ],
        "score_feed_b": [
            score(f"tied{n}", rng.choice(["00990", "00991", "990", ""]), n % 2)
            for n in range(900)
        ],
        "events": [
            {
                "user_id": -1,
                "ts": datetime.fromisoformat(timestamp),
                "event_type": "view",
            }
            for timestamp in [
                "1969-12-31 23:59:59.9",
                "1970-01-01 00:00:00",
                "2024-03-10 01:45:00.1",
                "2024-03-10 02:15:00.9",
            ]
        ],
    }


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables in ``source_dir``, injecting nulls, duplicates and edge-case rows."""
    rng = random.Random(7)
    edge_case_rows = _make_edge_case_rows(rng)
    tables = {}
    for name in TABLES:
        required_columns = _NON_NULLABLE_COLUMNS | (
            {"code"} if name == "taxonomy" else set()
        )
        rows = [
            {
                column: (
                    value if column in required_columns or rng.random() > 0.02 else None
                )
                for column, value in row.items()
            }
            for row in read_rows(source_dir, name)
        ] + edge_case_rows.get(name, [])
        tables[name] = (
            rows
            if name in _TABLES_WITH_UNIQUE_KEYS
            else rows + rng.choices(rows, k=len(rows) // 10)
        )
        rng.shuffle(tables[name])
    return write_tables(output_dir, **tables)
