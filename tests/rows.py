"""Builders for small input tables. All IDs, hosts and names are synthetic test data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from footfall import Inputs
from footfall.sources.schemas import TABLES

DAY = "2023-06-20"
USER_AGENTS = {
    "desktop": "Browser/1",
    "mobile": "Browser/1 Mobile",
    "tablet": "Browser/1 Tablet Mobile",
    "unknown": None,
}


def view(
    zuid: str | None,
    time_of_day: str,
    host: str = "www",
    path: str = "/",
    *,
    dt: str = DAY,
    device: str = "desktop",
    tags: str | None = None,
    refresh: bool = False,
    received: str | None = None,
    **overrides: object,
) -> dict:
    """Build a raw page view row. ``tags`` is ``source/medium/campaign``; ``received`` defaults to 23:59:59 on ``dt``."""
    query = (
        "?utm_source={}&utm_medium={}&utm_campaign={}".format(*tags.split("/"))
        if tags
        else ""
    )
    return {
        "dt": dt,
        "zuid": zuid,
        "prop_url": f"https://{host}.portal.example{path}{query}",
        "access_time": f"[20/Jun/2023:{time_of_day} +0900]",
        "access_host": "edge",
        "access_useragent": USER_AGENTS[device],
        "raw_json": '{"properties":{"refresh":"true"}}' if refresh else "{}",
        "received_at": datetime.fromisoformat(received or f"{dt} 23:59:59"),
        **overrides,
    }


def format_time_of_day(second: int) -> str:
    return f"{second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"


def service_event(
    uida: str | None, category: str | None, value: int | None = 1, dt: str = DAY
) -> dict:
    return {"dt": dt, "uida": uida, "category4": category, "value": value}


def ad_click(
    uida: str | None, ad_id: str | None, dt: str = DAY, event: str = "click"
) -> dict:
    return {
        "dt": dt,
        "uida": uida,
        "event": event,
        "prop_adid": ad_id,
        "prop_pos": "bn_lefttop_big",
    }


def shop_click(
    uida: str | None,
    level_2: str | None,
    level_3: str | None = None,
    dt: str = DAY,
    **overrides: object,
) -> dict:
    levels = {
        "accounts_category_1": "Shop",
        "accounts_category_2": level_2,
        "accounts_category_3": level_3,
    }
    return {
        "dt": dt.replace("-", ""),
        "uida": uida,
        **levels,
        "log_name": "top_picks",
        **overrides,
    }


def taxonomy_leaf(
    code: str,
    name: str | None,
    row_order: int,
    parent: str | None = "parent",
    top: str | None = "top",
) -> dict:
    return {
        "code": code,
        "depth1": top,
        "depth2": "middle",
        "depth3": parent,
        "depth4": name,
        "row_order": row_order,
    }


def score(
    uida: str | None,
    code: str | None,
    pageview: object = 1,
    click: object = 1,
    scoring: object = 10,
) -> dict:
    """Build a row compatible with both score feed schemas."""
    measures = {"pageview": pageview, "click": click, "scoring": scoring}
    string_measures = {
        name: None if value is None else str(value) for name, value in measures.items()
    }
    return {"uida": uida, "code": code, "unique_key": code, **string_measures}


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(TABLES[name].schema))


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name].schema)


def make_inputs(spark: SparkSession, **tables: Sequence[dict]) -> Inputs:
    """Build ``Inputs`` from the given rows, leaving unspecified tables empty."""
    return Inputs(
        **{name: make_df(spark, name, tables.get(name, [])) for name in TABLES}
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()
