"""Tests for the physical plan properties that let the jobs scale to large, skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall import Inputs, Period
from footfall.operators.attribution import (
    attribute_last_touch,
    aggregate_views_by_minute,
)
from footfall.operators.cleaning import (
    get_campaign_views,
    clean_views,
    filter_timed_views,
)
from footfall.operators.history import get_latest_visits
from footfall.operators.visits import build_landing_spans
from footfall.plans.campaigns.dwell import build_dwell_report
from footfall.plans.campaigns.touches import utm_touches
from footfall.plans.interests.signals import interest_signals
from footfall.plans.traffic.bounce import build_bounce_report
from footfall.sources.tables import read_table
from tests.compare import assert_same_rows, physical_plan
from tests.rows import format_time_of_day, make_df, view


@pytest.fixture(autouse=True)
def whole_plans(spark_setting):
    spark_setting("spark.sql.maxMetadataStringLength", 10_000)


@pytest.fixture(scope="module")
def one_day(spark, small_tables, tmp_path_factory):
    """Return one day of page views from a table partitioned by date, as it would be in production."""
    data_dir = tmp_path_factory.mktemp("partitioned")
    read_table(spark, small_tables, "page_views").write.partitionBy("dt").parquet(
        str(data_dir / "page_views.parquet")
    )
    return read_table(spark, str(data_dir), "page_views", Period.day(date(2023, 6, 20)))


def find_log_scan(plan: str) -> str:
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "page_views.parquet" in line
    )
    return scan


def test_bounce_report_scans_single_partition_once_and_parses_each_host_once(one_day):
    plan = physical_plan(build_bounce_report(one_day))
    assert re.search(r"PartitionFilters: \[[^]]*2023-06-20", find_log_scan(plan))
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(zuid\)", find_log_scan(plan))
    assert "received_at" not in find_log_scan(plan)
    assert not any(
        "Filter" in line and "regexp_extract_all" in line for line in plan.splitlines()
    )
    assert plan.count("Exchange") == 3 and "SortAggregate" not in plan


def test_dwell_report_avoids_self_join(spark, small_tables, one_day):
    plan = physical_plan(
        build_dwell_report(
            one_day, get_latest_visits(read_table(spark, small_tables, "visit_history"))
        )
    )
    assert find_log_scan(plan).endswith(
        "ReadSchema: struct<zuid:string,prop_url:string,access_time:string>"
    )
    assert plan.count("Join") == 1


def test_time_bucketing_bounds_window_input_for_hot_visitor(spark):
    second = F.col("id") * 7919 % 86_400
    access_time = F.format_string(
        "/2023:%02d:%02d:%02d",
        F.floor(second / 3600),
        F.floor(second / 60) % 60,
        second % 60,
    )
    single_view_df = make_df(spark, "page_views", [view("hot", "")])
    repeated_df = single_view_df.withColumn(
        "id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(300_000)))
    )
    views_df = repeated_df.withColumn("access_time", access_time)
    assert build_landing_spans(clean_views(views_df)).count() == 48
    assert (
        aggregate_views_by_minute(
            filter_timed_views(get_campaign_views(views_df))
        ).count()
        == 1_440
    )


def test_attribution_distributes_visitor_with_many_mediums_across_partitions(spark):
    touches = [view("hot", "00:00:00", tags=f"s/medium{i}/c") for i in range(100)]
    views_df = make_df(
        spark,
        "page_views",
        [
            *touches,
            *(view("hot", format_time_of_day(second)) for second in range(3_600)),
        ],
    )
    attributed_df = attribute_last_touch(
        aggregate_views_by_minute(filter_timed_views(get_campaign_views(views_df)))
    )
    partition_sizes = [
        row_count
        for _, row_count in attributed_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 360_000 and max(partition_sizes) < 360_000 / 4
    plan = physical_plan(attributed_df)
    assert (
        plan.index("[place#")
        < re.search(r"Exchange hashpartitioning\([^)]*channel#", plan).start()
    )


def test_utm_touches_uses_skew_join_when_history_is_too_large_to_broadcast(
    spark, spark_setting, small_tables
):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    spark_setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    views_df = make_df(
        spark,
        "page_views",
        [
            view("hot" if i % 20 else str(i), "10:00:00", tags=f"s/m/{i}")
            for i in range(4_000)
        ],
    )
    touches_df = utm_touches(
        spark, Inputs(small_tables, page_views=views_df.repartition(8))
    )
    assert len(touches_df.collect()) == 4_000
    assert "skew=true" in physical_plan(touches_df)


def test_catalogs_are_broadcast_only_below_threshold(
    spark, spark_setting, small_tables
):
    broadcast_df = interest_signals(spark, small_tables)
    assert "SortMergeJoin" not in physical_plan(broadcast_df)
    expected = broadcast_df.toArrow()

    spark_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_df = interest_signals(spark, small_tables)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, expected)
