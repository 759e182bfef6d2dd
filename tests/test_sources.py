"""Tests for table, legacy CSV and JDBC sources. All file contents are synthetic."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from footfall import Inputs, Period
from footfall.plans.audiences.feeds import load_score_feeds
from footfall.plans.audiences.ranking import audience_segment_sizes
from footfall.plans.interests.ads import ad_dimension_load
from footfall.plans.interests.signals import interest_signals
from footfall.plans.traffic.quality import page_view_validation
from footfall.sources import files
from footfall.sources.database import ShoppingDatabase
from footfall.sources.legacy_csv import (
    FeedCsv,
    IncompleteFeedError,
    TaxonomyCsv,
    write_csv,
)
from footfall.sources.schemas import SchemaError
from footfall.sources.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
)
from footfall.sources.tables import CatalogTable, ExternalSource, read_table
from tests.compare import assert_same_rows, physical_plan, collect_tuples
from tests.rows import DAY, make_df, make_inputs, score, shop_click, view

MONDAY = date(2023, 7, 3)

TAXONOMY_CSV = '''depth4,CODE,depth3,depth2,depth1,depth1_num_code,depth2_num_code,depth3_num_code,depth4_num_code,note
" 등산, ""pro""",002,,산,야외,01,01,01,02,x
" 등산, ""pro""",001,,산,야외,01,01,01,01,"two
lines"
" 등산, ""pro""",003,other,산,야외,01,01,02,01,
'''


def write_legacy_file(path, text: str, newline: str = "\n") -> str:
    path.write_text(text, encoding="euc-kr", newline=newline)
    return str(path)


def test_catalog_table_columns_are_case_insensitive(spark):
    page_views = [view("a", "10:00:00"), view("b", "10:00:00", dt="2023-06-21")]
    views_df = make_df(spark, "page_views", page_views).drop("received_at")
    views_df.toDF(*map(str.upper, views_df.columns)).withColumn(
        "DT", F.to_date("DT")
    ).createOrReplaceTempView("raw_log")
    result = read_table(
        spark,
        Inputs(page_views=CatalogTable("raw_log")),
        "page_views",
        Period(end=date(2023, 6, 20)),
    )
    assert collect_tuples(result.select("dt", "zuid", "received_at")) == [
        (DAY, "a", None)
    ]


def test_rejects_unknown_tables_and_missing_sources(spark):
    with pytest.raises(ValueError, match="Unknown input tables: pageviews"):
        Inputs(pageviews=CatalogTable("raw_log"))
    with pytest.raises(ValueError, match="No source is given for taxonomy"):
        read_table(spark, Inputs(), "taxonomy")


def test_validation_rejects_schema_mismatch_before_writing(spark, tmp_path):
    views_df = make_df(spark, "page_views", [view("a", "10:00:00")])
    views_df.drop("received_at").withColumn("zuid", F.lit(1.5)).write.parquet(
        str(tmp_path / "page_views.parquet")
    )
    with pytest.raises(
        SchemaError, match="zuid is double, not string; column received_at is missing"
    ):
        page_view_validation(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejected_views_are_quarantined_unchanged(spark, tmp_path):
    invalid_rows = [
        view(None, "10:00:00", "dev-www"),
        view("a", "", prop_url="about:blank"),
        view("a", "1", refresh=True),
    ]
    page_view_validation(
        spark,
        make_inputs(spark, page_views=[view("a", "10:00:00"), *invalid_rows]),
        str(tmp_path),
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_tuples(quarantine.select("verdict")) == [
        ("anonymous",),
        ("no_host",),
        ("refresh",),
    ]
    assert_same_rows(
        read_table(spark, Inputs(page_views=quarantine), "page_views"),
        make_df(spark, "page_views", invalid_rows),
    )


def test_ad_dimension_loads_from_external_sources_and_overwrites_output(
    spark, small_tables, tmp_path
):
    (tmp_path / "ads.json").write_text(
        '{"ADS_ID": 7, "ADS_NAME": "banner_x_sale", "COMPANY_NAME": "Acme"}'
    )
    (tmp_path / "campaigns.csv").write_text(
        "Business_Cate_Large,Campaign_Name\nX,s ale"
    )
    ads = ExternalSource("json", {"path": str(tmp_path / "ads.json")})
    campaigns = ExternalSource(
        "csv", {"path": str(tmp_path / "campaigns.csv"), "header": "true"}
    )
    output_path = str(tmp_path / "lookup")

    assert ad_dimension_load(spark, small_tables, output_path).count() > 1
    lookup = ad_dimension_load(
        spark, small_tables, output_path, ad_catalog=ads, campaign_catalog=campaigns
    )
    assert collect_tuples(lookup) == [(7, "Acme", "sale", "X", 0)]
    with pytest.raises(SchemaError, match="ads_id is missing"):
        ad_dimension_load(spark, small_tables, output_path, ad_catalog=campaigns)


def test_csv_round_trip_preserves_text_except_empty_and_unencodable_strings(
    spark, tmp_path
):
    lossless_values = [
        None,
        " ",
        " a ",
        "007",
        "a,b",
        '"',
        'a"b',
        "a\\",
        "a\nb",
        "a\r\nb",
        "#a",
        "가あ",
        "NULL",
    ]
    lossy_conversions = {"": None, "é🌧": "??"}
    feed = FeedCsv(str(tmp_path / "feed_{dt:%Y%m%d}"), MONDAY)
    write_csv(
        make_df(
            spark,
            "score_feed_a",
            [score(text, text) for text in [*lossless_values, *lossy_conversions]],
        ),
        feed.path,
    )
    assert feed.path.endswith("feed_20230703")
    assert_same_rows(
        feed.load(spark),
        make_df(
            spark,
            "score_feed_a",
            [
                score(text, text)
                for text in [*lossless_values, *lossy_conversions.values()]
            ],
        ),
    )


def test_large_feed_file_is_read_in_place_across_partitions(
    spark, spark_setting, tmp_path
):
    spark_setting("spark.sql.files.maxPartitionBytes", "8k")
    path = write_legacy_file(
        tmp_path / "feed.csv",
        "uida,code\n" + "".join(f'"회원, ""{n}""",01\n' for n in range(5_000)),
    )
    feed = FeedCsv(path, MONDAY).load(spark)
    assert feed.select(F.spark_partition_id()).distinct().count() > 10
    assert feed.inputFiles() == [f"file://{path}"]
    assert collect_tuples(feed) == sorted((f'회원, "{n}"', "01") for n in range(5_000))


@pytest.fixture
def feed_files(tmp_path) -> tuple[FeedCsv, FeedCsv]:
    write_legacy_file(
        tmp_path / "a_2023-07-03.csv",
        "code,uida,scoring,click,pageview\n001,회원, 1.5 ,1,2\n001,,1,1,1\n001,u,n/a,1,1\n",
    )
    write_legacy_file(
        tmp_path / "b_2023-07-02.csv",
        "uida,unique_key,scoring,quatile\n회원,001,2,05\nu,,1,\n",
    )
    return FeedCsv(str(tmp_path / "a_{dt}.csv"), MONDAY), FeedCsv(
        str(tmp_path / "b_{dt}.csv"), date(2023, 7, 2)
    )


def test_invalid_feed_rows_are_quarantined_with_raw_values(spark, feed_files, tmp_path):
    for _ in range(2):
        assert load_score_feeds(spark, *feed_files, str(tmp_path)).count() == 5
    scores = spark.read.parquet(str(tmp_path / "scores")).select(
        "feed", "file_date", "uida", "scoring", "quantile", "pageview"
    )
    assert collect_tuples(scores) == [
        ("a", MONDAY, "회원", 1.5, None, 2),
        ("b", date(2023, 7, 2), "회원", 2.0, "05", None),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "problem", "scoring"
    )
    assert collect_tuples(quarantine) == [
        ("bad_number", "n/a"),
        ("no_code", "1"),
        ("no_user", "1"),
    ]


def test_audience_ranking_reads_feeds_and_taxonomy_from_csv(
    spark, feed_files, tmp_path
):
    inputs = Inputs(score_feed_a=feed_files[0], score_feed_b=feed_files[1])
    sizes = audience_segment_sizes(
        spark,
        inputs,
        taxonomy=TaxonomyCsv(write_legacy_file(tmp_path / "tree.csv", TAXONOMY_CSV)),
    )
    assert collect_tuples(sizes) == [("001", 1, "야외", "산", None, ' 등산, "pro"', 2)]


def test_rejects_missing_or_incomplete_feeds_and_missing_key_columns(
    spark, feed_files, tmp_path
):
    feed_a, feed_b = feed_files
    with pytest.raises(IncompleteFeedError, match="no feed"):
        FeedCsv(feed_a.template, date(2023, 7, 10)).load(spark)
    with pytest.raises(IncompleteFeedError, match="half written"):
        FeedCsv(str(tmp_path), MONDAY).load(spark)
    with pytest.raises(SchemaError, match="code is missing"):
        load_score_feeds(spark, feed_b, feed_b, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.fixture(scope="module")
def database(spark) -> ShoppingDatabase:
    """Create three shopping log tables in an in-memory Derby database in the Spark JVM."""
    url = "jdbc:derby:memory:shopping_test"
    rows_by_table = {
        "picks": [
            shop_click("u", "X", str(day), f"2023-06-{day}") for day in range(18, 27)
        ],
        "links": [
            shop_click("회원 ", "x" * 40_000, ""),
            shop_click(None, None),
            shop_click(None, None),
        ],
        "unused": [],
    }
    for table_name, rows in rows_by_table.items():
        df = (
            make_df(spark, "shopping_logs", rows)
            .drop("log_name")
            .withColumn("not_needed", F.lit(1))
        )
        writer = df.toDF(*map(str.upper, df.columns)).write.option(
            "createTableColumnTypes", "DT VARCHAR(8)"
        )
        writer.jdbc(f"{url};create=true", table_name)
    return ShoppingDatabase(url, tuple(rows_by_table), connections=3)


def test_jdbc_read_is_partitioned_for_each_table(spark, database):
    week = Period(date(2023, 6, 19), date(2023, 6, 25))
    logs = read_table(spark, Inputs(shopping_logs=database), "shopping_logs", week)
    assert physical_plan(logs).count("[numPartitions=3]") == len(database.tables)
    assert logs.count() == 10


def test_jdbc_read_pushes_down_date_filter_and_prunes_columns(
    spark, spark_setting, database, empty_tables
):
    spark_setting("spark.sql.maxMetadataStringLength", 1_000)
    signals = interest_signals(
        spark,
        Inputs(empty_tables, shopping_logs=database),
        period=Period(start=date(2023, 6, 24)),
    )
    assert "*GreaterThanOrEqual(DT,20230624)" in physical_plan(signals)
    assert "NOT_NEEDED" not in physical_plan(signals)
    assert collect_tuples(signals.select("week", "ck")) == [
        (date(2023, 6, 19), 2),
        (date(2023, 6, 26), 1),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:").lstrip("/") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "stage")


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_checkpointer_deletes_previous_checkpoint_and_preserves_input(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(input_df)
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 as id"))
    assert not any(files.exists(spark, file) for file in first_df.inputFiles())
    assert (collect_tuples(input_df), collect_tuples(second_df)) == (
        [(0,), (1,), (2,)],
        [(1,), (2,), (3,)],
    )
