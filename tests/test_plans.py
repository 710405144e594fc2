"""Check physical plans for performance regressions that would otherwise only show up on large tables."""

import re

import pytest

from orderloom.medallion import queries as medallion
from orderloom.plans import queries as plans
from orderloom.quality import queries as quality
from orderloom.sources.tables import read_tables
from orderloom.warehouse import queries as warehouse
from orderloom.warehouse.validation import classify_lines, parse_lines
from tests.support import get_query_plan


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (plans.report_daily_sales, 2),
        (plans.report_monthly_growth, 2),
        (plans.customer_value, 1),
        (plans.top_products, 2),
        (plans.segment_sales_as_of, 4),
        (plans.approx_order_value_quantiles, 1),
        (quality.dedup_event_id, 1),
        (quality.event_column_profile, 2),
        (medallion.gold_daily_sales, 5),
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_extra_shuffles(
    spark, data_dir, query, most_shuffles
):
    plan = get_query_plan(query(spark, data_dir))
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"\bExchange ", plan)) <= most_shuffles


def test_report_prunes_unused_columns(spark, data_dir):
    assert "ReadSchema: struct<order_date:date>" in get_query_plan(
        plans.daily_volume_alerts(spark, data_dir)
    )


def test_status_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "PushedFilters: [EqualNullSafe(status,completed)]" in get_query_plan(
        plans.customer_movement(spark, data_dir)
    )


def test_top_products_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(plans.top_products(spark, data_dir)),
    )


def test_filtering_parsed_lines_does_not_reparse_json(spark, data_dir):
    (lines_df,) = read_tables(spark, data_dir, "event_lines")
    assert (
        get_query_plan(
            parse_lines(lines_df).filter("event_id > 'E' AND quantity > 1")
        ).count("from_json(")
        == 1
    )


def test_load_reads_only_id_columns_from_archive(spark, data_dir):
    lines_df, customers_df, products_df = read_tables(
        spark, data_dir, *warehouse.INCOMING_TABLES
    )
    archive_df = warehouse.warehouse_raw_archive(spark, data_dir)
    assert "payload" not in get_query_plan(
        classify_lines(parse_lines(lines_df), customers_df, products_df, archive_df)
    )
