import re

from orderloom.operators import grouping
from orderloom.plans.cube import build_sales_cube
from orderloom.sources.tables import read_star_schema
from tests.support import get_query_plan, collect_sorted_rows


def test_large_cube_scales_partitions_with_order_count_without_changing_results(
    spark, data_root, monkeypatch, configure
):
    star = read_star_schema(spark, f"{data_root}/sf0.001")
    expected = collect_sorted_rows(build_sales_cube(star))
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", star.orders.count() // 3)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    cube = build_sales_cube(star)
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id#\d+, (\d+)\)", get_query_plan(cube)
    )
    assert min(map(int, partition_counts)) >= 12
    assert collect_sorted_rows(cube) == expected
